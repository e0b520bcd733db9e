"""Read-only reconciliation checks between layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum
from farehouse.functions.clock import month_label
from farehouse.functions.identity import normalized_key_columns
from farehouse.operators.frames import union_with_labels
from farehouse.reports.marts import daily_metrics
from farehouse.schema import MONTH, PICKUP


def overwrite_loss(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Report the data added and lost per month if `batch` overwrote its partitions in `stored`.

    Trips are counted once per key, so either input may be valid rows that still have duplicates.
    """
    trips = (
        union_with_labels("side", {"stored": stored, "batch": batch})
        .groupBy(normalized_key_columns())
        .agg(
            *(
                F.bool_or(F.col("side") == side).alias(side)
                for side in ("stored", "batch")
            )
        )
    )
    in_stored = F.col("stored")
    in_batch = F.col("batch")
    replaced = F.bool_or(in_batch)
    return trips.groupBy(month_label(PICKUP).alias(MONTH)).agg(
        F.count_if(in_stored).alias("stored_rows"),
        F.count_if(in_batch).alias("batch_rows"),
        F.count_if(~in_stored).alias("new_rows"),
        F.zeroifnull(F.when(replaced, F.count_if(~in_batch))).alias("lost_rows"),
        F.zeroifnull(F.when(replaced, exact_sum("total_amount", ~in_batch))).alias(
            "lost_revenue"
        ),
    )


def reconcile_daily_metrics(mart: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare the daily mart's trip counts and revenue with Silver for each date.

    `status` is `match`, `stale`, `missing` (not in the mart) or `orphaned` (only in the mart).
    """
    columns = ("pickup_date", "total_trips", "total_revenue")
    gold_metrics = mart.select(*columns).toDF(
        "pickup_date", "gold_trips", "gold_revenue"
    )
    silver_metrics = daily_metrics(trips).select(*columns)
    silver_metrics = silver_metrics.toDF(
        "pickup_date", "silver_trips", "silver_revenue"
    )
    is_match = F.expr("gold_trips = silver_trips AND gold_revenue <=> silver_revenue")
    status = (
        F.when(F.col("gold_trips").isNull(), "missing")
        .when(F.col("silver_trips").isNull(), "orphaned")
        .when(is_match, "match")
        .otherwise("stale")
    )
    return silver_metrics.join(gold_metrics, "pickup_date", "full").select(
        "pickup_date",
        "gold_trips",
        "silver_trips",
        "gold_revenue",
        "silver_revenue",
        status.alias("status"),
    )
