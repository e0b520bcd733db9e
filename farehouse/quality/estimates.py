"""Approximate statistics for raw deliveries. Each uses one scan and shuffles only aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import month_label
from farehouse.functions.identity import normalized_key_columns
from farehouse.operators.cleaning import with_time_columns
from farehouse.schema import PICKUP_ZONE, ROUTE

MEASURES = ("fare_amount", "trip_distance", "trip_duration_mins")
PERMILLES = (10, 250, 500, 750, 990, 999)


def estimate_distinct_counts(raw: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Count rows and estimate distinct trips and routes, per delivery and overall (`all`).

    The overall row merges the per-delivery HyperLogLog sketches instead of rescanning the data.
    The default precision gives a standard error of about 0.6%.
    """
    hashes = {
        "distinct_trips": F.xxhash64(*normalized_key_columns()),
        # xxhash64 skips nulls, so add a null flag to distinguish (null, 5) from (5, null).
        "distinct_routes": F.xxhash64(F.isnull(PICKUP_ZONE), *ROUTE),
    }
    sketches = raw.groupBy("file_month").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(value, precision_bits).alias(name)
            for name, value in hashes.items()
        ),
    )
    totals = [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in hashes),
    ]
    per_delivery = sketches.groupBy(month_label("file_month").alias("delivery")).agg(
        *totals
    )
    return per_delivery.unionByName(
        sketches.agg(F.lit("all").alias("delivery"), *totals)
    )


def estimate_quantiles(
    raw: DataFrame,
    measures: Sequence[str] = MEASURES,
    permilles: Sequence[int] = PERMILLES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate quantiles per delivery and measure, for comparison with validation thresholds.

    Each estimate is one of the n input values, with a rank error of at most about n / `accuracy`.
    """
    fractions = [permille / 1000 for permille in permilles]
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, fractions, accuracy).alias("estimates"),
        )
        for name in measures
    ]
    return (
        with_time_columns(raw)
        .groupBy("file_month")
        .agg(F.array(*summaries).alias("summaries"))
        .select("file_month", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("permille", F.lit(list(permilles))[F.col("place")])
        .select("file_month", "measure", "permille", "value_count", "estimate")
    )


def heavy_routes(raw: DataFrame, min_permille: int = 2) -> DataFrame:
    """Find routes with at least `min_permille` of a delivery's rows, ignoring rows missing a zone.

    Row counts only approximate trip counts because the input is not validated or deduplicated.
    Rows are counted exactly: a count per route is smaller and faster than a frequent-items sketch.
    """
    counts = (
        raw.dropna(subset=ROUTE)
        .groupBy("file_month", *ROUTE)
        .agg(F.count("*").alias("estimated_rows"))
    )
    delivery_rows = F.sum("estimated_rows").over(Window.partitionBy("file_month"))
    return counts.withColumn("delivery_rows", delivery_rows).filter(
        F.col("estimated_rows") * 1000 >= F.col("delivery_rows") * min_permille
    )
