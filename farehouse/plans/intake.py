"""Steps shared by all loads before writing to Silver: conform, validate and run quality gates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farehouse.functions.clock import month_label
from farehouse.functions.identity import trip_bucket
from farehouse.operators.cleaning import (
    rejected_rows,
    valid_rows,
    with_surrogate_key,
    with_time_columns,
)
from farehouse.operators.conform import conform, is_conformed, cast_columns
from farehouse.operators.gates import DataQualityError, enforce_quality_gates
from farehouse.operators.rules import DEFAULT_POLICY, Policy
from farehouse.operators.zones import ZoneLookup
from farehouse.parallel import run_in_parallel
from farehouse.plans.batch import Batch, DayStats
from farehouse.schema import BOROUGH
from farehouse.sources.lake import Lake

_KEY_BUCKETS = 1024


def recover_and_conform(lake: Lake, raw: DataFrame) -> DataFrame:
    """Recover the lake from any interrupted job, then conform raw rows to its schema.

    Each extra column is widened to a type that fits both existing and incoming values, raising
    `ColumnTypeError` if there is none. The lake's schema evolves only after the quality gates pass.
    """
    lake.recover()
    conformed = raw if is_conformed(raw) else conform(raw)
    return cast_columns(
        conformed, lake.extra_columns.widened_by(dict(conformed.dtypes))
    )


def validate_batch(
    raw: DataFrame,
    zones: ZoneLookup,
    policy: Policy = DEFAULT_POLICY,
    *,
    quarantine: Callable[[DataFrame], None] | None = None,
    latest_delivery_first: bool = False,
) -> Batch:
    """Validate conformed rows, pass rejects to `quarantine` and run quality gates on the rest.

    Raises `DataQualityError` if the resulting Silver rows would fail a gate. Those are a subset of
    the valid rows, so they pass whenever all valid rows do. The batch is deduplicated here only if
    a valid row fails a gate, to check whether the violation remains after deduplication.
    """
    tasks = [lambda: _collect_batch_stats(raw, zones, policy)]
    if quarantine:
        tasks.append(lambda: quarantine(rejected_rows(raw, policy)))
    stats, *_ = run_in_parallel(raw.sparkSession, *tasks)

    daily_stats = [group for group in stats if not group.is_rejected]
    if null_pickup_count := sum(day.rows for day in daily_stats if day.date is None):
        raise DataQualityError("null_pickup", null_pickup_count)
    batch = Batch(
        valid_rows(raw, policy),
        zones,
        [
            DayStats(day.date, day.month, day.rows, day.copies)
            for day in sorted(daily_stats)
        ],
        rejected_rows=sum(group.rows for group in stats if group.is_rejected),
        latest_delivery_first=latest_delivery_first,
        tie_breakers=policy.tie_breakers,
    )
    if any(day.suspects for day in daily_stats):
        enforce_quality_gates(batch.trips(), policy.gates)
    return batch


def _collect_batch_stats(
    raw: DataFrame, zones: ZoneLookup, policy: Policy
) -> list[Row]:
    """Collect the reject count and valid row counts per pickup date in one column-pruned scan.

    Distinct trips spread evenly across hash buckets, while duplicates share a bucket. Bucket sizes
    far above a date's median therefore reveal hot keys without grouping by key.
    """
    df = with_surrogate_key(with_time_columns(raw))
    if policy.gates_on(BOROUGH):
        df = zones.with_pickup_borough(df)
    bucket_counts = (
        df.withColumn("is_rejected", policy.rejects())
        .groupBy(
            "is_rejected",
            F.expr("if(is_rejected, NULL, pickup_date) AS date"),
            trip_bucket(_KEY_BUCKETS),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(policy.breaks_a_gate()).alias("suspects"),
        )
    )
    daily_stats = bucket_counts.groupBy("is_rejected", "date").agg(
        F.expr("sum(rows) AS rows"),
        F.expr("sum(suspects) AS suspects"),
        F.expr("sort_array(collect_list(rows), false) AS fills"),
    )
    excess_rows_sql = "if(fill > median + 6 * sqrt(median + 1), fill - median, 0)"
    return (
        daily_stats.withColumn(
            "median", F.zeroifnull(F.get("fills", _KEY_BUCKETS // 2))
        )
        .withColumn(
            "copies",
            F.expr(f"aggregate(fills, 0L, (total, fill) -> total + {excess_rows_sql})"),
        )
        .withColumns({"month": month_label("date"), "date": F.expr("string(date)")})
        .drop("fills")
        .collect()
    )
