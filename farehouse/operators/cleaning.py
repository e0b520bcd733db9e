"""Clean raw trip records: derive columns, validate, deduplicate and add surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from farehouse.functions.clock import month_label, trip_seconds
from farehouse.functions.identity import (
    KEY_COLUMNS,
    has_null_id,
    dedup_order_exprs,
    trip_join_condition,
    surrogate_key,
    normalized_key_columns,
)
from farehouse.operators.frames import union_all
from farehouse.operators.rules import DEFAULT_POLICY, Policy
from farehouse.schema import KEY, MONTH, PICKUP, REQUIRED_COLUMNS, TIME_COLUMNS, quoted

_KNOWN_FLAG = "_known"


def with_time_columns(df: DataFrame) -> DataFrame:
    """Add the pickup date, month and hour, and the signed, unrounded duration in minutes."""
    return df.withColumns(
        {
            "pickup_date": F.to_date(PICKUP),
            MONTH: month_label(PICKUP),
            "pickup_hour": F.hour(PICKUP),
            "trip_duration_mins": trip_seconds() / 60,
        }
    )


def with_surrogate_key(df: DataFrame) -> DataFrame:
    """Add `surrogate_key`."""
    return df.withColumn(KEY, surrogate_key())


def valid_rows(raw_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return rows that pass every validation rule, with time columns. Duplicates are kept."""
    return with_time_columns(raw_df).filter(policy.verdict())


def rejected_rows(raw_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return exactly the rows that `valid_rows` excludes, each with its `error_reason`."""
    rejected_df = with_time_columns(raw_df).filter(policy.rejects())
    return rejected_df.withColumn("error_reason", policy.error_reason())


def select_top_record_per_trip(
    reports: DataFrame,
    *,
    first_by: Sequence[str] = (),
    latest_delivery_first: bool = False,
    then_by: Sequence[str] = (),
    settle_ties: bool = False,
    placed_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the first whole row per trip, sorted ascending by `first_by`, then `dedup_order_exprs`.

    Spark plans the rank filter as a group limit on both sides of the single shuffle, so each map
    task emits only one row even for a record duplicated billions of times. No shuffle is needed if
    the input is already partitioned by `placed_by`, with each trip's records co-located.

    Rows that tie on `dedup_order_exprs` differ only in pass-through columns. `settle_ties` uses
    those as tie-breakers so that reruns are deterministic; it is optional because it forces the
    scan to read every column.
    """
    tie_breakers = _sortable_extra_columns(reports) if settle_ties else []
    order_exprs = [
        *first_by,
        *dedup_order_exprs(latest_delivery_first, then_by),
        *tie_breakers,
    ]
    trip_window = Window.partitionBy(*normalized_key_columns(), *placed_by).orderBy(
        [F.expr(expr).asc_nulls_last() for expr in order_exprs]
    )
    ranked_df = reports.withColumn("_place", F.row_number().over(trip_window))
    return ranked_df.filter("_place = 1").drop("_place")


def deduplicate(valid: DataFrame, **dedup_options) -> DataFrame:
    """Deduplicate valid rows with `select_top_record_per_trip`, then add time columns and the key.

    The derived columns are computed after the shuffle to reduce shuffle size.
    """
    return with_surrogate_key(
        with_time_columns(
            select_top_record_per_trip(valid.drop(*TIME_COLUMNS, KEY), **dedup_options)
        )
    )


def clean_trips(raw_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per valid trip: Silver without the borough, computed on the fly."""
    return deduplicate(valid_rows(raw_df, policy))


def filter_trips_by_zone(valid: DataFrame, condition: Column) -> DataFrame:
    """Return trips matching a zone condition, dropping most other records before the shuffle.

    Filtering first could keep the wrong record when a trip's duplicates have different zones, so
    all records that might conflict are deduplicated before the condition is applied to them.
    """
    return deduplicate(valid.filter(condition | has_null_id())).filter(condition)


def unseen_trips(valid: DataFrame, known: DataFrame, **dedup_options) -> DataFrame:
    """Deduplicate valid rows, excluding trips already in `known`.

    Known keys are unioned into the input and always rank first, which avoids an extra shuffle.
    """
    combined_df = union_all([valid, _flag_known_keys(known)])
    return (
        deduplicate(combined_df, first_by=[_KNOWN_FLAG], **dedup_options)
        .filter(F.isnull(_KNOWN_FLAG))
        .drop(_KNOWN_FLAG)
    )


def distinct_trips(valid: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return the distinct `normalized_key_columns`, excluding trips already in `known`.

    No records are ranked, which avoids the two sorts in `deduplicate`.
    """
    if known is None:
        return valid.select(normalized_key_columns()).distinct()
    grouped = union_all([valid, _flag_known_keys(known)]).groupBy(
        normalized_key_columns()
    )
    return (
        grouped.agg(F.bool_or(_KNOWN_FLAG).alias(_KNOWN_FLAG))
        .filter(F.isnull(_KNOWN_FLAG))
        .drop(_KNOWN_FLAG)
    )


def anti_join_trips(df: DataFrame, known: DataFrame) -> DataFrame:
    """Return rows with no matching trip in `known`.

    Both inputs need the natural key columns, but not the surrogate key.
    """
    return df.alias("each").join(
        known.alias("known"), trip_join_condition("each", "known"), "left_anti"
    )


def semi_join_trips(df: DataFrame, known: DataFrame) -> DataFrame:
    """Return rows with a matching trip in `known`, the complement of `anti_join_trips`."""
    return df.alias("each").join(
        known.alias("known"), trip_join_condition("each", "known"), "left_semi"
    )


def collect_pickup_months(df: DataFrame) -> list[str]:
    """Collect the distinct pickup months, which are the partitions a job has to process."""
    return sorted(row[MONTH] for row in df.select(MONTH).distinct().collect())


def collect_pickup_dates(df: DataFrame) -> dict[str, str]:
    """Collect a mapping from each distinct pickup date, as `yyyy-MM-dd`, to its month."""
    dates_df = df.select(F.to_date(PICKUP).alias("day")).distinct()
    return dict(dates_df.select(F.expr("string(day)"), month_label("day")).collect())


def _flag_known_keys(reports: DataFrame) -> DataFrame:
    return reports.select(*KEY_COLUMNS, F.lit(True).alias(_KNOWN_FLAG))


def _sortable_extra_columns(df: DataFrame) -> list[str]:
    return [
        quoted(field.name)
        for field in df.schema
        if field.name not in REQUIRED_COLUMNS
        and isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
