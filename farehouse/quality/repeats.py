"""Reports on duplicate, amended, late-arriving and reversed trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import from_hundredths, to_hundredths
from farehouse.functions.clock import month_label, month_number
from farehouse.functions.identity import (
    trip_fingerprint,
    surrogate_key,
    normalized_key_columns,
)
from farehouse.operators.cleaning import select_top_record_per_trip, valid_rows
from farehouse.operators.frames import union_all
from farehouse.operators.rules import DEFAULT_POLICY, Policy
from farehouse.schema import (
    DROPOFF,
    DROPOFF_ZONE,
    KEY,
    MONTH,
    PICKUP,
    PICKUP_ZONE,
    ROUTE,
    VENDOR,
)
from farehouse.sources.scratch import materialize_for_join

RIDE = (VENDOR, PICKUP, DROPOFF, *ROUTE)
"""Columns that identify a ride, regardless of the amount charged."""

_REVERSED_AMOUNTS = ("fare_amount", "total_amount")
_WORD_BITS = 64


def repeated_keys(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per duplicate key among the valid rows.

    `variants` counts distinct combinations of fare, tip, distance and payment code. `collision`
    means the rows differ in a zone or the vendor and share a key only because the key skips nulls.
    """
    variant = F.struct("fare_amount", "tip_amount", "trip_distance", "payment_type")
    # Rows sharing a key have the same non-null IDs, so only the null positions can differ.
    null_mask = F.isnull(PICKUP_ZONE).cast("int") * 2 + F.isnull(DROPOFF_ZONE).cast(
        "int"
    )
    metrics = {
        "copies": F.count("*"),
        "deliveries": _count_distinct_deliveries(raw),
        "variants": F.count_distinct(variant),
        "collision": F.min(null_mask) != F.max(null_mask),
        "min_fare": F.min("fare_amount"),
        "max_fare": F.max("fare_amount"),
    }
    return (
        valid_rows(raw, policy)
        .groupBy(normalized_key_columns())
        .agg(*(value.alias(name) for name, value in metrics.items()))
        .filter("copies > 1")
        .select(surrogate_key().alias(KEY), *metrics)
    )


def late_arrivals(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count valid rows, new trips and re-sent trips per delivery and pickup month.

    `months_late` is negative for rows that arrive early. One shuffle finds each trip's first
    delivery and on-time row count; only the few early or late rows are also grouped by delivery.
    """
    valid = valid_rows(raw, policy)
    pickup_month = F.trunc(PICKUP, "month")
    is_on_time = F.col("file_month") == pickup_month

    def build_count_struct(
        delivery: Column, row_count: Column | int, new_count: int
    ) -> Column:
        counts = (F.lit(row_count).alias("rows"), F.lit(new_count).alias("new"))
        return F.struct(delivery.alias("file_month"), *counts)

    first_and_on_time = F.array(
        build_count_struct(F.min("file_month"), row_count=0, new_count=1),
        build_count_struct(pickup_month, row_count=F.count_if(is_on_time), new_count=0),
    )
    by_trip = valid.groupBy(normalized_key_columns()).agg(
        first_and_on_time.alias("sightings")
    )
    out_of_period = valid.filter(~is_on_time).groupBy(
        *normalized_key_columns(), "file_month"
    )
    delivery_counts = union_all(
        [
            by_trip.select(PICKUP, F.inline("sightings")),
            out_of_period.agg(F.count("*").alias("rows")),
        ]
    )
    new_trips = F.zeroifnull(F.sum("new"))
    return (
        delivery_counts.groupBy("file_month", pickup_month.alias("own_month"))
        .agg(
            F.sum("rows").alias("row_count"),
            new_trips.alias("new_trips"),
            (F.count_if(F.col("rows") > 0) - new_trips).alias("resent_trips"),
        )
        .filter("row_count > 0")
        .select(
            "file_month",
            month_label("own_month").alias(MONTH),
            (month_number("file_month") - month_number("own_month")).alias(
                "months_late"
            ),
            "row_count",
            "new_trips",
            "resent_trips",
        )
    )


def amended_totals(trips: DataFrame) -> DataFrame:
    """Find rides duplicated in Silver because an amended total produced a new key.

    `excess_revenue` is the revenue that the marts count above the ride's highest total.
    """
    cents = to_hundredths("total_amount")
    return (
        trips.groupBy(*RIDE)
        .agg(
            F.count("*").alias("versions"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
            from_hundredths(F.sum(cents) - F.max(cents)).alias("excess_revenue"),
        )
        .filter("versions > 1")
    )


def fare_reversals(rejected: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each distinct negative-fare record with the key of the Silver trip it cancels, if any.

    A reversal matches the same ride with a negated fare and total, using null-safe equality.
    `trips` may be Silver or valid rows with duplicates. Only rows for reversed rides are
    deduplicated and joined. Both sides are unique on the join keys, so the join cannot be skewed.
    """
    negative_fares = rejected.filter("fare_amount < 0")
    rides = materialize_for_join(
        negative_fares.select(trip_fingerprint().alias("_ride")).distinct()
    )
    candidates = select_top_record_per_trip(
        trips.join(rides, trip_fingerprint() == F.col("_ride"), "left_semi")
    )
    matched = (
        _aggregate_reversals(rejected)
        .alias("reversal")
        .join(candidates.alias("trip"), _reversal_join_condition(), "left")
    )
    # Compute surrogate keys after the join, for the few matches only, to avoid shuffling every key.
    reversed_key = F.when(
        F.col("trip.fare_amount").isNotNull(), surrogate_key(of="trip")
    )
    return matched.select("reversal.*", reversed_key.alias("reversed_key"))


def net_revenue(rejected: DataFrame, trips: DataFrame) -> DataFrame:
    """Return daily trips and revenue, both gross (as in the mart) and net of overcounted trips.

    A trip is `reversed` if one of the `fare_reversals` cancels it. Of a ride's remaining trips,
    only the one with the highest total counts; the others are `superseded`.
    """
    reversals = materialize_for_join(_aggregate_reversals(rejected)).alias("reversal")
    flagged = (
        trips.alias("trip")
        .join(reversals, _reversal_join_condition(), "left")
        .select("trip.*", F.isnull("copies").alias("stands"))
    )
    cents = F.zeroifnull(to_hundredths("total_amount"))
    unreversed_cents = F.when(F.col("stands"), to_hundredths("total_amount"))
    rides = flagged.groupBy(*RIDE).agg(
        F.count("*").alias("trips"),
        F.count_if("stands").alias("standing"),
        F.sum(cents).alias("cents"),
        F.zeroifnull(F.sum(unreversed_cents)).alias("standing_cents"),
        F.zeroifnull(F.max(unreversed_cents)).alias("net_cents"),
    )
    net_trips = F.count_if(F.col("standing") > 0)
    return rides.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.sum("trips").alias("gross_trips"),
        (F.sum("trips") - F.sum("standing")).alias("reversed_trips"),
        (F.sum("standing") - net_trips).alias("superseded_trips"),
        net_trips.alias("net_trips"),
        from_hundredths(F.sum("cents")).alias("gross_revenue"),
        from_hundredths(F.sum("cents") - F.sum("standing_cents")).alias(
            "reversed_revenue"
        ),
        from_hundredths(F.sum("standing_cents") - F.sum("net_cents")).alias(
            "superseded_revenue"
        ),
        from_hundredths(F.sum("net_cents")).alias("net_revenue"),
    )


def _aggregate_reversals(rejected: DataFrame) -> DataFrame:
    negative_fares = rejected.filter("fare_amount < 0")
    return negative_fares.groupBy(*RIDE, *_REVERSED_AMOUNTS).agg(
        F.count("*").alias("copies")
    )


def _reversal_join_condition() -> Column:
    """Build the join condition matching a row aliased `reversal` to the `trip` row it cancels."""
    same_ride = [f"trip.{name} <=> reversal.{name}" for name in RIDE]
    negated_amounts = [
        f"trip.{name} <=> -reversal.{name}" for name in _REVERSED_AMOUNTS
    ]
    return F.expr(" AND ".join(same_ride + negated_amounts))


def _count_distinct_deliveries(df: DataFrame) -> Column:
    """Build an aggregate that counts distinct deliveries per group of `df` using a month bitmap.

    A second `count_distinct` in the same aggregation would triple the rows before the shuffle.
    """
    month = month_number("file_month")
    word_indices = df.select(F.floor(month / _WORD_BITS)).dropna().distinct().collect()
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), month % _WORD_BITS)
    masks = [
        F.bit_or(F.when(F.floor(month / _WORD_BITS) == idx, bit))
        for (idx,) in word_indices
    ]
    return sum(
        (F.zeroifnull(F.bit_count(mask)) for mask in masks), F.lit(0).cast("bigint")
    )
