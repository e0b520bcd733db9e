"""Core business metrics: daily revenue, tip rates and payment mix."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import (
    from_hundredths,
    rounded_percent,
    rounded_ratio,
    sum_hundredths,
)
from farehouse.schema import BOROUGH, CARD, CASH, MONTH

PAYMENT_METHODS: Mapping[str, int] = MappingProxyType({"card": CARD, "cash": CASH})

SUMMED_AMOUNTS = {
    "fare_cents": "fare_amount",
    "tip_cents": "tip_amount",
    "total_cents": "total_amount",
    "mile_hundredths": "trip_distance",
}


def daily_metrics(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue and fare per mile by pickup date.

    Fare per mile is a ratio of sums, so zero-distance trips still contribute their fare. It is
    null for days with no recorded distance.
    """
    return _compute_daily_metrics(_aggregate_trips(trips, "pickup_date"))


def tip_rates(trips: DataFrame) -> DataFrame:
    """Compute tips as a percentage of the total amount, by pickup borough and hour.

    All payment types are included, although cash tips are not recorded.
    """
    return _compute_tip_rates(_aggregate_trips(trips, BOROUGH, "pickup_hour"))


def hourly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and `SUMMED_AMOUNTS` by date, borough and hour.

    Unlike rates, these totals are additive and can be rolled up.
    """
    return _aggregate_trips(trips, MONTH, "pickup_date", BOROUGH, "pickup_hour")


def daily_metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `daily_metrics` from the output of `hourly_totals`."""
    return _compute_daily_metrics(_roll_up_totals(totals, "pickup_date"))


def tip_rates_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `tip_rates` from the output of `hourly_totals`."""
    return _compute_tip_rates(_roll_up_totals(totals, BOROUGH, "pickup_hour"))


def payment_share(
    trips: DataFrame, methods: Mapping[str, int] = PAYMENT_METHODS
) -> DataFrame:
    """Compute each payment method's percentage of monthly trips.

    Payment codes not in `methods` count only toward the total.
    """
    shares = [
        rounded_percent(f"count_if(payment_type = {code})", "count(*)").alias(
            f"{method}_share_pct"
        )
        for method, code in methods.items()
    ]
    return (
        trips.groupBy(MONTH)
        .agg(F.count("*").alias("total_trips"), *shares)
        .orderBy(MONTH)
    )


def preview(mart: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first rows of a mart, sorted by `order_by`, as a spot check after a load."""
    return mart.orderBy(*order_by).limit(num_rows)


def _aggregate_trips(trips: DataFrame, *keys: str) -> DataFrame:
    sums = [
        sum_hundredths(amount).alias(name) for name, amount in SUMMED_AMOUNTS.items()
    ]
    return trips.groupBy(*keys).agg(F.count("*").alias("total_trips"), *sums)


def _roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("total_trips", *SUMMED_AMOUNTS)]
    return totals.groupBy(*keys).agg(*sums)


def _compute_daily_metrics(totals: DataFrame) -> DataFrame:
    return totals.select(
        "pickup_date",
        "total_trips",
        from_hundredths(F.col("total_cents")).alias("total_revenue"),
        rounded_ratio("fare_cents", "mile_hundredths").alias("avg_fare_per_mile"),
    ).orderBy("pickup_date")


def _compute_tip_rates(totals: DataFrame) -> DataFrame:
    rate = rounded_percent("tip_cents", "total_cents").alias("tip_rate_pct")
    return totals.select(BOROUGH, "pickup_hour", rate).orderBy(BOROUGH, "pickup_hour")
