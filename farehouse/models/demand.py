"""Week-ahead forecast of hourly pickups per zone."""

import logging
from datetime import date, timedelta
from statistics import fmean, linear_regression

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import SECONDS_PER_HOUR, from_epoch_seconds, is_weekend
from farehouse.operators.zones import ZoneLookup
from farehouse.schema import PICKUP_ZONE, ZONE_ID
from farehouse.sources.scratch import stash

log = logging.getLogger(__name__)

HOURS_PER_WEEK = 168
DEFAULT_MAX_TREND = 0.2

# Prior strength: the expected trip count at which a zone's counts and the prior have equal weight.
_DAY_TYPE_PRIOR_TRIPS = 4
_WEEKDAY_PRIOR_TRIPS = 40


def forecast_week(
    history_df: DataFrame,
    zones: ZoneLookup,
    week_start: date,
    training_weeks: int = 13,
    max_trend: float = DEFAULT_MAX_TREND,
) -> DataFrame:
    """Return `forecast_trips` and the baseline `last_week_trips` per zone and hour of a week.

    Only the training weeks immediately before `week_start` are used. Each zone starts from the
    citywide weekly profile, which is adjusted for the zone's weekday and weekend hourly patterns
    and then for each hour of the week. Both adjustments are shrunk when counts are low. The
    citywide weekly trend sets the level, clamped to within `max_trend` of the training mean; a
    warning is logged if it is clamped.
    """
    training_start = week_start - timedelta(weeks=training_weeks)
    counts_df = stash(
        _count_hourly_pickups(history_df, training_start, week_start).join(
            zones.zones, ZONE_ID, "left_semi"
        )
    )
    observed_df = counts_df.groupBy(ZONE_ID, "hour").agg(
        F.sum("trips").alias("seen"),
        F.sum(F.when(F.col("week") == training_weeks - 1, F.col("trips"))).alias(
            "last_week_trips"
        ),
    )
    hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    grid_df = (
        zones.zones.select(ZONE_ID, hours.alias("hour"))
        .join(observed_df, [ZONE_ID, "hour"], "left")
        .fillna(0)
        .withColumn("hour_start", _hour_start(week_start))
    )

    totals = dict(counts_df.groupBy("week").sum("trips").collect())
    weekly_trips = [
        totals.get(week, 0) for week in range(min(totals, default=0), training_weeks)
    ]
    city_share = F.sum("seen").over(Window.partitionBy("hour")) / max(
        sum(weekly_trips), 1
    )
    zone_trips = F.sum("seen").over(Window.partitionBy(ZONE_ID))
    day_type_window = Window.partitionBy(
        ZONE_ID, is_weekend("hour_start"), F.col("hour") % 24
    )
    day_type_lift = _smoothed_lift(
        F.sum("seen").over(day_type_window),
        F.sum("expected").over(day_type_window),
        _DAY_TYPE_PRIOR_TRIPS,
    )
    expected = F.col("expected")
    forecast = expected * _smoothed_lift(F.col("seen"), expected, _WEEKDAY_PRIOR_TRIPS)
    return (
        grid_df.withColumn("expected", city_share * zone_trips)
        .withColumn("expected", expected * day_type_lift)
        .withColumn(
            "forecast_trips",
            forecast * _estimate_trend(weekly_trips, max_trend) / len(weekly_trips),
        )
        .select(ZONE_ID, "hour_start", "last_week_trips", "forecast_trips")
    )


def with_actuals(
    forecast_df: DataFrame, trips_df: DataFrame, week_start: date
) -> DataFrame:
    """Add `actual_trips`, the observed pickups per zone and hour, to a week's forecast."""
    actuals_df = _count_hourly_pickups(
        trips_df, week_start, week_start + timedelta(weeks=1)
    ).select(ZONE_ID, _hour_start(week_start).alias("hour_start"), "trips")
    return forecast_df.join(actuals_df, [ZONE_ID, "hour_start"], "left").select(
        ZONE_ID,
        "hour_start",
        F.zeroifnull("trips").alias("actual_trips"),
        "last_week_trips",
        "forecast_trips",
    )


def compute_forecast_errors(comparison_df: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors of the forecast and the last-week baseline."""
    actual = F.col("actual_trips")
    return comparison_df.agg(
        F.sum((F.col("forecast_trips") - actual) ** 2).alias("model_squared_error"),
        F.sum((F.col("last_week_trips") - actual) ** 2).alias("baseline_squared_error"),
    )


def _count_hourly_pickups(
    trips_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count trips by zone, `week` since `start_date` and `hour` of that week."""
    day_offset = F.datediff("pickup_date", F.lit(start_date))
    return (
        trips_df.filter(
            (F.col("pickup_date") >= start_date) & (F.col("pickup_date") < end_date)
        )
        .groupBy(
            F.col(PICKUP_ZONE).alias(ZONE_ID),
            F.floor(day_offset / 7).alias("week"),
            (day_offset % 7 * 24 + F.col("pickup_hour")).alias("hour"),
        )
        .agg(F.count("*").alias("trips"))
    )


def _hour_start(week_start: date) -> Column:
    epoch_hours = F.unix_date(F.lit(week_start)).cast("bigint") * 24 + F.col("hour")
    return from_epoch_seconds(epoch_hours * SECONDS_PER_HOUR)


def _smoothed_lift(observed: Column, expected: Column, prior_trips: int) -> Column:
    """Return the ratio of observed to expected trips, shrunk towards 1 when both are small."""
    return (observed + prior_trips) / (expected + prior_trips)


def _estimate_trend(weekly_trips: list[int], max_trend: float) -> float:
    """Linearly extrapolate next week's trips, as a clamped ratio to the weekly mean."""
    if len(weekly_trips) < 3 or not any(weekly_trips):
        return 1.0
    trend = linear_regression(range(len(weekly_trips)), weekly_trips)
    growth = (trend.intercept + trend.slope * len(weekly_trips)) / fmean(weekly_trips)
    clamped = min(max(growth, 1 - max_trend, 0), 1 + max_trend)
    if clamped != growth:
        log.warning(
            "the trend gives %.2f times a mean week; the forecast uses %.2f",
            growth,
            clamped,
        )
    return clamped
