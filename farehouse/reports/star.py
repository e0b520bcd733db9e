"""Star schema for BI tools: a trip fact table with zone and date dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import from_hundredths, sum_hundredths
from farehouse.functions.clock import day_name, is_weekend, time_of_day
from farehouse.operators.frames import broadcast_if_small
from farehouse.operators.zones import UNKNOWN_BOROUGH, ZoneLookup
from farehouse.schema import (
    DROPOFF,
    DROPOFF_ZONE,
    KEY,
    PICKUP,
    PICKUP_ZONE,
    ROUTE,
    ZONE_COLUMNS,
    ZONE_ID,
)

FACT_DATES = ("pickup_date_id", "dropoff_date_id")


def fact_trip(trips: DataFrame) -> DataFrame:
    """Build the fact table: one row per trip, with date and zone keys for pickup and dropoff."""
    return trips.select(
        KEY,
        F.to_date(PICKUP).alias("pickup_date_id"),
        F.to_date(DROPOFF).alias("dropoff_date_id"),
        time_of_day(PICKUP).alias("pickup_time"),
        "pickup_hour",
        time_of_day(DROPOFF).alias("dropoff_time"),
        F.hour(DROPOFF).alias("dropoff_hour"),
        *ROUTE,
        "trip_duration_mins",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        F.col("payment_type").cast("int"),
    )


def get_distinct_foreign_keys(fact: DataFrame) -> DataFrame:
    """Return the fact table's distinct zone key pairs and date key pairs in a single scan.

    No other fact data is needed to build or validate the dimensions.
    """
    return fact.groupingSets(
        [list(ROUTE), list(FACT_DATES)], *ROUTE, *FACT_DATES
    ).count()


def dim_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the zone dimension from the lookup, with placeholders for unmatched fact zone IDs."""
    fact_zone_ids = fact.select(F.explode(F.array(*ROUTE)).alias(ZONE_ID)).distinct()
    return (
        zones.join(fact_zone_ids, ZONE_ID, "full")
        .filter(F.col(ZONE_ID).isNotNull())
        .fillna(UNKNOWN_BOROUGH, "Borough")
        .select(*ZONE_COLUMNS)
    )


def dim_datetime(fact: DataFrame) -> DataFrame:
    """Build the date dimension from the first pickup to the last dropoff. Weeks follow ISO 8601."""
    date_range = fact.agg(
        F.unix_date(F.min("pickup_date_id")).alias("first"),
        F.unix_date(F.max("dropoff_date_id")).alias("last"),
    )
    day = F.date_from_unix_date("number")
    return date_range.select(
        F.explode(F.sequence("first", "last")).alias("number")
    ).select(
        day.alias("date_id"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("week_of_year"),
        day_name(day).alias("day_of_week"),
        is_weekend(day).alias("is_weekend"),
    )


def borough_flows(fact: DataFrame, zones: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Aggregate weekday and weekend traffic between boroughs.

    Each dimension is joined on both the pickup and dropoff keys. Trips are pre-aggregated by these
    four foreign keys, so no join shuffles individual trips, regardless of dimension size.
    """
    lookup = ZoneLookup(zones)
    dates = broadcast_if_small(
        date_dim.select("date_id", "is_weekend"), date_dim.count()
    )
    daily_route_totals = fact.groupBy(*ROUTE, *FACT_DATES).agg(
        F.count("*").alias("trips"),
        sum_hundredths("total_amount").alias("cents"),
        F.sum("trip_duration_mins").alias("minutes"),
    )
    return (
        daily_route_totals.transform(
            lookup.attach, PICKUP_ZONE, pickup_borough="Borough"
        )
        .transform(lookup.attach, DROPOFF_ZONE, dropoff_borough="Borough")
        .join(
            dates.selectExpr("date_id AS pickup_date_id", "is_weekend"),
            "pickup_date_id",
        )
        .join(dates.selectExpr("date_id AS dropoff_date_id"), "dropoff_date_id")
        .fillna(UNKNOWN_BOROUGH, ["pickup_borough", "dropoff_borough"])
        .groupBy("pickup_borough", "dropoff_borough", "is_weekend")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.expr(
                "sum(if(dropoff_date_id > pickup_date_id, trips, 0)) AS overnight_trips"
            ),
            from_hundredths(F.sum("cents")).alias("total_revenue"),
            (F.sum("minutes") / F.sum("trips")).alias("avg_duration_mins"),
        )
    )
