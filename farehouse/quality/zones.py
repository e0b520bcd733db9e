"""Reports on zone lookup issues and the trips they affect.

Trips are counted once per key, so `valid` may be Silver or valid rows that still have duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.cleaning import filter_trips_by_zone
from farehouse.operators.frames import count_by
from farehouse.operators.zones import ZoneLookup
from farehouse.schema import DROPOFF_ZONE, PICKUP_ZONE, ZONE_ID
from farehouse.sources.scratch import materialize_for_join


def find_invalid_lookup_keys(zones: DataFrame) -> DataFrame:
    """Return duplicate or null IDs with their row count (`listings`) and distinct borough count."""
    return (
        zones.groupBy(ZONE_ID)
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("Borough").alias("boroughs"),
        )
        .filter(F.col(ZONE_ID).isNull() | (F.col("listings") > 1))
    )


def duplicate_id_impact(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups per duplicate zone ID and the `extra_rows` that join fan-out would add."""
    duplicates = find_invalid_lookup_keys(zones).filter(F.col(ZONE_ID).isNotNull())
    join_condition = F.col(PICKUP_ZONE) == F.col(ZONE_ID)
    joined = valid.join(
        materialize_for_join(duplicates.select(ZONE_ID)), join_condition, "left"
    )
    pickups = count_by(
        filter_trips_by_zone(joined, F.col(ZONE_ID).isNotNull()), ZONE_ID, "trip_count"
    )
    return (
        duplicates.join(pickups, ZONE_ID, "left")
        .fillna(0, "trip_count")
        .withColumn("extra_rows", F.col("trip_count") * (F.col("listings") - 1))
    )


def find_missing_boroughs(valid: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Find pickup and dropoff zone IDs with no borough, with the cause, trip count and date range."""
    enriched = zones.attach(valid, PICKUP_ZONE, pickup_borough="Borough")
    enriched = zones.attach(enriched, DROPOFF_ZONE, dropoff_borough="Borough")
    trips = filter_trips_by_zone(
        enriched, F.isnull("pickup_borough") | F.isnull("dropoff_borough")
    )
    trip_ends = trips.select(
        "pickup_date",
        F.col(PICKUP_ZONE).alias("pickup"),
        F.col(DROPOFF_ZONE).alias("dropoff"),
    ).unpivot("pickup_date", ["pickup", "dropoff"], "trip_end", ZONE_ID)
    zone_stats = trip_ends.groupBy("trip_end", ZONE_ID).agg(
        F.count("*").alias("trip_count"),
        F.min("pickup_date").alias("first_date"),
        F.max("pickup_date").alias("last_date"),
    )
    cause = (
        F.when(F.col(ZONE_ID).isNull(), "null_id")
        .when(F.col("listed_id").isNull(), "not_in_lookup")
        .otherwise("no_borough")
    )
    return (
        zones.attach(zone_stats, ZONE_ID, listed_id=ZONE_ID, borough="Borough")
        .filter(F.col("borough").isNull())
        .select(
            "trip_end",
            ZONE_ID,
            cause.alias("cause"),
            "trip_count",
            "first_date",
            "last_date",
        )
    )
