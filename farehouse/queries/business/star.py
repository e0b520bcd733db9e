"""Jobs that build the star schema from historical deliveries and read it back from Gold."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.identity import has_null_id
from farehouse.operators.cleaning import (
    select_top_record_per_trip,
    clean_trips,
    valid_rows,
    with_surrogate_key,
)
from farehouse.plans.merge import merge_batch
from farehouse.plans.star import StarSchema
from farehouse.queries.dataset import APRIL, Dataset
from farehouse.reports.star import fact_trip


def fact_trip_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the trip fact table."""
    data = Dataset(spark, folder)
    return StarSchema(data.new_lake()).publish_fact(_build_fact(data))


def dim_zone_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the zone dimension, covering every zone ID in the fact table.

    Duplicates with no null IDs share the same zones, so only rows with a null ID are deduplicated.
    """
    data = Dataset(spark, folder)
    valid = valid_rows(data.history)
    trips = valid.filter(~has_null_id()).union(
        select_top_record_per_trip(valid.filter(has_null_id()))
    )
    return StarSchema(data.new_lake()).publish_zones(trips, data.table("zones"))


def dim_datetime_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gapless calendar dimension. Duplicates share dates, so deduplication is skipped."""
    data = Dataset(spark, folder)
    fact_rows = fact_trip(with_surrogate_key(valid_rows(data.history)))
    return StarSchema(data.new_lake()).publish_calendar(fact_rows)


def star_borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekday and weekend borough-to-borough traffic from the validated star schema."""
    data = Dataset(spark, folder)
    star = StarSchema(data.new_lake())
    star.publish(_build_fact(data), data.table("zones"))
    return star.borough_flows()


def star_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge April, refresh only the affected star schema months and report borough flows."""
    data = Dataset(spark, folder)
    lake = data.lake_with_silver(data.history)
    star = StarSchema(lake)
    star.publish(fact_trip(lake.silver.read()), data.zones.zones)
    affected_months = merge_batch(
        lake, data.april, data.zones, batch_id=APRIL
    ).batch.months
    star.refresh(fact_trip(lake.silver.read(affected_months)), data.zones)
    return star.borough_flows()


def _build_fact(data: Dataset) -> DataFrame:
    return fact_trip(clean_trips(data.history))
