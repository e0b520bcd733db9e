"""Intraday traffic reports: net flow per zone and peak trip concurrency."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.cleaning import clean_trips, distinct_trips, valid_rows
from farehouse.queries.dataset import Dataset
from farehouse.reports import traffic


def zone_hourly_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly net flow of taxis for each zone."""
    return traffic.hourly_net_flow(clean_trips(Dataset(spark, folder).history))


def peak_concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day."""
    return traffic.peak_concurrency(
        distinct_trips(valid_rows(Dataset(spark, folder).history))
    )
