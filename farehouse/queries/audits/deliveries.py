"""Exact and approximate profiling jobs for deliveries."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.cleaning import clean_trips
from farehouse.quality import deliveries, estimates, profile
from farehouse.queries.dataset import APRIL, HISTORY, MAY, Dataset


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return each required column's null count, distinct count and range per delivery."""
    data = Dataset(spark, folder)
    report = profile.profile_columns(data.combined)
    return data.new_lake().save(
        "quality/column_profile", report, ["file_month", "column_name"]
    )


def delivery_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift between historical trips and the April delivery."""
    data = Dataset(spark, folder)
    return profile.distribution_drift(
        clean_trips(data.history), clean_trips(data.april)
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct trip and route counts per delivery and overall."""
    return estimates.estimate_distinct_counts(Dataset(spark, folder).combined)


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fare, distance and duration quantiles per delivery."""
    return estimates.estimate_quantiles(Dataset(spark, folder).combined)


def approx_heavy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent routes in each raw delivery."""
    return estimates.heavy_routes(Dataset(spark, folder).combined)


def delivery_layout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift in each trip table and count the values affected by lossy casts."""
    data = Dataset(spark, folder)
    return deliveries.schema_drift_report(
        {name: data.table(name) for name in (HISTORY, APRIL, MAY)}
    )


def total_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize rows whose total differs from the sum of charges, per delivery and vendor."""
    return deliveries.total_mismatches(Dataset(spark, folder).combined)
