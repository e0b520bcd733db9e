"""Audits of valid trips: duplicates, late arrivals, fare reversals and unknown zones."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.cleaning import clean_trips, rejected_rows, valid_rows
from farehouse.quality import reconcile, repeats, zones
from farehouse.queries.dataset import Dataset


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys, distinguishing conflicting records from key collisions."""
    return repeats.repeated_keys(Dataset(spark, folder).combined)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late each month's trips arrive and whether they were previously delivered."""
    return repeats.late_arrivals(Dataset(spark, folder).combined)


def amended_total_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips that are counted more than once because their total was amended."""
    return repeats.amended_totals(clean_trips(Dataset(spark, folder).combined))


def fare_reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match negative fares to the trips they reverse."""
    raw = Dataset(spark, folder).combined
    return repeats.fare_reversals(rejected_rows(raw), valid_rows(raw))


def net_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily trip counts and revenue, excluding reversed fares and superseded totals."""
    raw = Dataset(spark, folder).combined
    return repeats.net_revenue(rejected_rows(raw), clean_trips(raw))


def overwrite_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the history lost if April's out-of-month rows were to overwrite their partitions."""
    data = Dataset(spark, folder)
    return reconcile.overwrite_loss(valid_rows(data.history), valid_rows(data.april))


def zone_lookup_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate zone IDs in the revised lookup and the join fan-out they would cause."""
    data = Dataset(spark, folder)
    return zones.duplicate_id_impact(
        valid_rows(data.history), data.table("zones_revised")
    )


def zone_borough_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find zone IDs that appear in trips but have no borough in the lookup."""
    data = Dataset(spark, folder)
    return zones.find_missing_boroughs(valid_rows(data.history), data.zones)
