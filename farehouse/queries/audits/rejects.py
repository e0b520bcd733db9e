"""Audit jobs for rejected rows and their rejection reasons."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.cleaning import (
    clean_trips,
    with_surrogate_key,
    with_time_columns,
)
from farehouse.operators.frames import union_with_labels
from farehouse.operators.gates import gate_report
from farehouse.quality import rejects
from farehouse.queries.dataset import APRIL, HISTORY, Dataset
from farehouse.schema import REQUIRED_COLUMNS


def silver_quality_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each data-quality check's result for the raw rows and the cleaned Silver rows."""
    raw = Dataset(spark, folder).history
    unfiltered = with_surrogate_key(with_time_columns(raw))
    return union_with_labels(
        "dataset",
        {"raw": gate_report(unfiltered), "silver": gate_report(clean_trips(raw))},
    )


def rule_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per combination of rule outcomes."""
    return rejects.rule_outcomes(Dataset(spark, folder).history)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input, rejected, duplicate and retained rows in each batch."""
    data = Dataset(spark, folder)
    batches = {HISTORY: data.history, APRIL: data.april}
    return union_with_labels(
        "batch", {name: rejects.row_accounting(raw) for name, raw in batches.items()}
    )


def quarantine_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the quarantined rows that violate each rule."""
    return rejects.rule_audit(Dataset(spark, folder).stored_quarantine())


def invalid_fare_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency of each zero or negative fare among quarantined rows."""
    return rejects.invalid_fares(Dataset(spark, folder).stored_quarantine())


def quarantine_error_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quarantined row with the rules it failed."""
    quarantined = Dataset(spark, folder).stored_quarantine()
    return quarantined.select(*REQUIRED_COLUMNS, "file_month", "error_reason")


def daily_reject_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's daily reject rate, flagging spikes relative to the previous week."""
    return rejects.reject_alerts(Dataset(spark, folder).combined)


def strict_rules_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips and revenue lost if zero distances and null zones were rejected."""
    return rejects.stricter_rules_impact(clean_trips(Dataset(spark, folder).history))
