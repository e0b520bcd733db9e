"""Delivery issues that validation rules do not catch: schema drift and mismatched totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import from_hundredths, to_hundredths
from farehouse.operators.cleaning import valid_rows
from farehouse.operators.conform import (
    SchemaChange,
    detect_schema_changes,
    is_lossy_cast,
)
from farehouse.operators.frames import create_empty_df, union_with_labels
from farehouse.operators.rules import DEFAULT_POLICY, Policy
from farehouse.schema import VENDOR

CHARGES = ("fare_amount", "extra", "tip_amount", "tolls_amount", "airport_fee")
"""Charge columns that should sum to `total_amount`."""

_CHANGE_COLUMNS = {
    "column_name": "string",
    "change": "string",
    "found": "string",
    "lost_values": "bigint",
}


def schema_drift_report(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Report the differences between each raw delivery's schema and the standard schema.

    `found` is the source type or column name. `lost_values` counts values that do not fit the
    standard type, such as a payment code of 1.5. On load, these become null in required columns,
    while other columns are widened to preserve them.
    """
    return union_with_labels(
        "delivery",
        {name: _detect_schema_changes(raw) for name, raw in deliveries.items()},
    )


def total_mismatches(
    raw: DataFrame, policy: Policy = DEFAULT_POLICY, charges: Sequence[str] = CHARGES
) -> DataFrame:
    """Summarize valid rows whose total differs from the sum of charges, per delivery and vendor.

    Rows with a null total are skipped. Null charges and missing charge columns count as 0.
    """
    charge_sum = sum(
        F.zeroifnull(to_hundredths(name)) for name in charges if name in raw.columns
    )
    diff_cents = F.col("gap")
    return (
        valid_rows(raw, policy)
        .filter(F.col("total_amount").isNotNull())
        .withColumn("gap", to_hundredths("total_amount") - charge_sum)
        .groupBy("file_month", VENDOR)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(diff_cents > 0).alias("rows_above"),
            F.count_if(diff_cents < 0).alias("rows_below"),
            from_hundredths(F.sum(F.greatest(diff_cents, F.lit(0)))).alias(
                "amount_above"
            ),
            from_hundredths(F.sum(F.greatest(-diff_cents, F.lit(0)))).alias(
                "amount_below"
            ),
        )
    )


def _detect_schema_changes(raw: DataFrame) -> DataFrame:
    """Build one delivery's `schema_drift_report` rows in a single scan of its retyped columns."""

    def build_change_struct(change: SchemaChange) -> Column:
        is_retyped = change.change == "retyped"
        is_lossy = (
            is_lossy_cast(raw.schema, change.column) if is_retyped else F.lit(False)
        )
        fields = (change.column, change.change, change.found)
        return F.struct(
            *(F.lit(field).cast("string") for field in fields), F.count_if(is_lossy)
        )

    if not (changes := detect_schema_changes(raw.schema)):
        return create_empty_df(raw.sparkSession, _CHANGE_COLUMNS)
    summary = raw.agg(F.array(*map(build_change_struct, changes)).alias("changes"))
    return summary.select(F.inline("changes")).toDF(*_CHANGE_COLUMNS)
