"""Tests for schema evolution when extra columns change type between loads."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farehouse.operators.gates import DataQualityError
from farehouse.operators.rules import DEFAULT_POLICY
from farehouse.operators.widening import ColumnTypeError, find_wider_type
from farehouse.plans.load import load_batch, load_months
from farehouse.plans.merge import merge_batch
from tests.builders import (
    FEBRUARY,
    JANUARY,
    list_data_files,
    crash_during_overwrite,
    trip,
    values,
)


@pytest.fixture
def with_fee(frame):
    """Return a factory that builds a valid and an invalid trip from a day and a SQL fee expression."""

    def build_batch(day, fee_expr):
        return frame(trip(day), trip(day, fare_amount=0.0)).withColumn(
            "fee", F.expr(fee_expr)
        )

    return build_batch


@pytest.fixture
def whole_fees(lake, with_fee, zones):
    merge_batch(lake, with_fee("2024-01-15", "2L"), zones, "january")
    return lake


@pytest.mark.parametrize(
    ("one", "other", "wider"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "float", "double"),
        ("float", "double", "double"),
        ("decimal(5,2)", "int", "decimal(12,2)"),
        ("decimal(5,2)", "double", "double"),
        ("decimal(38,0)", "decimal(38,9)", None),
        ("void", "date", "date"),
        ("string", "int", None),
        ("array<int>", "double", None),
    ],
)
def test_find_wider_type(one, other, wider):
    assert find_wider_type(one, other) == find_wider_type(other, one) == wider


def test_double_column_widens_stored_integers_in_all_partitions(
    spark, whole_fees, with_fee, zones
):
    merge_batch(whole_fees, with_fee("2024-02-15", "0.75D"), zones, "february")
    parquet_df = spark.read.parquet(whole_fees.silver.location.path)
    for df in (
        parquet_df,
        whole_fees.full_silver(),
        whole_fees.quarantine.read_widened(),
    ):
        assert values(df, "fee") == [0.75, 2.0]


def test_next_job_completes_interrupted_type_widening(whole_fees, with_fee, zones):
    with crash_during_overwrite(whole_fees.silver, "2024-01"):
        merge_batch(whole_fees, with_fee("2024-02-15", "0.75D"), zones, "february")
    merge_batch(whole_fees, with_fee("2024-03-15", "3L"), zones, "march")
    assert values(whole_fees.silver.read_all_columns(), "fee") == [2.0, 3.0]


def test_batch_with_incompatible_column_type_is_rejected(whole_fees, with_fee, zones):
    files_before = list_data_files(whole_fees.silver)
    with pytest.raises(ColumnTypeError, match="fee is bigint .* string"):
        merge_batch(whole_fees, with_fee("2024-02-15", "'waived'"), zones, "february")
    assert list_data_files(whole_fees.silver) == files_before
    assert whole_fees.extra_columns.read()["fee"] == "bigint"


def test_failed_quality_gate_leaves_schema_unchanged(lake, with_fee, zones):
    relaxed_policy = DEFAULT_POLICY.without_rule("invalid_fare")
    with pytest.raises(DataQualityError):
        load_batch(lake, with_fee("2024-01-15", "'waived'"), zones, relaxed_policy)
    assert not Path(lake.root / "silver").exists()
    load_batch(lake, with_fee("2024-01-15", "2L"), zones)
    with pytest.raises(DataQualityError):
        load_batch(lake, with_fee("2024-02-15", "0.75D"), zones, relaxed_policy)
    assert ("fee", "bigint") in lake.silver.read_all_columns().dtypes


def test_multi_month_load_unifies_column_types(lake, with_fee, zones):
    batches = {
        JANUARY: with_fee("2024-01-15", "2L"),
        FEBRUARY: with_fee("2024-02-15", "0.75D"),
    }
    load_months(lake, batches, zones)
    assert values(lake.silver.read_all_columns(), "fee") == [0.75, 2.0]
