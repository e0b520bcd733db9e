"""Tests for table reads, file layout and recovery from interrupted rewrites."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farehouse.schema import SILVER_COLUMNS
from farehouse.sources.tables import UnfinishedRewriteError
from tests.builders import list_data_files, crash_during_overwrite, values


@pytest.fixture
def numbers(spark, lake):
    table = lake.partitioned("numbers", {"id": "bigint"}, by="parity")
    table.replace(
        spark.range(4).withColumn("parity", F.expr("if(id % 2 = 0, 'even', 'odd')"))
    )
    return table


def test_missing_table_reads_as_empty_with_declared_schema(lake):
    for df in (
        lake.silver.read(),
        lake.silver.read(["2024-01"]),
        lake.silver.read_all_columns(),
    ):
        assert df.collect() == []
        assert dict(df.dtypes) == SILVER_COLUMNS
    assert lake.daily_metrics.read().collect() == []


def test_read_prunes_unselected_partitions(numbers):
    selected_df = numbers.read(["odd", "absent"])
    assert values(selected_df, "id") == [1, 3]
    assert all("parity=odd" in file for file in selected_df.inputFiles())


def test_read_supports_schema_evolution(spark, numbers):
    numbers.append(spark.sql("SELECT 5L AS id, 'odd' AS parity, 'five' AS name"))
    expected = [(1, None), (3, None), (5, "five")]
    assert values(numbers.read_all_columns(["odd"]), "id", "name") == expected
    assert (
        values(numbers.read(["odd"], columns={"name": "string"}), "id", "name")
        == expected
    )


def test_put_partition_accepts_empty_input_and_rejects_path_traversal(spark, numbers):
    numbers.put_partition("odd", spark.range(0))
    assert values(numbers.read(), "id") == [0, 2]
    with pytest.raises(ValueError, match="must consist of"):
        numbers.put_partition("x/../..", spark.range(0))


def test_summary_is_saved_as_single_sorted_file(spark, lake):
    lake.save("summary", spark.range(50, 0, -1, numPartitions=4), sorted_by=["id"])
    (file,) = Path(lake.root / "summary").glob("*.parquet")
    assert pq.read_table(file)["id"].to_pylist() == list(range(1, 51))


def test_successful_rewrite_cleans_up_staging_files(lake, numbers):
    numbers.rewrite(numbers.read(["odd"]).withColumn("id", F.col("id") + 10))
    assert values(numbers.read(), "id") == [0, 2, 11, 13]
    assert not list(Path(lake.root / "_staging").rglob("*.parquet"))


def test_rewrite_interrupted_during_publish_is_recovered_exactly_once(spark, numbers):
    with crash_during_overwrite(numbers, "odd"):
        numbers.rewrite(numbers.read(["odd"]).withColumn("id", F.col("id") + 10))
    with pytest.raises(UnfinishedRewriteError):
        numbers.put_partition("odd", spark.range(0))

    numbers.recover()
    assert values(numbers.read(), "id") == [0, 2, 11, 13]

    numbers.put_partition("odd", spark.range(7, 8))
    numbers.recover()
    assert values(numbers.read(), "id") == [0, 2, 7]


def test_rewrite_failure_during_staging_leaves_table_unchanged(numbers):
    files_before = list_data_files(numbers)
    with pytest.raises(Exception, match="made-up failure"):
        numbers.rewrite(
            numbers.read().filter("assert_true(id < 3, 'made-up failure') IS NULL")
        )
    numbers.recover()
    assert list_data_files(numbers) == files_before
