"""Tests that partitioned writes stream rows to files instead of sorting them in memory."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farehouse.functions.clock import time_of_day
from farehouse.schema import PICKUP
from farehouse.sources.tables import as_arranged
from farehouse.sources.writing import MAX_OPEN_FILES, OPEN_FILES_SETTING
from farehouse.streaming import monitor
from farehouse.streaming.feed import TripFeed
from tests.builders import list_data_files, trip, trips, values
from tests.executed import executed_plans


@pytest.fixture
def table(lake):
    return lake.partitioned("numbers", {"id": "bigint"}, by="kind")


@pytest.fixture
def small_tasks(spark):
    """Configure AQE to spread a few hundred rows across tasks without extra shuffle partitions."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def numbers(spark, num_kinds):
    return spark.range(100, numPartitions=1).withColumn(
        "kind", F.expr(f"string(id % {num_kinds})")
    )


def test_partitioned_write_skips_sort_and_restores_session_config(spark, table):
    with executed_plans(spark) as plans:
        table.append(numbers(spark, 3), as_arranged)
    assert plans and not any("Sort" in plan for plan in plans)
    assert len(list_data_files(table)) == 3
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_write_preserves_all_rows_when_partitions_exceed_open_file_limit(spark, table):
    df = numbers(spark, 2 * MAX_OPEN_FILES)
    table.replace(df, as_arranged)
    assert values(table.read(), "id", "kind") == values(df, "id", "kind")


def test_write_preserves_session_open_file_limit(spark, table):
    spark.conf.set(OPEN_FILES_SETTING, 2)
    try:
        table.replace(numbers(spark, 3), as_arranged)
        assert spark.conf.get(OPEN_FILES_SETTING) == "2"
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def test_receive_partitions_by_month_without_sorting(spark, landing, frame):
    multi_month_df = frame(trip(), trip("2024-02-01"), trip()).coalesce(1)
    with executed_plans(spark) as plans:
        landing.receive(multi_month_df, source="yellow")
    assert plans and not any("Sort" in plan for plan in plans)
    counts = values(landing.manifest(), "delivery", "row_count", "file_count")
    assert counts == [("2024-01", 2, 1), ("2024-02", 1, 1)]


@pytest.mark.parametrize("months", [MAX_OPEN_FILES, 2 * MAX_OPEN_FILES])
def test_large_backlog_keeps_each_task_below_open_file_limit(
    landing, frame, small_tasks, months
):
    labels = [f"{2024 + month // 12}-{1 + month % 12:02d}" for month in range(months)]
    backlog_df = frame(
        *(row for label in labels for row in trips(50, f"{label}-15"))
    ).coalesce(1)
    landing.receive(backlog_df, source="yellow")
    file_names = values(landing.files(), "file_name")
    files_per_task = Counter(name.partition("_part-")[2][:5] for name in file_names)
    assert max(files_per_task.values()) < MAX_OPEN_FILES
    assert values(landing.manifest(), "delivery", "row_count") == [
        (label, 50) for label in labels
    ]


def test_receive_skips_shuffle_when_months_are_spread_across_tasks(spark, landing):
    month_col = F.expr(f"add_months(DATE '2024-01-01', int(id % {2 * MAX_OPEN_FILES}))")
    df = spark.range(4 * MAX_OPEN_FILES, numPartitions=8).withColumn(
        "file_month", month_col
    )
    with executed_plans(spark) as plans:
        landing.receive(df, source="yellow")
    (write_plan,) = [plan for plan in plans if "WriteFiles" in plan]
    assert "Exchange" not in write_plan
    assert values(landing.manifest(), "row_count") == [2] * (2 * MAX_OPEN_FILES)


def test_feed_is_received_and_monitored_without_sorting(spark, lake, landing, frame):
    feed = TripFeed(landing)
    with executed_plans(spark) as plans:
        landing.receive(
            frame(trip(), trip("2024-02-01", fare_amount=0.0)), source="yellow"
        )
        for job in (monitor.route_rejects, monitor.count_outcomes):
            job(feed, lake).awaitTermination()
    assert plans and not any("Sort" in plan for plan in plans)
    counts = values(monitor.outcome_counts(lake), "outcome", "row_count")
    assert counts == [("accepted", 1), ("invalid_fare", 1)]


def test_time_of_day_is_zero_padded_and_ignores_fractional_seconds_and_dst(frame):
    timestamps = (
        "2024-01-01",
        "2024-03-10 02:05:09",
        datetime(2024, 1, 1, 23, 59, 59, 999_999),
    )
    df = frame(*map(trip, timestamps), trip(tpep_pickup_datetime=None))
    result_df = df.select(time_of_day(PICKUP).alias("clock"))
    assert values(result_df, "clock") == ["00:00:00", "02:05:09", "23:59:59", None]
