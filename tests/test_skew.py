"""Tests for loads skewed by a hot key or a large month partition, scaled down to tiny files."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farehouse.operators import layout
from farehouse.plans.intake import validate_batch
from farehouse.plans.load import load_silver
from farehouse.plans.merge import merge_batch
from tests.builders import list_data_files, trip, trips, values

ROWS_PER_FILE = 200
HOT_KEY_TIMESTAMP = "2024-01-20 10:00:00"
LARGE_PARTITION_TRIPS = trips(1200, "2024-01-15 08:00:00")
SMALL_PARTITION_TRIPS = trips(40, "2024-02-15 08:00:00")
HOT_KEY_TRIPS = [trip(HOT_KEY_TIMESTAMP, fare_amount=5.0 + i % 7) for i in range(700)]


@pytest.fixture(autouse=True)
def tiny_files(spark):
    spark.conf.set(layout.TARGET_FILE_SETTING, ROWS_PER_FILE * layout.SILVER_ROW_BYTES)
    yield
    spark.conf.unset(layout.TARGET_FILE_SETTING)


def get_file_row_counts(lake, month):
    return [
        pq.read_metadata(file).num_rows for file in list_data_files(lake.silver, month)
    ]


def test_large_partition_is_split_evenly_and_small_partition_gets_one_file(
    lake, frame, zones
):
    load_silver(
        lake,
        frame(
            *LARGE_PARTITION_TRIPS, *LARGE_PARTITION_TRIPS[:30], *SMALL_PARTITION_TRIPS
        ),
        zones,
    )
    january_counts = get_file_row_counts(lake, "2024-01")
    assert (len(january_counts), sum(january_counts)) == (6, 1200)
    assert max(january_counts) < 1.25 * ROWS_PER_FILE
    assert get_file_row_counts(lake, "2024-02") == [40]


def test_hot_key_is_deduplicated_before_file_layout(frame, zones):
    batch = validate_batch(
        frame(*HOT_KEY_TRIPS, *LARGE_PARTITION_TRIPS, *SMALL_PARTITION_TRIPS), zones
    )
    assert batch.valid_rows == 1940
    assert batch.reports().count() == 1241


def test_equally_hot_keys_on_same_day_are_all_deduplicated(frame, zones):
    duplicate_trips = trips(64, HOT_KEY_TIMESTAMP) * 30
    batch = validate_batch(frame(*duplicate_trips, *LARGE_PARTITION_TRIPS), zones)
    assert [day.copies for day in batch.days] == [0, len(duplicate_trips)]
    assert batch.reports().count() == 64 + len(LARGE_PARTITION_TRIPS)


def test_hot_key_is_stored_once_and_does_not_inflate_file_count(lake, frame, zones):
    load_silver(lake, frame(*HOT_KEY_TRIPS, *SMALL_PARTITION_TRIPS), zones)
    assert get_file_row_counts(lake, "2024-01") == [1]
    assert values(lake.silver.read(["2024-01"]), "fare_amount") == [5.0]


@pytest.mark.usefixtures("either_join")
def test_hot_key_upsert_replaces_existing_trip_once(lake, frame, zones):
    load_silver(
        lake,
        frame(*LARGE_PARTITION_TRIPS, trip(HOT_KEY_TIMESTAMP, fare_amount=1.0)),
        zones,
    )
    result = merge_batch(
        lake, frame(*HOT_KEY_TRIPS, *SMALL_PARTITION_TRIPS), zones, "stuck"
    )
    assert (result.inserted_rows, result.replaced_rows) == (40, 1)
    hot_key_df = lake.silver.read().filter(F.dayofmonth("pickup_date") == 20)
    assert values(hot_key_df, "fare_amount") == [5.0]
    assert lake.silver.read().count() == 1241
