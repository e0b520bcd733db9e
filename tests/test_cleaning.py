"""Tests for trip deduplication and the zone lookup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.functions.identity import KEY_COLUMNS, DEDUP_ORDER_COLUMNS
from farehouse.operators.cleaning import (
    clean_trips,
    deduplicate,
    distinct_trips,
    filter_trips_by_zone,
    unseen_trips,
)
from farehouse.operators.zones import DuplicateZoneError, ZoneLookup, deduplicate_zones
from farehouse.quality.rejects import row_accounting
from tests.builders import FEBRUARY, ZONES, trip, values, zone_table
from tests.comparing import assert_same_rows

IDS = st.sampled_from([None, 1, 2])
TRIP_RECORDS = st.builds(
    trip,
    route=st.tuples(IDS, IDS),
    VendorID=IDS,
    fare_amount=st.sampled_from([0.0, 5.0, 6.0]),
    tip_amount=st.sampled_from([None, 0.0, 1.0]),
    total_amount=st.sampled_from([None, 7.5]),
)


def compute_expected_deduplicated_rows(rows):
    first_by_key = {}
    for row in sorted(
        rows, key=lambda row: [(row[c] is None, row[c]) for c in DEDUP_ORDER_COLUMNS]
    ):
        first_by_key.setdefault(
            tuple(row[c] for c in KEY_COLUMNS if row[c] is not None), row
        )
    return list(first_by_key.values())


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(records=st.lists(TRIP_RECORDS, max_size=40))
def test_cleaning_keeps_first_ranked_record_per_trip_and_reconciles_counts(
    frame, records
):
    valid = [row for row in records if row["fare_amount"] > 0]
    expected = compute_expected_deduplicated_rows(valid)
    raw_df = frame(*records).repartition(3)
    actual = clean_trips(raw_df).select(*trip()).collect()
    assert_same_rows(actual, [tuple(row.values()) for row in expected])
    counts = (
        len(records),
        len(records) - len(valid),
        len(valid) - len(expected),
        len(expected),
    )
    assert tuple(row_accounting(raw_df).first()) == counts


def test_deduplicate_can_prefer_latest_delivery_over_lower_fare(frame):
    df = frame(trip(fare_amount=5.0), trip(fare_amount=9.0, file_month=FEBRUARY))
    assert values(deduplicate(df), "fare_amount") == [5.0]
    assert values(deduplicate(df, latest_delivery_first=True), "fare_amount") == [9.0]


@pytest.mark.parametrize("notes", [("a", "b", None), (None, "b", "a")])
def test_tie_breaking_is_independent_of_row_order(frame, notes):
    df = frame(*(trip(trip_note=note) for note in notes))
    unsortable_df = df.withColumn("tags", F.create_map(F.lit("kind"), F.lit("test")))
    assert values(deduplicate(unsortable_df, settle_ties=True), "trip_note") == ["a"]


def test_zone_filter_applies_to_deduplicated_rows(frame):
    dropped = trip(route=(5, None), fare_amount=9.0)
    kept = trip(route=(None, 5), fare_amount=8.0)
    df = frame(
        dropped, kept, trip(route=(5, 6)), trip(route=(5, 6)), trip(route=(6, 5))
    )
    filtered_df = filter_trips_by_zone(df, F.col("PULocationID") == 5)
    assert values(filtered_df, "PULocationID", "DOLocationID") == [(5, 6)]


@pytest.mark.parametrize("leave_out_known", [unseen_trips, distinct_trips])
def test_excludes_existing_trips_by_key(frame, leave_out_known):
    existing = frame(
        trip(route=(None, 5)), trip(route=(None, 5)), trip(total_amount=1.0)
    )
    duplicate = trip(route=(5, None), fare_amount=1.0)
    new = trip(total_amount=None)
    assert values(
        leave_out_known(frame(duplicate, new, new), existing), "total_amount"
    ) == [None]


def test_missing_pickup_borough_defaults_to_unknown(frame, zones):
    df = frame(*(trip(route=(zone, 1)) for zone in (1, 3, 4, 999, None)))
    assert values(
        zones.with_pickup_borough(df), "PULocationID", "valid_pu_borough"
    ) == [
        (1, "Harbour"),
        (3, "Unknown"),
        (4, "N/A"),
        (999, "Unknown"),
        (None, "Unknown"),
    ]


def test_zone_lookup_rejects_duplicate_ids(spark):
    with pytest.raises(DuplicateZoneError):
        ZoneLookup(spark.createDataFrame(zone_table([*ZONES, ZONES[0]])))


def test_deduplicate_zones_keeps_first_borough_in_code_point_order(spark):
    rows = [
        (1, None),
        (1, "Île"),
        (1, "abbey"),
        (1, "Zoo"),
        (2, None),
        (None, "Nowhere"),
    ]
    zones_df = spark.createDataFrame(zone_table([(*row, None, None) for row in rows]))
    assert values(deduplicate_zones(zones_df), "LocationID", "Borough") == [
        (1, "Zoo"),
        (2, None),
    ]
