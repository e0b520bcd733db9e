"""Tests for streaming jobs with out-of-order arrivals, restarts and replayed micro-batches."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farehouse.operators.cleaning import valid_rows
from farehouse.plans.gold import refresh_gold
from farehouse.plans.load import load_silver
from farehouse.plans.quarantine import get_stream_rejects_table
from farehouse.streaming import dedup, monitor, seen
from farehouse.streaming.counters import DAILY_REVENUE, ZONE_PICKUPS, sliding_demand
from farehouse.streaming.feed import TripFeed, refused_files
from farehouse.streaming.silver import ingest_silver
from tests.builders import (
    FEBRUARY,
    JANUARY,
    list_data_files,
    write_delivery,
    stopping_at,
    trip,
    trip_table,
    trips,
    values,
)

FILES = {
    "first": [trip(fare_amount=5.0), trip("2024-01-16"), trip(fare_amount=0.0)],
    "corrected": [trip(fare_amount=8.0, tip_amount=None, file_month=FEBRUARY)],
    "corrected_again": [trip(fare_amount=8.0, tip_amount=4.0, file_month=FEBRUARY)],
}
FAR_FUTURE_TRIP = trip("2031-01-01", file_month=JANUARY)


@pytest.fixture
def feed(landing):
    return TripFeed(landing)


def delete_last_checkpoint_commit(lake, job_name):
    """Simulate a crash after a micro-batch is written but before Spark commits it."""
    commits_dir = Path(lake.root) / "_checkpoints" / job_name / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "order", [list(FILES), list(reversed(FILES))], ids=["forward", "backward"]
)
def test_silver_is_independent_of_arrival_order(lake, landing, feed, zones, order):
    for name in order:
        write_delivery(landing, name, *FILES[name])
        ingest_silver(feed, lake, zones).awaitTermination()
    assert values(lake.silver.read(), "fare_amount", "tip_amount") == [
        (8.0, 4.0),
        (10.0, 2.0),
    ]
    assert lake.quarantine.read().count() == 1


def test_batch_replay_leaves_silver_files_unchanged(lake, landing, feed, zones):
    for name, rows in FILES.items():
        write_delivery(landing, name, *rows)
    ingest_silver(feed, lake, zones).awaitTermination()
    files_before = list_data_files(lake.silver)
    delete_last_checkpoint_commit(lake, "silver")
    ingest_silver(feed, lake, zones).awaitTermination()
    assert list_data_files(lake.silver) == files_before
    assert values(lake.silver.read(), "tip_amount") == [2.0, 4.0]
    assert lake.quarantine.read().count() == 1


def test_gold_recovers_after_crash_between_silver_and_gold_writes(
    lake, landing, feed, zones
):
    write_delivery(landing, "first", *FILES["first"])
    ingest_silver(feed, lake, zones, refresh=refresh_gold).awaitTermination()
    (Path(landing.location) / "first.parquet").write_text(
        "made unreadable for the test"
    )
    write_delivery(landing, "second", *FILES["corrected_again"])
    with stopping_at(lake.daily_metrics, "replace", raised=StreamingQueryException):
        ingest_silver(feed, lake, zones, refresh=refresh_gold).awaitTermination()
    ingest_silver(feed, lake, zones, refresh=refresh_gold).awaitTermination()
    assert values(lake.daily_metrics.read(), "avg_fare_per_mile") == [4.0, 5.0]
    assert values(lake.tip_rates.read(), "pickup_hour", "tip_rate_pct") == [
        (0, 13.33),
        (8, 26.67),
    ]


@pytest.mark.usefixtures("either_join")
def test_revenue_counts_each_trip_once_across_batches_and_replays(lake, landing):
    single_file_feed = TripFeed(landing, max_batch_bytes=1)
    write_delivery(
        landing, "a", FAR_FUTURE_TRIP, trip(route=(None, 5)), trip(total_amount=None)
    )
    write_delivery(
        landing, "b", trip(route=(5, None)), trip(total_amount=None), trip(seconds=1)
    )
    query = DAILY_REVENUE.follow(single_file_feed, lake)
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    delete_last_checkpoint_commit(lake, DAILY_REVENUE.name)
    DAILY_REVENUE.follow(single_file_feed, lake).awaitTermination()
    assert values(DAILY_REVENUE.read(lake), *DAILY_REVENUE.columns) == [
        (date(2024, 1, 15), 3, 30.0),
        (date(2031, 1, 1), 1, 15.0),
    ]


def test_polling_feed_aggregates_windows_across_month_boundary(lake, landing):
    query = ZONE_PICKUPS.follow(
        TripFeed(landing, poll_interval="100 milliseconds"), lake
    )
    try:
        write_delivery(
            landing,
            "a",
            trip("2024-02-01 00:00:00"),
            trip("2024-02-01", route=(None, 1)),
        )
        query.processAllAvailable()
        write_delivery(landing, "b", trip("2024-01-31 23:59:59"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        sliding_demand(ZONE_PICKUPS.read(lake)), "window_start", "trip_count"
    ) == [
        (datetime(2024, 1, 31, 23, 0), 1),
        (datetime(2024, 1, 31, 23, 30), 2),
        (datetime(2024, 2, 1, 0, 0), 1),
    ]


def test_monitor_counts_and_quarantines_each_row_once(lake, landing, feed):
    def run_monitor():
        monitor.route_rejects(feed, lake).awaitTermination()
        monitor.count_outcomes(feed, lake).awaitTermination()

    write_delivery(landing, "a", trip(), trip(fare_amount=None, payment_type=9))
    run_monitor()
    write_delivery(landing, "b", trip(), FAR_FUTURE_TRIP)
    run_monitor()
    delete_last_checkpoint_commit(lake, "rejects")
    delete_last_checkpoint_commit(lake, "outcome_counts")
    run_monitor()
    counts = values(monitor.outcome_counts(lake), "outcome", "row_count")
    assert counts == [("accepted", 2), ("invalid_fare", 1), ("out_of_month", 1)]
    outcomes = values(lake.quarantine.read_all_columns(), "outcome")
    assert outcomes == ["invalid_fare", "out_of_month"]


def test_missing_file_month_is_inferred_from_file_name(lake, landing, feed):
    undated_table = trip_table([trip(), trip("2024-02-01")]).drop_columns("file_month")
    pq.write_table(undated_table, Path(landing.location) / "yellow_2024-02.parquet")
    write_delivery(landing, "yellow_2024-03", trip())
    monitor.count_outcomes(feed, lake).awaitTermination()
    assert values(monitor.outcome_counts(lake), "file_month", "outcome") == [
        (JANUARY, "accepted"),
        (FEBRUARY, "accepted"),
        (FEBRUARY, "out_of_month"),
    ]


def test_two_streams_on_same_lake_quarantine_row_once(lake, landing, feed, zones):
    write_delivery(landing, "first", *FILES["first"])
    ingest_silver(feed, lake, zones).awaitTermination()
    monitor.route_rejects(feed, lake).awaitTermination()
    assert (
        lake.quarantine.read().count()
        == get_stream_rejects_table(lake, "rejects").read().count()
        == 1
    )


def test_stream_records_rejected_files_and_continues(lake, landing, feed, zones):
    write_delivery(landing, "first", trip())
    ingest_silver(feed, lake, zones).awaitTermination()
    base_table = trip_table([trip()])
    landing_dir = Path(landing.location)
    pq.write_table(
        base_table.drop_columns("total_amount"), landing_dir / "no total.parquet"
    )
    wrong_type_table = base_table.drop_columns("rate_code").append_column(
        "rate_code", [["flat"]]
    )
    pq.write_table(wrong_type_table, landing_dir / "worded.parquet")
    write_delivery(landing, "second", trip(seconds=1))
    ingest_silver(feed, lake, zones).awaitTermination()

    assert values(lake.silver.read(), "total_amount") == [15.0, 15.0]
    (first_file, column_error), (second_file, type_error) = values(
        refused_files(lake).read(), "file", "reason"
    )
    assert (Path(first_file).name, Path(second_file).name) == (
        "no total.parquet",
        "worded.parquet",
    )
    assert "total_amount" in column_error and "rate_code" in type_error


def test_small_late_batch_finds_duplicate_candidates_without_shuffle(
    lake, frame, zones, capsys
):
    load_silver(lake, frame(*trips(500)), zones)
    candidates_df = seen.Arrivals(
        valid_rows(frame(trip(), trip(seconds=1)))
    ).possible_twins(lake.silver)
    candidates_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert candidates_df.count() == 1


def test_dedup_state_is_compacted_as_batches_add_files(lake, landing, monkeypatch):
    monkeypatch.setattr(seen, "FILES_BETWEEN_COMPACTIONS", 3)
    for seconds in (1, 2, 3):
        write_delivery(landing, f"part {seconds}", trip(), trip(seconds=seconds))
    DAILY_REVENUE.follow(TripFeed(landing, max_batch_bytes=1), lake).awaitTermination()
    assert len(list(Path(lake.root).glob("live/daily_revenue_trips/*/*.parquet"))) < 3
    assert values(DAILY_REVENUE.read(lake), "total_trips") == [4]


def test_bounded_dedup_quarantines_rows_older_than_horizon(lake, landing, feed):
    recent_trip = trip("2024-01-25")
    old_trip = trip("2024-01-24")
    write_delivery(landing, "january", recent_trip, old_trip, FAR_FUTURE_TRIP)
    dedup.deduplicate_feed(feed, lake, horizon_days=7).awaitTermination()
    late_rows = [
        row | {"file_month": FEBRUARY}
        for row in (recent_trip, old_trip, trip("2024-01-26"))
    ]
    write_delivery(landing, "february", *late_rows)
    dedup.deduplicate_feed(feed, lake, horizon_days=7).awaitTermination()
    delete_last_checkpoint_commit(lake, "unique_trips")
    dedup.deduplicate_feed(feed, lake, horizon_days=7).awaitTermination()

    output_dates = values(dedup.unique_trips(lake).read(), "pickup_date")
    assert output_dates == [
        *(date(2024, 1, day) for day in (24, 25, 26)),
        date(2031, 1, 1),
    ]
    assert values(lake.quarantine.read(), "error_reason") == ["too_late"]
    assert sum(values(dedup.removed_repeats(lake).read(), "duplicate_rows")) == 1


def test_late_delivery_is_quarantined_without_reading_expired_keys(lake, landing, feed):
    def ingest_delivery(name, *rows):
        write_delivery(landing, name, *rows)
        dedup.deduplicate_feed(feed, lake).awaitTermination()

    ingest_delivery("january", trip())
    list_data_files(dedup.unique_trips(lake), "2024-01")[0].write_text(
        "made unreadable for the test"
    )
    ingest_delivery("april", trip("2024-04-02"))
    ingest_delivery("rest of january", trip(), trip("2024-01-20"))
    assert dedup.unique_trips(lake).read(["2024-04"]).count() == 1
    assert values(lake.quarantine.read(), "error_reason") == ["too_late"] * 2
