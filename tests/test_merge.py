"""Tests for direct and ledger-driven batch merges and the subsequent Gold refresh."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farehouse.operators import frames
from farehouse.operators.gates import DataQualityError
from farehouse.operators.rules import DEFAULT_POLICY
from farehouse.plans.gold import rebuild_gold, refresh_gold
from farehouse.plans.ledger import Ledger
from farehouse.plans.load import load_silver
from farehouse.plans.merge import (
    apply_merge,
    merge_batch,
    plan_merge,
    silver_with_actions,
    ingest_batch,
)
from farehouse.reports.marts import daily_metrics, tip_rates
from farehouse.sources import tables
from tests.builders import (
    FEBRUARY,
    JANUARY,
    list_data_files,
    write_delivery,
    stopping_at,
    crash_during_overwrite,
    trip,
    trips,
    values,
)
from tests.executed import executed_plans

HISTORY = [
    trip("2024-01-15", fare_amount=1.0),
    trip("2024-02-15", fare_amount=2.0),
    trip("2024-03-15", fare_amount=3.0),
    trip("2024-03-16", fare_amount=4.0),
]
BATCH = [
    trip("2024-02-20", fare_amount=5.0),
    trip("2024-03-15", fare_amount=30.0, tip_amount=9.0),
    trip("2024-03-16", fare_amount=0.0),
    trip("2024-04-15", fare_amount=6.0),
]
MERGED_FARES = [1.0, 2.0, 4.0, 5.0, 6.0, 30.0]
LEDGER_COUNTS = ("bronze_rows", "rejected_rows", "inserted_rows", "replaced_rows")


@pytest.fixture
def stocked(lake, frame, zones):
    load_silver(lake, frame(*HISTORY), zones)
    return lake


def read_silver_fares(lake):
    return values(lake.silver.read(), "fare_amount")


def test_merge_rewrites_only_partitions_with_updates(stocked, frame, zones):
    untouched_files = list_data_files(stocked.silver, "2024-0[12]")
    result = merge_batch(stocked, frame(*BATCH), zones, "april")
    assert (result.inserted_rows, result.replaced_rows) == (2, 1)
    assert read_silver_fares(stocked) == MERGED_FARES
    assert set(untouched_files) < set(list_data_files(stocked.silver))


@pytest.mark.usefixtures("either_join")
def test_merge_is_idempotent(stocked, frame, zones):
    batch_df = frame(*BATCH, BATCH[1] | {"fare_amount": 31.0}).withColumn(
        "tags", F.expr("map(1, 2)")
    )
    merge_batch(stocked, batch_df, zones, "april")
    files_before = list_data_files(stocked.silver)
    rerun_result = merge_batch(stocked, batch_df, zones, "april")
    assert (rerun_result.inserted_rows, rerun_result.replaced_rows) == (0, 3)
    assert list_data_files(stocked.silver) == files_before
    assert read_silver_fares(stocked) == MERGED_FARES
    assert stocked.quarantine.read().count() == 1


def test_merge_detects_value_moved_between_columns(lake, frame, zones):
    merge_batch(lake, frame(trip(extra=1.0)), zones, "a")
    merge_batch(lake, frame(trip(tolls_amount=1.0)), zones, "b")
    assert values(lake.full_silver(), "extra", "tolls_amount") == [(None, 1.0)]


def test_recovery_completes_merge_interrupted_while_moving_staged_files(
    stocked, frame, zones
):
    with stopping_at(tables, "move_files"):
        merge_batch(stocked, frame(*BATCH), zones, "april")
    staged = {
        file.name for file in Path(stocked.root).glob("_staging/**/kept/*/*.parquet")
    }
    stocked.recover()
    assert read_silver_fares(stocked) == MERGED_FARES
    assert staged and staged < {
        file.name for file in list_data_files(stocked.silver, "2024-03")
    }


def test_merge_rerun_after_interrupted_overwrite_loses_no_rows(stocked, frame, zones):
    with crash_during_overwrite(stocked.silver, "2024-03"):
        merge_batch(stocked, frame(*BATCH), zones, "april")
    merge_batch(stocked, frame(*BATCH), zones, "april")
    assert read_silver_fares(stocked) == MERGED_FARES


def test_recovery_restores_missing_partition_without_rerunning_merge(
    stocked, frame, zones
):
    with crash_during_overwrite(stocked.silver, "2024-03"):
        merge_batch(stocked, frame(*BATCH), zones, "april")
    stocked.recover()
    assert values(stocked.silver.read(["2024-03"]), "fare_amount") == [3.0, 4.0]


@pytest.mark.usefixtures("either_join")
def test_merge_matches_trips_regardless_of_which_join_side_is_larger(
    stocked, frame, zones
):
    january_trips = trips(3, "2024-01-15", fare_amount=7.0)
    result = merge_batch(stocked, frame(*january_trips, BATCH[1]), zones, "mixed")
    assert values(
        silver_with_actions(stocked, result), "fare_amount", "merge_action"
    ) == [
        (2.0, "kept"),
        (4.0, "kept"),
        (7.0, "inserted"),
        (7.0, "inserted"),
        (7.0, "replaced"),
        (30.0, "replaced"),
    ]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_late_batch_over_broadcast_limit_prefilters_matches_by_hash(
    spark, lake, frame, zones, monkeypatch, hashes_collide
):
    monkeypatch.setattr(
        frames, "BROADCAST_LIMIT_BYTES", 5 * frames.BROADCAST_VALUE_BYTES
    )
    if hashes_collide:
        monkeypatch.setattr(
            "farehouse.plans.merge.trip_hash", lambda: F.xxhash64("VendorID")
        )
    load_silver(lake, frame(*trips(20), trip(route=(None, 2), total_amount=0.0)), zones)
    late_df = frame(
        trip(fare_amount=1.0),
        trip(route=(2, None), total_amount=-0.0, fare_amount=2.0),
        trip("2024-01-15 09:00:00", fare_amount=3.0),
        trips(2)[1],
    )
    batch = ingest_batch(lake, late_df, zones, "late")
    with executed_plans(spark) as plans:
        merge_plan = plan_merge(lake, batch)
    assert any("BroadcastHashJoin LeftSemi" in plan for plan in plans)
    result = apply_merge(lake, merge_plan)
    assert (result.inserted_rows, result.replaced_rows) == (1, 3)
    assert read_silver_fares(lake) == [1.0, 2.0, 3.0] + [10.0] * 19


def test_unchanged_keys_are_limited_to_requested_partitions(stocked, frame, zones):
    merge_plan = plan_merge(
        stocked, ingest_batch(stocked, frame(*HISTORY), zones, "again")
    )
    assert merge_plan.unchanged_keys(["2024-01"]).count() == 1
    assert merge_plan.unchanged_keys(["2024-04"]) is None


def test_merge_adds_column_without_reading_other_partitions(stocked, frame, zones):
    list_data_files(stocked.silver, "2024-01")[0].write_text(
        "made unreadable for the test"
    )
    merge_batch(
        stocked, frame(trip("2024-04-01")).withColumn("Seats", F.lit(4.5)), zones, "a"
    )
    merge_batch(
        stocked, frame(trip("2024-04-02")).withColumn("seats", F.lit(6)), zones, "b"
    )
    assert values(stocked.full_silver(["2024-04"]), "Seats") == [4.5, 6]


def test_failed_quality_gate_aborts_merge(stocked, frame, zones):
    files_before = list_data_files(stocked.silver)
    relaxed_policy = DEFAULT_POLICY.without_rule("invalid_fare")
    with pytest.raises(DataQualityError):
        merge_batch(stocked, frame(*BATCH), zones, "april", relaxed_policy)
    assert list_data_files(stocked.silver) == files_before


@pytest.mark.parametrize("has_gold", [True, False])
def test_gold_refresh_matches_full_rebuild(stocked, frame, zones, has_gold):
    if has_gold:
        rebuild_gold(stocked)
    batch = merge_batch(stocked, frame(*BATCH), zones, "april").batch
    for _ in range(2):
        refresh_gold(stocked, batch)
    assert (
        stocked.daily_metrics.read().collect()
        == daily_metrics(stocked.silver.read()).collect()
    )
    assert (
        stocked.tip_rates.read().collect() == tip_rates(stocked.silver.read()).collect()
    )


def test_gold_refresh_backfills_missing_months(stocked, frame, zones):
    rebuild_gold(stocked, ["2024-03"])
    refresh_gold(
        stocked, merge_batch(stocked, frame(trip("2024-02-20")), zones, "late").batch
    )
    assert (
        stocked.daily_metrics.read().collect()
        == daily_metrics(stocked.silver.read()).collect()
    )


def test_gold_refresh_does_not_read_unaffected_partitions(stocked, frame, zones):
    rebuild_gold(stocked)
    list_data_files(stocked.silver, "2024-01")[0].write_text(
        "made unreadable for the test"
    )
    refresh_gold(stocked, merge_batch(stocked, frame(*BATCH), zones, "april").batch)
    assert stocked.daily_metrics.read().count() == 6


def test_ledger_loads_each_file_once(lake, landing, zones):
    ledger = Ledger(lake)
    write_delivery(
        landing, "yellow_2024-02", trip(fare_amount=20.0), trip(fare_amount=0.0)
    )
    write_delivery(landing, "yellow_2024-01", trip())
    assert ledger.load_new(landing, zones) == ["yellow_2024-01", "yellow_2024-02"]

    (Path(landing.location) / "yellow_2024-02.parquet").write_text(
        "made unreadable for the test"
    )
    assert ledger.load_new(landing, zones) == []
    write_delivery(
        landing, "yellow_2024-02_rest", trip("2024-02-01"), trip(fare_amount=-1.0)
    )
    ledger.load_new(landing, zones)

    assert values(ledger.read(), "run_no", "file_month", *LEDGER_COUNTS) == [
        (1, JANUARY, 1, 0, 1, 0),
        (1, FEBRUARY, 2, 1, 0, 1),
        (2, FEBRUARY, 2, 1, 1, 0),
    ]
    assert read_silver_fares(lake) == [10.0, 20.0]
    assert values(lake.quarantine.read(), "fare_amount") == [-1.0, 0.0]


@pytest.mark.parametrize("stop", ["before_silver", "after_silver"])
def test_ledger_resumes_interrupted_load_with_correct_counts(
    lake, landing, zones, stop
):
    write_delivery(landing, "unnamed", trip(), trip(fare_amount=0.0))
    step = (
        (lake.silver, "append")
        if stop == "before_silver"
        else (lake.tip_rates, "replace")
    )
    with stopping_at(*step):
        Ledger(lake).load_new(landing, zones, refresh=refresh_gold)
    assert Ledger(lake).read().isEmpty()

    Ledger(lake).load_new(landing, zones, refresh=refresh_gold)
    assert values(Ledger(lake).read(), "file_month", *LEDGER_COUNTS) == [
        (None, 2, 1, 1, 0)
    ]
    assert [table.read().count() for table in lake.layers.values()] == [1, 1, 1, 1]
