"""Tests for quarantine replay, zone lookup updates, compaction and the star schema."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farehouse.operators.cleaning import clean_trips
from farehouse.operators.gates import DataQualityError
from farehouse.operators.rules import DEFAULT_POLICY
from farehouse.plans.compaction import compact_silver
from farehouse.plans.intake import validate_batch
from farehouse.plans.load import load_silver
from farehouse.plans.merge import merge_batch
from farehouse.plans.replay import replay_quarantine
from farehouse.plans.star import StarSchema
from farehouse.plans.zones import ingest_zone_lines, restate_boroughs
from farehouse.reports.star import fact_trip
from farehouse.sources import tables
from tests.builders import (
    ZONES,
    list_data_files,
    stopping_at,
    crash_during_overwrite,
    trip,
    trips,
    values,
    zone_table,
)
from tests.executed import executed_plans

RELAXED_PAYMENT_POLICY = DEFAULT_POLICY.amended(
    "invalid_payment_type", "payment_type >= 0"
)


def stored(lake, name):
    return lake.spark.read.parquet((lake.root / name).path)


def collect_all_rows(lake):
    silver_df = lake.silver.read_all_columns()
    return values(silver_df, *sorted(silver_df.columns))


@pytest.fixture
def with_rejects(lake, frame, zones):
    invalid_payment_trip = trip("2024-02-01", payment_type=9, trip_note="kept")
    first_batch_df = frame(
        trip(), trip(payment_type=9), trip(seconds=0, payment_type=9)
    )
    merge_batch(lake, first_batch_df, zones, "a")
    merge_batch(lake, frame(invalid_payment_trip, invalid_payment_trip), zones, "007")
    return lake


def test_replay_inserts_new_trips_and_preserves_existing_ones(with_rejects, zones):
    result = replay_quarantine(with_rejects, zones, RELAXED_PAYMENT_POLICY)
    assert (result.batch.valid_rows, result.inserted_rows) == (3, 1)
    silver_df = with_rejects.silver.read_all_columns()
    assert values(silver_df, "payment_type", "trip_note") == [(1, None), (9, "kept")]
    assert not {"batch_id", "error_reason"} & set(silver_df.columns)
    remaining = values(with_rejects.quarantine.read(), "batch_id", "error_reason")
    assert remaining == [("a", "negative_trip_time")]
    assert (
        replay_quarantine(with_rejects, zones, RELAXED_PAYMENT_POLICY).batch.valid_rows
        == 0
    )


def test_rows_stay_quarantined_until_written_to_silver(with_rejects, zones):
    with stopping_at(with_rejects.silver, "append"):
        replay_quarantine(with_rejects, zones, RELAXED_PAYMENT_POLICY)
    assert with_rejects.quarantine.read().count() == 4
    with crash_during_overwrite(with_rejects.quarantine, "a"):
        replay_quarantine(with_rejects, zones, RELAXED_PAYMENT_POLICY)
    replay_quarantine(with_rejects, zones, RELAXED_PAYMENT_POLICY)
    assert (
        with_rejects.silver.read().count(),
        with_rejects.quarantine.read().count(),
    ) == (2, 1)


def test_numeric_batch_id_is_preserved_as_string(lake, frame, zones):
    merge_batch(lake, frame(trip(payment_type=9), trip(seconds=0)), zones, "007")
    replay_quarantine(lake, zones, RELAXED_PAYMENT_POLICY)
    assert values(lake.quarantine.read(), "batch_id") == ["007"]


def test_zone_ingestion_loads_valid_lines_and_quarantines_invalid_ones(spark, lake):
    lines = [
        "LocationID,Borough,Zone,service_zone",
        "1,H,Q,",
        "",
        "x,H,Q,C",
        "1,H,Q,C",
        "1,H",
    ]
    lines_df = spark.createDataFrame(enumerate(lines), "line_no long, line_text string")
    ingest_zone_lines(lake, lines_df)
    assert [tuple(row) for row in stored(lake, "silver/zones").collect()] == [
        (1, "H", "Q", None)
    ]
    assert values(stored(lake, "quarantine/zone_lines"), "status", "line_text") == [
        ("bad_id", "x,H,Q,C"),
        ("malformed", "1,H"),
        ("repeated", "1,H,Q,C"),
    ]


def test_restatement_rewrites_only_partitions_with_changed_boroughs(
    spark, lake, frame, zones
):
    affected_trip = trip("2024-02-01 09:00:00", route=(2, 1), trip_note="kept")
    load_silver(lake, frame(trip(), affected_trip), zones)
    january_files = list_data_files(lake.silver, "2024-01")
    revised_zones = [
        *ZONES,
        (2, "Heights", "Summit", "Outer"),
        (None, "Nowhere", None, None),
    ]
    restate_boroughs(lake, spark.createDataFrame(zone_table(revised_zones)))

    restated = values(lake.silver.read_all_columns(), "valid_pu_borough", "trip_note")
    assert restated == [("Harbour", None), ("Heights", "kept")]
    assert list_data_files(lake.silver, "2024-01") == january_files
    assert values(lake.tip_rates.read(), "valid_pu_borough") == ["Harbour", "Heights"]
    problems_df = stored(lake, "quality/zone_lookup_problems")
    assert values(problems_df, "LocationID", "listings") == [(2, 2), (None, 1)]


@pytest.fixture
def fragmented(lake, frame, zones):
    raw_df = frame(*trips(60, trip_note="kept"), trip("2024-02-01"))
    silver_df = validate_batch(raw_df, zones).trips().repartition(6)
    silver_df.write.partitionBy("pickup_month").parquet(lake.silver.location.path)
    return lake


def test_compaction_merges_small_files_and_preserves_rows(fragmented):
    rows = collect_all_rows(fragmented)
    february_files = list_data_files(fragmented.silver, "2024-02")
    report_df = compact_silver(fragmented)
    assert values(report_df, *report_df.columns) == [
        ("2024-01", 6, 1),
        ("2024-02", 1, 1),
    ]
    assert collect_all_rows(fragmented) == rows
    assert list_data_files(fragmented.silver, "2024-02") == february_files


def test_compaction_respects_target_file_size(fragmented):
    total_bytes = sum(
        file.stat().st_size for file in list_data_files(fragmented.silver, "2024-01")
    )
    compact_silver(fragmented, target_file_bytes=total_bytes // 3 + 1)
    assert len(list_data_files(fragmented.silver, "2024-01")) == 3


def test_interrupted_compaction_can_be_rerun(fragmented):
    rows = collect_all_rows(fragmented)
    with crash_during_overwrite(fragmented.silver, "2024-01"):
        compact_silver(fragmented)
    compact_silver(fragmented)
    assert collect_all_rows(fragmented) == rows
    assert len(list_data_files(fragmented.silver)) == 2


def test_compaction_writes_once_without_shuffle(spark, fragmented):
    with executed_plans(spark) as plans:
        compact_silver(fragmented)
    (write_plan,) = [plan for plan in plans if "Scan parquet" in plan]
    assert "Exchange" not in write_plan


def test_compaction_splits_oversized_file(fragmented, frame, zones):
    merge_batch(fragmented, frame(*trips(8000, "2024-01-20")), zones, "large")
    rows = collect_all_rows(fragmented)
    files = list_data_files(fragmented.silver, "2024-01")
    target_bytes = sum(file.stat().st_size for file in files) // 4 + 1
    compact_silver(fragmented, target_file_bytes=target_bytes)
    sizes = [
        file.stat().st_size for file in list_data_files(fragmented.silver, "2024-01")
    ]
    assert len(sizes) == 4 and max(sizes) < 1.5 * target_bytes
    assert collect_all_rows(fragmented) == rows


def test_partially_committed_compaction_recovers_without_duplicates(
    fragmented, monkeypatch
):
    def fail_after_first_move(moves):
        for file, target in moves:
            file.move_to(target)
            raise OSError("made-up failure")

    rows = collect_all_rows(fragmented)
    files = list_data_files(fragmented.silver, "2024-01")
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="made-up failure"
    ):
        patched.setattr(tables, "move_files", fail_after_first_move)
        compact_silver(fragmented, sum(file.stat().st_size for file in files) // 3 + 1)
    fragmented.recover()
    assert collect_all_rows(fragmented) == rows
    assert len(list_data_files(fragmented.silver, "2024-01")) == 3


def test_compacting_empty_lake_is_noop(lake):
    assert compact_silver(lake).collect() == []


def test_star_table_with_duplicate_keys_is_not_published(lake, frame, zones):
    star = StarSchema(lake)
    fact_df = fact_trip(clean_trips(frame(*trips(2))))
    for _ in range(2):
        star.publish(fact_df, zones.zones)
    with pytest.raises(DataQualityError, match="surrogate_key"):
        star.publish_fact(fact_df.union(fact_df))
    with pytest.raises(DataQualityError, match="LocationID"):
        star.publish_zones(fact_df, zones.zones.union(zones.zones))
    assert (star.fact_trip.read().count(), star.dim_zone.read().count()) == (
        2,
        len(ZONES),
    )


def test_fact_table_uses_zstd_and_avoids_shuffle_on_surrogate_key(
    spark, lake, frame, zones
):
    load_silver(lake, frame(*trips(3)), zones)
    star = StarSchema(lake)
    with executed_plans(spark) as plans:
        star.publish_fact(fact_trip(lake.silver.read()))
    assert plans and not any("hashpartitioning(surrogate_key" in plan for plan in plans)
    (file,) = list_data_files(star.fact_trip)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_fact_key_check_allows_hash_collisions_but_not_duplicates_or_nulls(
    lake, frame, monkeypatch
):
    star = StarSchema(lake)
    fact_df = fact_trip(clean_trips(frame(*trips(3))))
    with pytest.raises(DataQualityError, match="with 1 violation"):
        star.publish_fact(
            fact_df.limit(1).withColumn("surrogate_key", F.lit(None).cast("string"))
        )
    monkeypatch.setattr(F, "xxhash64", F.length)
    assert star.publish_fact(fact_df).count() == 3
    with pytest.raises(DataQualityError, match="with 2 violation"):
        star.publish_fact(fact_df.union(fact_df.limit(1)))


def test_star_refresh_preserves_other_partitions_and_their_dimension_rows(
    lake, frame, zones
):
    star = StarSchema(lake)
    star.publish(
        fact_trip(clean_trips(frame(trip("2024-01-31", route=(1, 777))))), zones.zones
    )
    list_data_files(star.fact_trip, "2024-01")[0].write_text(
        "made unreadable for the test"
    )
    february_df = fact_trip(
        clean_trips(frame(trip("2024-02-02 23:55:00", route=(888, None))))
    )
    with stopping_at(star.dim_datetime, "_overwrite"):
        star.refresh(february_df, zones)
    for _ in range(2):
        star.refresh(february_df, zones)
    assert star.fact_trip.partitions() == ["2024-01", "2024-02"]
    assert star.fact_trip.read(["2024-02"]).count() == 1
    assert values(star.dim_zone.read(), "LocationID") == [1, 2, 3, 4, 777, 888]
    assert [day.day for day in values(star.dim_datetime.read(), "date_id")] == [
        31,
        1,
        2,
        3,
    ]
