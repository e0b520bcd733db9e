"""Tests for loads that overwrite monthly partitions."""

from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from farehouse.operators.gates import DataQualityError
from farehouse.operators.rules import DEFAULT_POLICY, Policy, Rule
from farehouse.plans.gold import rebuild_gold, refresh_gold
from farehouse.plans.load import backfill_month, load_batch, load_month, load_silver
from farehouse.plans.merge import merge_batch
from farehouse.quality.layers import file_row_counts, layer_row_counts
from farehouse.quality.rejects import invalid_fares, rule_audit
from farehouse.queries.dataset import Dataset
from tests.builders import (
    APRIL,
    MARCH,
    list_data_files,
    stopping_at,
    trip,
    trips,
    values,
)
from tests.comparing import assert_same_rows

MARCH_TRIPS = trips(3, "2024-03-05 08:00:00")
APRIL_TRIPS = trips(2, "2024-04-05 08:00:00")
OUT_OF_MONTH_TRIP = trip("2024-03-31 23:00:00", file_month=APRIL)
ZERO_FARE_TRIP = trip("2024-04-06 08:00:00", fare_amount=0.0)


def months(lake):
    return dict(lake.silver.read().groupBy("pickup_month").count().collect())


def layers(lake):
    return dict(layer_row_counts(lake).collect())


def test_load_reports_stage_counts_and_is_idempotent(lake, frame, zones):
    raw_df = frame(
        *MARCH_TRIPS, *APRIL_TRIPS, APRIL_TRIPS[0], ZERO_FARE_TRIP, ZERO_FARE_TRIP
    )
    load_batch(lake, raw_df, zones)
    report = load_batch(lake, raw_df, zones)
    assert (
        str(report)
        == "8 rows read: 2 rejected, 1 repeated, 5 stored in ['2024-03', '2024-04']"
    )
    assert values(report.files, "layer", "folder", "row_count") == [
        ("daily_metrics", "all", 2),
        ("quarantine", "all", 2),
        ("silver", "2024-03", 3),
        ("silver", "2024-04", 2),
        ("tip_rates", "all", 1),
    ]


def test_loading_new_month_preserves_existing_partitions(lake, frame, zones):
    load_batch(lake, frame(*MARCH_TRIPS, ZERO_FARE_TRIP), zones)
    march_files = list_data_files(lake.silver, "2024-03")
    load_batch(lake, frame(*APRIL_TRIPS), zones)
    assert list_data_files(lake.silver, "2024-03") == march_files
    assert layers(lake) == {
        "quarantine": 0,
        "silver": 5,
        "daily_metrics": 1,
        "tip_rates": 1,
    }
    load_batch(lake, frame(*APRIL_TRIPS), zones, gold_history=True)
    assert values(lake.daily_metrics.read(), "total_trips") == [2, 3]


def test_quarantine_is_empty_but_readable_without_rejects(spark, lake, frame, zones):
    load_batch(lake, frame(trip()), zones)
    quarantine_df = spark.read.parquet(lake.quarantine.location.path)
    assert tuple(rule_audit(quarantine_df).first()) == (None,) * 6


def test_fully_rejected_batch_leaves_silver_unchanged(lake, frame, zones):
    load_silver(lake, frame(*APRIL_TRIPS), zones)
    report = load_batch(lake, frame(ZERO_FARE_TRIP), zones)
    assert (report.silver_rows, months(lake)) == (0, {"2024-04": 2})


def test_failed_quality_gate_writes_only_quarantine(lake, frame, zones):
    def list_published_paths():
        return [
            sorted(Path(lake.root / layer).rglob("*")) for layer in ("silver", "gold")
        ]

    load_batch(lake, frame(*APRIL_TRIPS), zones)
    paths_before = list_published_paths()
    policy = DEFAULT_POLICY.without_rule("invalid_fare")
    with pytest.raises(DataQualityError, match="'fare' failed with 1 violation"):
        load_batch(
            lake,
            frame(ZERO_FARE_TRIP, ZERO_FARE_TRIP, trip(payment_type=9)),
            zones,
            policy,
        )
    assert list_published_paths() == paths_before
    assert values(lake.quarantine.read(), "error_reason") == ["invalid_payment_type"]


def test_quality_gates_run_after_deduplication_and_enrichment(lake, frame, zones):
    gates = (
        Rule("tip", "tip_amount < 50"),
        Rule("borough", "valid_pu_borough != 'Unknown'"),
    )
    policy = Policy(DEFAULT_POLICY.rules, gates)
    load_silver(lake, frame(trip(), trip(tip_amount=99.0)), zones, policy)
    with pytest.raises(DataQualityError, match="'borough'"):
        load_silver(lake, frame(trip(route=(999, 1))), zones, policy)


def test_null_pickup_fails_load_even_with_no_rules(lake, frame, zones):
    with pytest.raises(DataQualityError, match="null_pickup"):
        load_silver(
            lake, frame(trip(), trip(tpep_pickup_datetime=None)), zones, Policy(())
        )


@pytest.mark.parametrize("layer", ["silver", "daily_metrics", "tip_rates"])
def test_rerun_completes_load_interrupted_at_any_layer(lake, frame, zones, layer):
    raw_df = frame(*MARCH_TRIPS, *APRIL_TRIPS, ZERO_FARE_TRIP)
    with stopping_at(lake.layers[layer], "_overwrite"):
        load_batch(lake, raw_df, zones)
    # Simulate the staging directory Spark leaves behind when it is killed mid-write.
    staging_dir = lake.silver.location / ".spark-staging-0" / "pickup_month=2024-03"
    raw_df.write.parquet(staging_dir.path)
    load_batch(lake, raw_df, zones)
    assert layers(lake) == {
        "quarantine": 1,
        "silver": 5,
        "daily_metrics": 2,
        "tip_rates": 1,
    }


def test_pass_through_column_keeps_stored_type(lake, frame, zones):
    load_silver(lake, frame(*MARCH_TRIPS).withColumn("Levy", F.lit(2.5)), zones)
    load_silver(lake, frame(*APRIL_TRIPS).withColumn("levy", F.lit(3)), zones)
    assert values(lake.silver.read_all_columns(), "Levy") == [2.5, 2.5, 2.5, 3.0, 3.0]


def test_load_month_quarantines_out_of_month_trips_and_keeps_earlier_rejects(
    lake, frame, zones
):
    load_month(
        lake, frame(*MARCH_TRIPS, trip("2024-03-09", payment_type=9)), zones, MARCH
    )
    for _ in range(2):
        load_month(lake, frame(*APRIL_TRIPS, OUT_OF_MONTH_TRIP), zones, APRIL)
    assert months(lake) == {"2024-03": 3, "2024-04": 2}
    reasons = values(lake.quarantine.read(), "error_reason")
    assert reasons == ["invalid_payment_type", "out_of_month"]


def test_backfill_restores_partition_overwritten_by_out_of_month_trip(
    lake, frame, zones
):
    load_silver(lake, frame(*MARCH_TRIPS), zones)
    load_silver(lake, frame(*APRIL_TRIPS, OUT_OF_MONTH_TRIP), zones)
    assert months(lake) == {"2024-03": 1, "2024-04": 2}
    april_files = list_data_files(lake.silver, "2024-04")
    for _ in range(2):
        backfill_month(
            lake, frame(*MARCH_TRIPS, *APRIL_TRIPS, OUT_OF_MONTH_TRIP), zones, MARCH
        )
    assert months(lake) == {"2024-03": 4, "2024-04": 2}
    assert list_data_files(lake.silver, "2024-04") == april_files


def test_backfill_includes_trips_with_null_or_missing_file_month(lake, frame, zones):
    raw_df = frame(*MARCH_TRIPS, *APRIL_TRIPS, OUT_OF_MONTH_TRIP | {"file_month": None})
    for df in (raw_df, raw_df.drop("file_month")):
        assert backfill_month(lake, df, zones, MARCH).valid_rows == 4


def test_gold_refresh_removes_stale_dates_of_overwritten_month(lake, frame, zones):
    load_silver(lake, frame(*MARCH_TRIPS, *APRIL_TRIPS), zones)
    rebuild_gold(lake)
    refresh_gold(lake, load_month(lake, frame(OUT_OF_MONTH_TRIP), zones, MARCH))
    assert values(lake.daily_metrics.read(), "pickup_date") == [
        date(2024, 3, 31),
        date(2024, 4, 5),
    ]


def test_file_row_counts_skips_missing_layers(lake, frame, zones):
    load_silver(lake, frame(*APRIL_TRIPS), zones)
    assert values(file_row_counts(lake), "layer", "row_count") == [("silver", 2)]


@pytest.mark.parametrize("reload", [load_month, backfill_month])
def test_reload_clears_month_when_all_trips_are_rejected(lake, frame, zones, reload):
    load_batch(lake, frame(*MARCH_TRIPS, trip("2024-04-05 09:00:00")), zones)
    refresh_gold(lake, reload(lake, frame(ZERO_FARE_TRIP), zones, APRIL))
    assert months(lake) == {"2024-03": 3}
    assert values(lake.daily_metrics.read(), "total_trips") == [3]
    assert values(lake.tip_rates.read(), "pickup_hour") == [8]


@pytest.mark.parametrize(
    ("again", "name"), [(load_month, APRIL), (merge_batch, "april")]
)
def test_reprocessing_delivery_does_not_duplicate_rejects(
    lake, frame, zones, again, name
):
    april_rows = [*APRIL_TRIPS, ZERO_FARE_TRIP, ZERO_FARE_TRIP]
    load_batch(lake, frame(*april_rows, trip("2024-03-09", fare_amount=-1.0)), zones)
    audit = rule_audit(lake.quarantine.read()).first()
    again(lake, frame(*april_rows), zones, name)
    assert rule_audit(lake.quarantine.read()).first() == audit
    assert audit.count_invalid_fare == 3


def test_load_reads_silver_once_for_both_marts(lake, frame, zones, monkeypatch):
    calls, read = [], lake.silver.read
    monkeypatch.setattr(
        lake.silver, "read", lambda *args: calls.append(args) or read(*args)
    )
    assert load_batch(lake, frame(*MARCH_TRIPS), zones).silver_rows == 3
    assert len(calls) == 1


def test_duckdb_queries_on_lake_files_match_spark_results(spark, sample_folder, lake):
    dataset = Dataset(spark, sample_folder)
    for raw_df in (dataset.history, dataset.april):
        load_batch(lake, raw_df, dataset.zones, gold_history=True)

    def run_duckdb(table, query):
        source = (
            f"read_parquet('{table.location}/*/*.parquet', hive_partitioning = true)"
        )
        return duckdb.sql(f"FROM {source} {query}").fetchall()

    daily_sql = "SELECT pickup_date, count(*), sum(total_amount::DECIMAL(18, 2))::DOUBLE GROUP BY ALL"
    mart_df = lake.daily_metrics.read().drop("avg_fare_per_mile")
    assert_same_rows(mart_df.collect(), run_duckdb(lake.silver, daily_sql))
    assert months(lake) == dict(
        run_duckdb(lake.silver, "SELECT pickup_month, count(*) GROUP BY ALL")
    )
    rejects_df = lake.quarantine.read()
    fares_sql = "SELECT fare_amount, count(*) WHERE fare_amount <= 0 GROUP BY ALL"
    assert_same_rows(
        invalid_fares(rejects_df).collect(), run_duckdb(lake.quarantine, fares_sql)
    )
    violations = ", ".join(
        f"count(*) FILTER (NOT ({rule.demand}))" for rule in DEFAULT_POLICY.rules
    )
    audit_sql = f"SELECT {violations}".replace("TIMESTAMP_NTZ", "TIMESTAMP")
    assert rule_audit(rejects_df).collect() == run_duckdb(lake.quarantine, audit_sql)
