"""End-to-end CLI tests, from landing folder ingestion to reports."""

from pathlib import Path

import pytest

from farehouse.cli import catalog, main
from farehouse.plans.star import StarSchema
from farehouse.sources.lake import Lake
from farehouse.sources.landing import Landing
from tests.builders import FEBRUARY, write_delivery, trip, values

ZONE_CSV = (
    "LocationID,Borough,Zone,service_zone\n1,Harbour,Quay,Core\n2,Hills,Summit,Outer\n"
)


def run(*args):
    return main([str(arg) for arg in args])


def populate_landing(landing):
    Path(landing.zone_csv).write_text(ZONE_CSV)
    write_delivery(landing, "yellow_2024-01", trip(), trip(seconds=5, payment_type=9))
    write_delivery(
        landing,
        "yellow_2024-02",
        trip("2024-02-01"),
        trip("2024-01-31", file_month=FEBRUARY),
    )


def gold_trips(lake):
    return sum(values(lake.daily_metrics.read(), "total_trips"))


@pytest.fixture(scope="module")
def stocked(spark, tmp_path_factory):
    landing = Landing(spark, tmp_path_factory.mktemp("landing"))
    populate_landing(landing)
    return landing


@pytest.fixture(scope="module")
def loaded(spark, stocked, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("lake"))
    assert run("load", stocked.location, lake.root) == 0
    return lake


@pytest.fixture
def result_of(spark, tmp_path):
    def run_and_read(*args):
        assert run(*args, "--output", tmp_path / "result") == 0
        return spark.read.parquet(str(tmp_path / "result"))

    return run_and_read


@pytest.mark.parametrize("name", catalog.REPORTS)
def test_report_prints_table(loaded, capsys, name):
    capsys.readouterr()
    assert run("report", loaded.root, name) == 0
    assert "+---" in capsys.readouterr().out


@pytest.mark.parametrize("name", catalog.INSPECTIONS)
def test_inspect_prints_table_for_landing_files(stocked, capsys, name):
    assert run("inspect", stocked.location, name) == 0
    assert "+---" in capsys.readouterr().out


def test_inspect_respects_skip_rule_option(stocked, result_of):
    skip_rule_args = ("--skip-rule", "invalid_payment_type")
    counts_df = result_of("inspect", stocked.location, "stage-counts", *skip_rule_args)
    assert tuple(counts_df.first()) == (4, 0, 0, 4)


@pytest.mark.parametrize("name", catalog.COMPARISONS)
def test_compare_returns_rows_without_modifying_lake(stocked, loaded, result_of, name):
    paths_before = sorted(Path(loaded.root).rglob("*"))
    assert not result_of("compare", stocked.location, loaded.root, name).isEmpty()
    assert sorted(Path(loaded.root).rglob("*")) == paths_before


def test_forecast_covers_every_zone_and_hour(stocked, loaded, result_of):
    forecast_df = result_of(
        "forecast", loaded.root, "2024-02-05", "--zones", stocked.zone_csv
    )
    assert forecast_df.count() == 2 * 168


@pytest.mark.parametrize(("check", "zone"), [("repeated-ids", 1), ("gaps", 2)])
def test_check_zones_counts_affected_trips(loaded, result_of, tmp_path, check, zone):
    invalid_csvs = {
        "repeated-ids": ZONE_CSV + "1,Port,,\n",
        "gaps": ZONE_CSV.replace("Hills", ""),
    }
    (tmp_path / "edited.csv").write_text(invalid_csvs[check])
    result_df = result_of(
        "check-zones", loaded.root, check, "--zones", tmp_path / "edited.csv"
    )
    assert values(result_df, "LocationID", "trip_count") == [(zone, 3)]


def test_ingest_zones_reports_line_status_for_csv_with_bom_and_crlf(
    lake, result_of, tmp_path
):
    (tmp_path / "edited.csv").write_text(
        f"{ZONE_CSV}\nx,y\n", "utf-8-sig", newline="\r\n"
    )
    lines_df = result_of("ingest-zones", lake.root, "--zones", tmp_path / "edited.csv")
    assert values(lines_df, "line_no", "status", "service_zone") == [
        (1, "header", None),
        (2, "loaded", "Core"),
        (3, "loaded", "Outer"),
        (4, "blank", None),
        (5, "malformed", None),
    ]


def test_report_writes_selected_months_to_parquet(spark, loaded, tmp_path):
    run(
        "report",
        loaded.root,
        "payment-share",
        "--months",
        "2024-01",
        "--output",
        tmp_path / "out",
    )
    report_df = spark.read.parquet(str(tmp_path / "out"))
    assert values(report_df, "pickup_month", "total_trips") == [("2024-01", 2)]


def test_sql_can_query_across_layers(loaded, capsys):
    query = "SELECT valid_pu_borough FROM silver UNION SELECT batch_id FROM quarantine"
    capsys.readouterr()
    run("sql", loaded.root, query)
    stdout = capsys.readouterr().out
    assert "Harbour" in stdout
    assert "latest" in stdout


def test_data_quality_failure_exits_with_status_one(lake, landing, caplog):
    populate_landing(landing)
    assert (
        run("load", landing.location, lake.root, "--skip-rule", "invalid_payment_type")
        == 1
    )
    assert "'payment_type' failed with 1 violation" in caplog.text
    assert not lake.silver.exists()


@pytest.mark.parametrize(
    "command", [["merge", "batch-1"], ["load-new"], ["stream", "silver"]]
)
def test_merge_commands_refresh_gold(lake, landing, command):
    populate_landing(landing)
    assert run(command[0], landing.location, lake.root, *command[1:]) == 0
    assert gold_trips(lake) == 3


def test_monthly_load_backfill_and_maintenance_workflow(lake, landing, tmp_path):
    populate_landing(landing)
    run("load-month", landing.location, lake.root, "2024-01")
    assert gold_trips(lake) == 1
    run("backfill", landing.location, lake.root, "2024-01")
    assert gold_trips(lake) == 2
    relaxed_rule = "invalid_payment_type=payment_type >= 0"
    run("replay", lake.root, "--zones", landing.zone_csv, "--rule", relaxed_rule)
    assert gold_trips(lake) == 3

    (tmp_path / "revised.csv").write_text(ZONE_CSV.replace("Harbour", "Port"))
    run("restate", lake.root, "--zones", tmp_path / "revised.csv")
    assert values(lake.tip_rates.read(), "valid_pu_borough") == ["Port", "Port"]
    assert (
        run("compact", lake.root)
        == run("star", lake.root, "--zones", landing.zone_csv)
        == 0
    )
    run("load-month", landing.location, lake.root, "2024-02")
    run("star", lake.root, "--zones", landing.zone_csv, "--months", "2024-02")
    assert StarSchema(lake).fact_trip.read().count() == gold_trips(lake) == 4


def test_load_fails_without_zone_lookup(lake, landing, caplog):
    write_delivery(landing, "yellow_2024-01", trip())
    assert run("load", landing.location, lake.root) == 1
    assert "no zone lookup" in caplog.text


@pytest.mark.parametrize(
    "line",
    [
        "load-month a b April",
        "load a b --rule x",
        "report a top-routes --months 2024-4",
    ],
)
def test_malformed_arguments_are_usage_errors(line):
    with pytest.raises(SystemExit, match="2"):
        run(*line.split())
