"""End-to-end tests for scheduled warehouse loads and delivery rollback across all layers."""

from datetime import date
from pathlib import Path

import pytest

from farehouse.cli import main
from farehouse.operators.gates import DataQualityError
from farehouse.plans import warehouse, withdrawal
from farehouse.plans.gold import rebuild_gold
from farehouse.plans.merge import OnMatch, merge_batch
from farehouse.plans.warehouse import load_warehouse, verify_warehouse, warehouse_totals
from farehouse.plans.withdrawal import withdraw_delivery
from farehouse.sources.zone_csv import write_zones
from tests.builders import (
    FEBRUARY,
    MARCH,
    list_data_files,
    write_delivery,
    stopping_at,
    crash_during_overwrite,
    trip,
    values,
)

SOURCE_FILES = {
    "yellow_2024-01": [trip("2024-01-10", fare_amount=1.0), trip(fare_amount=0.0)],
    "yellow_2024-02": [
        trip("2024-02-10", fare_amount=2.0),
        trip("2024-02-11", fare_amount=3.0),
    ],
    "yellow_2024-03": [
        trip("2024-02-10", fare_amount=20.0, file_month=MARCH),
        trip("2024-03-10 09:00:00", fare_amount=30.0),
        trip("2024-03-11", fare_amount=-1.0),
    ],
}


def test_interrupted_load_resumes_and_delivery_can_be_rolled_back(
    spark, lake, landing, zones
):
    def run_load():
        return load_warehouse(spark, landing.location, lake.root)

    write_zones(zones.zones, landing.zone_csv)
    write_delivery(landing, "yellow_2024-03", *SOURCE_FILES["yellow_2024-03"])
    with stopping_at(warehouse, "refresh_months"):
        run_load()
    with pytest.raises(DataQualityError, match="layers_agree"):
        verify_warehouse(lake, ["2024-03"])
    assert run_load() == ["2024-02", "2024-03"]
    assert sorted(warehouse_totals(lake).collect()) == [
        ("2024-02", 0, 1, 1, 20.0, 1, 15.0),
        ("2024-03", 1, 1, 1, 30.0, 1, 15.0),
    ]

    files_before = sorted(Path(lake.root).rglob("*"))
    assert run_load() == []
    assert sorted(Path(lake.root).rglob("*")) == files_before

    assert main(["withdraw", landing.location.path, lake.root.path, "2024-03"]) == 0
    assert warehouse_totals(lake).collect() == []


@pytest.fixture
def raw(lake, frame, zones):
    """Load all deliveries into the lake and return their raw rows."""
    raw_df = frame(*(row for delivery in SOURCE_FILES.values() for row in delivery))
    merge_batch(lake, raw_df, zones, "all", on_match=OnMatch.LATEST_DELIVERY)
    rebuild_gold(lake)
    return raw_df


def test_rollback_fully_reverts_delivery_after_two_interruptions(lake, raw, zones):
    january_files = list_data_files(lake.silver, "2024-01")
    with crash_during_overwrite(lake.silver, "2024-02"):
        withdraw_delivery(lake, raw, zones, MARCH)
    with stopping_at(withdrawal, "refresh_months"):
        withdraw_delivery(lake, raw, zones, MARCH)
    changes_df = withdraw_delivery(lake, raw, zones, MARCH)

    assert sorted(changes_df.collect()) == [
        (date(2024, 2, 10), 0, 1),
        (date(2024, 3, 10), 1, 0),
    ]
    assert values(lake.silver.read(), "fare_amount") == [1.0, 2.0, 3.0]
    assert values(lake.quarantine.read(), "fare_amount") == [0.0]
    assert values(lake.daily_metrics.read(), "avg_fare_per_mile") == [0.5, 1.0, 1.5]
    assert values(lake.tip_rates.read(), "pickup_hour") == [0]
    assert list_data_files(lake.silver, "2024-01") == january_files


@pytest.mark.usefixtures("either_join")
def test_rollback_does_not_restore_rows_from_rolled_back_delivery(lake, raw, zones):
    for month in (FEBRUARY, MARCH):
        withdraw_delivery(lake, raw, zones, month)
    assert values(lake.silver.read(), "fare_amount") == [1.0]
