"""Tests for the landing directory, the zone CSV and scratch space."""

from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from farehouse.operators.conform import MissingColumnsError
from farehouse.operators.zones import ZoneLookup
from farehouse.sources.location import Location
from farehouse.sources.scratch import get_scratch_root
from farehouse.sources.zone_csv import read_zones, write_zones
from tests.builders import (
    FEBRUARY,
    JANUARY,
    write_delivery,
    trip,
    trip_table,
    values,
    zone_table,
)
from tests.odd_dataset import EDGE_CASE_ZONES


def test_manifest_counts_only_trip_files(landing, frame):
    landing_dir = Path(landing.location)
    write_delivery(landing, "yellow_2024-01", trip(), trip())
    write_delivery(landing, "yellow_2024-01_more", trip())
    write_delivery(landing, "green cabs 2024-02")
    frame(trip()).coalesce(1).write.parquet(str(landing_dir / "yellow_2024-03.parquet"))
    frame(trip()).write.parquet(str(landing_dir / "archive"))
    for file_name in ("taxi_zone_lookup.csv", "_SUCCESS", "yellow_2024-01.parquet.md5"):
        (landing_dir / file_name).write_text("not trips")

    manifest = landing.manifest()
    assert values(manifest, "delivery", "row_count", "file_count") == [
        ("2024-01", 3, 2),
        ("2024-02", 0, 1),
        ("2024-03", 1, 1),
    ]
    january_bytes = sum(
        file.stat().st_size for file in landing_dir.glob("yellow_2024-01*.parquet")
    )
    assert manifest.first().total_bytes == january_bytes
    assert landing.read().count() == 4


def test_empty_landing_dir_has_empty_manifest_and_raises_on_read(landing):
    assert landing.manifest().collect() == []
    with pytest.raises(FileNotFoundError):
        landing.read()


def test_schema_is_conformed_per_delivery_and_month_is_inferred_from_name(landing):
    write_delivery(landing, "yellow_2024-01", trip())
    drifted_table = trip_table([trip()]).drop_columns(["file_month", "payment_type"])
    drifted_table = drifted_table.append_column("Payment_Type", [[2.0]])
    pq.write_table(drifted_table, Path(landing.location) / "yellow_2024-02.parquet")
    assert values(landing.read(), "file_month", "payment_type") == [
        (JANUARY, 1),
        (FEBRUARY, 2),
    ]
    assert values(landing.read_month(FEBRUARY), "payment_type") == [2]


def test_part_file_number_is_not_parsed_as_month(landing):
    (Path(landing.location) / "export.parquet").mkdir()
    for name in (
        "export.parquet/part-2001-01",
        "part-0000-01",
        "yellow_2024-02_part-2001-01",
    ):
        write_delivery(landing, name, trip())
    actual = [(d.name, d.month, len(d.files)) for d in landing.deliveries()]
    assert actual == [("undated", None, 2), ("yellow_2024-02", FEBRUARY, 1)]


@pytest.mark.parametrize(
    "name", ["yellow_2024-02.parquet", "yellow_2024-01_sent again.parquet"]
)
def test_missing_required_column_raises_with_file_name(landing, name):
    write_delivery(landing, "yellow_2024-01", trip())
    pq.write_table(
        trip_table([trip()]).drop_columns("total_amount"), Path(landing.location) / name
    )
    for deliveries in (None, landing.deliveries()):
        with pytest.raises(MissingColumnsError, match=f"{name} lacks .* total_amount"):
            landing.read(deliveries)


def test_deliveries_with_same_schema_are_read_in_one_scan(landing, capsys):
    for month in ("01", "02", "03"):
        write_delivery(landing, f"green cabs 2024-{month}", trip())
    landing.read().explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_receive_names_files_by_month(landing, frame):
    landing.receive(frame(trip(file_month=FEBRUARY), trip()), source="yellow")
    assert [d.name for d in landing.deliveries()] == [
        "yellow_2024-01",
        "yellow_2024-02",
    ]
    assert not list(Path(landing.location).glob("_*"))


def test_zone_csv_round_trip(spark, tmp_path):
    write_zones(
        spark.createDataFrame(zone_table(EDGE_CASE_ZONES)), tmp_path / "zones.csv"
    )
    zones_df = read_zones(spark, tmp_path / "zones.csv")
    assert values(zones_df, *zones_df.columns) == EDGE_CASE_ZONES


def test_zone_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "Zone,note,LocationID,service_zone,Borough\nQ,x,7,Core,H\n"
    )
    assert tuple(read_zones(spark, tmp_path / "zones.csv").first()) == (
        7,
        "H",
        "Q",
        "Core",
    )


def test_zone_csv_with_malformed_id_raises(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n7a,H,Q,Core\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        ZoneLookup(read_zones(spark, tmp_path / "zones.csv"))


def test_temp_dir_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with Location(spark, tmp_path).temporary_child("work") as temp_dir:
        (temp_dir / "file").touch()
        assert temp_dir.exists()
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_scratch_root_on_cluster_requires_shared_checkpoint_dir():
    cluster_spark = MagicMock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    cluster_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_scratch_root(cluster_spark).path == "hdfs:///shared/farehouse"
    cluster_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_spark)


def test_scratch_root_in_local_mode_does_not_set_checkpoint_dir():
    local_spark = MagicMock()
    local_spark.sparkContext.master = "local[2]"
    local_spark.sparkContext.getCheckpointDir.return_value = (
        local_spark.conf.get.return_value
    ) = None
    assert get_scratch_root(local_spark).path == get_scratch_root(local_spark).path
    local_spark.sparkContext.setCheckpointDir.assert_not_called()
