"""Builders for synthetic trip and zone test data."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse.schema import TRIP_COLUMNS, ZONE_COLUMNS

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))

ZONES = [
    (1, "Harbour", "Quay", "Core"),
    (2, "Hills", "Summit", "Outer"),
    (3, None, "Marsh", "Outer"),
    (4, "N/A", "Beyond", None),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def trip(pickup_time="2024-01-15 08:00:00", seconds=600, route=(1, 2), **changes):
    """Build a valid card-paid trip delivered in its pickup month. `changes` overrides fields."""
    pickup = (
        datetime.fromisoformat(pickup_time)
        if isinstance(pickup_time, str)
        else pickup_time
    )
    row = {
        "VendorID": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "trip_distance": 2.0,
        "PULocationID": route[0],
        "DOLocationID": route[1],
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 15.0,
        "file_month": pickup.date().replace(day=1),
    }
    return row | changes


def trips(count, start_time="2024-01-15 08:00:00", **overrides):
    """Build `count` otherwise identical trips that start one second apart."""
    first_pickup = datetime.fromisoformat(start_time)
    return [
        trip(first_pickup + timedelta(seconds=offset), **overrides)
        for offset in range(count)
    ]


def trip_table(rows):
    return pa.Table.from_pylist(list(rows), _arrow_schema(TRIP_COLUMNS))


def zone_table(rows):
    records = [dict(zip(ZONE_COLUMNS, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, _arrow_schema(ZONE_COLUMNS))


def write_delivery(landing, name, *rows):
    """Atomically write a Parquet file of trips to the landing directory."""
    temp_path = Path(landing.location) / f"{name}.upload"
    pq.write_table(trip_table(rows), temp_path)
    temp_path.rename(temp_path.with_suffix(".parquet"))


def values(df, *columns):
    """Collect the values of one column, or tuples of several, sorted with nulls last."""
    rows = sorted(
        df.select(*columns).collect(), key=lambda row: [(v is None, v) for v in row]
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def list_data_files(table, partition="*"):
    """List the Parquet files of a partitioned table. Each write generates new file names."""
    return sorted(
        Path(table.location).glob(f"{table.partition_by}={partition}/*.parquet")
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(target, method, before_crash=lambda: None, raised=SimulatedCrash):
    """Patch `method` to simulate a crash, and assert that the block raises `raised`."""

    def crash(*_):
        before_crash()
        raise SimulatedCrash

    with patch.object(target, method, crash), pytest.raises(raised):
        yield


def crash_during_overwrite(table, partition):
    """Simulate a crash after a partition's old files are deleted, before new ones are written."""

    def delete_files():
        for file in list_data_files(table, partition):
            file.unlink()

    return stopping_at(table, "_overwrite", delete_files)


def _arrow_schema(columns):
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
