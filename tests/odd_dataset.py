"""A small synthetic dataset of edge cases for tests."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farehouse.schema import REQUIRED_COLUMNS
from tests.builders import (
    APRIL,
    FEBRUARY,
    MARCH,
    MAY,
    ZONES,
    trip,
    trip_table,
    trips,
    zone_table,
)

EDGE_CASE_ZONES = [
    *ZONES,
    (5, "", "Nameless", ""),
    (6, ' Île "Haute", \\ sud ', "Two\nlines", "Outer"),
    (7, "Unknown", None, None),
]

REVISED_ZONES = [
    (1, "harbour", "Quay", "Core"),
    (1, "Île", "Quay", "Core"),
    (1, None, "Quay", "Core"),
    (2, "Hills ", "Summit", "Outer"),
    (2, "Hills ", "Summit", "Outer"),
    (4, "N/A", "Beyond", None),
    (8, None, "Unused", None),
    (8, None, "Unused", None),
    (None, "Nowhere", None, None),
]

# Synthetic CSV lines, including deliberately malformed ones.
ZONE_CSV_LINES = [
    '"LocationID",Borough,Zone,service_zone',
    '1,"Harbour, old","The ""Quay""",',
    "001,Other,Other,Other",
    '2, spaced ,back\\slash,""',
    "",
    "   ",
    None,
    "\t",
    "3,too,few",
    "3,too,many,fields,here",
    '3,"unclosed,b,c',
    '3,in"side,b,c',
    '3,"closed"early,b,c',
    ",no,id,here",
    "-4,a,b,c",
    "٤,a,b,c",
    "4.0,a,b,c",
    " 4,a,b,c",
    "9" * 19 + ",a,b,c",
    '"' + "9" * 18 + '",N/A,' + "long " * 5000 + ',""""',
]


def write_edge_case_dataset(folder: Path) -> None:
    """Write the six input tables for the built-in jobs as Parquet files."""
    history = [
        *_make_boundary_trips(),
        *_make_duplicate_trips(),
        *_make_timestamp_edge_cases(),
        *_make_amount_edge_cases(),
        *_generate_low_cardinality_trips(1, MARCH),
    ]
    redelivered = [
        row | {"file_month": APRIL, "tip_amount": 7.0} for row in history[::7]
    ]
    april = [
        *redelivered,
        *_generate_low_cardinality_trips(2, APRIL),
        trip("2024-03-31 23:55:00", file_month=APRIL),
        trip("2024-01-20 10:00:00", fare_amount=0.0, file_month=APRIL),
        trip("2024-03-02 10:00:00", file_month=MARCH),
    ]
    may = [
        row | {"file_month": MAY} for row in april[::5]
    ] + _generate_low_cardinality_trips(3, MAY)
    tables = {
        "trips": trip_table(history),
        "trips_april": trip_table(april),
        "trips_may": _apply_schema_drift(trip_table(may)),
        "zones": zone_table(EDGE_CASE_ZONES),
        "zones_revised": zone_table(REVISED_ZONES),
        "zone_csv_lines": pa.table(
            {"line_no": range(len(ZONE_CSV_LINES)), "line_text": ZONE_CSV_LINES}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")


def _make_boundary_trips():
    boundaries = {
        "fare_amount": (0.01, 0.0, -0.0, -5.0),
        "trip_distance": (0.0, 100.0, -0.01, 100.01),
        "seconds": (18000, 18001, 0, -60),
        "payment_type": (0, 6, -1, 7, 9),
    }
    cases = [{name: value} for name, values in boundaries.items() for value in values]
    cases += [{name: None} for name in REQUIRED_COLUMNS]
    rows = [
        trip(f"2024-01-10 09:{minute:02}:00", **fields)
        for minute, fields in enumerate(cases)
    ]
    return [*rows, trip(**dict.fromkeys(REQUIRED_COLUMNS))]


def _make_duplicate_trips():
    pickup_time = "2024-01-20 10:00:00"
    return [
        *[trip(pickup_time)] * 40,
        trip(pickup_time, tip_amount=None),
        trip(pickup_time, tip_amount=1.0, file_month=FEBRUARY),
        trip(pickup_time, payment_type=9),
        trip(pickup_time, total_amount=16.0),
        trip(pickup_time, total_amount=None),
        trip(pickup_time, route=(None, 5)),
        trip(pickup_time, route=(5, None)),
        trip(pickup_time, route=(5, 1), VendorID=None),
        *[trip(pickup_time, fare_amount=-10.0, total_amount=-15.0)] * 2,
        trip(pickup_time, fare_amount=-10.0, total_amount=None),
        trip(pickup_time, fare_amount=-11.0, total_amount=-15.0),
        trip(pickup_time, route=(None, 5), fare_amount=-10.0, total_amount=-15.0),
        trip(pickup_time, total_amount=0.0),
        trip(pickup_time, total_amount=-0.0),
        trip(pickup_time, fare_amount=-10.0, total_amount=0.0),
    ]


def _make_timestamp_edge_cases():
    return [
        trip("2023-12-31 23:59:59", file_month=date(2024, 1, 1)),
        trip("1969-12-31 23:59:59", file_month=MARCH),
        trip("2024-01-01 00:00:00"),
        trip("2024-01-31 23:50:00", seconds=600),
        trip("2024-02-28 23:50:00", seconds=601),
        trip("2024-03-01 00:10:00"),
        trip("2024-02-29 23:40:00"),
        # DST starts and ends on these dates in the test session's time zone.
        trip("2024-03-10 01:50:00", seconds=4800),
        trip("2024-03-10 02:30:00", seconds=2400),
        trip("2024-11-03 00:30:00", seconds=18000, file_month=MARCH),
        trip("2031-12-31 23:55:00", file_month=MARCH, trip_note='a "note"\nwith 🚕'),
    ]


def _make_amount_edge_cases():
    return [
        trip("2024-02-02 03:00:00", trip_distance=0.0, total_amount=0.0),
        trip("2024-02-03 04:00:00", tip_amount=None, total_amount=None),
        trip(
            "2024-02-04 05:00:00",
            fare_amount=2.01,
            tip_amount=0.01,
            total_amount=-200.0,
        ),
        trip("2024-02-05 06:00:00", total_amount=1e7),
        trip("2024-02-09 06:00:00", total_amount=-12345678.91),
        *trips(5, "2024-02-10 07:00:00", route=(6, 999), fare_amount=9.9),
        *(
            trip(f"2024-02-11 07:00:0{second}", route=(6, 999), fare_amount=fare)
            for second, fare in enumerate((29.7, 29.71, 3.3, 3.29))
        ),
    ]


def _generate_low_cardinality_trips(seed, month):
    """Generate trips from small value sets so that ties, key collisions and gaps are common."""
    choice = random.Random(seed).choice
    month_start = datetime(month.year, month.month, 1)
    zone_ids = (1, 1, 2, 2, 3, 4, 5, 6, 999, None)
    return [
        trip(
            month_start
            + timedelta(days=choice((0, 1, 7, 8)), minutes=choice((0, 30, 1439))),
            seconds=choice((60, 60, 1800)),
            route=(choice(zone_ids), choice(zone_ids)),
            VendorID=choice((1, 2, None)),
            trip_distance=choice((0.0, 1.0, 2.5, 7.77)),
            payment_type=choice((0, 1, 1, 1, 2, 9)),
            fare_amount=choice((-5.0, 4.99, 5.0, 5.0, 20.0, 20.0)),
            tip_amount=choice((None, 0.0, 1.11)),
            total_amount=choice((None, 6.11, 21.11)),
            passenger_count=choice((None, 1, 2)),
        )
        for _ in range(300)
    ]


def _apply_schema_drift(table):
    columns = {name: table[name] for name in reversed(table.column_names)}
    for name in ("passenger_count", "payment_type"):
        columns[name] = pa.array(
            [1.5, 1e30, *table[name].to_pylist()[2:]], pa.float64()
        )
    for name in ("fare_amount", "tip_amount", "total_amount"):
        columns[name] = table[name].cast(pa.decimal128(12, 2))
    columns["rate_code"] = table["rate_code"].cast(pa.int32())
    columns["Airport_Fee"] = columns.pop("airport_fee")
    columns["cordon_fee"] = pa.array(
        [0.75 if i % 2 else None for i in range(len(table))]
    )
    del columns["store_and_fwd_flag"]
    return pa.table(columns)
