"""Tests for validation rules and quality gates."""

import math
from datetime import date

import pytest

from farehouse.operators import rules
from farehouse.operators.cleaning import (
    rejected_rows,
    valid_rows,
    with_surrogate_key,
    with_time_columns,
)
from farehouse.operators.gates import (
    DataQualityError,
    enforce_foreign_keys,
    enforce_quality_gates,
    enforce_primary_key,
    gate_report,
)
from farehouse.operators.rules import DEFAULT_POLICY, Policy
from tests.builders import trip, values

VALIDATION_CASES = [
    (trip(fare_amount=0.01), None),
    (trip(fare_amount=math.nan), None),
    (trip(fare_amount=0.0), "invalid_fare"),
    (trip(fare_amount=None), "invalid_fare"),
    (trip(trip_distance=0.0), None),
    (trip(trip_distance=100.0), None),
    (trip(trip_distance=-0.01), "invalid_distance"),
    (trip(trip_distance=100.01), "invalid_distance"),
    (trip(seconds=18000), None),
    (trip(seconds=18001), "invalid_duration"),
    (trip(seconds=0), "negative_trip_time"),
    (trip(seconds=-60), "invalid_duration,negative_trip_time"),
    (trip("2023-12-31 23:59:59"), "pre_2024"),
    (trip("2024-01-01 00:00:00"), None),
    (trip("2099-01-01 00:00:00"), None),
    (trip(tpep_pickup_datetime=None), "invalid_duration,negative_trip_time,pre_2024"),
    (trip(payment_type=0), None),
    (trip(payment_type=6), None),
    (trip(payment_type=-1), "invalid_payment_type"),
    (trip(payment_type=7), "invalid_payment_type"),
    (trip(route=(None, None), VendorID=None, tip_amount=None, total_amount=-1.0), None),
]


@pytest.mark.parametrize(("row", "reason"), VALIDATION_CASES)
def test_row_is_either_valid_or_rejected_with_reasons(frame, row, reason):
    assert values(rejected_rows(frame(row)), "error_reason") == (
        [reason] if reason else []
    )
    assert len(valid_rows(frame(row)).collect()) == (0 if reason else 1)


def test_month_rule_respects_month_boundaries(frame):
    pickup_times = [
        "2024-11-30 23:59:59",
        "2024-12-01",
        "2024-12-31 23:59:59",
        "2025-01-01",
    ]
    valid_df = valid_rows(
        frame(*map(trip, pickup_times)), Policy((rules.in_month(date(2024, 12, 9)),))
    )
    assert values(valid_df, "pickup_date") == [date(2024, 12, 1), date(2024, 12, 31)]


def test_amending_rule_updates_gate_but_removing_rule_does_not():
    amended_policy = DEFAULT_POLICY.amended("invalid_fare", "fare_amount >= 0")
    assert rules.Rule("fare", "fare_amount >= 0") in amended_policy.gates
    assert DEFAULT_POLICY.without_rule("invalid_fare").gates == DEFAULT_POLICY.gates
    with pytest.raises(ValueError, match="no rule named 'fare'"):
        DEFAULT_POLICY.without_rule("fare")


@pytest.mark.parametrize(
    ("row", "gate"),
    [
        (trip(seconds=18001), "duration"),
        (trip(payment_type=7), "payment_type"),
        (trip(fare_amount=0.0), "fare"),
        (trip(trip_distance=101.0), "distance"),
        (trip(seconds=0), "trip_time"),
        (trip("2023-01-01 00:00:00"), "pre_2024"),
        (trip(fare_amount=0.0, payment_type=7), "payment_type"),
    ],
)
def test_first_failed_gate_raises_with_violation_count(frame, row, gate):
    with pytest.raises(DataQualityError, match=f"'{gate}' failed with 2 violation"):
        enforce_quality_gates(
            with_surrogate_key(with_time_columns(frame(row, row, trip())))
        )


def test_null_key_fails_first_gate(frame):
    null_key_df = with_time_columns(frame(trip())).selectExpr(
        "*", "trip_note AS surrogate_key"
    )
    assert values(gate_report(null_key_df).filter("halts"), "gate_order", "gate") == [
        (1, "null_key")
    ]


def test_null_values_and_empty_input_pass_quality_gates(frame):
    enforce_quality_gates(
        with_surrogate_key(with_time_columns(frame(trip(fare_amount=None))))
    )
    assert (
        values(gate_report(with_surrogate_key(with_time_columns(frame()))), "passed")
        == [True] * 7
    )


@pytest.mark.parametrize("ids", [(1, 1, 2), (1, None)])
def test_primary_key_must_be_unique_and_non_null(frame, ids):
    with pytest.raises(DataQualityError, match="primary_key"):
        enforce_primary_key(
            frame(*(trip(VendorID=vendor_id) for vendor_id in ids)), "VendorID"
        )


def test_foreign_keys_must_resolve_unless_null(frame, zones):
    foreign_keys = ["PULocationID", "DOLocationID"]
    enforce_foreign_keys(
        frame(trip(route=(1, None))), foreign_keys, zones.zones, "LocationID"
    )
    with pytest.raises(DataQualityError, match="foreign_key"):
        enforce_foreign_keys(
            frame(trip(route=(1, 999))), foreign_keys, zones.zones, "LocationID"
        )
