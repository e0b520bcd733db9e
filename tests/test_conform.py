"""Tests for conforming deliveries with schema drift."""

import math

import pytest
from pyspark.sql import functions as F

from farehouse.functions.identity import surrogate_key
from farehouse.operators.conform import (
    MissingColumnsError,
    union_deliveries,
    conform,
    detect_schema_changes,
)
from farehouse.plans.intake import recover_and_conform
from farehouse.schema import TRIP_COLUMNS
from tests.builders import trip, values


@pytest.fixture
def drifted(frame):
    return (
        frame(trip())
        .withColumn("total_amount", F.col("total_amount").cast("decimal(12,2)"))
        .withColumnRenamed("airport_fee", "Airport_Fee")
        .withColumn("cordon.fee", F.lit(0.75))
        .drop("trip_note")
    )


def test_detects_and_logs_all_schema_change_types(drifted, caplog):
    changes = sorted(map(str, detect_schema_changes(drifted.schema)))
    assert changes == [
        "added cordon.fee (double)",
        "missing trip_note",
        "renamed airport_fee (Airport_Fee)",
        "retyped total_amount (decimal(12,2))",
    ]
    conform(drifted, "may")
    assert all(change in caplog.text for change in changes)


def test_load_logs_schema_drift_once(lake, drifted, caplog):
    assert (
        recover_and_conform(lake, conform(drifted, "may")).dtypes
        == conform(drifted, "june").dtypes
    )
    recover_and_conform(lake, drifted)
    assert [record.args[0] for record in caplog.records] == [
        "may",
        "june",
        "the delivery",
    ]


def test_surrogate_key_is_stable_when_amounts_arrive_as_decimals(frame, drifted):
    assert values(conform(drifted), surrogate_key()) == values(
        frame(trip()), surrogate_key()
    )


def test_error_lists_missing_required_columns(frame):
    with pytest.raises(
        MissingColumnsError, match="june lacks .*: VendorID, tip_amount"
    ):
        conform(frame(trip()).drop("VendorID", "tip_amount", "extra"), "june")


@pytest.mark.parametrize(
    ("sent", "stored"),
    [
        (2.0, 2),
        (-0.0, 0),
        (1.5, None),
        (2.0**63, None),
        (-(2.0**64), None),
        (math.nan, None),
    ],
)
def test_casts_only_integral_in_range_doubles_to_integers(frame, sent, stored):
    raw_df = frame(trip()).withColumn("payment_type", F.lit(sent))
    assert values(conform(raw_df), "payment_type") == [stored]


def test_union_schema_is_independent_of_delivery_order(frame, drifted):
    old_first = union_deliveries({"old": frame(trip(trip_note="kept")), "new": drifted})
    new_first = union_deliveries({"new": drifted, "old": frame(trip(trip_note="kept"))})
    assert (
        old_first.dtypes
        == new_first.dtypes
        == [*TRIP_COLUMNS.items(), ("cordon.fee", "double")]
    )
    assert values(old_first, "trip_note", "`cordon.fee`") == [
        ("kept", None),
        (None, 0.75),
    ]
