"""Tests for exact monetary arithmetic, wall-clock time functions and trip keys."""

import hashlib
import itertools
import math
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from farehouse.functions import amounts, clock
from farehouse.functions.identity import surrogate_key, normalized_key_columns
from farehouse.operators.cleaning import clean_trips
from farehouse.reports import marts
from farehouse.schema import PICKUP
from tests.builders import trip, values


def test_sum_is_exact_and_ignores_null_and_non_finite_values(frame):
    totals = [0.1] * 3 + [None, math.nan, math.inf]
    df = frame(*(trip(total_amount=total) for total in totals))
    assert df.agg(amounts.exact_sum("total_amount")).first()[0] == 0.3


@pytest.mark.parametrize(
    ("totals", "revenue"),
    [
        ([1e17], 1e17),
        ([5e16, 5e16], 1e17),
        ([1e17, 0.01, -1e17], 0.01),
        ([1e300, 1.0], 1e300),
    ],
)
def test_marts_handle_large_amounts_without_overflow(frame, zones, totals, revenue):
    raw_df = frame(
        *(trip(seconds=n, total_amount=total) for n, total in enumerate(totals, 1))
    )
    silver_df = zones.with_pickup_borough(clean_trips(raw_df))
    assert marts.daily_metrics(silver_df).first().total_revenue == pytest.approx(
        revenue, rel=1e-15
    )
    assert marts.tip_rates(silver_df).first().tip_rate_pct == round(
        200 * len(totals) / revenue, 2
    )


def test_sum_of_only_nulls_is_null(frame):
    assert (
        frame(trip(tip_amount=None)).agg(amounts.exact_sum("tip_amount")).first()[0]
        is None
    )


def test_ratios_match_exact_fractions(spark):
    numerators = [0, 1, -1, 201, -201, 1005, 49_999_999_999, 9 * 10**15, None]
    divisors = [0, 3, 200, -200, 1000, 10**13, None]
    pairs_df = spark.createDataFrame(
        itertools.product(numerators, divisors), "n bigint, d bigint"
    )
    ratios_df = pairs_df.select("n", "d", amounts.rounded_ratio("n", "d"))
    for numerator, divisor, ratio in ratios_df.collect():
        if numerator is None or not divisor:
            assert ratio is None
        else:
            exact = Fraction(numerator, divisor)
            magnitude = math.floor(abs(exact) * 100 + Fraction(1, 2)) / 100
            assert ratio == math.copysign(magnitude, exact)


def test_percent_of_large_sums_does_not_overflow(spark):
    percent = amounts.rounded_percent(str(3 * 10**18), str(9 * 10**18))
    assert spark.range(1).select(percent).first()[0] == 33.33


def test_timestamps_in_session_time_zone_dst_gap_are_not_shifted(frame):
    result_df = frame(trip("2024-03-10 02:45:10", seconds=2400)).select(
        clock.trip_seconds(),
        clock.time_of_day(PICKUP),
        clock.period_start(PICKUP, 1800),
        clock.month_label(PICKUP),
        clock.day_name(PICKUP),
        clock.is_weekend(PICKUP),
    )
    expected = (
        2400,
        "02:45:10",
        datetime(2024, 3, 10, 2, 30),
        "2024-03",
        "Sunday",
        True,
    )
    assert tuple(result_df.first()) == expected


def test_surrogate_key_is_md5_of_concatenated_key_columns(frame):
    df = frame(trip(), trip(route=(None, 5), VendorID=None, total_amount=1e7))
    timestamps = "2024-01-15 08:00:00||2024-01-15 08:10:00"
    hash_inputs = [f"{timestamps}||1||2||1||15.0", f"{timestamps}||5||1.0E7"]
    expected = sorted(hashlib.md5(text.encode()).hexdigest() for text in hash_inputs)
    assert values(df, surrogate_key()) == expected


def test_normalized_key_columns_map_one_to_one_to_surrogate_key(frame):
    key_values = itertools.product(*[(None, 0, 1)] * 3, (None, 0.0, -0.0, 1.0))
    df = frame(
        *(trip(route=(a, b), VendorID=v, total_amount=t) for a, b, v, t in key_values)
    )
    keys_df = df.select(
        surrogate_key().alias("key"), *normalized_key_columns()
    ).distinct()
    assert keys_df.count() == keys_df.select("key").distinct().count()
    assert keys_df.filter(F.col("key") != surrogate_key()).isEmpty()
