"""Tests for reports on small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest

from farehouse.operators.cleaning import clean_trips, rejected_rows, valid_rows
from farehouse.operators.percentiles import exact_percentiles
from farehouse.quality.profile import distribution_drift, profile_columns
from farehouse.quality.reconcile import reconcile_daily_metrics
from farehouse.quality.rejects import reject_alerts
from farehouse.quality.repeats import (
    fare_reversals,
    late_arrivals,
    net_revenue,
    repeated_keys,
)
from farehouse.reports import marts, revenue, routes, star, traffic
from tests.builders import APRIL, FEBRUARY, JANUARY, trip, trips, values


def test_rates_are_ratios_of_sums(frame, zones):
    raw_df = frame(
        trip(), trip(seconds=1, trip_distance=0.0, tip_amount=None, total_amount=25.0)
    )
    silver_df = zones.with_pickup_borough(clean_trips(raw_df))
    assert tuple(marts.daily_metrics(silver_df).first()) == (
        date(2024, 1, 15),
        2,
        40.0,
        10.0,
    )
    assert tuple(marts.tip_rates(silver_df).first()) == ("Harbour", 8, 5.0)


def test_division_by_zero_returns_null(frame, zones):
    raw_df = frame(trip(trip_distance=0.0, total_amount=0.0))
    silver_df = zones.with_pickup_borough(clean_trips(raw_df))
    assert marts.daily_metrics(silver_df).first().avg_fare_per_mile is None
    assert marts.tip_rates(silver_df).first().tip_rate_pct is None


def test_payment_share_denominator_includes_all_trips(frame):
    raw_df = frame(*(trip(seconds=code + 1, payment_type=code) for code in (0, 1, 2)))
    assert tuple(marts.payment_share(clean_trips(raw_df)).first()) == (
        "2024-01",
        3,
        33.33,
        33.33,
    )


def test_top_routes_breaks_ties_by_zone_id_with_nulls_last(frame):
    raw_df = frame(
        *(trip(route=(1, zone), VendorID=99) for zone in (None, *range(12, 0, -1)))
    )
    top_routes_df = routes.top_routes(clean_trips(raw_df))
    assert [(row["rank"], row.DOLocationID) for row in top_routes_df.collect()] == [
        (rank, rank) for rank in range(1, 11)
    ]


def test_previous_rank_is_null_after_missing_month(frame):
    raw_df = frame(trip("2024-10-05"), trip("2024-12-05"), trip("2025-01-05"))
    changes_df = routes.top_route_changes(clean_trips(raw_df))
    assert [row.previous_rank for row in changes_df.collect()] == [None, None, 1]


def test_percentiles_use_nearest_rank(spark):
    df = spark.createDataFrame([(None, v) for v in (5, 1, 1, 9, None)], "g int, v int")
    percentiles = exact_percentiles(df, ["g"], "v", (1, 50, 51, 75, 76, 100)).first()
    assert tuple(percentiles) == (None, 4, 1, 1, 5, 5, 9, 9)


def test_peak_concurrency_uses_half_open_intervals_across_midnight(frame):
    raw_df = frame(
        trip("2024-01-15 23:40:00", seconds=600),
        trip("2024-01-15 23:50:00", seconds=601),
        trip("2024-01-16 23:50:00", seconds=600),
    )
    peaks_df = traffic.peak_concurrency(clean_trips(raw_df))
    assert values(peaks_df, "peak_time", "peak_trips") == [
        (datetime(2024, 1, 15, 23, 40), 1),
        (datetime(2024, 1, 16), 1),
    ]


def test_alert_requires_reject_rate_above_three_times_baseline(frame):
    def build_daily_trips(day, vendor_id, rejected_count, valid_count):
        invalid_trips = trips(rejected_count, day, VendorID=vendor_id, fare_amount=0.0)
        return invalid_trips + trips(valid_count, day, VendorID=vendor_id)

    raw_df = frame(
        *build_daily_trips("2024-01-01", 1, 1, 9)
        + build_daily_trips("2024-01-08", 1, 6, 14),
        *build_daily_trips("2024-01-01", 2, 1, 9)
        + build_daily_trips("2024-01-08", 2, 7, 13),
        *build_daily_trips("2024-01-01", 3, 1, 9)
        + build_daily_trips("2024-01-09", 3, 7, 13),
        *build_daily_trips("2024-01-01", 4, 0, 9)
        + build_daily_trips("2024-01-02", 4, 4, 0),
    )
    assert values(reject_alerts(raw_df).filter("alert"), "VendorID") == [2]


def test_duplicate_key_audit_counts_deliveries_across_distant_months(frame):
    months = [
        date(2024 + offset // 12, offset % 12 + 1, 1)
        for offset in (0, 0, 1, 64, 128, 900)
    ]
    audit_df = repeated_keys(frame(*(trip(file_month=month) for month in months)))
    assert values(audit_df, "copies", "deliveries", "variants", "collision") == [
        (6, 5, 1, False)
    ]


@pytest.mark.usefixtures("either_join")
def test_net_revenue_uses_highest_unreversed_total_per_ride(frame):
    versions = [trip(total_amount=total) for total in (None, 15.0, 16.0, 18.0)]
    reversal = trip(fare_amount=-10.0, total_amount=-18.0)
    raw_df = frame(*versions, reversal, reversal, trip(seconds=1, total_amount=18.0))
    rejected_df = rejected_rows(raw_df)
    silver_df = clean_trips(raw_df)
    assert net_revenue(rejected_df, silver_df).first()[1:] == (
        5,
        1,
        2,
        2,
        67.0,
        18.0,
        15.0,
        34.0,
    )
    reversed_keys = values(clean_trips(frame(versions[-1])), "surrogate_key")
    for candidates_df in (silver_df, valid_rows(raw_df.union(raw_df))):
        assert (
            values(fare_reversals(rejected_df, candidates_df), "reversed_key")
            == reversed_keys
        )


def test_late_arrivals_counts_trip_as_new_only_in_first_delivery(frame):
    file_months = (JANUARY, FEBRUARY, FEBRUARY, APRIL)
    report_df = late_arrivals(
        frame(*(trip("2024-02-01", file_month=month) for month in file_months))
    )
    assert values(
        report_df, "months_late", "row_count", "new_trips", "resent_trips"
    ) == [
        (-1, 1, 1, 0),
        (0, 2, 0, 1),
        (2, 1, 0, 1),
    ]


def test_profile_distinct_count_preserves_bigint_precision(frame):
    raw_df = frame(trip(VendorID=2**60), trip(VendorID=2**60 + 1))
    assert profile_columns(raw_df, {"VendorID": "bigint"}).first().distinct_count == 2


def test_reconciliation_marks_mart_day_without_trips_as_orphaned(frame):
    mart_df = marts.daily_metrics(clean_trips(frame(trip())))
    assert values(reconcile_daily_metrics(mart_df, clean_trips(frame())), "status") == [
        "orphaned"
    ]


def test_reports_handle_empty_input(frame, zones):
    empty_df = zones.with_pickup_borough(clean_trips(frame()))
    assert revenue.revenue_subtotals(empty_df).collect() == []
    assert star.dim_datetime(star.fact_trip(empty_df)).collect() == []
    drift_df = distribution_drift(clean_trips(frame(trip())), empty_df)
    assert values(drift_df, "history_bins", "batch_bins", "drift") == [(1, 0, None)] * 5
