"""Tests comparing approximate distinct counts and quantiles with exact results."""

from bisect import bisect_left, bisect_right

from farehouse.quality.estimates import (
    MEASURES,
    PERMILLES,
    estimate_distinct_counts,
    estimate_quantiles,
)
from farehouse.queries.audits.deliveries import (
    approx_distinct_counts,
    approx_measure_quantiles,
)
from tests.builders import FEBRUARY, trip, values
from tests.comparing import connect

SOURCE_TRIPS_SQL = """(
    SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60
        AS trip_duration_mins
    FROM (FROM trips UNION ALL FROM trips_april)
)"""


def test_distinct_estimates_are_within_five_percent(spark, any_folder):
    exact = connect(any_folder).sql(f"""
        SELECT
            coalesce(strftime(file_month, '%Y-%m'), 'all'),
            count(*),
            count(DISTINCT concat_ws('|', tpep_pickup_datetime, tpep_dropoff_datetime,
                PULocationID, DOLocationID, VendorID, total_amount + 0)),
            count(DISTINCT (PULocationID, DOLocationID))
        FROM {SOURCE_TRIPS_SQL} GROUP BY ROLLUP (file_month) ORDER BY 1""")
    estimated = sorted(approx_distinct_counts(spark, any_folder).collect())
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        for estimate, exact_count in zip(actual[2:], expected[2:], strict=True):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_counts_redelivered_trip_once_and_distinguishes_null_route_endpoints(frame):
    df = frame(trip(route=(None, 5)), trip(route=(5, None), file_month=FEBRUARY))
    assert tuple(estimate_distinct_counts(df).filter("delivery = 'all'").first()) == (
        "all",
        2,
        1,
        2,
    )
    assert [tuple(row) for row in estimate_distinct_counts(frame()).collect()] == [
        ("all", 0, 0, 0)
    ]


def test_quantile_estimates_are_observed_values_within_rank_tolerance(
    spark, any_folder
):
    connection = connect(any_folder)
    sorted_values = {
        (month, measure): observed
        for measure in MEASURES
        for month, observed in connection.sql(
            f"""SELECT file_month, list_sort(list({measure})) FROM {SOURCE_TRIPS_SQL}
                WHERE {measure} IS NOT NULL GROUP BY 1"""
        ).fetchall()
    }
    estimates = approx_measure_quantiles(spark, any_folder).collect()
    assert len(estimates) == len(sorted_values) * len(PERMILLES)
    for month, measure, permille, count, estimate in estimates:
        observed = sorted_values[month, measure]
        min_rank = bisect_left(observed, estimate) + 1
        max_rank = bisect_right(observed, estimate)
        tolerance = count / 1000 + 1
        assert count == len(observed)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance


def test_all_null_measure_has_no_quantiles(frame):
    estimates_df = estimate_quantiles(frame(trip(fare_amount=None)), permilles=[500])
    assert values(estimates_df, "measure") == ["trip_distance", "trip_duration_mins"]
