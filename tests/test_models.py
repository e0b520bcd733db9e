"""Tests for models against closed-form solutions and holdout trips."""

import itertools
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from farehouse.models.additive import CELL_WEIGHT, AdditiveModel
from farehouse.models.anomalies import AnomalyModel
from farehouse.models.demand import compute_forecast_errors, forecast_week
from farehouse.models.duration import DurationModel
from farehouse.models.fares import fit_monthly_tariffs
from farehouse.models.tipping import TipModel
from farehouse.models.zone_clusters import cluster_zones
from farehouse.operators.cleaning import clean_trips
from farehouse.queries.dataset import Dataset
from farehouse.queries.learning import models
from tests.builders import ZONES, trip, trips, values

UNSEEN_CATEGORY_TRIPS = [
    trip(route=(None, None), VendorID=None),
    trip(route=(777, 888), trip_distance=0.0),
]


@pytest.fixture(scope="module")
def history(spark, sample_folder):
    return clean_trips(Dataset(spark, sample_folder).history).toArrow().to_pandas()


@pytest.fixture(scope="module")
def april(spark, sample_folder):
    return clean_trips(Dataset(spark, sample_folder).april).toArrow().to_pandas()


@pytest.fixture(scope="module")
def unseen(history, april):
    return april[~april.surrogate_key.isin(history.surrogate_key)]


def test_tariffs_match_least_squares(spark, any_folder):
    silver_pdf = clean_trips(Dataset(spark, any_folder).combined).toArrow().to_pandas()
    fitted = {
        row[0]: row[1:] for row in models.fare_regression(spark, any_folder).collect()
    }
    expected = {}
    for month, rows in silver_pdf.groupby("pickup_month"):
        design = np.column_stack(
            [np.ones(len(rows)), rows.trip_distance, rows.trip_duration_mins]
        )
        coefficients = np.linalg.lstsq(design, rows.fare_amount)[0]
        rmse = np.sqrt(np.mean((design @ coefficients - rows.fare_amount) ** 2))
        if len(rows) >= 100:
            expected[month] = pytest.approx((len(rows), *coefficients, rmse), rel=1e-9)
    assert fitted
    assert fitted == expected


@pytest.mark.parametrize(
    "miles", [lambda n: 0.1, lambda n: n / 10], ids=["constant", "collinear"]
)
def test_tariff_is_null_when_features_are_rank_deficient(frame, miles):
    raw_df = frame(
        *(
            trip(seconds=60 * n, trip_distance=miles(n), fare_amount=n)
            for n in (1, 2, 7)
        )
    )
    fit = fit_monthly_tariffs(clean_trips(raw_df), min_trips=3).first()
    assert tuple(fit) == ("2024-01", 3, None, None, None, None)


def test_additive_model_recovers_known_effects(spark):
    day_effects = {"weekday": 0.0, "weekend": 2.0}
    area_effects = {"a": -1.0, "b": 0.0, "c": 4.0}
    train_df = spark.createDataFrame(
        [
            (
                day,
                area,
                "only",
                miles,
                5 + day_effects[day] + area_effects[area] + 3 * miles,
                1,
            )
            for day, area, miles in itertools.product(
                day_effects, area_effects, (1.0, 2.0)
            )
        ],
        "day string, area string, fleet string, miles double, label double, trips int",
    )
    estimator = LinearRegression(weightCol=CELL_WEIGHT, regParam=1e-8)
    model = AdditiveModel.fit(train_df, ["day", "fleet", "area"], ["miles"], estimator)
    assert model.effects["area"]["c"] - model.effects["area"]["a"] == pytest.approx(5)
    for label, score in train_df.select("label", model.score()).collect():
        assert score == pytest.approx(label)


def test_duration_model_beats_median_baseline_on_holdout(
    spark, sample_folder, history, unseen
):
    scored_pdf = models.trip_duration_model(spark, sample_folder).toArrow().to_pandas()
    assert sorted(scored_pdf.surrogate_key) == sorted(unseen.surrogate_key)
    assert scored_pdf.predicted_mins.between(0, 300).all()
    baseline_mae = (
        (scored_pdf.actual_mins - history.trip_duration_mins.median()).abs().mean()
    )
    assert (
        scored_pdf.actual_mins - scored_pdf.predicted_mins
    ).abs().mean() <= 0.4 * baseline_mae


def test_tip_classifier_meets_auc_threshold_on_holdout(spark, sample_folder, unseen):
    scored_pdf = models.card_tip_classifier(spark, sample_folder).toArrow().to_pandas()
    card_trips_pdf = unseen[(unseen.payment_type == 1) & unseen.tip_amount.notna()]
    assert sorted(scored_pdf.surrogate_key) == sorted(card_trips_pdf.surrogate_key)
    n_positive = scored_pdf.tipped.sum()
    n_negative = (~scored_pdf.tipped).sum()
    rank_sum = scored_pdf.tip_probability.rank()[scored_pdf.tipped].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.7


@pytest.mark.parametrize(
    "past",
    [[], [trip()], [trip(tip_amount=0.0)], UNSEEN_CATEGORY_TRIPS],
    ids=["none", "one", "no_tip", "odd"],
)
def test_models_score_every_trip_with_little_or_no_training_data(frame, zones, past):
    train_df = clean_trips(frame(*past))
    test_df = clean_trips(frame(trip(), *UNSEEN_CATEGORY_TRIPS))
    minutes = values(
        DurationModel.fit(train_df, zones).predict(test_df), "predicted_mins"
    )
    probabilities = values(
        TipModel.fit(train_df, zones).predict(test_df), "tip_probability"
    )
    assert [0 <= value <= 300 for value in minutes] == [True] * 3
    assert [0 <= value <= 1 for value in probabilities] == [True] * 3


def test_forecast_beats_seasonal_naive_baseline(spark, sample_folder, history, april):
    forecast_df = models.zone_demand_forecast(spark, sample_folder)
    errors = compute_forecast_errors(forecast_df).first()
    assert errors.model_squared_error <= 0.6 * errors.baseline_squared_error

    hourly_pdf = (
        forecast_df.toArrow().to_pandas().set_index(["LocationID", "hour_start"])
    )
    zone_ids = hourly_pdf.index.unique("LocationID")
    assert len(hourly_pdf) == 168 * Dataset(spark, sample_folder).zones.zones.count()
    for column, pdf, offset_days in (
        ("actual_trips", april, 0),
        ("last_week_trips", history, 7),
    ):
        hour = pdf.tpep_pickup_datetime.dt.floor("h") + pd.Timedelta(days=offset_days)
        counts = (
            pdf.groupby(["PULocationID", hour])
            .size()
            .reindex(hourly_pdf.index, fill_value=0)
        )
        assert (hourly_pdf[column] == counts).all()
    train_mask = history.PULocationID.isin(zone_ids) & (
        history.pickup_month < "2024-04"
    )
    assert hourly_pdf.forecast_trips.min() >= 0
    assert hourly_pdf.forecast_trips.sum() == pytest.approx(
        train_mask.sum() / 13, rel=0.25
    )


def test_forecast_reproduces_weekly_pattern_and_ignores_trips_after_cutoff(
    frame, zones
):
    monday_trips = [
        row for day in (4, 11, 18, 25) for row in trips(3, f"2024-03-{day:02} 08:00:00")
    ]
    silver_df = clean_trips(
        frame(*monday_trips, *trips(50, "2024-04-01 09:00:00"), *UNSEEN_CATEGORY_TRIPS)
    )
    forecast_df = forecast_week(silver_df, zones, date(2024, 4, 1))
    assert forecast_df.count() == 168 * len(ZONES)
    (nonzero_row,) = forecast_df.where("forecast_trips != 0").collect()
    assert tuple(nonzero_row) == (1, datetime(2024, 4, 1, 8), 3, pytest.approx(3))


def test_zone_clusters_explain_at_least_half_of_variance(spark, sample_folder, history):
    zones = models.zone_profile_clusters(spark, sample_folder).toArrow().to_pandas()
    zones = zones.set_index("PULocationID").sort_index()
    counts = pd.crosstab(history.PULocationID.dropna().astype(int), history.pickup_hour)
    counts = counts[counts.sum(axis=1) >= 20]
    assert zones.trip_count.to_dict() == counts.sum(axis=1).to_dict()
    assert zones.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()

    min_zone_ids = [
        zone_ids.min() for zone_ids in zones.groupby("cluster_id").groups.values()
    ]
    assert min_zone_ids == sorted(set(zones.cluster_id))
    assert len(min_zone_ids) == 4
    shares = counts.div(counts.sum(axis=1), axis=0)
    wcss = (
        ((shares - shares.groupby(zones.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert wcss <= 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_each_distinct_profile_forms_a_cluster_when_fewer_than_k(frame):
    raw_df = frame(
        *trips(20, "2024-01-15 08:00:00", route=(5, 1)),
        *trips(40, "2024-01-15 08:00:00", route=(3, 1)),
        *trips(20, "2024-01-15 22:00:00", route=(4, 1)),
        *trips(19, "2024-01-15 12:00:00", route=(6, 1)),
        *trips(20, "2024-01-15 13:00:00", route=(None, 1)),
    )
    clusters_df = cluster_zones(clean_trips(raw_df))
    assert values(clusters_df, "PULocationID", "cluster_id") == [(3, 3), (4, 4), (5, 3)]


def test_each_anomaly_type_is_flagged_with_expected_signal(frame):
    rng = random.Random(3)
    normal_trips = []
    for minute in range(100):
        fare, tip = rng.randint(9, 11), rng.randint(0, 3)
        normal_trips.append(
            trip(
                datetime(2024, 1, 1) + timedelta(minutes=minute),
                seconds=rng.randint(540, 615),
                fare_amount=fare,
                tip_amount=tip,
                total_amount=fare + tip + 3,
            )
        )
    # Synthetic fraud and meter faults; trip_note holds the expected signal.
    test_df = frame(
        trip(trip_note="fare_high", fare_amount=60.0, total_amount=65.0),
        trip(trip_note="speed_high", seconds=30),
        trip(trip_note="detour_high", trip_distance=20.0, seconds=6000),
        trip(trip_note="tip_high", tip_amount=50.0, total_amount=63.0),
        trip(trip_note="total_low", total_amount=-15.0),
        trip(),
        trip(route=(None, 999), tip_amount=None, total_amount=None, trip_distance=0.0),
    )
    scored_rows = (
        AnomalyModel.fit(clean_trips(frame(*normal_trips)))
        .score(clean_trips(test_df))
        .collect()
    )
    assert len(scored_rows) == 7
    for row in scored_rows:
        assert (row.main_signal if row.is_suspicious else None) == row.trip_note


def test_anomaly_model_flags_nothing_without_training_data(frame):
    scored_df = AnomalyModel.fit(clean_trips(frame())).score(clean_trips(frame(trip())))
    assert values(scored_df, "anomaly_score", "main_signal", "is_suspicious") == [
        (0.0, None, False)
    ]


def test_anomaly_rate_is_low_for_normal_batch(spark, sample_folder, april):
    scored_pdf = models.trip_anomaly_scores(spark, sample_folder).toArrow().to_pandas()
    assert sorted(scored_pdf.surrogate_key) == sorted(april.surrogate_key)
    assert 0 < scored_pdf.is_suspicious.mean() < 0.02
    assert scored_pdf[
        (scored_pdf.total_amount < 0) & scored_pdf.tip_amount.notna()
    ].is_suspicious.all()


def test_forecast_logs_when_trend_is_capped_at_max_trend(frame, zones, caplog):
    weeks = [
        trips(count, f"2024-03-{day} 08:00:00")
        for count, day in [(1, 11), (2, 18), (3, 25)]
    ]
    silver_df = clean_trips(frame(*(row for week in weeks for row in week)))
    forecast_week(silver_df, zones, date(2024, 4, 1), max_trend=1.5)
    assert "trend" not in caplog.text
    forecast_week(silver_df, zones, date(2024, 4, 1))
    assert "gives 2.00 times a mean week; the forecast uses 1.20" in caplog.text
