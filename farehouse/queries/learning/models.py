"""Jobs that fit models on Silver trips and score the predictive ones on holdout data."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.models.anomalies import AnomalyModel
from farehouse.models.demand import compute_forecast_errors, forecast_week, with_actuals
from farehouse.models.duration import DurationModel
from farehouse.models.fares import fit_monthly_tariffs
from farehouse.models.features import get_holdout_trips
from farehouse.models.tipping import TipModel, get_labelled_card_trips
from farehouse.models.zone_clusters import cluster_zones
from farehouse.operators.cleaning import clean_trips, valid_rows
from farehouse.operators.rules import during
from farehouse.queries.dataset import Dataset, materialize_clean_trips
from farehouse.schema import BOROUGH, KEY, PICKUP, REQUIRED_COLUMNS

log = logging.getLogger(__name__)

FORECAST_WEEK = date(2024, 4, 1)


def fare_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each month's base fare, price per mile and price per minute."""
    return fit_monthly_tariffs(clean_trips(Dataset(spark, folder).combined))


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted duration of each April holdout trip."""
    data = Dataset(spark, folder)
    model = DurationModel.fit(materialize_clean_trips(data.history), data.zones)
    predictions = model.predict(_get_new_april_trips(data))
    return predictions.select(
        KEY, F.col("trip_duration_mins").alias("actual_mins"), "predicted_mins"
    )


def card_tip_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tip label and predicted probability for each card-paid April holdout trip."""
    data = Dataset(spark, folder)
    model = TipModel.fit(clean_trips(data.history), data.zones)
    return model.predict(get_labelled_card_trips(_get_new_april_trips(data))).select(
        KEY, "tipped", "tip_probability"
    )


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual hourly zone pickups for `FORECAST_WEEK` and log error metrics."""
    data = Dataset(spark, folder)
    forecast = forecast_week(clean_trips(data.history), data.zones, FORECAST_WEEK)
    actual_trips = data.april.filter(
        during(PICKUP, FORECAST_WEEK, FORECAST_WEEK + timedelta(weeks=1))
    )
    lake = data.new_lake()
    forecast_vs_actuals = lake.save(
        "gold/demand_forecast",
        with_actuals(forecast, clean_trips(actual_trips), FORECAST_WEEK),
    )
    errors = lake.save(
        "quality/demand_forecast_errors", compute_forecast_errors(forecast_vs_actuals)
    )
    log.info("forecast for the week of %s: %s", FORECAST_WEEK, errors.first().asDict())
    return forecast_vs_actuals


def zone_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group high-volume pickup zones into four clusters by daily demand profile."""
    return cluster_zones(clean_trips(Dataset(spark, folder).history))


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each April trip's anomaly score against history and its main contributing signal."""
    data = Dataset(spark, folder)
    batch = data.zones.with_pickup_borough(clean_trips(data.april))
    scored = AnomalyModel.fit(clean_trips(data.history)).score(batch)
    return scored.select(
        KEY, *REQUIRED_COLUMNS, BOROUGH, "anomaly_score", "main_signal", "is_suspicious"
    )


def _get_new_april_trips(data: Dataset) -> DataFrame:
    return get_holdout_trips(data.april, valid_rows(data.history))
