"""Trip duration prediction from distance and features available at pickup."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import is_weekend
from farehouse.models.additive import CELL_WEIGHT, AdditiveModel
from farehouse.models.features import AREAS, category_label, with_areas
from farehouse.operators.zones import ZoneLookup
from farehouse.schema import ROUTE, quoted
from farehouse.sources.scratch import materialize_for_join

MAX_DURATION_MINUTES = 300.0
DEFAULT_DURATION_MINUTES = 15.0

_CATEGORIES = ("time_slot", "distance_source", *AREAS)
_NUMBERS = ("log_miles", "log_miles_squared")
_BANDS_PER_LOG_MILE = 4


@dataclass(frozen=True)
class DurationModel:
    """A regression of log duration on log distance, time of day, and pickup and dropoff areas.

    The log transform makes multiplicative traffic effects additive, and makes the prediction
    target the median. A missing metered distance is imputed with the route's geometric mean.
    """

    zones: ZoneLookup
    route_distances: DataFrame
    log_minutes: AdditiveModel

    @classmethod
    def fit(cls, history_df: DataFrame, zones: ZoneLookup) -> DurationModel:
        """Fit the model on Silver trips in two scans."""
        route_means_df = history_df.groupBy(*ROUTE).agg(
            F.avg(F.ln("trip_distance")).alias("_usual")
        )
        route_distances_df = materialize_for_join(route_means_df)
        aggregated_df = (
            _with_features(
                history_df.filter("trip_duration_mins > 0"), zones, route_distances_df
            )
            .groupBy(
                *_CATEGORIES,
                F.floor(F.col("log_miles") * _BANDS_PER_LOG_MILE).alias("band"),
            )
            .agg(
                *(F.avg(name).alias(name) for name in _NUMBERS),
                F.avg(F.ln("trip_duration_mins")).alias("label"),
                F.count("*").alias(CELL_WEIGHT),
            )
        )
        estimator = LinearRegression(
            weightCol=CELL_WEIGHT, regParam=1e-3, solver="normal"
        )
        model = AdditiveModel.fit(aggregated_df, _CATEGORIES, _NUMBERS, estimator)
        return cls(
            zones,
            route_distances_df,
            model or AdditiveModel(math.log(DEFAULT_DURATION_MINUTES)),
        )

    def predict(self, trips_df: DataFrame) -> DataFrame:
        """Add `predicted_mins`, which is never null, even for unknown zones."""
        minutes = F.least(F.exp(self.log_minutes.score()), F.lit(MAX_DURATION_MINUTES))
        features_df = _with_features(trips_df, self.zones, self.route_distances)
        return features_df.select(
            *map(quoted, trips_df.columns), minutes.alias("predicted_mins")
        )


def _with_features(
    trips_df: DataFrame, zones: ZoneLookup, route_distances_df: DataFrame
) -> DataFrame:
    # Spark's `ln` returns null for a zero distance.
    metered = F.ln("trip_distance")
    route_mean = F.col("_usual")
    log_miles = F.coalesce(metered, route_mean, F.lit(0.0))
    source = (
        F.when(metered.isNotNull(), "meter")
        .when(route_mean.isNotNull(), "route")
        .otherwise("none")
    )
    return (
        with_areas(trips_df, zones)
        .join(route_distances_df, list(ROUTE), "left")
        .withColumns(
            {
                "time_slot": category_label(is_weekend("pickup_date"), "pickup_hour"),
                "distance_source": source,
                "log_miles": log_miles,
                "log_miles_squared": log_miles**2,
            }
        )
    )
