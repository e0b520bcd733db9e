"""Predict whether a card trip is tipped. Cash tips are not recorded, so other trips lack labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.models.additive import CELL_WEIGHT, AdditiveModel
from farehouse.models.features import AREAS, category_label, with_areas
from farehouse.operators.zones import ZoneLookup
from farehouse.schema import CARD, VENDOR, quoted

_FALLBACK_MODEL = AdditiveModel(intercept=0.0)
_CATEGORIES = ("vendor", "hour", *AREAS)
_NUMBERS = ("miles",)
_BANDS_PER_LOG_MILE = 3


def get_labelled_card_trips(trips_df: DataFrame) -> DataFrame:
    """Return card trips with a non-null tip amount, adding the `tipped` label."""
    card_trips_df = trips_df.filter(
        (F.col("payment_type") == CARD) & F.col("tip_amount").isNotNull()
    )
    return card_trips_df.withColumn("tipped", F.col("tip_amount") > 0)


@dataclass(frozen=True)
class TipModel:
    """A logistic regression on vendor, pickup hour, distance, and pickup and dropoff areas.

    The tip and the total, which includes it, are excluded from the features to avoid target
    leakage. `log_odds` holds the effect of each vendor, hour and area.
    """

    zones: ZoneLookup
    log_odds: AdditiveModel

    @classmethod
    def fit(cls, history_df: DataFrame, zones: ZoneLookup) -> TipModel:
        """Fit the model on Silver card trips in a single scan."""
        distance_band = F.floor(F.log1p("miles") * _BANDS_PER_LOG_MILE)
        label = F.col("tipped").cast("double")
        aggregated_df = (
            _with_features(get_labelled_card_trips(history_df), zones)
            .groupBy(*_CATEGORIES, distance_band.alias("band"), label.alias("label"))
            .agg(F.avg("miles").alias("miles"), F.count("*").alias(CELL_WEIGHT))
        )
        estimator = LogisticRegression(
            weightCol=CELL_WEIGHT, family="binomial", regParam=5e-3, tol=1e-5
        )
        return cls(
            zones,
            AdditiveModel.fit(aggregated_df, _CATEGORIES, _NUMBERS, estimator)
            or _FALLBACK_MODEL,
        )

    def predict(self, trips_df: DataFrame) -> DataFrame:
        """Add `tip_probability`, which is never null."""
        probability = 1 / (1 + F.exp(-self.log_odds.score()))
        features_df = _with_features(trips_df, self.zones)
        return features_df.select(
            *map(quoted, trips_df.columns), probability.alias("tip_probability")
        )


def _with_features(trips_df: DataFrame, zones: ZoneLookup) -> DataFrame:
    return with_areas(trips_df, zones).withColumns(
        {
            "vendor": category_label(VENDOR),
            "hour": category_label("pickup_hour"),
            "miles": F.zeroifnull("trip_distance"),
        }
    )
