"""Holdout selection and zone features shared by the trip-level models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import on_dates
from farehouse.operators.cleaning import collect_pickup_dates, unseen_trips, valid_rows
from farehouse.operators.zones import ZoneLookup
from farehouse.schema import DROPOFF_ZONE, PICKUP_ZONE

AREAS = ("pickup_area", "dropoff_area")


def get_holdout_trips(raw_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the valid trips in a raw batch that are absent from the training history.

    `history_df` holds Silver or validated rows. Only rows on the batch's pickup dates are compared.
    """
    valid_df = valid_rows(raw_df)
    return unseen_trips(
        valid_df,
        history_df.filter(on_dates("pickup_date", collect_pickup_dates(valid_df))),
    )


def category_label(*cols: Column | str) -> Column:
    """Concatenate columns into a category label that is never null or empty, even if they are."""
    return F.concat_ws("|", F.lit("is"), *cols)


def with_areas(trips_df: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Add `AREAS`: pickup and dropoff borough and service zone, which generalise to rare zones."""
    for area_col, zone_col in zip(AREAS, (PICKUP_ZONE, DROPOFF_ZONE), strict=True):
        enriched_df = zones.attach(
            trips_df, zone_col, _borough="Borough", _service="service_zone"
        )
        trips_df = enriched_df.withColumn(
            area_col, category_label("_borough", "_service")
        )
    return trips_df.drop("_borough", "_service")
