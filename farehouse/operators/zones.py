"""Enrich trips with zone attributes without duplicating or dropping rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.frames import broadcast_if_small
from farehouse.schema import BOROUGH, PICKUP_ZONE, ZONE_COLUMNS, ZONE_ID

UNKNOWN_BOROUGH = "Unknown"

_ATTRIBUTES = [name for name in ZONE_COLUMNS if name != ZONE_ID]


class DuplicateZoneError(ValueError):
    """Raised when the lookup has duplicate zone IDs, which would cause join fan-out."""


class ZoneLookup:
    """A zone lookup table that is checked for duplicate IDs and broadcast if small enough.

    Validation runs once, on construction. Rows with a null ID can never match and are dropped.
    """

    def __init__(self, zones: DataFrame) -> None:
        self.zones = zones.select(*ZONE_COLUMNS).filter(F.col(ZONE_ID).isNotNull())
        row_count, id_count, text_bytes = self.zones.agg(
            F.count("*"),
            F.count_distinct(ZONE_ID),
            F.zeroifnull(F.sum(F.octet_length(F.concat_ws("", *_ATTRIBUTES)))),
        ).first()
        if row_count > id_count:
            raise DuplicateZoneError(
                f"the zone lookup repeats a {ZONE_ID}: {row_count} rows list {id_count} ids"
            )
        self._join_side = broadcast_if_small(self.zones, row_count, text_bytes)

    def attach(self, rows: DataFrame, zone_column: str, **attributes: str) -> DataFrame:
        """Left join zone attributes on `zone_column`, aliased as in `area="service_zone"`.

        Attributes are null where the zone ID is null or missing from the lookup.
        """
        columns = [F.col(source).alias(name) for name, source in attributes.items()]
        lookup_df = self._join_side.select(F.col(ZONE_ID).alias("_zone_id"), *columns)
        join_condition = F.col(zone_column) == F.col("_zone_id")
        return (
            rows.drop(*attributes)
            .join(lookup_df, join_condition, "left")
            .drop("_zone_id")
        )

    def with_pickup_borough(
        self, trips: DataFrame, default: str = UNKNOWN_BOROUGH
    ) -> DataFrame:
        """Set `valid_pu_borough` to the pickup zone's borough, falling back to `default`."""
        enriched_df = self.attach(trips, PICKUP_ZONE, **{BOROUGH: "Borough"})
        return enriched_df.withColumn(BOROUGH, F.coalesce(BOROUGH, F.lit(default)))


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Keep the first row per zone ID, ordered by borough (by code point, nulls last)."""
    sort_key = F.struct(F.col("Borough").isNull().alias("no_borough"), *_ATTRIBUTES)
    return (
        zones.filter(F.col(ZONE_ID).isNotNull())
        .groupBy(ZONE_ID)
        .agg(F.min(sort_key).alias("listing"))
        .select(ZONE_ID, *(f"listing.{name}" for name in _ATTRIBUTES))
    )
