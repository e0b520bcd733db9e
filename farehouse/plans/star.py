"""Publish the star schema to the Gold layer, validating primary and foreign keys."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from farehouse.functions.clock import month_label
from farehouse.operators.frames import create_empty_df, union_all
from farehouse.operators.gates import (
    enforce_foreign_keys,
    enforce_primary_key_by_hash,
    enforce_primary_key,
)
from farehouse.operators.zones import ZoneLookup
from farehouse.parallel import run_in_parallel
from farehouse.reports import star
from farehouse.schema import KEY, MONTH, ROUTE, SILVER_COLUMNS, ZONE_COLUMNS, ZONE_ID
from farehouse.sources.lake import Lake
from farehouse.sources.scratch import stash
from farehouse.sources.tables import as_arranged


class StarSchema:
    """A lake's `fact_trip`, `dim_zone` and `dim_datetime` tables."""

    def __init__(self, lake: Lake) -> None:
        empty_fact = star.fact_trip(create_empty_df(lake.spark, SILVER_COLUMNS))
        # The hex key dominates fact row size. Zstandard halves it, while Snappy cannot compress it.
        self.fact_trip = lake.partitioned(
            "gold/fact_trip", dict(empty_fact.dtypes), codec="zstd"
        )
        self.dim_zone = lake.table("gold/dim_zone", ZONE_COLUMNS)
        self.dim_datetime = lake.table(
            "gold/dim_datetime", dict(star.dim_datetime(empty_fact).dtypes)
        )

    def publish(self, fact: DataFrame, zones: DataFrame) -> None:
        """Overwrite all three tables, raising `DataQualityError` on a key violation."""
        foreign_keys = stash(star.get_distinct_foreign_keys(self.publish_fact(fact)))

        def publish_and_check_zones() -> None:
            enforce_foreign_keys(
                foreign_keys, ROUTE, self.publish_zones(foreign_keys, zones), ZONE_ID
            )

        def publish_and_check_calendar() -> None:
            enforce_foreign_keys(
                foreign_keys,
                star.FACT_DATES,
                self.publish_calendar(foreign_keys),
                "date_id",
            )

        run_in_parallel(
            fact.sparkSession, publish_and_check_zones, publish_and_check_calendar
        )

    def refresh(
        self, fact: DataFrame, zones: ZoneLookup, covering: Collection[str] = ()
    ) -> None:
        """Overwrite the pickup months in `fact`, which must be complete, without reading others.

        The primary key includes the pickup time, so it cannot repeat across months. Both dimensions
        are extended first, preserving referential integrity if the job is interrupted. Any month
        in `covering` is truncated if `fact` has no rows for it.
        """
        _, foreign_keys = run_in_parallel(
            fact.sparkSession,
            lambda: enforce_primary_key_by_hash(fact, KEY),
            lambda: stash(star.get_distinct_foreign_keys(fact)),
        )

        def extend_zones() -> None:
            self.dim_zone.recover()
            existing_keys = self.dim_zone.read().select(ZONE_ID, ZONE_ID).toDF(*ROUTE)
            self.dim_zone.rewrite(
                star.dim_zone(union_all([foreign_keys, existing_keys]), zones.zones)
            )

        def extend_calendar() -> None:
            self.dim_datetime.recover()
            existing_keys = (
                self.dim_datetime.read()
                .select("date_id", "date_id")
                .toDF(*star.FACT_DATES)
            )
            self.dim_datetime.rewrite(
                star.dim_datetime(union_all([foreign_keys, existing_keys]))
            )

        run_in_parallel(fact.sparkSession, extend_zones, extend_calendar)
        self.fact_trip.replace_partitions(
            _with_pickup_month(fact), as_arranged, covering
        )

    def check_foreign_keys(self, months: Collection[str] | None = None) -> None:
        """Raise `DataQualityError` if fact rows in `months` have keys missing from a dimension."""
        foreign_keys = stash(
            star.get_distinct_foreign_keys(self.fact_trip.read(months))
        )
        enforce_foreign_keys(foreign_keys, ROUTE, self.dim_zone.read(), ZONE_ID)
        enforce_foreign_keys(
            foreign_keys, star.FACT_DATES, self.dim_datetime.read(), "date_id"
        )

    def publish_fact(self, fact: DataFrame) -> DataFrame:
        """Stage `fact_trip` rows in a single write, and replace the table if their keys are unique.

        There is no shuffle, so the output file layout mirrors the input.
        """
        with self.fact_trip.replacing_after_check(_with_pickup_month(fact)) as staged:
            enforce_primary_key_by_hash(staged, KEY)
        return self.fact_trip.read().drop(MONTH)

    def publish_zones(self, fact: DataFrame, zones: DataFrame) -> DataFrame:
        """Check that zone IDs are unique, then overwrite and return the zone dimension."""
        dimension = stash(star.dim_zone(fact, zones))
        enforce_primary_key(dimension, ZONE_ID)
        self.dim_zone.recover()
        self.dim_zone.replace(dimension)
        return self.dim_zone.read()

    def publish_calendar(self, fact: DataFrame) -> DataFrame:
        """Overwrite and return the calendar dimension."""
        self.dim_datetime.recover()
        self.dim_datetime.replace(star.dim_datetime(fact))
        return self.dim_datetime.read()

    def borough_flows(self) -> DataFrame:
        """Compute traffic between boroughs from the published fact and dimension tables."""
        tables = (self.fact_trip, self.dim_zone, self.dim_datetime)
        return star.borough_flows(*(table.read() for table in tables))


def _with_pickup_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(MONTH, month_label("pickup_date_id"))
