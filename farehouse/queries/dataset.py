"""Access to a folder of trip deliveries and zone lookups, each stored as `<table>.parquet`."""

import os
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.cleaning import (
    clean_trips,
    rejected_rows,
    with_surrogate_key,
    with_time_columns,
)
from farehouse.operators.conform import conform
from farehouse.operators.frames import union_all
from farehouse.operators.zones import ZoneLookup
from farehouse.plans.load import load_silver
from farehouse.plans.quarantine import replace_quarantine
from farehouse.schema import REQUIRED_COLUMNS, TRIP_COLUMNS
from farehouse.sources.lake import Lake
from farehouse.sources.landing import Landing
from farehouse.sources.location import Location
from farehouse.sources.scratch import get_scratch_root, stash

HISTORY = "trips"
APRIL = "trips_april"
MAY = "trips_may"


class Dataset:
    """The source tables in a folder, with helpers to create scratch lakes and landing folders.

    `trips` holds historical deliveries, `trips_april` the next one and `trips_may` one with schema
    drift. `zones` is the lookup; `zones_revised` and `zone_csv_lines` are modified versions of it.
    """

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        self.spark = spark
        self._folder = Location(spark, folder)

    def location(self, table: str) -> Location:
        """Return the storage location of a table."""
        return self._folder / f"{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without conforming its schema."""
        return self.spark.read.parquet(self.location(name).path)

    @cached_property
    def history(self) -> DataFrame:
        """The raw rows of the historical deliveries."""
        return conform(self.table(HISTORY), HISTORY)

    @cached_property
    def april(self) -> DataFrame:
        """The raw rows of the April delivery."""
        return conform(self.table(APRIL), APRIL)

    @cached_property
    def combined(self) -> DataFrame:
        """The union of `history` and `april`."""
        return union_all([self.history, self.april])

    @cached_property
    def zones(self) -> ZoneLookup:
        """The validated zone lookup."""
        return ZoneLookup(self.table("zones"))

    def deliveries(self) -> dict[date, DataFrame]:
        """Split `combined` into one DataFrame per delivery month (`file_month`)."""
        months = sorted(self.combined.select("file_month").distinct().collect())
        return {
            month: self.combined.filter(F.col("file_month") == month)
            for (month,) in months
        }

    def new_lake(self) -> Lake:
        """Create an empty lake in scratch storage."""
        return Lake(self.spark, get_scratch_root(self.spark).fresh_child("lake"))

    def new_landing(self) -> Landing:
        """Create an empty landing folder in scratch storage."""
        return Landing(self.spark, get_scratch_root(self.spark).fresh_child("landing"))

    def lake_with_silver(self, raw: DataFrame) -> Lake:
        """Create a lake and load `raw` into its Silver table."""
        lake = self.new_lake()
        load_silver(lake, raw, self.zones)
        return lake

    def stored_quarantine(self) -> DataFrame:
        """Quarantine the rejected rows of `history` in a new lake and read them back."""
        lake = self.new_lake()
        replace_quarantine(lake, rejected_rows(self.history))
        return lake.quarantine.read(columns=TRIP_COLUMNS)


def materialize_clean_trips(raw: DataFrame) -> DataFrame:
    """Materialize the required columns of `clean_trips` to avoid deduplicating on every read."""
    return with_surrogate_key(
        with_time_columns(stash(clean_trips(raw).select(*REQUIRED_COLUMNS)))
    )
