"""Data lake tables under a single output directory."""

import os
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse.schema import (
    BATCH_ID,
    BOROUGH,
    DAILY_METRICS_COLUMNS,
    MONTH,
    QUARANTINE_COLUMNS,
    SILVER_COLUMNS,
    TIP_RATES_COLUMNS,
    Columns,
)
from farehouse.sources.columns import ExtraColumnRegistry
from farehouse.sources.location import Location
from farehouse.sources.tables import PartitionedTable, Table


class Lake:
    """Provides the quarantine, silver and gold tables, plus any tables that other jobs maintain."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.quarantine = self.partitioned(
            "quarantine/rejected_trips", QUARANTINE_COLUMNS, by=BATCH_ID
        )
        self.silver = self.partitioned("silver/taxi_trips", SILVER_COLUMNS)
        self.daily_metrics = self.table(
            "gold/daily_metrics", DAILY_METRICS_COLUMNS, sorted_by=["pickup_date"]
        )
        self.tip_rates = self.table(
            "gold/tip_rates", TIP_RATES_COLUMNS, sorted_by=[BOROUGH, "pickup_hour"]
        )
        self.extra_columns = ExtraColumnRegistry(
            self.silver, self.root / "silver/extra_columns"
        )

    @property
    def layers(self) -> dict[str, Table | PartitionedTable]:
        """The quarantine, silver and gold tables, keyed by name."""
        return {
            "quarantine": self.quarantine,
            "silver": self.silver,
            "daily_metrics": self.daily_metrics,
            "tip_rates": self.tip_rates,
        }

    def table(
        self, name: str, columns: Columns, sorted_by: Sequence[str] = ()
    ) -> Table:
        """Return the unpartitioned table at a path relative to the root."""
        return Table(self.root / name, self._staging(name), columns, sorted_by)

    def partitioned(
        self, name: str, columns: Columns, by: str = MONTH, codec: str | None = None
    ) -> PartitionedTable:
        """Return the partitioned table at a path relative to the root."""
        return PartitionedTable(
            self.root / name, self._staging(name), columns, by, codec
        )

    def save(
        self, name: str, df: DataFrame, sorted_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an unpartitioned table with `df` and read it back from storage."""
        table = self.table(name, dict(df.dtypes), sorted_by)
        table.replace(df)
        return table.read()

    def recover(self) -> None:
        """Commit writes staged by an interrupted job. Every job that writes calls this first."""
        for table in self.layers.values():
            table.recover()
        self.extra_columns.finish_widening()

    def full_silver(self, months: Collection[str] | None = None) -> DataFrame:
        """Read silver trips for the given months (all by default), including all extra columns."""
        return self.silver.read(months, self.extra_columns.read())

    def register_views(self) -> None:
        """Register each layer's current data as a temporary view named after the layer."""
        views = {
            "quarantine": self.quarantine.read_widened(),
            "silver": self.full_silver(),
            "daily_metrics": self.daily_metrics.read(),
            "tip_rates": self.tip_rates.read(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _staging(self, name: str) -> Location:
        return self.root / "_staging" / name
