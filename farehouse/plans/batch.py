"""Prepare a validated batch for loading into Silver."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from farehouse.functions.clock import in_months, on_dates
from farehouse.operators.cleaning import (
    select_top_record_per_trip,
    deduplicate,
    anti_join_trips,
)
from farehouse.operators.layout import FILE_NUMBER, rows_per_file, repartition_by_file
from farehouse.operators.zones import ZoneLookup
from farehouse.schema import TIME_COLUMNS
from farehouse.sources.tables import Layout

# Deduplicate early when hot-key duplicates exceed this fraction of an output file's rows.
_SKEW_THRESHOLD = 0.1


@dataclass(frozen=True)
class DayStats:
    """Counts for a pickup date: valid `rows` and estimated hot-key duplicates (`copies`)."""

    date: str
    month: str
    rows: int
    copies: int


@dataclass(frozen=True)
class Batch:
    """Valid rows, including duplicates, with the statistics used to plan the Silver write.

    `replaced_months` lists any months that were fully overwritten by this batch.
    """

    valid: DataFrame
    zones: ZoneLookup
    days: Sequence[DayStats]
    rejected_rows: int
    latest_delivery_first: bool = False
    tie_breakers: Sequence[str] = ()
    replaced_months: Sequence[str] = ()

    @property
    def months(self) -> list[str]:
        """The pickup months that the batch has trips for or has overwritten."""
        return sorted({day.month for day in self.days}.union(self.replaced_months))

    @property
    def valid_rows_by_month(self) -> Counter[str]:
        """The number of valid rows per pickup month."""
        counts = Counter()
        for day in self.days:
            counts[day.month] += day.rows
        return counts

    @property
    def valid_rows(self) -> int:
        """The number of raw rows that passed validation, including duplicates."""
        return sum(day.rows for day in self.days)

    @property
    def bronze_rows(self) -> int:
        """The total number of raw rows."""
        return self.valid_rows + self.rejected_rows

    def touches_date(self) -> Column:
        """Return a predicate for the `pickup_date` values that writing this batch may affect."""
        if self.replaced_months:
            return in_months("pickup_date", self.months)
        return _pickup_date_filter(self.days)

    def on(self, days: Sequence[DayStats]) -> Batch:
        """Filter the batch to the given pickup days."""
        return replace(
            self, valid=self.valid.filter(_pickup_date_filter(days)), days=days
        )

    def within(self, months: Collection[str]) -> Batch:
        """Filter the batch to the given pickup months."""
        return self.on([day for day in self.days if day.month in months])

    def reports(self) -> DataFrame:
        """Return the valid rows without derived columns, ready to shuffle by key without skew.

        Only days with hot keys are deduplicated here, with duplicates removed map-side before
        any shuffle. All other days pass through unchanged.
        """
        if not (hot_days := self._hot_days()):
            return self.valid.drop(*TIME_COLUMNS)
        is_hot = _pickup_date_filter(hot_days)
        hot_df, other_df = (
            self.valid.filter(cond).drop(*TIME_COLUMNS) for cond in (is_hot, ~is_hot)
        )
        return other_df.unionByName(
            select_top_record_per_trip(hot_df, **self._choice())
        )

    def trips(
        self, exclude_df: DataFrame | None = None, layout: Layout | None = None
    ) -> DataFrame:
        """Return Silver rows in one partition per output file, omitting keys in `exclude_df`.

        A single shuffle serves both deduplication and file partitioning. Pass `layout` to override
        the default `repartition_by_file`, which uses file counts based on each month's size.
        """
        df = (
            self.reports()
            if exclude_df is None
            else anti_join_trips(self.reports(), exclude_df)
        )
        partitioned_df = (
            layout(df) if layout else repartition_by_file(df, self._files_by_month())
        )
        deduplicated_df = deduplicate(
            partitioned_df, placed_by=[FILE_NUMBER], **self._choice()
        )
        return self.zones.with_pickup_borough(deduplicated_df.drop(FILE_NUMBER))

    def tie_breakers_among(self, columns: Collection[str]) -> list[str]:
        """Return the `tie_breakers` found in `columns`, ignoring case. Missing ones are skipped."""
        present = {name.lower() for name in columns}
        return [name for name in self.tie_breakers if name.lower() in present]

    def _choice(self) -> dict:
        return {
            "latest_delivery_first": self.latest_delivery_first,
            "then_by": self.tie_breakers_among(self.valid.columns),
            "settle_ties": True,
        }

    def _file_rows(self) -> int:
        return rows_per_file(self.valid.sparkSession)

    def _hot_days(self) -> list[DayStats]:
        threshold = self._file_rows() * _SKEW_THRESHOLD
        return [day for day in self.days if day.copies > threshold]

    def _files_by_month(self) -> dict[str, int]:
        row_counts = self.valid_rows_by_month
        target_rows = self._file_rows()
        for day in self._hot_days():
            row_counts[day.month] -= day.copies
        return {
            month: max(1, round(row_counts[month] / target_rows))
            for month in row_counts
        }


def _pickup_date_filter(days: Sequence[DayStats]) -> Column:
    return on_dates("pickup_date", [day.date for day in days])
