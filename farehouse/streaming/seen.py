"""Look up a micro-batch's trips in a deduplication state table partitioned by pickup month."""

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import month_label, on_dates
from farehouse.functions.identity import trip_fingerprint
from farehouse.operators.frames import fits_broadcast
from farehouse.plans.compaction import compact_months
from farehouse.sources.tables import PartitionedTable

# A month is considered for compaction whenever its file count crosses a multiple of this value.
FILES_BETWEEN_COMPACTIONS = 256


class Arrivals:
    """The valid rows of a micro-batch, with row counts per pickup date."""

    def __init__(self, valid: DataFrame) -> None:
        self.valid = valid
        daily_counts_df = valid.groupBy("pickup_date").agg(F.count("*").alias("rows"))
        self._days = daily_counts_df.select(
            "rows",
            F.expr("string(pickup_date) AS date"),
            month_label("pickup_date").alias("month"),
        ).collect()
        self.months = {day.month for day in self._days}

    def possible_twins(self, state: PartitionedTable) -> DataFrame:
        """Return a superset of the stored trips this batch duplicates, reading only its dates.

        Dates with the fewest batch rows are prefiltered with a broadcast semi join, up to the
        broadcast limit. This avoids shuffling a full day of stored trips for a few late rows.
        """
        stored_months = self.months.intersection(state.partitions())
        stored_df = state.read(stored_months)
        if not stored_months:
            return stored_df
        days = sorted(day for day in self._days if day.month in stored_months)
        fingerprints_df = self.valid.select(trip_fingerprint().alias("_ride"))
        running_totals = list(accumulate(day.rows for day in days))
        idx = bisect_left(
            running_totals, True, key=lambda n: not fits_broadcast(fingerprints_df, n)
        )
        dates = [day.date for day in days]
        small = on_dates("pickup_date", dates[:idx])
        large = on_dates("pickup_date", dates[idx:])
        keys_df = F.broadcast(fingerprints_df.filter(small))
        df = stored_df.filter(small).join(
            keys_df, trip_fingerprint() == F.col("_ride"), "left_semi"
        )
        return df.union(stored_df.filter(large))

    def remember(self, state: PartitionedTable, trips: DataFrame) -> None:
        """Append new trips for this batch's months, compacting months with too many files."""

        def get_compaction_levels() -> dict[str, int]:
            return {
                m: state.file_count(m) // FILES_BETWEEN_COMPACTIONS for m in self.months
            }

        before = get_compaction_levels()
        # Sort by date so lookups can skip other dates using Parquet statistics.
        state.append(
            trips, lambda df: df.sortWithinPartitions(state.partition_by, "pickup_date")
        )
        if to_compact := [
            m for m, level in get_compaction_levels().items() if level > before[m]
        ]:
            compact_months(state, to_compact)
