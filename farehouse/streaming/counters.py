"""Streaming revenue and demand aggregates over deduplicated trips."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.amounts import exact_sum
from farehouse.functions.clock import period_start
from farehouse.functions.identity import KEY_COLUMNS
from farehouse.operators import cleaning
from farehouse.operators.rules import DEFAULT_POLICY, Policy
from farehouse.schema import (
    BATCH_ID,
    MONTH,
    PICKUP,
    PICKUP_ZONE,
    SILVER_COLUMNS,
    Columns,
)
from farehouse.sources.lake import Lake
from farehouse.sources.tables import PartitionedTable
from farehouse.streaming.feed import TripFeed
from farehouse.streaming.seen import Arrivals

SLOT_MINUTES = 30

_DAY = (MONTH, "pickup_date")
_SEEN_COLUMNS = {name: SILVER_COLUMNS[name] for name in (*KEY_COLUMNS, *_DAY)}

MeasureAggregator = Callable[[str, Column], Column]
"""An aggregate function that sums a named column over the rows matching a condition."""


@dataclass(frozen=True)
class LiveSummary:
    """An incrementally maintained aggregate table over a feed's distinct trips.

    `summarise` receives the trip key columns, month and date, and must group by the last two.
    `measures` must be additive across disjoint sets of trips.
    """

    name: str
    columns: Columns
    summarise: Callable[[DataFrame], DataFrame]
    measures: Mapping[str, MeasureAggregator]
    needs: tuple[str, ...] = ()

    def follow(
        self, feed: TripFeed, lake: Lake, policy: Policy = DEFAULT_POLICY
    ) -> StreamingQuery:
        """Start a stream that updates the summary, skipping rows with a null in a `needs` column.

        Each micro-batch stores its new trips under its batch ID, then aggregates only those and
        merges them into the existing totals. Cost scales with batch size rather than history.
        """
        state = lake.partitioned(
            f"live/{self.name}_trips", {**_SEEN_COLUMNS, BATCH_ID: "string"}
        )
        summary = self._table(lake)

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            state.recover()
            summary.recover()
            valid_df = cleaning.valid_rows(batch_df, policy).dropna(
                subset=[PICKUP, *self.needs]
            )
            batch = Arrivals(valid_df)
            new_df = cleaning.distinct_trips(
                valid_df, known=batch.possible_twins(state)
            )
            tagged_df = cleaning.with_time_columns(new_df).withColumn(
                BATCH_ID, F.lit(batch_id)
            )
            batch.remember(state, tagged_df.select(*state.columns))

            batch_trips_df = state.read(batch.months).filter(
                F.col(BATCH_ID) == batch_id
            )
            delta_df = self.summarise(batch_trips_df).withColumn(
                BATCH_ID, F.lit(batch_id)
            )
            if batch.months.isdisjoint(summary.partitions()):
                summary.replace_partitions(delta_df)
            else:
                summary.rewrite(
                    self._added(summary.read(batch.months), delta_df, batch_id)
                )

        return feed.start(lake, self.name, process_batch)

    def read(self, lake: Lake) -> DataFrame:
        """Read the current summary."""
        return self._table(lake).read().select(*self.columns)

    def _added(
        self, existing_df: DataFrame, delta_df: DataFrame, batch_id: str
    ) -> DataFrame:
        """Add `delta_df` to the totals. Each row tracks its last batch for idempotent replays."""
        flagged_df = existing_df.withColumn("_counted", F.col(BATCH_ID) == batch_id)
        keys = [
            name
            for name in existing_df.columns
            if name not in (*self.measures, BATCH_ID)
        ]
        totals = [
            F.coalesce(
                agg_fn(name, F.col("_counted")), agg_fn(name, F.lit(True))
            ).alias(name)
            for name, agg_fn in self.measures.items()
        ]
        combined_df = flagged_df.unionByName(delta_df, allowMissingColumns=True)
        return combined_df.groupBy(*keys).agg(*totals, F.max(BATCH_ID).alias(BATCH_ID))

    def _table(self, lake: Lake) -> PartitionedTable:
        metadata_columns = {"pickup_date": "date", BATCH_ID: "string"}
        return lake.partitioned(
            f"live/{self.name}", {**self.columns, **metadata_columns}
        )


def _sum_counts(name: str, where: Column) -> Column:
    return F.sum(F.when(where, F.col(name)))


def _revenue_by_day(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*_DAY).agg(
        F.count("*").alias("total_trips"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def _pickups_by_slot(trips: DataFrame) -> DataFrame:
    slot = period_start(PICKUP, SLOT_MINUTES * 60).alias("slot_start")
    return trips.groupBy(*_DAY, PICKUP_ZONE, slot).agg(F.count("*").alias("trip_count"))


DAILY_REVENUE = LiveSummary(
    "daily_revenue",
    {"pickup_date": "date", "total_trips": "bigint", "total_revenue": "double"},
    _revenue_by_day,
    measures={"total_trips": _sum_counts, "total_revenue": exact_sum},
)
"""Trip count and revenue per pickup date. Late-arriving trips count toward their pickup date."""

ZONE_PICKUPS = LiveSummary(
    "zone_pickups",
    {PICKUP_ZONE: "bigint", "slot_start": "timestamp_ntz", "trip_count": "bigint"},
    _pickups_by_slot,
    measures={"trip_count": _sum_counts},
    needs=(PICKUP_ZONE,),
)
"""Trip count per pickup zone and 30-minute wall-clock slot."""


def sliding_demand(zone_pickups_df: DataFrame, slots: int = 2) -> DataFrame:
    """Sum `ZONE_PICKUPS` per zone over windows that span `slots` slots and slide by one."""
    window = F.window(
        "slot_start", f"{slots * SLOT_MINUTES} minutes", f"{SLOT_MINUTES} minutes"
    )
    return zone_pickups_df.groupBy(
        PICKUP_ZONE, window["start"].alias("window_start")
    ).agg(F.sum("trip_count").alias("trip_count"))
