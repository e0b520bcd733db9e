"""Streaming jobs that process a landing folder, stop, and resume after new files arrive."""

from collections.abc import Iterable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.cleaning import with_time_columns
from farehouse.operators.frames import count_by, align_counts
from farehouse.operators.rules import DEFAULT_POLICY
from farehouse.plans.gold import refresh_tip_rates
from farehouse.queries.dataset import MAY, Dataset
from farehouse.schema import BOROUGH, FIXED_TYPES, KEY, MONTH, REQUIRED_COLUMNS
from farehouse.streaming import dedup, monitor
from farehouse.streaming.counters import DAILY_REVENUE, ZONE_PICKUPS, sliding_demand
from farehouse.streaming.feed import TripFeed
from farehouse.streaming.silver import ingest_silver


def stream_silver_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream history and April into Silver and return the latest delivered record per trip."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    for feed in _growing_feed(data, data.history, data.april):
        ingest_silver(feed, lake, data.zones).awaitTermination()
    return lake.full_silver().select(
        KEY, *REQUIRED_COLUMNS, "file_month", MONTH, BOROUGH
    )


def stream_drifted_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream April, then May (changed types, new fee column), into Silver and read it back."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    fee_columns = ("airport_fee", "cordon_fee")
    policy = replace(DEFAULT_POLICY, tie_breakers=fee_columns)
    for feed in _growing_feed(data, data.april, data.table(MAY)):
        ingest_silver(feed, lake, data.zones, policy).awaitTermination()
    measures = (
        "trip_distance",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    return lake.full_silver().select(KEY, *measures, *fee_columns, "file_month", MONTH)


def stream_tip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the tip mart from the stream, refreshing it as later deliveries correct trips."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    for feed in _growing_feed(data, data.history, data.april):
        ingest_silver(
            feed, lake, data.zones, refresh=refresh_tip_rates
        ).awaitTermination()
    return lake.tip_rates.read()


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily trips and revenue from the stream, deduplicating redelivered trips."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    for feed in _growing_feed(data, data.history, data.april, columns=FIXED_TYPES):
        DAILY_REVENUE.follow(feed, lake).awaitTermination()
    return DAILY_REVENUE.read(lake)


def stream_zone_demand_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count pickups per zone over a one-hour sliding window.

    The last historical delivery is processed after a stream restart.
    """
    data = Dataset(spark, folder)
    lake = data.new_lake()
    is_last_delivery = (
        F.col("file_month") == data.history.agg(F.max("file_month")).first()[0]
    )
    batches = data.history.filter(~is_last_delivery), data.history.filter(
        is_last_delivery
    )
    for feed in _growing_feed(data, *batches, columns=FIXED_TYPES):
        ZONE_PICKUPS.follow(feed, lake).awaitTermination()
    return sliding_demand(ZONE_PICKUPS.read(lake))


def stream_quarantine_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected rows and return running counts by delivery and validation outcome."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    for feed in _growing_feed(data, data.history, data.april):
        for query in (
            monitor.route_rejects(feed, lake),
            monitor.count_outcomes(feed, lake),
        ):
            query.awaitTermination()
    return monitor.outcome_counts(lake)


def stream_bounded_lateness_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream and count unique, quarantined and duplicate rows by pickup month."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    for feed in _growing_feed(data, data.history, data.april):
        dedup.deduplicate_feed(feed, lake).awaitTermination()

    is_late = F.col("error_reason") == dedup.TOO_LATE
    quarantine_by_month = lake.quarantine.read().groupBy(MONTH)
    duplicate_counts = (
        dedup.removed_repeats(lake).read().select(MONTH, "duplicate_rows")
    )
    return align_counts(
        MONTH,
        count_by(with_time_columns(data.combined), MONTH, "bronze_rows"),
        count_by(dedup.unique_trips(lake).read(), MONTH, "unique_trips"),
        quarantine_by_month.agg(
            F.count_if(~is_late).alias("invalid_rows"),
            F.count_if(is_late).alias("too_late_rows"),
        ),
        duplicate_counts,
    )


def _growing_feed(
    data: Dataset, *batches: DataFrame, columns: Iterable[str] = ("*",)
) -> Iterator[TripFeed]:
    """Write each batch to a shared landing folder, yielding the same feed after each write."""
    feed = TripFeed(data.new_landing())
    for batch in batches:
        feed.landing.receive(batch.select(*columns), source="trips")
        yield feed
