"""Deduplicate an unbounded stream at a per-batch cost that does not grow with its history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.identity import KEY_COLUMNS, normalized_key_columns
from farehouse.operators.cleaning import rejected_rows, unseen_trips, valid_rows
from farehouse.operators.conform import cast_columns
from farehouse.operators.frames import union_all
from farehouse.operators.rules import DEFAULT_POLICY, Policy, Rule
from farehouse.parallel import run_in_parallel
from farehouse.plans.quarantine import make_stream_reject_writer
from farehouse.schema import BATCH_ID, FIXED_TYPES, KEY, MONTH, TIME_COLUMNS
from farehouse.sources.columns import ExtraColumnRegistry
from farehouse.sources.lake import Lake
from farehouse.sources.tables import PartitionedTable
from farehouse.streaming.feed import TripFeed
from farehouse.streaming.seen import Arrivals

HORIZON_DAYS = 14
TOO_LATE = "too_late"

_JOB = "unique_trips"


def with_lateness_rule(
    policy: Policy, horizon_days: int, high_watermark: date | None
) -> Policy:
    """Add a rule rejecting pickups over `horizon_days` before `high_watermark` or `file_month`."""
    as_of_sql = (
        f"greatest(file_month, DATE '{high_watermark}')"
        if high_watermark
        else "file_month"
    )
    predicate = f"(pickup_date >= date_sub({as_of_sql}, {horizon_days})) IS NOT FALSE"
    return policy.with_rule(Rule(TOO_LATE, predicate))


def deduplicate_feed(
    feed: TripFeed,
    lake: Lake,
    horizon_days: int = HORIZON_DAYS,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Append the first occurrence of each trip within the lateness horizon to `unique_trips`.

    The high watermark (`clock`) is the latest delivery month seen. It is stored with each batch,
    so replays are deterministic, and a bad pickup timestamp cannot advance it. Rows picked up more
    than `horizon_days` before it are quarantined as `too_late`, never dropped.

    Duplicates share a pickup time, so each batch is compared only with stored trips from the same
    dates, and keys older than the horizon are never read again.
    """
    output = unique_trips(lake)
    registry = ExtraColumnRegistry(output, lake.root / "live/unique_trips_columns")
    watermarks = lake.partitioned(
        "live/unique_trips_clock", {"clock": "date"}, by=BATCH_ID
    )
    write_rejects = make_stream_reject_writer(lake, _JOB)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        lake.recover()
        output.recover()
        registry.finish_widening()
        registry.adopt(dict(batch_df.dtypes))
        batch_df = cast_columns(batch_df, registry.read())
        previous_df = watermarks.read(
            [p for p in watermarks.partitions() if p < batch_id][-1:]
        )
        watermark = previous_df.agg(F.max("clock")).first()[0]
        batch_policy = with_lateness_rule(policy, horizon_days, watermark)
        latest_df = batch_df.agg(
            F.greatest(F.max("file_month"), F.lit(watermark)).alias("clock")
        )
        batch, *_ = run_in_parallel(
            lake.spark,
            lambda: Arrivals(valid_rows(batch_df, batch_policy)),
            lambda: write_rejects(batch_id, rejected_rows(batch_df, batch_policy)),
            lambda: watermarks.put_partition(batch_id, latest_df),
        )
        candidates_df = batch.possible_twins(output)
        history_df = candidates_df.filter(F.col(BATCH_ID) != batch_id)
        removed_repeats(lake).put_partition(
            batch_id, _count_duplicates(batch.valid, history_df)
        )
        new_df = unseen_trips(batch.valid, candidates_df, settle_ties=True)
        batch.remember(output, new_df.withColumn(BATCH_ID, F.lit(batch_id)))

    return feed.start(lake, _JOB, process_batch, registry)


def unique_trips(lake: Lake) -> PartitionedTable:
    """Return the output table of `deduplicate_feed`, which includes each trip's batch ID."""
    columns = {KEY: "string", **FIXED_TYPES, **TIME_COLUMNS, BATCH_ID: "string"}
    return lake.partitioned("live/unique_trips", columns)


def removed_repeats(lake: Lake) -> PartitionedTable:
    """Return the table counting duplicates `deduplicate_feed` removed by batch and pickup month."""
    columns = {MONTH: "string", "duplicate_rows": "bigint"}
    return lake.partitioned("live/removed_repeats", columns, by=BATCH_ID)


def _count_duplicates(valid_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count duplicates per pickup month, both within the batch and against earlier batches."""
    keys_df = union_all(df.select(*KEY_COLUMNS, MONTH) for df in (valid_df, history_df))
    key_counts_df = keys_df.groupBy(*normalized_key_columns(), MONTH).count()
    return key_counts_df.groupBy(MONTH).agg(
        F.sum(F.col("count") - 1).alias("duplicate_rows")
    )
