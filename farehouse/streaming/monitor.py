"""Monitor a feed's data quality by quarantining invalid rows and counting validation outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.cleaning import rejected_rows, with_time_columns
from farehouse.operators.rules import IN_DELIVERY_MONTH, DEFAULT_POLICY, Policy
from farehouse.plans.quarantine import make_stream_reject_writer
from farehouse.schema import BATCH_ID
from farehouse.sources.lake import Lake
from farehouse.sources.tables import PartitionedTable
from farehouse.streaming.feed import TripFeed

ACCEPTED = "accepted"

MONITORED_POLICY = DEFAULT_POLICY.with_rule(IN_DELIVERY_MONTH)

_COUNT_COLUMNS = {"file_month": "date", "outcome": "string", "row_count": "bigint"}


def route_rejects(
    feed: TripFeed, lake: Lake, policy: Policy = MONITORED_POLICY
) -> StreamingQuery:
    """Quarantine each rejected row once, with its first failed rule as `outcome`."""
    write_rejects = make_stream_reject_writer(lake, "rejects")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        rejected_df = rejected_rows(batch_df, policy).withColumn(
            "outcome", policy.first_fault()
        )
        lake.recover()
        write_rejects(batch_id, rejected_df)

    return feed.start(lake, "rejects", process_batch, lake.extra_columns)


def count_outcomes(
    feed: TripFeed, lake: Lake, policy: Policy = MONITORED_POLICY
) -> StreamingQuery:
    """Start a stream that updates `outcome_counts`, writing running totals under each batch ID."""
    outcome = F.coalesce(policy.first_fault(), F.lit(ACCEPTED)).alias("outcome")
    table = _get_outcome_counts_table(lake)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        previous_df = table.read([p for p in table.partitions() if p < batch_id][-1:])
        new_df = with_time_columns(batch_df).select("file_month", outcome, F.lit(1))
        grouped = (
            previous_df.select(*_COUNT_COLUMNS)
            .union(new_df)
            .groupBy("file_month", "outcome")
        )
        counts_df = grouped.agg(F.sum("row_count").alias("row_count"))
        table.replace_partitions(counts_df.withColumn(BATCH_ID, F.lit(batch_id)))

    return feed.start(lake, "outcome_counts", process_batch)


def outcome_counts(lake: Lake) -> DataFrame:
    """Return running row counts by delivery month and outcome (`accepted` or first failed rule)."""
    table = _get_outcome_counts_table(lake)
    return table.read(table.partitions()[-1:]).select(*_COUNT_COLUMNS)


def _get_outcome_counts_table(lake: Lake) -> PartitionedTable:
    return lake.partitioned("live/outcome_counts", _COUNT_COLUMNS, by=BATCH_ID)
