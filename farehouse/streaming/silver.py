"""Incrementally update Silver, the quarantine and the Gold marts from a feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.rules import DEFAULT_POLICY, Policy
from farehouse.operators.zones import ZoneLookup
from farehouse.plans.gold import MartRefresh
from farehouse.plans.merge import OnMatch, apply_merge, plan_merge, ingest_batch
from farehouse.plans.quarantine import make_stream_reject_writer
from farehouse.sources.lake import Lake
from farehouse.streaming.feed import TripFeed


def ingest_silver(
    feed: TripFeed,
    lake: Lake,
    zones: ZoneLookup,
    policy: Policy = DEFAULT_POLICY,
    refresh: MartRefresh | None = None,
) -> StreamingQuery:
    """Quarantine each micro-batch's rejects, upsert the rest into Silver and `refresh` a mart.

    Each trip keeps the record from its latest delivery, so the result is independent of arrival
    order and batching, and there is no lateness cutoff. Replaying a batch changes no rows.
    Silver's schema evolves as needed: new columns are added and existing types are widened.
    """
    write_rejects = make_stream_reject_writer(lake, "silver")
    on_match = OnMatch.LATEST_DELIVERY

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch = ingest_batch(
            lake, batch_df, zones, batch_id, policy, on_match, write_rejects
        )
        apply_merge(lake, plan_merge(lake, batch, on_match))
        if refresh:
            refresh(lake, batch)

    return feed.start(lake, "silver", process_batch, lake.extra_columns)
