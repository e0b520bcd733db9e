"""Reprocess quarantined rows after a rule change, releasing those that now pass validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.cleaning import rejected_rows
from farehouse.operators.rules import Policy
from farehouse.operators.zones import ZoneLookup
from farehouse.plans.gold import MartRefresh
from farehouse.plans.intake import validate_batch, recover_and_conform
from farehouse.plans.merge import MergeResult, OnMatch, apply_merge, plan_merge
from farehouse.schema import BATCH_ID, TIME_COLUMNS, VALIDATION_RESULT_COLUMNS
from farehouse.sources.lake import Lake


def replay_quarantine(
    lake: Lake, zones: ZoneLookup, policy: Policy, refresh: MartRefresh | None = None
) -> MergeResult:
    """Move the quarantined rows that `policy` accepts into Silver, without reading raw files.

    Rows go through the usual deduplication and quality gates, and never replace an existing trip.
    They are deleted from the quarantine last, so an interrupted replay loses no data. The valid
    rows of the result's batch are the released rows. Rows quarantined as `out_of_month` by a
    monthly load are also released, unless a rule in `policy` rejects them.
    """
    lake.recover()
    quarantined = lake.quarantine.read_widened()
    conformed = recover_and_conform(
        lake, quarantined.drop(BATCH_ID, *VALIDATION_RESULT_COLUMNS, *TIME_COLUMNS)
    )
    result = apply_merge(
        lake, plan_merge(lake, validate_batch(conformed, zones, policy), OnMatch.KEEP)
    )
    if refresh:
        refresh(lake, result.batch)
    _remove_released(lake, quarantined, policy)
    return result


def _remove_released(lake: Lake, quarantined: DataFrame, policy: Policy) -> None:
    """Rewrite affected quarantine partitions without released rows, updating rejection reasons."""
    affected_batches = (
        quarantined.groupBy(BATCH_ID)
        .agg(F.count_if(policy.rejects()).alias("staying"), F.count("*").alias("held"))
        .filter("staying < held")
        .collect()
    )
    if partially_released_ids := [
        row[BATCH_ID] for row in affected_batches if row.staying
    ]:
        lake.quarantine.rewrite(
            rejected_rows(
                quarantined.filter(F.col(BATCH_ID).isin(partially_released_ids)), policy
            )
        )
    for row in affected_batches:
        if not row.staying:
            lake.quarantine.put_partition(
                row[BATCH_ID], rejected_rows(quarantined.limit(0), policy)
            )
