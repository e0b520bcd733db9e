"""Roll back a bad delivery from the lake."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import month_label
from farehouse.functions.identity import KEY_COLUMNS
from farehouse.operators.cleaning import semi_join_trips, collect_pickup_months
from farehouse.operators.conform import cast_and_fill_columns
from farehouse.operators.frames import broadcast_if_small, count_by, align_counts
from farehouse.operators.rules import DEFAULT_POLICY, Policy
from farehouse.operators.zones import ZoneLookup
from farehouse.plans.gold import refresh_months
from farehouse.plans.intake import validate_batch, recover_and_conform
from farehouse.plans.quarantine import remove_delivery_rejects
from farehouse.plans.star import StarSchema
from farehouse.reports.star import fact_trip
from farehouse.schema import FIXED_TYPES, MONTH, PICKUP
from farehouse.sources.lake import Lake
from farehouse.sources.scratch import stash
from farehouse.sources.tables import PartitionedTable

_EFFECT_COLUMNS = {
    "pickup_date": "date",
    "removed_trips": "bigint",
    "restored_trips": "bigint",
}


def withdraw_delivery(
    lake: Lake,
    raw: DataFrame,
    zones: ZoneLookup,
    month: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Roll back the delivery for `month` and return `removed_trips` and `restored_trips` by date.

    Deletes its rejects from quarantine and its trips from Silver. Trips that it overwrote are
    restored from the most recent earlier delivery in `raw`. Both marts are refreshed, as is the
    star schema if it exists. Month partitions with none of its trips are not rewritten.

    The effects are recorded before Silver is modified, so a retried or resumed run can determine
    which Gold months to refresh even if the trips have already been deleted.
    """
    month = month.replace(day=1)
    raw = recover_and_conform(lake, raw)
    is_withdrawn = F.col("file_month").eqNullSafe(month)
    withdrawn = lake.silver.read(columns=FIXED_TYPES).filter(is_withdrawn)
    if month_counts := dict(withdrawn.groupBy(MONTH).count().collect()):
        keys = broadcast_if_small(
            withdrawn.select(*KEY_COLUMNS), sum(month_counts.values())
        )
        earlier_rows = raw.filter(
            _active_earlier_delivery_filter(lake, month)
            & month_label(PICKUP).isin(list(month_counts))
        )
        prior_versions = stash(semi_join_trips(earlier_rows, keys))
        restored = validate_batch(
            prior_versions, zones, policy, latest_delivery_first=True
        ).trips()
        _get_withdrawals_table(lake).put_partition(
            f"{month:%Y-%m}", _count_withdrawal_effects(withdrawn, restored)
        )
        lake.extra_columns.adopt(dict(prior_versions.dtypes))
        stored = cast_and_fill_columns(lake.full_silver(month_counts), FIXED_TYPES)
        retained = stored.filter(~is_withdrawn)
        to_delete = stored.filter(is_withdrawn)
        lake.silver.exchange(month_counts, retained, to_delete, restored)

    effects = (
        _get_withdrawals_table(lake).read([f"{month:%Y-%m}"]).select(*_EFFECT_COLUMNS)
    )
    changed_months = collect_pickup_months(
        effects.withColumn(MONTH, month_label("pickup_date"))
    )
    remove_delivery_rejects(lake, [month])
    refresh_months(lake, changed_months)
    if (star := StarSchema(lake)).fact_trip.exists():
        star.refresh(
            fact_trip(lake.silver.read(changed_months)), zones, covering=changed_months
        )
    return effects


def _active_earlier_delivery_filter(lake: Lake, month: date) -> Column:
    """Build a filter for rows from earlier deliveries, excluding any withdrawn and not reloaded."""
    withdrawn = _get_withdrawals_table(lake).partitions()
    excluded_months = {date.fromisoformat(f"{label}-01") for label in withdrawn} - {
        month
    }
    if excluded_months:
        loaded_months = (
            lake.silver.read(columns=FIXED_TYPES).select("file_month").distinct()
        )
        excluded_months -= {file_month for (file_month,) in loaded_months.collect()}
    file_month = F.col("file_month")
    return file_month.isNull() | (
        (file_month < month) & ~file_month.isin(list(excluded_months))
    )


def _count_withdrawal_effects(withdrawn: DataFrame, restored: DataFrame) -> DataFrame:
    counts = align_counts(
        "pickup_date",
        count_by(withdrawn, "pickup_date", "withdrawn"),
        count_by(restored, "pickup_date", "restored_trips"),
    )
    effects = counts.withColumn("removed_trips", F.expr("withdrawn - restored_trips"))
    return effects.select(*_EFFECT_COLUMNS)


def _get_withdrawals_table(lake: Lake) -> PartitionedTable:
    return lake.partitioned("ledger/withdrawals", _EFFECT_COLUMNS, by="delivery")
