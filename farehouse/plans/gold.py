"""Keep the two Gold marts in sync with the Silver table.

Each Silver month is scanned once to compute and persist its `hourly_totals`. Both marts derive
from those totals, so a mart that spans all months does not need to rescan unchanged months.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import in_months, month_label
from farehouse.operators.cleaning import collect_pickup_months
from farehouse.parallel import run_in_parallel
from farehouse.plans.batch import Batch
from farehouse.reports import marts
from farehouse.schema import BOROUGH, MONTH
from farehouse.sources.lake import Lake
from farehouse.sources.tables import PartitionedTable

MartRefresh = Callable[[Lake, Batch], None]
"""Callback that refreshes a mart after a batch is written to Silver. Must be idempotent."""

_TOTAL_COLUMNS = {
    "pickup_date": "date",
    BOROUGH: "string",
    "pickup_hour": "int",
    "total_trips": "bigint",
    **dict.fromkeys(marts.SUMMED_AMOUNTS, "double"),
}


def rebuild_gold(lake: Lake, months: Collection[str] | None = None) -> None:
    """Overwrite both marts with aggregates of the given Silver months (default: all)."""
    lake.recover()
    _publish_marts(lake, _recompute_totals(lake, months).read(months))


def rebuild_daily_metrics(lake: Lake, months: Collection[str] | None = None) -> None:
    """Overwrite the daily mart with metrics for the given Silver months (default: all)."""
    lake.recover()
    lake.daily_metrics.replace(marts.daily_metrics(lake.silver.read(months)))


def rebuild_tip_rates(lake: Lake, months: Collection[str] | None = None) -> None:
    """Overwrite the tip mart with rates for the given Silver months (default: all)."""
    lake.recover()
    lake.tip_rates.replace(
        marts.tip_rates_from_totals(_recompute_totals(lake, months).read(months))
    )


def get_gold_trip_count(lake: Lake, months: Collection[str]) -> int:
    """Return the Silver trip count for the given months, as of the last refresh of both marts."""
    return (
        _get_totals_table(lake)
        .read(months)
        .agg(F.zeroifnull(F.sum("total_trips")))
        .first()[0]
    )


def refresh_gold(lake: Lake, batch: Batch) -> None:
    """Refresh both marts after a batch is written to Silver."""
    refresh_months(lake, batch.months)


def refresh_months(lake: Lake, changed_months: Collection[str]) -> None:
    """Incrementally refresh both marts to cover all of Silver, reading only changed months."""
    lake.recover()
    _publish_marts(lake, _refresh_totals(lake, changed_months))


def refresh_daily_metrics(lake: Lake, batch: Batch) -> None:
    """Recompute daily metrics for a loaded batch's pickup dates, preserving the other dates.

    Reads only the batch's Silver months and any Silver month missing entirely from the mart.
    """
    lake.recover()
    mart = lake.daily_metrics.read()
    mart_months = collect_pickup_months(
        mart.withColumn(MONTH, month_label("pickup_date"))
    )
    missing_months = set(lake.silver.partitions()).difference(mart_months)
    is_stale = batch.touches_date() | in_months("pickup_date", sorted(missing_months))
    trips = lake.silver.read(missing_months.union(batch.months)).filter(is_stale)
    lake.daily_metrics.rewrite(
        mart.filter(~is_stale).unionByName(marts.daily_metrics(trips))
    )


def refresh_tip_rates(lake: Lake, batch: Batch) -> None:
    """Incrementally refresh the tip mart to cover all of Silver, reading only changed months."""
    lake.recover()
    lake.tip_rates.replace(
        marts.tip_rates_from_totals(_refresh_totals(lake, batch.months))
    )


def find_stale_tip_rates(lake: Lake) -> DataFrame:
    """Return the symmetric difference of the tip mart and the rates from Silver's stored totals."""
    expected = marts.tip_rates_from_totals(
        _get_totals_table(lake).read(lake.silver.partitions())
    )
    combined = expected.unionByName(lake.tip_rates.read())
    return (
        combined.groupBy(*combined.columns).count().filter("count != 2").drop("count")
    )


def _publish_marts(lake: Lake, totals: DataFrame) -> None:
    run_in_parallel(
        lake.spark,
        lambda: lake.daily_metrics.replace(marts.daily_metrics_from_totals(totals)),
        lambda: lake.tip_rates.replace(marts.tip_rates_from_totals(totals)),
    )


def _refresh_totals(lake: Lake, changed_months: Collection[str]) -> DataFrame:
    """Recompute totals for changed and missing months, and return the totals for all of Silver."""
    silver_months = set(lake.silver.partitions())
    missing_months = silver_months - set(_get_totals_table(lake).partitions())
    return _recompute_totals(lake, missing_months.union(changed_months)).read(
        silver_months
    )


def _recompute_totals(lake: Lake, months: Collection[str] | None) -> PartitionedTable:
    totals = _get_totals_table(lake)
    months_to_overwrite = totals.partitions() if months is None else months
    totals.replace_partitions(
        marts.hourly_totals(lake.silver.read(months)), covering=months_to_overwrite
    )
    return totals


def _get_totals_table(lake: Lake) -> PartitionedTable:
    return lake.partitioned("gold/hourly_totals", _TOTAL_COLUMNS)
