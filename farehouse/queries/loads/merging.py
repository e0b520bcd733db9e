"""Jobs that apply row-level changes to Silver and report the resulting table state."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum
from farehouse.operators.cleaning import rejected_rows, with_time_columns
from farehouse.operators.frames import count_by, align_counts, union_all
from farehouse.operators.rules import (
    PAYMENT_RULE,
    PAYMENT_CODES,
    DEFAULT_POLICY,
    one_of,
)
from farehouse.plans import gold
from farehouse.plans.ledger import Ledger
from farehouse.plans.load import load_months
from farehouse.plans.merge import (
    ACTION,
    MergeResult,
    OnMatch,
    merge_batch,
    silver_with_actions,
)
from farehouse.plans.quarantine import replace_quarantine
from farehouse.plans.replay import replay_quarantine
from farehouse.plans.warehouse import load_warehouse, warehouse_totals
from farehouse.plans.withdrawal import withdraw_delivery
from farehouse.plans.zones import restate_boroughs
from farehouse.quality.layers import monthly_layer_counts
from farehouse.quality.reconcile import reconcile_daily_metrics
from farehouse.queries.dataset import APRIL, HISTORY, MAY, Dataset
from farehouse.reports.revenue import monthly_totals
from farehouse.schema import KEY, MONTH, REQUIRED_COLUMNS
from farehouse.sources.lake import Lake
from farehouse.sources.scratch import stash
from farehouse.sources.zone_csv import write_zones

NEW_PAYMENT_CODE = 9
WITHDRAWN_DELIVERY = date(2024, 3, 1)


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert April into history and label each Silver trip `inserted`, `replaced` or `kept`."""
    data = Dataset(spark, folder)
    lake = data.lake_with_silver(data.history)
    merge_result = merge_batch(lake, data.april, data.zones, batch_id=APRIL)
    return silver_with_actions(lake, merge_result).select(
        KEY, *REQUIRED_COLUMNS, MONTH, ACTION
    )


def drifted_delivery_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert May (changed types, new cordon fee column) into April and return monthly totals."""
    data = Dataset(spark, folder)
    lake = data.lake_with_silver(data.april)
    merge_result = merge_batch(lake, data.table(MAY), data.zones, batch_id=MAY)
    silver = lake.silver.read(columns={"cordon_fee": "double"})
    totals = monthly_totals(
        silver, total_fare="fare_amount", total_cordon_fee="cordon_fee"
    )
    count_columns = ["inserted_rows", "replaced_rows"]
    return (
        totals.join(merge_result.monthly_counts(), MONTH, "left")
        .fillna(0, count_columns)
        .select(MONTH, "row_count", *count_columns, "total_fare", "total_cordon_fee")
    )


def open_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge May into April with schema evolution and return each trip's extra columns.

    May widens the type of one column and adds another.
    """
    data = Dataset(spark, folder)
    extra_columns = (
        "passenger_count",
        "rate_code",
        "store_and_fwd_flag",
        "airport_fee",
        "cordon_fee",
    )
    lake = data.new_lake()
    policy = replace(DEFAULT_POLICY, tie_breakers=extra_columns)
    for table in (APRIL, MAY):
        merge_batch(lake, data.table(table), data.zones, table, policy)
    return lake.full_silver().select(KEY, *extra_columns)


def scheduled_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load history, April and May in turn; return monthly totals per layer after each run."""
    data = Dataset(spark, folder)
    landing = data.new_landing()
    lake = data.new_lake()
    write_zones(data.table("zones"), landing.zone_csv)
    snapshots = []
    for run_no, table in enumerate((HISTORY, APRIL, MAY), 1):
        landing.receive(data.table(table), source=table)
        load_warehouse(spark, landing.location, lake.root)
        snapshots.append(
            stash(warehouse_totals(lake).selectExpr(f"{run_no} AS run_no", "*"))
        )
    return union_all(snapshots)


def delivery_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back `WITHDRAWN_DELIVERY` and report the changes and resulting layer totals by date."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    merge_batch(
        lake, data.combined, data.zones, "all", on_match=OnMatch.LATEST_DELIVERY
    )
    gold.rebuild_gold(lake)
    change_counts = withdraw_delivery(
        lake, data.combined, data.zones, WITHDRAWN_DELIVERY
    )
    silver_by_date = lake.silver.read().groupBy("pickup_date")
    return align_counts(
        "pickup_date",
        with_time_columns(data.combined).select("pickup_date").distinct(),
        change_counts,
        silver_by_date.agg(
            F.count("*").alias("silver_rows"),
            exact_sum("fare_amount").alias("total_fare"),
        ),
        lake.daily_metrics.read().selectExpr(
            "pickup_date", "total_trips AS gold_trips"
        ),
        count_by(lake.quarantine.read(), "pickup_date", "quarantine_rows"),
    )


def new_deliveries_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load ledger after three incremental runs: history, April, then no new files."""
    data = Dataset(spark, folder)
    landing = data.new_landing()
    ledger = Ledger(data.new_lake())
    landing.receive(data.history, source=HISTORY)
    ledger.load_new(landing, data.zones, run_no=1)
    landing.receive(data.april, source=APRIL)
    ledger.load_new(landing, data.zones, run_no=2)
    ledger.load_new(landing, data.zones, run_no=3)
    return ledger.read().select(
        "run_no",
        "file_month",
        "bronze_rows",
        "rejected_rows",
        "inserted_rows",
        "replaced_rows",
    )


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge April and recompute only the daily mart's affected dates, flagged as `refreshed`."""
    data = Dataset(spark, folder)
    lake = data.lake_with_silver(data.history)
    gold.rebuild_daily_metrics(lake)
    batch = merge_batch(lake, data.april, data.zones, batch_id=APRIL).batch
    gold.refresh_daily_metrics(lake, batch)
    return lake.daily_metrics.read().withColumn("refreshed", batch.touches_date())


def tip_rates_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge April and refresh the tip mart, rereading only the affected months."""
    data = Dataset(spark, folder)
    lake = data.lake_with_silver(data.history)
    gold.rebuild_tip_rates(lake)
    gold.refresh_tip_rates(
        lake, merge_batch(lake, data.april, data.zones, batch_id=APRIL).batch
    )
    return lake.tip_rates.read()


def gold_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Merge April without refreshing Gold, then reconcile the stale daily mart against Silver."""
    data = Dataset(spark, folder)
    lake = data.lake_with_silver(data.history)
    gold.rebuild_daily_metrics(lake)
    merge_batch(lake, data.april, data.zones, batch_id=APRIL)
    return reconcile_daily_metrics(lake.daily_metrics.read(), lake.silver.read())


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the quarantine with `NEW_PAYMENT_CODE` allowed and return monthly row counts."""
    data = Dataset(spark, folder)
    lake = data.lake_with_silver(data.history)
    replace_quarantine(lake, rejected_rows(data.history))
    constraint = one_of("payment_type", [*PAYMENT_CODES, NEW_PAYMENT_CODE])
    policy = DEFAULT_POLICY.amended(PAYMENT_RULE.name, constraint)
    return _summarize_replay(lake, replay_quarantine(lake, data.zones, policy))


def stray_release(spark: SparkSession, folder: str) -> DataFrame:
    """Replay out-of-month rows quarantined by `load_months` and return monthly row counts."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    load_months(lake, data.deliveries(), data.zones)
    return _summarize_replay(lake, replay_quarantine(lake, data.zones, DEFAULT_POLICY))


def zone_revision_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate history with the revised lookup; return trips and revenue by old and new borough."""
    data = Dataset(spark, folder)
    return restate_boroughs(
        data.lake_with_silver(data.history), data.table("zones_revised")
    )


def _summarize_replay(lake: Lake, replay_result: MergeResult) -> DataFrame:
    replay_counts = replay_result.monthly_counts().select(
        MONTH, F.col("valid_rows").alias("released_rows"), "inserted_rows"
    )
    return align_counts(
        MONTH, replay_counts, monthly_layer_counts(lake).drop("gold_trips")
    )
