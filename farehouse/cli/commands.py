"""Subcommand handlers. The CLI prints or writes any DataFrame that a handler returns."""

from pyspark.sql import DataFrame

from farehouse.cli import catalog
from farehouse.cli.request import Request
from farehouse.models.demand import forecast_week
from farehouse.operators.frames import create_empty_df
from farehouse.plans import load as loads
from farehouse.plans.compaction import compact_silver
from farehouse.plans.gold import rebuild_gold, refresh_gold
from farehouse.plans.ledger import Ledger
from farehouse.plans.merge import merge_batch
from farehouse.plans.replay import replay_quarantine
from farehouse.plans.star import StarSchema
from farehouse.plans.warehouse import load_warehouse, warehouse_totals
from farehouse.plans.withdrawal import withdraw_delivery
from farehouse.plans.zones import ingest_zone_lines, restate_boroughs
from farehouse.reports.marts import preview
from farehouse.reports.star import fact_trip
from farehouse.schema import FIXED_TYPES, MONTH, ZONE_ID
from farehouse.sources.zone_csv import read_zone_lines


def manifest(ctx: Request) -> DataFrame:
    """Count the rows, files and bytes in a landing directory."""
    return ctx.landing.manifest()


def inspect(ctx: Request) -> DataFrame:
    """Audit the landing files without loading them."""
    return catalog.INSPECTIONS[ctx.options.name](ctx)


def compare(ctx: Request) -> DataFrame:
    """Compare the landing files with the Silver table, or score them with a model trained on it."""
    return catalog.COMPARISONS[ctx.options.name](ctx)


def load(ctx: Request) -> DataFrame:
    """Load all landing files as one batch, overwriting every month that it has trips for."""
    options = ctx.options
    load_result = loads.load_folder(
        ctx.spark,
        options.landing,
        options.lake,
        ctx.zone_csv,
        ctx.policy,
        gold_history=options.gold_history,
    )
    for mart in (load_result.lake.daily_metrics, load_result.lake.tip_rates):
        preview(mart.read(), mart.sorted_by).show()
    return load_result.files.orderBy("file_path")


def load_month(ctx: Request) -> None:
    """Overwrite one month from its delivery, quarantine out-of-month rows, and refresh Gold."""
    month = ctx.options.month
    raw_df = ctx.landing.read_month(month)
    batch = loads.load_month(ctx.lake, raw_df, ctx.zones, month, ctx.policy)
    refresh_gold(ctx.lake, batch)


def backfill(ctx: Request) -> None:
    """Rebuild one month from all deliveries and refresh Gold."""
    month = ctx.options.month
    batch = loads.backfill_month(ctx.lake, ctx.raw, ctx.zones, month, ctx.policy)
    refresh_gold(ctx.lake, batch)


def merge(ctx: Request) -> DataFrame:
    """Upsert all landing files into Silver by key and refresh Gold."""
    batch_id = ctx.options.batch_id
    merge_result = merge_batch(ctx.lake, ctx.raw, ctx.zones, batch_id, ctx.policy)
    refresh_gold(ctx.lake, merge_result.batch)
    return merge_result.monthly_counts()


def load_new(ctx: Request) -> DataFrame:
    """Incrementally merge deliveries not yet recorded in the ledger and refresh Gold."""
    ledger = Ledger(ctx.lake)
    ledger.load_new(ctx.landing, ctx.zones, ctx.policy, refresh=refresh_gold)
    return ledger.read().drop("files").orderBy("run_no", "file_month")


def warehouse(ctx: Request) -> DataFrame:
    """Load new deliveries into Silver, both marts and the star schema, and validate the result."""
    options = ctx.options
    load_warehouse(ctx.spark, options.landing, options.lake, ctx.zone_csv, ctx.policy)
    return warehouse_totals(ctx.lake).orderBy(MONTH)


def withdraw(ctx: Request) -> DataFrame:
    """Roll back a month's delivery in every layer, restoring the trips that it replaced."""
    month, landing = ctx.options.month, ctx.landing
    prior_deliveries = [
        d for d in landing.deliveries() if d.month is None or d.month < month
    ]
    raw_df = (
        landing.read(prior_deliveries)
        if prior_deliveries
        else create_empty_df(ctx.spark, FIXED_TYPES)
    )
    impact_df = withdraw_delivery(ctx.lake, raw_df, ctx.zones, month, ctx.policy)
    return impact_df.orderBy("pickup_date")


def stream(ctx: Request) -> None:
    """Run a streaming job on the files that it has not yet processed."""
    catalog.STREAMS[ctx.options.name](ctx).awaitTermination()


def replay(ctx: Request) -> DataFrame:
    """Move quarantined rows that pass the given rules into Silver and refresh Gold."""
    merge_result = replay_quarantine(ctx.lake, ctx.zones, ctx.policy, refresh_gold)
    return merge_result.monthly_counts()


def ingest_zones(ctx: Request) -> DataFrame:
    """Store a hand-edited lookup's valid and invalid lines separately and report their status."""
    lines_df = read_zone_lines(ctx.spark, ctx.zone_csv)
    return ingest_zone_lines(ctx.lake, lines_df).orderBy("line_no")


def check_zones(ctx: Request) -> DataFrame:
    """Report data quality issues in a zone lookup and the Silver trips that they affect."""
    return catalog.ZONE_CHECKS[ctx.options.name](ctx)


def restate(ctx: Request) -> DataFrame:
    """Apply a revised zone lookup to the Silver table and the tip mart."""
    return restate_boroughs(ctx.lake, ctx.zone_rows)


def compact(ctx: Request) -> DataFrame:
    """Compact the Silver month partitions that have too many files."""
    target_mb = ctx.options.target_mb
    return compact_silver(
        ctx.lake, None if target_mb is None else target_mb * 1024 * 1024
    )


def gold(ctx: Request) -> None:
    """Rebuild both marts from the full Silver table."""
    rebuild_gold(ctx.lake)


def star(ctx: Request) -> None:
    """Publish the star schema from the Silver table, or refresh selected months."""
    ctx.lake.recover()
    star_schema = StarSchema(ctx.lake)
    fact_df = fact_trip(ctx.silver)
    if ctx.options.months:
        star_schema.refresh(fact_df, ctx.zones, covering=ctx.options.months)
    else:
        star_schema.publish(fact_df, ctx.zones.zones)


def report(ctx: Request) -> DataFrame:
    """Run a report on the lake tables."""
    return catalog.REPORTS[ctx.options.name](ctx)


def forecast(ctx: Request) -> DataFrame:
    """Forecast a week's hourly pickups per zone from the preceding weeks in Silver."""
    options = ctx.options
    history_df = ctx.lake.silver.read()
    forecast_df = forecast_week(
        history_df, ctx.zones, options.week, max_trend=options.max_trend
    )
    return forecast_df.orderBy(ZONE_ID, "hour_start")


def sql(ctx: Request) -> DataFrame:
    """Run Spark SQL on the quarantine, silver, daily_metrics and tip_rates views."""
    ctx.lake.register_views()
    return ctx.spark.sql(ctx.options.query)
