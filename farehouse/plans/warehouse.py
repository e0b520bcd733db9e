"""Resumable pipeline that loads new deliveries through every layer, up to the star schema."""

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum
from farehouse.functions.clock import month_label
from farehouse.operators.frames import count_by, align_counts, union_all
from farehouse.operators.gates import DataQualityError
from farehouse.operators.rules import DEFAULT_POLICY, Policy
from farehouse.operators.zones import ZoneLookup
from farehouse.parallel import run_in_parallel
from farehouse.plans.gold import refresh_months, find_stale_tip_rates
from farehouse.plans.ledger import Ledger
from farehouse.plans.star import StarSchema
from farehouse.reports.star import fact_trip
from farehouse.schema import BATCH_ID, MONTH
from farehouse.sources.lake import Lake
from farehouse.sources.landing import Landing
from farehouse.sources.zone_csv import read_zones


def load_warehouse(
    spark: SparkSession,
    input_folder: str | os.PathLike,
    output_folder: str | os.PathLike,
    zone_csv: str | os.PathLike | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> list[str]:
    """Merge deliveries not yet in the ledger, then publish and return the affected months.

    Gold and the star schema are refreshed once per run and then verified. Deliveries are marked as
    published only after verification, so a run that stops after Silver is completed by the next
    one. Nothing is written if there are no new or unpublished deliveries.
    """
    landing = Landing(spark, input_folder)
    lake = Lake(spark, output_folder)
    zones = ZoneLookup(read_zones(spark, zone_csv or landing.zone_csv))
    ledger = Ledger(lake)
    ledger.load_new(landing, zones, policy)

    published = lake.table(
        "ledger/published", {BATCH_ID: "string"}, sorted_by=[BATCH_ID]
    )
    pending = (
        ledger.read()
        .join(published.read(), BATCH_ID, "left_anti")
        .select("months")
        .collect()
    )
    months = sorted({month for entry in pending for month in entry.months})
    if pending:
        star = StarSchema(lake)
        unpublished_months = set(lake.silver.partitions()) - set(
            star.fact_trip.partitions()
        )
        stale = unpublished_months.union(months)
        run_in_parallel(
            spark,
            lambda: refresh_months(lake, months),
            lambda: star.refresh(
                fact_trip(lake.silver.read(stale)), zones, covering=stale
            ),
        )
        verify_warehouse(lake, stale)
        published.replace(ledger.read().select(BATCH_ID))
    return months


def verify_warehouse(lake: Lake, months: Collection[str]) -> None:
    """Reconcile the marts and fact table with Silver, and check the fact table's foreign keys.

    Raises `DataQualityError` if any check fails.
    """
    star = StarSchema(lake)
    mart = lake.daily_metrics.read().filter(
        month_label("pickup_date").isin(list(months))
    )
    metrics = F.count("*").alias("total_trips"), exact_sum("total_amount").alias(
        "total_revenue"
    )
    layers = [
        lake.silver.read(months).groupBy("pickup_date").agg(*metrics),
        star.fact_trip.read(months)
        .groupBy(F.expr("pickup_date_id AS pickup_date"))
        .agg(*metrics),
        mart.drop("avg_fare_per_mile"),
    ]
    layer_counts = (
        union_all(layers).groupBy("pickup_date", "total_trips", "total_revenue").count()
    )
    mismatches = (
        layer_counts.filter(F.col("count") != len(layers))
        .select("pickup_date")
        .distinct()
    )
    mismatch_count, stale_rate_count, _ = run_in_parallel(
        lake.spark,
        mismatches.count,
        find_stale_tip_rates(lake).count,
        lambda: star.check_foreign_keys(months),
    )
    if mismatch_count or stale_rate_count:
        raise DataQualityError("layers_agree", mismatch_count + stale_rate_count)


def warehouse_totals(lake: Lake) -> DataFrame:
    """Return each layer's row counts and amounts per pickup month, with 0 for missing months."""
    facts = StarSchema(lake).fact_trip.read().groupBy(MONTH)
    gold = lake.daily_metrics.read().groupBy(month_label("pickup_date").alias(MONTH))
    return align_counts(
        MONTH,
        count_by(lake.quarantine.read(), MONTH, "quarantine_rows"),
        count_by(lake.silver.read(), MONTH, "silver_rows"),
        facts.agg(
            F.count("*").alias("fact_rows"), exact_sum("fare_amount").alias("fact_fare")
        ),
        gold.agg(
            F.sum("total_trips").alias("gold_trips"),
            exact_sum("total_revenue").alias("gold_revenue"),
        ),
    )
