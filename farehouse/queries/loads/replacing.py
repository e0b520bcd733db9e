"""Jobs that overwrite monthly Silver partitions and report the resulting table state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum
from farehouse.operators.frames import (
    count_by,
    union_with_labels,
    align_counts,
    create_small_df,
)
from farehouse.operators.gates import DataQualityError
from farehouse.operators.rules import FARE_RULE, OUT_OF_MONTH, DEFAULT_POLICY
from farehouse.plans.load import (
    backfill_month,
    load_batch,
    load_folder,
    load_months,
    load_silver,
)
from farehouse.quality import layers
from farehouse.queries.dataset import HISTORY, Dataset
from farehouse.reports.revenue import monthly_totals
from farehouse.schema import (
    BOROUGH,
    KEY,
    MONTH,
    REQUIRED_COLUMNS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
)
from farehouse.sources.scratch import stash
from farehouse.sources.zone_csv import write_zones

SCANNED_MONTHS = ("2024-01", "2024-03", "2024-06")
BACKFILLED_MONTH = date(2024, 3, 1)


def medallion_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load of the historical files and a zone CSV, and return row counts per layer."""
    data = Dataset(spark, folder)
    zone_csv = data.new_landing().zone_csv
    lake = data.new_lake()
    write_zones(data.table("zones"), zone_csv)
    load_folder(spark, data.location(HISTORY), lake.root, zone_csv)
    return layers.layer_row_counts(lake)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, deduplicate, key and enrich historical trips, then read them back from Silver."""
    data = Dataset(spark, folder)
    silver = data.lake_with_silver(data.history).silver.read(columns=TRIP_COLUMNS)
    return silver.select(KEY, *TRIP_COLUMNS, *TIME_COLUMNS, BOROUGH)


def quarantine_build(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rejected historical rows and read them back."""
    return (
        Dataset(spark, folder).stored_quarantine().select(*TRIP_COLUMNS, *TIME_COLUMNS)
    )


def silver_month_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Silver trips for `SCANNED_MONTHS`, pruning all other partitions."""
    data = Dataset(spark, folder)
    silver = data.lake_with_silver(data.history).silver.read(SCANNED_MONTHS)
    return silver.select(KEY, *REQUIRED_COLUMNS, BOROUGH, MONTH)


def stored_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the historical deliveries and return the path and row count of each output file."""
    data = Dataset(spark, folder)
    return load_batch(data.new_lake(), data.history, data.zones).files


def output_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and files per output folder after a load to verify the storage layout."""
    return layers.folder_summary(stored_file_rows(spark, folder))


def monthly_overwrite_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load history once and April twice using partition overwrite, and return monthly totals."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    for raw in (data.history, data.april, data.april):
        load_batch(lake, raw, data.zones)
    totals = monthly_totals(lake.silver.read(), total_revenue="total_amount")
    return totals.join(layers.monthly_gold_trips(lake), MONTH, "left").fillna(
        0, "gold_trips"
    )


def full_history_gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load history, then April, using partition overwrite; return both marts over all months."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    for raw in (data.history, data.april):
        load_batch(lake, raw, data.zones, gold_history=True)
    marts = {
        "daily_metrics": lake.daily_metrics.read(),
        "tip_rates": lake.tip_rates.read(),
    }
    metrics = ("total_trips", "total_revenue", "avg_fare_per_mile", "tip_rate_pct")
    return union_with_labels("mart", marts).select(
        "mart", "pickup_date", BOROUGH, "pickup_hour", *metrics
    )


def load_halt_on_failed_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Load April without the fare rule so the quality gate fails, and report stored row counts."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    load_batch(lake, data.history, data.zones)
    try:
        load_batch(
            lake, data.april, data.zones, DEFAULT_POLICY.without_rule(FARE_RULE.name)
        )
    except DataQualityError as exc:
        violations = exc.violations
    else:
        violations = 0
    layer_counts = layers.monthly_layer_counts(lake).drop(MONTH)
    return layer_counts.agg(
        F.lit(violations > 0).alias("halted"),
        F.lit(violations).cast("bigint").alias("violations"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in layer_counts.columns),
    )


def late_guarded_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivery into its own partition only, and count invalid and out-of-month rows."""
    data = Dataset(spark, folder)
    lake = data.new_lake()
    deliveries = data.deliveries()
    batches = load_months(lake, deliveries, data.zones)

    sizes = [
        (month, batch.bronze_rows)
        for month, batch in zip(deliveries, batches, strict=True)
    ]
    bronze_counts = create_small_df(
        spark, sizes, {"file_month": "date", "bronze_rows": "bigint"}
    )
    is_out_of_month = F.col("error_reason") == OUT_OF_MONTH
    rejected_counts = (
        lake.quarantine.read(columns=TRIP_COLUMNS)
        .groupBy("file_month")
        .agg(
            F.count_if(~is_out_of_month).alias("invalid_rows"),
            F.count_if(is_out_of_month).alias("stray_rows"),
        )
    )
    silver_totals = (
        lake.silver.read()
        .groupBy(F.trunc("pickup_date", "month").alias("file_month"))
        .agg(
            F.count("*").alias("silver_rows"),
            exact_sum("total_amount").alias("total_revenue"),
        )
    )
    delivery_counts = align_counts("file_month", bronze_counts, rejected_counts)
    return delivery_counts.join(silver_totals, "file_month", "left").fillna(
        0, "silver_rows"
    )


def month_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each month before and after backfilling `BACKFILLED_MONTH`.

    The backfill restores a partition overwritten by late-arriving rows in the April delivery.
    """
    data = Dataset(spark, folder)
    lake = data.lake_with_silver(data.history)
    load_silver(lake, data.april, data.zones)
    counts_before = stash(count_by(lake.silver.read(), MONTH, "rows_before"))
    backfill_month(lake, data.combined, data.zones, BACKFILLED_MONTH)
    totals_after = monthly_totals(
        lake.silver.read(), total_fare="fare_amount", total_revenue="total_amount"
    )
    return counts_before.join(
        totals_after.withColumnRenamed("row_count", "rows_after"), MONTH
    )
