"""Loads that overwrite whole month partitions in Silver. See `plans.merge` for upserts."""

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.cleaning import rejected_rows
from farehouse.operators.conform import cast_columns
from farehouse.operators.rules import DEFAULT_POLICY, Policy, in_month
from farehouse.operators.zones import ZoneLookup
from farehouse.parallel import run_in_parallel
from farehouse.plans.batch import Batch
from farehouse.plans.gold import get_gold_trip_count, rebuild_gold
from farehouse.plans.intake import validate_batch, recover_and_conform
from farehouse.plans.quarantine import replace_delivery_rejects, replace_quarantine
from farehouse.quality.layers import file_row_counts
from farehouse.sources.lake import Lake
from farehouse.sources.landing import Landing
from farehouse.sources.tables import as_arranged
from farehouse.sources.zone_csv import read_zones

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts and affected months for a batch load."""

    lake: Lake
    bronze_rows: int
    rejected_rows: int
    duplicate_rows: int
    silver_rows: int
    months: list[str]

    @cached_property
    def files(self) -> DataFrame:
        """Row count per file written by the load, also saved as `quality/loaded_files`."""
        row_counts = file_row_counts(self.lake, self.months)
        return self.lake.save("quality/loaded_files", row_counts)

    def __str__(self) -> str:
        return (
            f"{self.bronze_rows} rows read: {self.rejected_rows} rejected, "
            f"{self.duplicate_rows} repeated, {self.silver_rows} stored in {self.months}"
        )


def load_folder(
    spark: SparkSession,
    input_folder: str | os.PathLike,
    output_folder: str | os.PathLike,
    zone_csv: str | os.PathLike | None = None,
    policy: Policy = DEFAULT_POLICY,
    *,
    gold_history: bool = False,
) -> LoadReport:
    """Run `load_batch` on all trip files in a landing folder, and audit the output files.

    `zone_csv` defaults to the zone CSV in the landing folder.
    """
    landing = Landing(spark, input_folder)
    lake = Lake(spark, output_folder)
    zones, raw = run_in_parallel(
        spark,
        lambda: ZoneLookup(read_zones(spark, zone_csv or landing.zone_csv)),
        landing.read,
    )
    report = load_batch(lake, raw, zones, policy, gold_history=gold_history)
    log.info("wrote %d files, listed in quality/loaded_files", report.files.count())
    return report


def load_batch(
    lake: Lake,
    raw: DataFrame,
    zones: ZoneLookup,
    policy: Policy = DEFAULT_POLICY,
    *,
    gold_history: bool = False,
) -> LoadReport:
    """Run the full pipeline on a batch: quarantine, quality gates, Silver and both Gold marts.

    Overwrites every Silver month present in the batch, even for a single out-of-month trip; see
    `load_month` and `merge_batch` for safer alternatives. Afterwards the quarantine contains only
    this batch, as does Gold unless `gold_history` is set to include all Silver months. A failed
    quality gate raises after the quarantine is written and before any other write.
    """
    batch = validate_batch(
        recover_and_conform(lake, raw),
        zones,
        policy,
        quarantine=partial(replace_quarantine, lake),
    )
    _replace_months(lake, batch)
    rebuild_gold(lake, None if gold_history else batch.months)
    silver_rows = get_gold_trip_count(lake, batch.months)
    report = LoadReport(
        lake,
        bronze_rows=batch.bronze_rows,
        rejected_rows=batch.rejected_rows,
        duplicate_rows=batch.valid_rows - silver_rows,
        silver_rows=silver_rows,
        months=batch.months,
    )
    log.info("%s", report)
    return report


def load_silver(
    lake: Lake, raw: DataFrame, zones: ZoneLookup, policy: Policy = DEFAULT_POLICY
) -> Batch:
    """Run only the Silver step of `load_batch`: validate the batch and overwrite its months."""
    return _replace_months(
        lake, validate_batch(recover_and_conform(lake, raw), zones, policy)
    )


def load_month(
    lake: Lake,
    raw: DataFrame,
    zones: ZoneLookup,
    month: date,
    policy: Policy = DEFAULT_POLICY,
) -> Batch:
    """Load one month's delivery without modifying any other month partition.

    Rows with a pickup outside the month are quarantined as `out_of_month`. The delivery's previous
    rejects are replaced, and those of other deliveries are preserved. If there are no valid trips,
    the partition is truncated.
    """
    return load_months(lake, {month: raw}, zones, policy)[0]


def load_months(
    lake: Lake,
    deliveries: Mapping[date, DataFrame],
    zones: ZoneLookup,
    policy: Policy = DEFAULT_POLICY,
) -> list[Batch]:
    """Load several months like `load_month`, in parallel since their partitions are disjoint."""
    if len({month.replace(day=1) for month in deliveries}) < len(deliveries):
        raise ValueError("each delivery must be for a different month")
    conformed = {
        month: recover_and_conform(lake, raw) for month, raw in deliveries.items()
    }
    column_types = lake.extra_columns.widened_by(
        *(dict(df.dtypes) for df in conformed.values())
    )
    policies = {month: policy.with_rule(in_month(month)) for month in deliveries}

    def load_partition(month: date) -> Batch:
        batch = validate_batch(
            cast_columns(conformed[month], column_types), zones, policies[month]
        )
        return _replace_months(lake, batch, month)

    replace_delivery_rejects(
        lake, {m: rejected_rows(conformed[m], policies[m]) for m in deliveries}
    )
    return run_in_parallel(
        lake.spark, *(partial(load_partition, month) for month in deliveries)
    )


def backfill_month(
    lake: Lake,
    raw: DataFrame,
    zones: ZoneLookup,
    month: date,
    policy: Policy = DEFAULT_POLICY,
) -> Batch:
    """Rebuild one Silver month from all raw deliveries, truncating it if no trips match."""
    month_trips = recover_and_conform(lake, raw).filter(in_month(month).holds())
    batch = validate_batch(_prune_deliveries(month_trips), zones, policy)
    return _replace_months(lake, batch, month)


def _replace_months(
    lake: Lake, batch: Batch, target_month: date | None = None
) -> Batch:
    """Overwrite the batch's month partitions, or truncate `target_month` if the batch is empty."""
    truncated_months = (
        [f"{target_month:%Y-%m}"] if target_month and not batch.days else []
    )
    lake.extra_columns.adopt(dict(batch.valid.dtypes))
    lake.silver.replace_partitions(
        batch.trips(), as_arranged, covering=truncated_months
    )
    return replace(batch, replaced_months=batch.months + truncated_months)


def _prune_deliveries(df: DataFrame) -> DataFrame:
    """Return the same rows with a `file_month` filter that skips deliveries contributing none.

    A column-pruned scan finds the relevant deliveries first. Spark can skip Parquet row groups on
    a date predicate, but not on a timezone-naive timestamp such as the pickup time.
    """
    if "file_month" not in df.columns:
        return df
    file_months = [
        month for (month,) in df.select("file_month").dropna().distinct().collect()
    ]
    return df.filter(F.col("file_month").isin(file_months) | F.isnull("file_month"))
