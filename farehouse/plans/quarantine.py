"""Quarantine each rejected row exactly once, regardless of which jobs process its delivery."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.conform import cast_and_fill_columns
from farehouse.parallel import run_in_parallel
from farehouse.schema import BATCH_ID, FIXED_TYPES, QUARANTINE_COLUMNS
from farehouse.sources.lake import Lake
from farehouse.sources.tables import PartitionedTable

_LATEST_BATCH = "latest"
_MONTH_BATCH = "month-"

Marker = Callable[[DataFrame], DataFrame]
"""Adds a boolean `_leaves` column that flags quarantined rows for deletion."""


def replace_quarantine(lake: Lake, rejects: DataFrame) -> None:
    """Overwrite the entire quarantine with the given `rejected_rows` output."""
    lake.quarantine.replace(rejects.withColumn(BATCH_ID, F.lit(_LATEST_BATCH)))
    if not lake.quarantine.exists():
        # Write an empty file so that any Parquet client can still read the schema.
        lake.quarantine.put_partition(_LATEST_BATCH, rejects.limit(0))


def replace_delivery_rejects(
    lake: Lake, rejects_by_month: Mapping[date, DataFrame]
) -> None:
    """Write the rejects of full monthly deliveries, replacing those previously written by any job."""
    table = lake.quarantine
    batches = {
        f"{_MONTH_BATCH}{month:%Y-%m}": rejects
        for month, rejects in rejects_by_month.items()
    }
    run_in_parallel(
        lake.spark, *(partial(table.put_partition, *batch) for batch in batches.items())
    )
    other_ids = [
        batch_id
        for batch_id in table.partitions()
        if not batch_id.startswith(_MONTH_BATCH)
    ]
    remove_delivery_rejects(lake, rejects_by_month, other_ids)


def remove_delivery_rejects(
    lake: Lake, months: Collection[date], batch_ids: Collection[str] | None = None
) -> None:
    """Delete rejects for the given delivery months from the given batches (default: all)."""
    should_delete = F.col("file_month").isin([month.replace(day=1) for month in months])
    batch_ids = lake.quarantine.partitions() if batch_ids is None else batch_ids
    _remove_marked_rows(
        lake, batch_ids, lambda df: df.withColumn("_leaves", should_delete)
    )


def add_rejects(lake: Lake, batch_id: str, rejects: DataFrame) -> None:
    """Write a merged batch's rejects under its batch ID.

    These replace any identical rows from the same delivery that an overwrite load quarantined.
    """
    table = lake.quarantine
    table.put_partition(batch_id, rejects)

    def mark_duplicates(quarantined: DataFrame) -> DataFrame:
        record = F.struct(*FIXED_TYPES)
        new_rejects = (
            table.read([batch_id], FIXED_TYPES).select(record.alias("_twin")).distinct()
        )
        joined = quarantined.join(new_rejects, record == F.col("_twin"), "left")
        return joined.withColumn("_leaves", F.isnotnull("_twin")).drop("_twin")

    other_ids = set(table.partitions()) - {batch_id}
    overwrite_ids = [
        other_id
        for other_id in other_ids
        if other_id.startswith((_LATEST_BATCH, _MONTH_BATCH))
    ]
    _remove_marked_rows(lake, overwrite_ids, mark_duplicates)


def get_stream_rejects_table(lake: Lake, job_name: str) -> PartitionedTable:
    """Return the table that a streaming job writes its rejects to.

    All streams on a lake read the same files. To avoid duplicates, the first job to call this owns
    the main quarantine table, and every other job gets a separate table alongside it.
    """
    owner_file = lake.root / "quarantine/_stream_owner"
    if not owner_file.exists():
        owner_file.write_text(job_name)
    if owner_file.read_text() == job_name:
        return lake.quarantine
    return lake.partitioned(
        f"quarantine/stream_{job_name}", QUARANTINE_COLUMNS, by=BATCH_ID
    )


def make_stream_reject_writer(
    lake: Lake, job_name: str
) -> Callable[[str, DataFrame], None]:
    """Return a function that writes micro-batch rejects to the table from `get_stream_rejects_table`."""
    table = get_stream_rejects_table(lake, job_name)
    return (
        partial(add_rejects, lake) if table is lake.quarantine else table.put_partition
    )


def _remove_marked_rows(
    lake: Lake, batch_ids: Collection[str], mark_rows: Marker
) -> None:
    """Delete marked rows from the given batches, rewriting only the affected partitions."""
    if not batch_ids:
        return
    table = lake.quarantine
    marked_batches = (
        mark_rows(table.read(batch_ids, FIXED_TYPES))
        .filter("_leaves")
        .select(BATCH_ID)
        .distinct()
    )
    if affected_ids := [batch_id for (batch_id,) in marked_batches.collect()]:
        quarantined = cast_and_fill_columns(
            table.read_widened(affected_ids), FIXED_TYPES
        )
        retained, deleted = (
            mark_rows(quarantined).filter(predicate).drop("_leaves")
            for predicate in ("_leaves IS NOT TRUE", "_leaves")
        )
        table.exchange(affected_ids, retained, deleted, incoming=quarantined.limit(0))
