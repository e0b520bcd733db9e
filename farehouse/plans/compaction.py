"""Compact the small files that frequent appends leave in monthly partitions."""

import heapq
import math
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators import layout
from farehouse.operators.frames import create_small_df
from farehouse.schema import MONTH
from farehouse.sources.lake import Lake
from farehouse.sources.tables import PartitionedTable

# Merge files without splitting them unless an output would exceed this multiple of the target size.
_MAX_OVERSIZE = 2


def compact_silver(lake: Lake, target_file_bytes: int | None = None) -> DataFrame:
    """Compact every Silver partition and return the file counts per month, before and after."""
    lake.recover()
    files_before = compact_months(lake.silver, target_file_bytes=target_file_bytes)
    columns = {MONTH: "string", "files_before": "bigint"}
    after_df = lake.silver.file_sizes().select(
        MONTH, F.col("files").alias("files_after")
    )
    return create_small_df(lake.spark, files_before.items(), columns).join(
        after_df, MONTH
    )


def compact_months(
    table: PartitionedTable,
    months: Collection[str] | None = None,
    target_file_bytes: int | None = None,
) -> dict[str, int]:
    """Compact monthly partitions to the target file size and return their previous file counts.

    Partitions at or below their target file count are skipped, and row contents are unchanged.
    The target size defaults to the one used for loads.
    """
    if target_file_bytes is None:
        target_file_bytes = layout.target_file_bytes(table.spark)
    if target_file_bytes <= 0:
        raise ValueError("the target file size must be positive")
    sizes_by_month: dict[str, dict[str, int]] = {}
    for month, path, size in table.files(months).collect():
        sizes_by_month.setdefault(month, {})[path] = size
    parts = [
        part
        for month, sizes in sizes_by_month.items()
        for part in _build_compacted_parts(table, month, sizes, target_file_bytes)
    ]
    if parts:
        table.repack(parts)
    return {month: len(sizes) for month, sizes in sizes_by_month.items()}


def _build_compacted_parts(
    table: PartitionedTable,
    month: str,
    sizes: Mapping[str, int],
    target_file_bytes: int,
) -> list[DataFrame]:
    """Return a month's DataFrames with one partition per output file, or [] if already compact.

    Each task merges whole files. The month is shuffled only if a file has to be split.
    """
    file_count = math.ceil(sum(sizes.values()) / target_file_bytes)
    if len(sizes) <= file_count:
        return []
    df = table.read_all_columns([month])
    groups = _group_files_by_size(sizes, file_count)
    if any(size > _MAX_OVERSIZE * target_file_bytes for size, _ in groups):
        return [
            layout.repartition_by_file(df, {month: file_count}).drop(layout.FILE_NUMBER)
        ]
    return [table.read_files(paths, dict(df.dtypes)).coalesce(1) for _, paths in groups]


def _group_files_by_size(
    sizes: Mapping[str, int], group_count: int
) -> list[tuple[int, list[str]]]:
    """Bin-pack files into (bytes, paths) groups, adding them largest first to the smallest one."""
    groups = [(0, []) for _ in range(group_count)]
    for path in sorted(sizes, key=sizes.get, reverse=True):
        size, paths = heapq.heappop(groups)
        paths.append(path)
        heapq.heappush(groups, (size + sizes[path], paths))
    return sorted(groups, reverse=True)
