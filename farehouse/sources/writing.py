"""Write partitioned Parquet without first sorting by the partition column."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.sources.location import Location

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task that reaches this many output partitions sorts its remaining rows, spilling if needed.
MAX_OPEN_FILES = 16

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()


def write_partitioned(
    rows: DataFrame, folder: Location, by: str, mode: str = "error", **options
) -> None:
    """Write Parquet partitioned on `by`, with one file per task and partition value.

    By default, Spark buffers and sorts each task's rows by the partition column, even if it has
    only one value. Concurrent writers avoid the sort by keeping a file open for each value.
    """
    with _enable_concurrent_writers(rows.sparkSession):
        rows.write.options(**options).parquet(folder.path, mode=mode, partitionBy=by)


def rebalance_if_needed(rows: DataFrame, by: str) -> DataFrame:
    """Rebalance on `by` only if a task would reach the concurrent writer limit.

    Such a task would sort its entire input. After rebalancing, each task has either few distinct
    values or roughly the advisory partition size to sort. The check scans the `by` column.
    """
    max_writers = int(
        rows.sparkSession.conf.get(OPEN_FILES_SETTING, str(MAX_OPEN_FILES))
    )
    task_values_df = rows.select(F.spark_partition_id().alias("_task"), by).distinct()
    at_limit_df = (
        task_values_df.groupBy("_task").count().filter(F.col("count") >= max_writers)
    )
    # With at most one writer, every task sorts anyway, so rebalancing would not help.
    if max_writers <= 1 or at_limit_df.isEmpty():
        return rows
    # Spark cannot split a single shuffle block, so keep the values per shuffle partition low.
    return rows.hint("rebalance", rows.select(by).distinct().count(), by)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers until the session's last active write finishes.

    Spark only exposes this as a session setting. An explicitly configured value is preserved.
    """
    with _lock:
        is_managed = (
            spark in _active_writes or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if is_managed:
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
