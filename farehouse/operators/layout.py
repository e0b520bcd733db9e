"""Repartition trips so each task writes one file of about the target size for a single month."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.identity import trip_bucket
from farehouse.schema import PICKUP

FILE_NUMBER = "_file_number"

TARGET_FILE_SETTING = "spark.farehouse.targetFileBytes"
DEFAULT_FILE_BYTES = 128 * 1024 * 1024
# Estimated size of a standard-schema trip in a Silver file.
SILVER_ROW_BYTES = 58


def target_file_bytes(spark: SparkSession) -> int:
    """Return the target file size for loads and compaction, independent of cluster size."""
    return int(spark.conf.get(TARGET_FILE_SETTING, str(DEFAULT_FILE_BYTES)))


def rows_per_file(spark: SparkSession) -> int:
    """Estimate the number of rows in a Silver file of the target size."""
    return max(1, target_file_bytes(spark) // SILVER_ROW_BYTES)


def repartition_by_file(df: DataFrame, files_by_month: Mapping[str, int]) -> DataFrame:
    """Shuffle rows into one partition per output file, adding the partition ID as `FILE_NUMBER`.

    Each month gets a contiguous range of partitions, and its trips are hashed by key within it.
    This co-locates all records of a trip while still splitting skewed months across tasks.
    """
    map_entries, partition_count = [], 0
    # Lookups in a map literal are linear, so put the largest months first.
    for month, files in Counter(files_by_month).most_common():
        map_entries.append(
            f"DATE '{month}-01', struct({partition_count} AS first, {files} AS files)"
        )
        partition_count += files
    if not map_entries:
        return df.withColumn(FILE_NUMBER, F.lit(0))
    id_range = F.expr(f"map({', '.join(map_entries)})[trunc({PICKUP}, 'month')]")
    numbered_df = df.withColumn(
        FILE_NUMBER, id_range["first"] + trip_bucket(id_range["files"])
    )
    return numbered_df.repartitionById(partition_count, FILE_NUMBER)
