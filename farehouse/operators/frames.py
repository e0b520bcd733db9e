"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from farehouse.schema import Columns, to_ddl, quoted

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Estimated size of a value in a broadcast hash table, which stores join keys twice.
BROADCAST_VALUE_BYTES = 32


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    nulls = [
        f"cast(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in columns.items()
    ]
    return spark.range(0).selectExpr(*nulls).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame of job metadata, using Arrow to avoid starting Python workers."""
    values = list(zip(*rows, strict=True))
    if not values:
        return create_empty_df(spark, columns)
    return spark.createDataFrame(
        pa.table(dict(zip(columns, values, strict=True))), to_ddl(columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding each one's name as the first column."""
    return union_all(
        df.select(F.lit(name).alias(column), "*") for name, df in dfs.items()
    )


def align_counts(key: str, *count_dfs: DataFrame) -> DataFrame:
    """Combine count DataFrames by `key`, including null keys. Missing counts default to 0."""
    union_df = union_all(count_dfs)
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in union_df.columns
        if name != key
    ]
    return union_df.groupBy(key).agg(*totals)


def count_by(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Count rows per value of `key` into a column called `name`."""
    return rows.groupBy(key).agg(F.count("*").alias(name))


def fits_broadcast(df: DataFrame, rows: int, text_bytes: int = 0) -> bool:
    """Estimate whether a DataFrame with the given row count fits within the broadcast limit."""
    value_count = rows * _count_leaf_fields(df.schema)
    return value_count * BROADCAST_VALUE_BYTES + text_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame, rows: int, text_bytes: int = 0) -> DataFrame:
    """Hint a broadcast join if the DataFrame fits within the limit, otherwise a sort-merge join.

    Without a hint, Spark estimates from compressed file sizes and may broadcast oversized data.
    """
    return df.hint("broadcast" if fits_broadcast(df, rows, text_bytes) else "merge")


def _count_leaf_fields(kind: DataType) -> int:
    is_struct = isinstance(kind, StructType)
    return sum(_count_leaf_fields(field.dataType) for field in kind) if is_struct else 1
