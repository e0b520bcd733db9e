"""Shared Spark and Arrow helpers for the text operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.llm.arrays import lengths_to_offsets, run_offsets
from farehouse.schema import Columns, to_ddl
from farehouse.sources.location import Location
from farehouse.sources.scratch import get_scratch_root, stash

CHUNK_BYTES = 4 << 20
# Per-row overhead added to the payload size, so that chunks of tiny rows stay bounded too.
ROW_BYTES = 1024
NULL_ID = 2**63 - 1
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def arrow_schema(columns: Columns) -> pa.Schema:
    """Convert Spark column definitions to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(columns)))


def to_record_batch(values: Mapping, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a mapping of column names to lists, NumPy or Arrow arrays."""
    return pa.RecordBatch.from_pydict(
        {name: values[name] for name in schema.names}, schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], payload_col: str | int, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so a string, binary or array column holds at most `limit` bytes plus a row."""
    for batch in batches:
        column = batch.column(payload_col)
        if pa.types.is_list(column.type):
            sizes = column.value_lengths().fill_null(0).to_numpy() * np.int64(8)
        else:
            sizes = pc.binary_length(column).fill_null(0).to_numpy()
        chunk_offsets = run_offsets(lengths_to_offsets(sizes + ROW_BYTES)[:-1] // limit)
        for start, end in zip(chunk_offsets[:-1], chunk_offsets[1:], strict=True):
            yield batch.slice(start, end - start)
            # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by `key` so that all rows with the same key are in one batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def map_chunks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping],
    columns: Columns,
    payload_col: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `compute` to each chunk, producing any number of rows with the `columns` schema."""
    schema = arrow_schema(columns)

    def process_partition(batches):
        for chunk in split_batches(batches, payload_col, limit):
            yield to_record_batch(compute(chunk), schema)

    return df.mapInArrow(process_partition, to_ddl(columns))


def append_computed_columns(
    df: DataFrame,
    compute: Callable[..., Mapping],
    columns: Columns,
    inputs: Sequence[str] = ("text",),
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `compute` to chunks of the `inputs` columns and append the results, without a shuffle.

    Chunks are sized by the first input column. New columns replace existing ones of the same name.
    """
    names = [name.lower() for name in df.columns]
    if missing := [name for name in inputs if name.lower() not in names]:
        raise ValueError(f"the rows lack the columns {missing}")
    input_indices = [names.index(name.lower()) for name in inputs]
    passthrough_indices = [i for i, name in enumerate(names) if name not in columns]
    schema = arrow_schema(columns)

    def process_partition(batches):
        for chunk in split_batches(batches, input_indices[0], limit):
            computed = to_record_batch(
                compute(*map(chunk.column, input_indices)), schema
            )
            passthrough = chunk.select(passthrough_indices)
            yield pa.record_batch(
                passthrough.columns + computed.columns,
                passthrough.schema.names + schema.names,
            )

    fields = [df.schema[i] for i in passthrough_indices] + StructType.fromDDL(
        to_ddl(columns)
    ).fields
    positional_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    return positional_df.mapInArrow(process_partition, StructType(fields))


def row_key() -> dict[str, Column]:
    """Return a composite document key that tolerates duplicate or null IDs. Null IDs sort last."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)),
        "text_hash": F.hash("text"),
    }


def select_with_row_key(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select each document's `row_key` along with the given columns."""
    return docs.select(
        *(expr.alias(name) for name, expr in row_key().items()), *columns
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return `candidate`, appending underscores as needed to avoid a column name collision."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_by_row_key(docs: DataFrame, attributes: DataFrame) -> tuple[DataFrame, str]:
    """Left-join `attributes` on `row_key` as a struct; return the result and the struct's name."""
    struct_col = unique_column_name(docs, "facts")
    join_conditions = [
        F.col(struct_col)[field] == expr for field, expr in row_key().items()
    ]
    return (
        docs.join(
            attributes.select(F.struct("*").alias(struct_col)), join_conditions, "left"
        ),
        struct_col,
    )


def aggregate_by_key(df: DataFrame, key: str, *aggregations: Column) -> DataFrame:
    """Aggregate by `key` so that joining the result back to `df` can use skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which a plain aggregate on the join key does not. Returning the key as an aggregate expression
    forces another shuffle.
    """
    group_col = unique_column_name(df, "group")
    return (
        df.groupBy(F.col(key).alias(group_col))
        .agg(F.min(key).alias(key), *aggregations)
        .drop(group_col)
    )


def temp_workspace(df: DataFrame) -> AbstractContextManager[Location]:
    """Return a context manager for a new shared scratch directory that is deleted on success."""
    return get_scratch_root(df.sparkSession).temporary_child("work")


def materialize(df: DataFrame, workspace: Location | None = None) -> DataFrame:
    """Materialize `df` in shared storage via `stash`, with shuffle file cleanup enabled.

    A multi-step job then only needs disk space for one step's shuffle files at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stash(df, workspace)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
