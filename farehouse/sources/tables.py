"""Tables backed by Parquet directories, written with Spark's overwrite and append modes.

Plain Parquet has no transactions, so each table assumes a single writer, and an interrupted job is
recovered by rerunning it. That is enough when the data can be rebuilt from another source. Data
derived from the table itself goes through `rewrite`, `exchange` or `repack`, which stage a copy
first.
"""

import logging
import re
import secrets
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.conform import union_widened
from farehouse.operators.frames import create_empty_df
from farehouse.parallel import run_in_parallel
from farehouse.schema import Columns, to_ddl
from farehouse.sources.location import Location, move_files
from farehouse.sources.writing import write_partitioned

log = logging.getLogger(__name__)

Layout = Callable[[DataFrame], DataFrame]
"""Repartitions or sorts a DataFrame to control its output file layout."""

_STAGED_COPY = "copy"
_KEPT_FILES = "kept"
_COMPACTED_FILES = "packed"
_PENDING = "_PENDING"
_OVERWRITTEN = "_OVERWRITTEN"
_PUBLISHED = "_PUBLISHED"
_PARALLEL_COMPACTIONS = 64
_PLAIN_LABEL = re.compile(r"[A-Za-z0-9_.-]+")


def as_arranged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged, as a no-op layout for data already partitioned for writing."""
    return rows


class UnfinishedRewriteError(RuntimeError):
    """Raised on a write to a table with an interrupted rewrite. Call `recover` first."""


class StoredTable(ABC):
    """Base class providing reads and crash-safe rewrites for partitioned and unpartitioned tables.

    `columns` is the guaranteed schema. The data files may contain additional columns.
    """

    def __init__(self, location: Location, staging: Location, columns: Columns) -> None:
        self.spark = location.spark
        self.location = location
        self.columns = columns
        self._staging = staging
        self._own_rewrites: set[str] = set()

    def rewrite(
        self, rows: DataFrame, finalize: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Overwrite existing rows with rows derived from them.

        Spark's overwrite deletes the old files before the new ones are committed, so the rows are
        fully staged first. After a crash, `recover` publishes the staged copy.

        `finalize` transforms and lays out the staged copy for writing. `recover` skips it, so use
        it only for work that a rerun repeats, such as applying a custom layout.
        """
        with self._safe_copy(rows) as staged_df:
            self._overwrite((finalize or self._layout)(staged_df))

    def recover(self) -> None:
        """Publish data staged by interrupted rewrites, keeping the staged copy for inspection."""
        for staging_dir in self._stopped_rewrites():
            log.warning("recovering %s from %s", self.location, staging_dir)
            if not (staging_dir / _OVERWRITTEN).exists():
                self._restore(staging_dir)
            self._complete(staging_dir)

    def _restore(self, staging_dir: Location) -> None:
        self._overwrite(
            self._layout(self.spark.read.parquet((staging_dir / _STAGED_COPY).path))
        )

    @abstractmethod
    def _layout(self, rows: DataFrame) -> DataFrame:
        """Apply the table's default file layout."""

    @abstractmethod
    def _overwrite(self, df: DataFrame) -> None:
        """Overwrite the rows that `df` supersedes. Its layout must already be applied."""

    @contextmanager
    def _safe_copy(
        self, rows: DataFrame, write_kept: Callable[[Location], None] | None = None
    ) -> Iterator[DataFrame]:
        """Stage `rows` while the caller overwrites them, then move in any `write_kept` files."""
        self._require_settled()
        with self._staging.temporary_child("rewrite") as staging_dir:
            # The copy is read at most once, so dictionary encoding is not worth the cost.
            writer = rows.write.option("parquet.enable.dictionary", False)
            writes = [partial(writer.parquet, (staging_dir / _STAGED_COPY).path)]
            if write_kept:
                writes.append(partial(write_kept, staging_dir / _KEPT_FILES))
            run_in_parallel(self.spark, *writes)
            self._own_rewrites.add(staging_dir.name)
            try:
                (staging_dir / _PENDING).touch()
                yield self.spark.read.schema(rows.schema).parquet(
                    (staging_dir / _STAGED_COPY).path
                )
                self._complete(staging_dir)
            except BaseException:
                self._own_rewrites.remove(staging_dir.name)
                raise

    def _complete(self, staging_dir: Location) -> None:
        (staging_dir / _OVERWRITTEN).touch()
        self._move_in(staging_dir / _KEPT_FILES)
        self._move_in(staging_dir / _COMPACTED_FILES / "*")
        (staging_dir / _PENDING).move_to(staging_dir / _PUBLISHED)

    def _move_in(self, source_dir: Location) -> None:
        files = source_dir.glob("*/*.parquet")
        for folder in {file.parent.name for file in files}:
            (self.location / folder).make_folder()
        move_files(
            (file, self.location / file.parent.name / file.name) for file in files
        )

    def _stopped_rewrites(self) -> list[Location]:
        pending_dirs = (marker.parent for marker in self._staging.glob(f"*/{_PENDING}"))
        return [
            folder for folder in pending_dirs if folder.name not in self._own_rewrites
        ]

    def _require_settled(self) -> None:
        if self._stopped_rewrites():
            raise UnfinishedRewriteError(
                f"{self.location} has a stopped rewrite to recover"
            )

    def _scan(self, folders: Sequence[Location], columns: Columns) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", self.location.path
        )
        return reader.parquet(*map(str, folders))


class Table(StoredTable):
    """An unpartitioned table. Set `sorted_by` to store a small summary as a single sorted file."""

    def __init__(
        self,
        location: Location,
        staging: Location,
        columns: Columns,
        sorted_by: Sequence[str] = (),
    ) -> None:
        super().__init__(location, staging, columns)
        self.sorted_by = sorted_by

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return (self.location / "*.parquet").exists()

    def read(self) -> DataFrame:
        """Read the declared columns, or return an empty DataFrame if the table does not exist."""
        return self._scan([self.location] if self.exists() else [], self.columns)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._require_settled()
        self._overwrite(self._layout(rows))

    def _layout(self, rows: DataFrame) -> DataFrame:
        return (
            rows.repartition(1).sortWithinPartitions(*self.sorted_by)
            if self.sorted_by
            else rows
        )

    def _overwrite(self, df: DataFrame) -> None:
        df.write.parquet(self.location.path, mode="overwrite")


class PartitionedTable(StoredTable):
    """A table partitioned by a string column, such as the pickup month.

    Writes without a custom `layout` are rebalanced on the partition column: a small partition
    becomes one file, and adaptive query execution splits a large one according to its size.
    `codec` defaults to the session's compression codec.
    """

    def __init__(
        self,
        location: Location,
        staging: Location,
        columns: Columns,
        partition_by: str,
        codec: str | None = None,
    ) -> None:
        super().__init__(location, staging, {**columns, partition_by: "string"})
        self.partition_by = partition_by
        self._codec = {"compression": codec} if codec else {}

    def exists(self) -> bool:
        """Return whether the table has any partitions."""
        return bool(self._folders())

    def partitions(self) -> list[str]:
        """Return the partition values in sorted order."""
        return list(self._folders())

    def read(
        self, partitions: Collection[str] | None = None, columns: Columns | None = None
    ) -> DataFrame:
        """Read the declared columns, listing files only in `partitions` (all by default).

        Pass `columns` to read additional columns, which are null for files that lack them.
        """
        return self._scan(self._select(partitions), {**(columns or {}), **self.columns})

    def read_all_columns(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but merge the schemas of all files, which requires reading every footer."""
        folders = [
            folder
            for folder in self._select(partitions)
            if (folder / "*.parquet").exists()
        ]
        paths = [folder.path for folder in folders]
        merged_dtypes = (
            self.spark.read.parquet(*paths, mergeSchema=True).dtypes if paths else []
        )
        # Re-read with an explicit schema to avoid partition column type inference.
        return self._scan(folders, {**dict(merged_dtypes), **self.columns})

    def read_widened(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like `read_all_columns`, but widen column types that differ between partitions."""
        values = [
            value
            for value in self.partitions()
            if partitions is None or value in partitions
        ]
        reads = (partial(self.read_all_columns, [value]) for value in values)
        partitions_by_schema: dict[tuple, list[str]] = {}
        for value, df in zip(values, run_in_parallel(self.spark, *reads), strict=True):
            partitions_by_schema.setdefault(tuple(df.dtypes), []).append(value)
        dfs = [
            self.read(group, dict(columns))
            for columns, group in partitions_by_schema.items()
        ]
        return union_widened(dfs or [self.read([])])

    def file_count(self, partition: str) -> int:
        """Return the number of data files in a partition."""
        return (self._folder(partition) / "*.parquet").count()

    def files(self, partitions: Collection[str] | None = None) -> DataFrame:
        """List the partition, `path` and `length` of each data file without opening it."""
        columns = {self.partition_by: "string", "path": "string", "length": "bigint"}
        if not (folders := self._select(partitions)):
            return create_empty_df(self.spark, columns)
        options = {"pathGlobFilter": "*.parquet", "basePath": self.location.path}
        files_df = self.spark.read.load(
            list(map(str, folders)), "binaryFile", **options
        )
        return files_df.select(*columns)

    def file_sizes(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the total `files` and `bytes` per partition without opening any files."""
        aggregations = F.count("*").alias("files"), F.sum("length").alias("bytes")
        return self.files(partitions).groupBy(self.partition_by).agg(*aggregations)

    def read_files(self, paths: Collection[str], columns: Columns) -> DataFrame:
        """Read `columns` from specific data files, as listed by `files`."""
        return self._scan([Location(self.spark, path) for path in paths], columns)

    def replace(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the entire table."""
        self._require_settled()
        output_df = (layout or self._layout)(rows)
        self._write(
            output_df, self.location, mode="overwrite", partitionOverwriteMode="static"
        )

    @contextmanager
    def replacing_after_check(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage `df` as is and yield it for validation. On success, its files replace the table."""
        self._require_settled()
        with self._staging.temporary_child("load") as staging_dir:
            self._write(df, staging_dir)
            yield self.spark.read.schema(df.schema).parquet(staging_dir.path)
            self.replace(df.limit(0), as_arranged)
            self._move_in(staging_dir)

    def replace_partitions(
        self,
        rows: DataFrame,
        layout: Layout | None = None,
        covering: Collection[str] = (),
    ) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

        Partitions listed in `covering` are truncated if `rows` has no data for them.
        """
        self._require_settled()
        files_before = {
            folder: self._file_names(folder) for folder in self._select(covering)
        }
        self._overwrite((layout or self._layout)(rows))
        for folder, names in files_before.items():
            if self._file_names(folder) == names:
                self.put_partition(
                    folder.name.partition("=")[2], rows.limit(0), as_arranged
                )

    def exchange(
        self,
        partitions: Collection[str],
        kept: DataFrame,
        outgoing: DataFrame,
        incoming: DataFrame,
    ) -> None:
        """Replace the `outgoing` rows of `partitions` with `incoming`, preserving its layout.

        `kept` holds the unchanged rows of those partitions, which are written once to staging and
        then moved in. After a crash, `recover` leaves either all the old rows or all the new ones.
        """
        with self._safe_copy(outgoing, partial(self._write, kept)):
            self.replace_partitions(incoming, as_arranged, covering=partitions)

    def repack(self, dfs: Sequence[DataFrame]) -> None:
        """Rewrite partitions from laid-out DataFrames that together contain all of their rows.

        Each DataFrame is written once, to staging. The partitions are truncated and the new files
        moved in only after all writes succeed. `recover` completes that step after a crash.
        """
        self._require_settled()
        with self._staging.temporary_child("repack") as staging_dir:
            writes = (
                partial(self._write, df, staging_dir / _COMPACTED_FILES / str(index))
                for index, df in enumerate(dfs)
            )
            run_in_parallel(self.spark, *writes, at_once=_PARALLEL_COMPACTIONS)
            (staging_dir / _PENDING).touch()
            self._restore(staging_dir)
            self._complete(staging_dir)

    def append(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Append rows as new files."""
        self._require_settled()
        # With the default attempt ID, Hadoop's committer would also commit the completed tasks
        # of an earlier append that was killed, duplicating their rows.
        options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
        self._write(
            (layout or self._layout)(rows), self.location, mode="append", **options
        )

    def put_partition(
        self, partition: str, rows: DataFrame, layout: Layout | None = None
    ) -> None:
        """Overwrite a single partition, even if `rows` is empty."""
        if not _PLAIN_LABEL.fullmatch(partition):
            raise ValueError(
                f"{partition!r} must consist of letters, digits, '_', '.' and '-'"
            )
        self._require_settled()
        output_df = (layout or self._layout)(
            rows.withColumn(self.partition_by, F.lit(partition))
        )
        writer = output_df.drop(self.partition_by).write.options(**self._codec)
        writer.parquet(self._folder(partition).path, mode="overwrite")

    def _folder(self, partition: str) -> Location:
        return self.location / f"{self.partition_by}={partition}"

    @staticmethod
    def _file_names(folder: Location) -> list[str]:
        return [file.name for file in folder.glob("*.parquet")]

    def _folders(self) -> dict[str, Location]:
        folders = self.location.glob(f"{self.partition_by}=*")
        return {folder.name.partition("=")[2]: folder for folder in folders}

    def _select(self, partitions: Collection[str] | None) -> list[Location]:
        folders = self._folders()
        return [
            folders[value]
            for value in folders
            if partitions is None or value in partitions
        ]

    def _layout(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self.partition_by)

    def _restore(self, staging_dir: Location) -> None:
        if (staging_dir / _STAGED_COPY).exists():
            super()._restore(staging_dir)
        compacted_files = (staging_dir / _COMPACTED_FILES).glob("*/*/*.parquet")
        for name in sorted({file.parent.name for file in compacted_files}):
            self._overwrite(
                create_empty_df(self.spark, self.columns), self.location / name
            )

    def _overwrite(self, df: DataFrame, target_dir: Location | None = None) -> None:
        """Overwrite the partitions present in `df`, or all of `target_dir` if given."""
        overwrite_mode = "static" if target_dir else "dynamic"
        folder = target_dir or self.location
        self._write(df, folder, mode="overwrite", partitionOverwriteMode=overwrite_mode)

    def _write(self, df: DataFrame, folder: Location, **options) -> None:
        write_partitioned(df, folder, self.partition_by, **self._codec, **options)
