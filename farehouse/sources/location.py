"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

_PARALLEL_MOVES = 16


class Location(os.PathLike):
    """A file, directory or glob pattern, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        if not os.fspath(path):
            raise ValueError("a location needs a path")
        self.spark = spark
        self.path = os.fspath(path).rstrip("/") or "/"

    def __fspath__(self) -> str:
        return self.path

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.path)

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, posixpath.dirname(self.path) or ".")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether this path exists or this glob pattern has any matches."""
        return self.count() > 0

    def count(self) -> int:
        """Return the number of paths matching this pattern."""
        return len(self._matches())

    def glob(self, pattern: str) -> list[Location]:
        """Return the locations under this directory that match `pattern`, sorted by path."""
        if not (matches := (self / pattern)._matches()):
            return []
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [Location(self.spark, path) for path in sorted(joined_paths.split("\0"))]

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty file."""
        self._file_system.create(self._hadoop_path).close()

    def write_text(self, text: str) -> None:
        """Create a small text file via a temporary file, so readers never see a partial write."""
        temp_file = self.parent.fresh_child("_draft")
        with closing(temp_file._file_system.create(temp_file._hadoop_path)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: Location) -> None:
        """Move this file to `target`, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self} to {target}")

    def fresh_child(self, prefix: str) -> Location:
        """Return a unique path under this directory."""
        return self / f"{prefix}-{uuid4().hex}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Yield a temporary directory path that is deleted on success and kept on failure."""
        temp_dir = self.fresh_child(prefix)
        yield temp_dir
        temp_dir._file_system.delete(temp_dir._hadoop_path, True)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _matches(self):
        return self._file_system.globStatus(self._hadoop_path) or ()

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def move_files(moves: Iterable[tuple[Location, Location]]) -> None:
    """Move files to their targets in parallel, since each move may block on remote storage."""
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        futures = [pool.submit(source.move_to, target) for source, target in moves]
    for future in futures:
        future.result()
