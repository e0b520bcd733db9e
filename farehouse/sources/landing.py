"""The landing directory for incoming Parquet files named like `yellow_2024-04.parquet`.

Files with the same name prefix through the month form one delivery. An entry may also be a
directory of part files. Anything else (the zone CSV, markers, checksums, archives) is ignored.
"""

import logging
import os
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.conform import conform, union_widened
from farehouse.operators.frames import create_empty_df, align_counts, create_small_df
from farehouse.schema import TRIP_COLUMNS, to_ddl
from farehouse.sources.footers import group_files_by_schema
from farehouse.sources.location import Location, move_files
from farehouse.sources.writing import rebalance_if_needed, write_partitioned

log = logging.getLogger(__name__)

ZONE_FILE_NAME = "taxi_zone_lookup.csv"

# Captures the file name relative to the landing directory, including a part file's parent.
_FILE_NAME_PATTERN = r"/([^/]+\.parquet(?:/[^/]+)?)$"
# Applied to that file name: group 1 is the delivery name and group 2 is its month.
_DELIVERY_PATTERN = r"^([^/]*?((?:19|20)\d\d-(?:0[1-9]|1[0-2])))[_.-]"


@dataclass(frozen=True)
class Delivery:
    """A group of files with the same name prefix. `month` is None if the names have no month."""

    name: str
    month: date | None
    files: tuple[str, ...]


class Landing:
    """A landing directory, or a single `.parquet` file or directory treated as one."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        is_parquet_path = self.location.name.endswith(".parquet")
        self.entries = self.location if is_parquet_path else self.location / "*.parquet"

    @property
    def zone_csv(self) -> Location:
        """The location of the zone lookup CSV, in the same directory as the trip files."""
        return self.entries.parent / ZONE_FILE_NAME

    def files(self) -> DataFrame:
        """List the URI, name, size, delivery and month of each trip file without opening it."""
        if paths := self._entry_paths():
            reader = self.spark.read.format("binaryFile").option(
                "pathGlobFilter", "*.parquet"
            )
            listing = reader.load(paths).withColumn("uri", F.col("_metadata.file_path"))
        else:
            listing = create_empty_df(
                self.spark, {"uri": "string", "path": "string", "length": "bigint"}
            )
        return listing.select(
            "uri",
            _extract_file_name("path").alias("file_name"),
            F.col("length").alias("file_bytes"),
            F.coalesce(_extract_name_part("path", 1), F.lit("undated")).alias(
                "delivery_name"
            ),
            _extract_name_part("path", 2).alias("delivery"),
        )

    def manifest(self) -> DataFrame:
        """Count rows, files and bytes per delivery month without reading any column data."""
        sizes = self.files().select(
            "delivery",
            F.lit(1).alias("file_count"),
            F.col("file_bytes").alias("total_bytes"),
        )
        return align_counts("delivery", self._rows_per_file(), sizes).orderBy(
            "delivery"
        )

    def deliveries(self, excluding: DataFrame | None = None) -> list[Delivery]:
        """List deliveries in ascending month order, skipping the files in `excluding.file_name`."""
        files = self.files()
        if excluding is not None:
            files = files.join(excluding, "file_name", "left_anti")
        grouped = files.groupBy("delivery", "delivery_name").agg(
            F.collect_list("file_name")
        )
        return [
            Delivery(
                name,
                date.fromisoformat(f"{month}-01") if month else None,
                (*sorted(file_names),),
            )
            for month, name, file_names in sorted(grouped.fillna("").collect())
        ]

    def read(self, deliveries: list[Delivery] | None = None) -> DataFrame:
        """Read and conform the given deliveries (all by default), with one scan per schema.

        Raises `MissingColumnsError` with the file name if a file lacks a required column.
        """
        return union_widened(
            read_conformed(self.spark, paths) for paths in self._layouts(deliveries)
        )

    def as_delivered(self) -> dict[str, DataFrame]:
        """Return raw DataFrames by delivery name, or by file paths for mixed-schema deliveries."""
        raw_dfs = {}
        for delivery in self.deliveries():
            schema_groups = self._layouts([delivery])
            for paths in schema_groups:
                name = (
                    delivery.name if len(schema_groups) == 1 else _format_paths(paths)
                )
                raw_dfs[name] = _read_same_schema_files(self.spark, paths)
        if not raw_dfs:
            raise FileNotFoundError(f"no trip files to read in {self.location}")
        return raw_dfs

    def read_month(self, month: date) -> DataFrame:
        """Read the deliveries for `month`, plus any files with no month in their name."""
        months = (month.replace(day=1), None)
        return self.read(
            [delivery for delivery in self.deliveries() if delivery.month in months]
        )

    def receive(self, trips: DataFrame, source: str) -> None:
        """Write trips to the landing directory as `<source>_<file month>_<part>.parquet` files.

        Files are staged in a hidden directory and then moved, so readers never see a partial file.
        Only a backlog with many months in one task is shuffled.
        """
        with self.location.temporary_child("_incoming") as staging_dir:
            with_month = trips.withColumn("delivery", F.trunc("file_month", "month"))
            write_partitioned(
                rebalance_if_needed(with_month, "delivery"), staging_dir, "delivery"
            )
            move_files(
                (
                    file,
                    self.location
                    / f"{source}_{_parse_partition_month(file.parent)}_{file.name}",
                )
                for file in staging_dir.glob("delivery=*/*.parquet")
            )

    def _entry_paths(self) -> list[str]:
        return [entry.path for entry in self.entries.parent.glob(self.entries.name)]

    def _layouts(self, deliveries: list[Delivery] | None) -> list[list[str]]:
        if deliveries is None:
            files = self.files()
        else:
            base_uri = self.entries.parent.uri
            uris = [
                [f"{base_uri}/{quote(name)}"]
                for delivery in deliveries
                for name in delivery.files
            ]
            files = create_small_df(self.spark, uris, {"uri": "string"})
        if not (schema_groups := group_files_by_schema(files)):
            raise FileNotFoundError(f"no trip files to read in {self.location}")
        log.info(
            "reading %d file(s) of %d layout(s)",
            sum(map(len, schema_groups)),
            len(schema_groups),
        )
        return schema_groups

    def _rows_per_file(self) -> DataFrame:
        if not (paths := self._entry_paths()):
            return create_empty_df(
                self.spark, {"delivery": "string", "row_count": "bigint"}
            )
        reader = self.spark.read.schema(to_ddl(TRIP_COLUMNS))
        return (
            reader.parquet(*paths, pathGlobFilter="*.parquet")
            .groupBy("_metadata.file_path")
            .agg(F.count("*").alias("row_count"))
            .select(_extract_name_part("file_path", 2).alias("delivery"), "row_count")
        )


def read_conformed(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read, validate and conform trip files that share a schema, reporting paths in errors."""
    return conform(_read_same_schema_files(spark, paths), _format_paths(paths))


def _read_same_schema_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read Parquet files, deriving `file_month` from the file name if the column is missing."""
    df = spark.read.parquet(*paths)
    if "file_month" in map(str.lower, df.columns):
        return df
    return df.withColumn(
        "file_month", _extract_name_part("_metadata.file_path", 2).cast("date")
    )


def _format_paths(paths: list[str], limit: int = 3) -> str:
    suffix = f" and {len(paths) - limit} more" if len(paths) > limit else ""
    return ", ".join(paths[:limit]) + suffix


def _parse_partition_month(partition: Location) -> str:
    return partition.name.partition("=")[2].removesuffix("-01")


def _extract_file_name(path: str) -> Column:
    return F.regexp_extract(path, _FILE_NAME_PATTERN, 1)


def _extract_name_part(path: str, group: int) -> Column:
    return F.nullif(
        F.regexp_extract(_extract_file_name(path), _DELIVERY_PATTERN, group), F.lit("")
    )
