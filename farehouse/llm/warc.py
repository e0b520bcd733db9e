"""WARC archives with index-based random access.

Writing also produces a Parquet index with the file, offset, length, URL and digest of every record.
Readers filter the index with ordinary DataFrame operations, and only the matching records are
fetched: their byte ranges are sorted, and nearby ranges are coalesced into a single read.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.shared_files import ContentAddressedWriter, open_for_reading
from farehouse.llm.steps import (
    CHUNK_BYTES,
    ROW_BYTES,
    arrow_schema,
    split_batches,
    aggregate_by_key,
)
from farehouse.llm.warc_records import (
    RESPONSE,
    REVISIT,
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
    payload_digest,
)
from farehouse.schema import to_ddl
from farehouse.sources.location import Location

_HEADER_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "record_type": "string",
    "refers_to": "bigint",
    "payload_digest": "string",
}
INDEX_COLUMNS = {
    "file": "string",
    "offset": "bigint",
    "length": "bigint",
    **_HEADER_COLUMNS,
}
RECORD_COLUMNS = {**_HEADER_COLUMNS, "payload": "binary"}
# Files are split into byte ranges of this size; one task reads all records in a range.
MAX_READ_BYTES = 4 << 20


class WebArchive:
    """A directory of `.warc.gz` files and their Parquet index."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = 1 << 30,
    ) -> None:
        """Write the archive, with one record per row of `page_id`, `url` and `html`.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the
        lowest id is written as a response, and the others as revisits that refer to it.

        Null html becomes an empty payload, and long html is not truncated. A null URL is read back
        as null; control characters and spaces in URLs are percent-encoded. A page with a null id is
        always a response, as is every row that ties for the lowest id. Empty input produces an
        empty index. Other columns are ignored.
        """
        warc_date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        uri = self.folder.uri
        schema = arrow_schema(INDEX_COLUMNS)

        def write_partition(batches):
            rows = chain.from_iterable(
                chunk.to_pylist() for chunk in split_batches(batches, "payload")
            )
            for file_number, first_row in enumerate(rows):
                stem = f"pages-{TaskContext.get().partitionId():06d}-{file_number:03d}"
                yield from _write_file(
                    chain([first_row], rows), uri, stem, warc_date, file_bytes, schema
                )

        marked_df = _mark_revisits(pages_df, min_revisit_bytes)
        marked_df.mapInArrow(write_partition, to_ddl(INDEX_COLUMNS)).write.parquet(
            self._index_path
        )

    def index(self) -> DataFrame:
        """Read the index, which has one row of `INDEX_COLUMNS` per page record."""
        return self.spark.read.parquet(self._index_path)

    def records(self, index_df: DataFrame, max_gap: int = 64 << 10) -> DataFrame:
        """Read `RECORD_COLUMNS` as stored for the given index rows. Revisits have a null payload.

        Records at most `max_gap` bytes apart are fetched in a single read.
        """
        uri = self.folder.uri
        schema = arrow_schema(RECORD_COLUMNS)

        def read_partition(batches):
            byte_ranges = chain.from_iterable(batch.to_pylist() for batch in batches)
            yield from _batch_rows(_fetch_records(uri, byte_ranges, max_gap), schema)

        return (
            index_df.select("file", "offset", "length")
            .repartition("file", F.floor(F.col("offset") / MAX_READ_BYTES))
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, to_ddl(RECORD_COLUMNS))
        )

    def pages(
        self, index_df: DataFrame, views: Sequence[str] = ("payload",)
    ) -> DataFrame:
        """Like `records`, but resolve each revisit to the payload of its response.

        The response does not have to be in `index_df`. `views` are SQL expressions selected in
        place of `payload`. They are evaluated before revisits are joined to responses, so only the
        required parts of a payload are shuffled.
        """
        revisits_df = index_df.filter(F.col("record_type") == REVISIT)
        responses_df = index_df.filter(F.col("record_type") == RESPONSE)
        referenced_df = (
            self.index()
            .filter(F.col("record_type") == RESPONSE)
            .join(
                revisits_df.select("payload_digest").distinct(),
                "payload_digest",
                "left_semi",
            )
            .groupBy("payload_digest")
            .agg(F.min(F.struct("file", "offset", "length")).alias("place"))
        )
        originals_df = self.records(referenced_df.select("place.*")).selectExpr(
            "payload_digest", *views
        )
        resolved_df = (
            self.records(revisits_df)
            .drop("payload")
            .join(originals_df, "payload_digest", "left")
        )
        return (
            self.records(responses_df)
            .selectExpr(*_HEADER_COLUMNS, *views)
            .unionByName(resolved_df)
        )

    @property
    def _index_path(self) -> str:
        return (self.folder / "index").path


def coalesce_ranges(byte_ranges: Iterable[dict], max_gap: int) -> Iterator[list[dict]]:
    """Group one file's `offset` and `length` pairs, sorted by offset, into bounded-size reads."""
    group: list[dict] = []
    for byte_range in byte_ranges:
        if group and (
            byte_range["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or byte_range["offset"] - group[0]["offset"] >= MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _mark_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `refers_to` and `original_url` to pages that duplicate an earlier page's payload.

    Payloads are matched by hash only, in a join that Spark splits if it is skewed by one payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    hashed_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible_df = hashed_df.filter(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes:d}"
    )
    first_page = F.min(F.struct("page_id", "url")).alias("first")
    originals_df = (
        aggregate_by_key(
            eligible_df, "content", first_page, F.max("page_id").alias("last")
        )
        .filter("last > first.page_id")
        .selectExpr(
            "content", "first.page_id AS refers_to", "first.url AS original_url"
        )
    )
    duplicates_df = (
        eligible_df.select("page_id", "content")
        .distinct()
        .join(originals_df, "content")
    )
    revisits_df = duplicates_df.filter("page_id > refers_to")
    return hashed_df.join(revisits_df, ["page_id", "content"], "left").drop("content")


def _write_file(
    pages: Iterable[dict],
    uri: str,
    stem: str,
    warc_date: str,
    file_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Write pages until the file reaches `file_bytes`, and return their index rows."""
    writer = ContentAddressedWriter(uri)
    writer.append(build_warcinfo_record(warc_date, stem))

    def write_pages() -> Iterator[dict]:
        for page in pages:
            digest = payload_digest(page["payload"])
            record = build_page_record(page, digest, warc_date)
            yield page | {
                "offset": writer.append(record),
                "length": len(record),
                "record_type": RESPONSE if page["refers_to"] is None else REVISIT,
                "payload_digest": digest,
            }
            if writer.size >= file_bytes:
                break

    index_batches = list(_batch_rows(write_pages(), schema))
    file_name = writer.publish(stem, ".warc.gz")
    return (
        batch.set_column(0, "file", pa.repeat(file_name, len(batch)))
        for batch in index_batches
    )


def _fetch_records(
    uri: str, byte_ranges: Iterable[dict], max_gap: int
) -> Iterator[dict]:
    for file_name, file_ranges in groupby(byte_ranges, itemgetter("file")):
        with open_for_reading(uri, file_name) as file:
            for group in coalesce_ranges(file_ranges, max_gap):
                start = group[0]["offset"]
                data = file.read_at(
                    group[-1]["offset"] + group[-1]["length"] - start, start
                )
                for byte_range in group:
                    offset = byte_range["offset"] - start
                    yield parse_page_record(
                        data[offset : offset + byte_range["length"]]
                    )


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, buffering a bounded number of payload bytes at a time."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += ROW_BYTES + len(row["payload"] or b"")
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
