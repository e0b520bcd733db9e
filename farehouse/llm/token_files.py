"""Store a corpus as one stream of token ids in compressed files, with random access to documents.

A folder holds `.pfor` files and a Parquet `manifest` that records each file's offset in the stream.
In each file, little-endian 64-bit index tables follow the `pfor` blocks:

    blocks
    the byte offset of each block, then the end offset of the last block
    per document: its id, a validity flag for the id, and its token count
    the block count, the document count, and the 8 magic bytes `TOKPFOR1`
"""

import math
import os
import struct
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farehouse.llm.arrays import lengths_to_offsets, run_offsets
from farehouse.llm.pfor import BLOCK_VALUES, decode_blocks, encode_blocks
from farehouse.llm.shared_files import ContentAddressedWriter, open_for_reading
from farehouse.llm.steps import arrow_schema, split_batches, to_record_batch
from farehouse.llm.text_encoder import TextEncoder
from farehouse.llm.token_ids import id_column_type, to_id_column
from farehouse.schema import to_ddl
from farehouse.sources.location import Location

_FILE_COLUMNS = {
    "part": "int",
    "file": "string",
    "n_docs": "bigint",
    "n_tokens": "bigint",
}
_MAGIC = b"TOKPFOR1"
_FOOTER = "<qq8s"
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str | os.PathLike,
    tokenizer_file: str | os.PathLike,
    eos_token_id: int,
    word_by_word: bool = False,
    percentile: float = 90,
    text_bytes_per_file: int = 256 << 20,
) -> None:
    """Encode texts with the tokenizers library and write them to a new folder in `doc_id` order.

    No special tokens are added except `eos_token_id` after each document. For a tokenizer that
    splits on whitespace and drops it, `word_by_word` produces the same ids several times faster by
    encoding each distinct word once. A block's bit width fits `percentile` percent of its ids. Each
    file covers at most about twice `text_bytes_per_file`, plus one document and its duplicate rows.

    A null or empty text is stored as just the EOS token, and long texts are not truncated. Null ids
    sort last, ties are broken by the CRC-32 of the text, and duplicate rows are all stored. Empty
    input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    uri = target.uri
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = arrow_schema(_FILE_COLUMNS)

    def write_partition(batches):
        encoder = TextEncoder(Tokenizer.from_str(tokenizer_json), word_by_word)
        writer = None
        doc_batches = (batch.filter(pc.equal(batch["ballast"], 0)) for batch in batches)
        for chunk in split_batches(doc_batches, "text"):
            writer = writer or _TokenFileWriter(uri, percentile)
            ids, offsets = encoder.encode(chunk["text"])
            writer.add(
                chunk["doc_id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
            )
        if writer:
            yield pa.RecordBatch.from_pylist(
                [writer.close(TaskContext.get().partitionId())], schema
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    manifest = _repartition_by_weighted_range(texts, text_bytes_per_file).mapInArrow(
        write_partition, to_ddl(_FILE_COLUMNS)
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    manifest.withColumn("start", start_offset).write.parquet((target / "manifest").path)


def read_token_files(
    spark: SparkSession, folder: str | os.PathLike, packed: bool = False
) -> DataFrame:
    """Read each stored document's `doc_id`, stream offset `start`, `n_tokens` and `token_ids`."""
    source = Location(spark, folder)
    uri = source.uri
    metadata_columns = {"doc_id": "bigint", "start": "bigint", "n_tokens": "bigint"}
    columns = {**metadata_columns, "token_ids": id_column_type(packed)}
    schema = arrow_schema(columns)

    def read_partition(batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_for_reading(uri, entry["file"]) as stream:
                for doc_ids, offsets, ids in TokenFileReader(stream).documents():
                    values = {
                        "doc_id": doc_ids,
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_id_column(ids, offsets - offsets[0], packed),
                    }
                    yield to_record_batch(values, schema)

    manifest = spark.read.parquet((source / "manifest").path)
    partitioned = manifest.repartitionByRange(max(1, manifest.count()), "part")
    return partitioned.mapInArrow(read_partition, to_ddl(columns))


def _repartition_by_weighted_range(
    texts: DataFrame, bytes_per_partition: int
) -> DataFrame:
    """Sort documents into range partitions of at most about twice the average size and row count.

    Spark balances range partitions by row count, so each text gets one empty padding row per
    multiple of the average text size. Padding rows have `ballast` > 0 and at most double the number
    of rows.
    """
    text_bytes = F.zeroifnull(F.octet_length("text"))
    total_bytes, mean_bytes = texts.agg(
        F.zeroifnull(F.sum(text_bytes)), F.ceil(F.avg(text_bytes))
    ).first()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    padding = F.array_repeat(F.lit(""), (text_bytes / (mean_bytes or 1)).cast("int"))
    weighted = texts.withColumn("checksum", F.crc32("text")).select(
        "doc_id",
        "checksum",
        F.posexplode(F.concat(F.array("text"), padding)).alias("ballast", "text"),
    )
    sort_keys = F.asc_nulls_last("doc_id"), "checksum"
    partitioned = weighted.repartitionByRange(
        max(math.ceil(total_bytes / bytes_per_partition), parallelism), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys, "text")


class TokenFileReader:
    """Random-access reader for one open token file, suitable for a training loop."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        footer_offset = stream.size() - struct.calcsize(_FOOTER)
        footer = stream.read_at(struct.calcsize(_FOOTER), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("this is no token file, or it is cut short")
        n_blocks, n_docs, _ = struct.unpack(_FOOTER, footer)
        index_bytes = 8 * (n_blocks + 1 + 3 * n_docs)
        index_tables = np.frombuffer(
            stream.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._block_offsets = index_tables[: n_blocks + 1]
        doc_ids, has_id, lengths = index_tables[n_blocks + 1 :].reshape(-1, 3).T
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.doc_offsets = lengths_to_offsets(lengths)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in [start, end), reading only the blocks that contain them."""
        first_block = start // BLOCK_VALUES
        offsets = self._block_offsets[first_block : -(-end // BLOCK_VALUES) + 1]
        data = np.frombuffer(
            self._stream.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        n_skipped = first_block * BLOCK_VALUES
        return decode_blocks(data, offsets - offsets[0])[
            start - n_skipped : end - n_skipped
        ]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document ids, offsets and token ids of all documents in bounded batches."""
        batch_offsets = run_offsets(self.doc_offsets[:-1] // _TOKENS_PER_READ)
        for start, end in zip(batch_offsets[:-1], batch_offsets[1:], strict=True):
            offsets = self.doc_offsets[start : end + 1]
            yield self.doc_ids[start:end], offsets, self.tokens(offsets[0], offsets[-1])


class _TokenFileWriter:
    """Incrementally packs token ids into blocks. Blocks may span document boundaries."""

    def __init__(self, folder_uri: str, percentile: float) -> None:
        self._file = ContentAddressedWriter(folder_uri)
        self._percentile = percentile
        self._waiting = np.zeros(0, np.int32)
        self._block_starts: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._documents.append(
            np.column_stack([doc_ids.fill_null(0).to_numpy(), has_id, lengths])
        )
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK_VALUES])
        self._write_blocks(full_blocks)

    def close(self, partition_id: int) -> dict:
        """Finalize the file and return its manifest entry."""
        self._write_blocks(self._waiting)
        offsets = np.concatenate([*self._block_starts, [self._file.size]])
        doc_table = np.concatenate(self._documents)
        self._file.append(np.append(offsets, doc_table).astype("<i8").tobytes())
        self._file.append(
            struct.pack(_FOOTER, len(offsets) - 1, len(doc_table), _MAGIC)
        )
        return {
            "part": partition_id,
            "file": self._file.publish(f"tokens-{partition_id:06d}", ".pfor"),
            "n_docs": len(doc_table),
            "n_tokens": doc_table[:, 2].sum(),
        }

    def _write_blocks(self, ids: np.ndarray) -> None:
        data, offsets = encode_blocks(ids, self._percentile)
        self._block_starts.append(self._file.append(data.tobytes()) + offsets[:-1])
