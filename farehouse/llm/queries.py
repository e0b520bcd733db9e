"""Predefined queries that run each text operator over a directory of tables.

Large results are summarized as counts and digests so they can be compared across runs or tools.
"""

import hashlib
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import bpe
from farehouse.llm.chat import (
    format_chats,
    parse_turns,
    section_number,
    extract_loss_text,
)
from farehouse.llm.decontamination import decontaminate
from farehouse.llm.language import identify_languages, train_language_model
from farehouse.llm.near_dedup import cluster_near_duplicates
from farehouse.llm.quality import apply_quality_rules
from farehouse.llm.steps import arrow_schema, split_batches
from farehouse.llm.suffix_dedup import remove_duplicate_substrings
from farehouse.llm.token_files import read_token_files, write_token_files
from farehouse.llm.token_ids import resolve_tokenizer_path
from farehouse.llm.toxicity import learn_insults, score_toxicity
from farehouse.llm.warc import WebArchive
from farehouse.schema import to_ddl
from farehouse.sources.scratch import get_scratch_root, materialize_for_join

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
_CHAT_DIGEST_COLUMNS = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def summarize_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte window and summarize the removals per document."""
    return remove_duplicate_substrings(_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, using insults learned from an 80% training split."""
    docs = _documents(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    insults = learn_insults(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, insults)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning token counts and digests."""
    vocabulary = bpe.Vocabulary.from_file(resolve_tokenizer_path(BYTE_RANKS_FILE))
    encoded = bpe.encode(_documents(spark, sf_dir), vocabulary, packed=True).drop(
        "text"
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document, matching on word 10-grams or whole items."""
    contamination = decontaminate(
        _documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back and return each record's metadata."""
    archive = WebArchive(spark, get_scratch_root(spark).fresh_child("archive"))
    archive.write(read_table(spark, sf_dir, "pages"))
    pages = archive.pages(
        archive.index(), views=["bigint(length(payload)) AS payload_bytes"]
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(_documents(spark, sf_dir))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and summarize each document."""
    output_dir = get_scratch_root(spark).fresh_child("tokens")
    docs = read_table(spark, sf_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    write_token_files(
        docs, output_dir, tokenizer_path, END_OF_DOCUMENT, word_by_word=True
    )
    stored = read_token_files(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, using a model fitted on a 75% training split."""
    docs = _documents(spark, sf_dir, "lang")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs.drop("lang"), train_language_model(docs.filter(~held_out))
    )
    n_spans = F.size("lang_spans").cast("bigint").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts per rule and `kept` flag."""
    return apply_quality_rules(_documents(spark, sf_dir)).drop("text", "clean_text")


def chat_digests(events: DataFrame) -> DataFrame:
    """Format an event log, then parse and hash each conversation's turns and loss text.

    Conversations that end in their first section are hashed without an additional shuffle. Longer
    ones are repartitioned and hashed section by section, so they are never fully held in memory.
    """
    later_events = events.filter(~section_number().eqNullSafe(0))
    multi_section_ids = materialize_for_join(
        later_events.select("conv_id").distinct()
    ).alias("long")
    join_condition = F.expr("log.conv_id <=> long.conv_id")
    single_section, multi_section = (
        _parse_formatted_sections(
            events.alias("log").join(multi_section_ids, join_condition, how)
        )
        for how in ("left_anti", "left_semi")
    )
    return _digest_single_section_chats(single_section).unionByName(
        _digest_multi_section_chats(multi_section)
    )


def _parse_formatted_sections(events: DataFrame) -> DataFrame:
    """Format the events and extract the turns and loss text from each section."""
    sections = format_chats(events).withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss": extract_loss_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return sections.select(
        "conv_id",
        "section",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        "loss",
        F.length("formatted").alias("formatted_chars"),
    )


def _digest_single_section_chats(chats: DataFrame) -> DataFrame:
    return chats.select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _digest_multi_section_chats(sections: DataFrame) -> DataFrame:
    schema = arrow_schema(_CHAT_DIGEST_COLUMNS)

    def digest_partition(batches):
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in split_batches(batches, "transcript")
        )
        digests = (
            _digest_sections(*group) for group in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, 4096):
            yield pa.RecordBatch.from_pylist(list(digest_batch), schema)

    sorted_sections = sections.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section")
    )
    return sorted_sections.mapInArrow(digest_partition, to_ddl(_CHAT_DIGEST_COLUMNS))


def _digest_sections(conv_id: int | None, sections) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for section in sections:
        turns_hash.update(section["transcript"].encode())
        loss_hash.update(section["loss"].encode())
        totals["n_turns"] += section["n_turns"]
        totals["loss_chars"] += len(section["loss"])
        totals["formatted_chars"] += section["formatted_chars"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _documents(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    """Read document IDs and texts, repartitioning if there are fewer partitions than cores."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism, "doc_id")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate for documents whose ID hashes to `fold`, where `of` is the fold count."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
