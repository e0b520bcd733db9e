"""Corpus pipeline: filter, deduplicate documents and substrings, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir). All but the last preserve the input columns, with `text`
cleaned and `n_chars`, if present, recomputed. The first stage drops null and empty texts, and the
second drops duplicate rows. Nulls in other columns and extra columns of any name pass through.
Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import bpe
from farehouse.llm.decontamination import decontaminate
from farehouse.llm.near_dedup import drop_near_duplicates
from farehouse.llm.quality import apply_quality_rules
from farehouse.llm.queries import BYTE_RANKS_FILE, read_table
from farehouse.llm.steps import materialize
from farehouse.llm.suffix_dedup import remove_duplicate_substrings
from farehouse.llm.token_ids import resolve_tokenizer_path


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    return _apply_operator(
        docs, apply_quality_rules, F.col("clean_text"), F.col("kept")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents this leaves empty."""
    return _apply_operator(
        docs,
        lambda df: remove_duplicate_substrings(df, whole_characters=True),
        F.col("kept_bytes").cast("string"),
        F.expr("n_removed = 0 OR n_removed < n_bytes"),
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark table and drop fully contaminated documents."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_operator(
        docs,
        lambda df: decontaminate(df, benchmark_df),
        F.col("clean_text"),
        F.expr("n_hit = 0 OR n_hit < n_words"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents into `doc_id`, `n_tokens`, `token_ids` and a round-trip check flag."""
    vocabulary = bpe.Vocabulary.from_file(resolve_tokenizer_path(BYTE_RANKS_FILE))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    encoded_df = bpe.encode(docs.select("doc_id", "text", digest), vocabulary).drop(
        "text"
    )
    round_trips = (F.sha2("decoded", 256) == F.col("text_sha256")).alias(
        "decodes_to_text"
    )
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id", "n_tokens", "token_ids", round_trips
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("minhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_operator(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    text: Column,
    predicate: Column,
) -> DataFrame:
    """Run an operator, filter by `predicate`, and update `text` and `n_chars`.

    Extra columns are temporarily renamed by position so the operator cannot overwrite them.
    """
    core_columns = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in core_columns else f"_{i}" for i, name in enumerate(docs.columns)
    ]
    filtered_df = operator(docs.toDF(*aliases)).filter(predicate)
    cleaned_df = filtered_df.withColumn("text", F.when(F.col("text").isNotNull(), text))
    result_df = cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))
    return result_df.select(*aliases).toDF(*docs.columns)
