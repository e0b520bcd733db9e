"""Language identification with support for mixed-language text.

A word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding then labels the words of each text to maximize the total score, with a penalty for
each language switch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_struct_list_array,
    run_offsets,
    mix64,
)
from farehouse.llm.steps import CHUNK_BYTES, append_computed_columns, map_chunks
from farehouse.llm.texts import byte_class, split_words

UNDETERMINED = "und"
LANGUAGE_COLUMNS = {
    "lang_pred": "string",
    "score": "double",
    "lang_spans": "array<struct<start: bigint, end: bigint, lang: string>>",
}
# The main Unicode blocks of each script. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FA1F)],
}
GRAM_BUCKETS = 1 << 16
# A language is considered to use a script if at least this fraction of its words are in it.
MIN_SCRIPT_SHARE = 0.02
# Per-word penalties for a language: the cap on the n-gram cost, and the script mismatch cost.
MAX_SPELLING_COST, WRONG_SCRIPT_COST = 5.0, 50.0

_N_SCRIPTS = len(SCRIPT_RANGES) + 1
_NO_LETTER = _N_SCRIPTS
_N_FEATURES = GRAM_BUCKETS + _N_SCRIPTS
_WORD_BYTES = byte_class(rb"[A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and scripts per language, most frequent language first."""

    languages: list[str]
    gram_scores: np.ndarray
    writes_script: np.ndarray


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train on n-gram and script counts from rows with a `lang` and a `text` containing a letter.

    The count vector has a fixed size per language, regardless of corpus size. To bound the model
    size, more than `max_languages` distinct labels raises a ValueError.
    """
    examples_df = labelled_df.select("lang", "text").dropna()
    if examples_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the rows have more than {max_languages} languages")
    output_schema = {"lang": "string", "feature": "int", "n": "bigint"}
    partial_counts_df = map_chunks(examples_df, _count_features, output_schema)
    totals = (
        partial_counts_df.groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    labels = totals["lang"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist()
    counts = np.zeros((len(languages), _N_FEATURES))
    counts[labels.indices.to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    order = sorted(
        range(len(languages)), key=lambda row: (-counts[row].sum(), languages[row])
    )
    ngrams, scripts = np.split(counts[order], [GRAM_BUCKETS], axis=1)
    smoothed = 0.99 * ngrams / ngrams.sum(axis=1, keepdims=True) + 0.01 / GRAM_BUCKETS
    return LanguageModel(
        languages=[languages[row] for row in order],
        gram_scores=np.log(smoothed).astype(np.float32),
        writes_script=scripts >= MIN_SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add `LANGUAGE_COLUMNS`, computed from the text alone and without a shuffle.

    `lang_spans` holds single-language character ranges. `lang_pred` is the language with the most
    words, with ties going to the language more frequent in training. `score` is the mean
    probability of that language over the text's words.

    Text that is null or has no letters is labelled `und` with score 0, as is all text if the model
    is empty. Text in a script that no language uses gets the most frequent language with score 0.
    Each row is processed independently and in full, so ids and duplicate rows have no effect.
    Empty input produces empty output. Input columns are preserved unless an output column has the
    same name.
    """
    return append_computed_columns(
        docs,
        lambda texts: _identify_batch(texts, model, switch_penalty),
        LANGUAGE_COLUMNS,
        limit=CHUNK_BYTES * 4 // max(4, len(model.languages)),
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path of each sequence, given `scores` of shape (labels, positions).

    All sequences are decoded as one batch. Columns are regrouped by time step, longest sequence
    first, so that the active sequences always form a prefix.
    """
    lengths = np.diff(offsets)
    steps = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    length_rank = np.argsort(np.argsort(-lengths))
    packed_indices = step_offsets[steps] + np.repeat(length_rank, lengths)
    path_scores = np.empty_like(scores)
    path_scores[:, packed_indices] = scores
    bounds = step_offsets.tolist()
    for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:], strict=False):
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    path_scores = path_scores.take(packed_indices, axis=1)
    switches = [
        np.flatnonzero(row < -penalty) for row in path_scores - path_scores.max(axis=0)
    ]
    labels = np.empty(len(packed_indices), np.int64)
    for seq_start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        while end > seq_start:
            label = path_scores[:, end - 1].argmax()
            prior_switches = switches[label][: switches[label].searchsorted(end - 1)]
            start = (
                max(seq_start, prior_switches[-1] + 1)
                if len(prior_switches)
                else seq_start
            )
            labels[start:end], end = label, start
    return labels


def _extract_features(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each letter's word index and two n-gram buckets, and each word's script."""
    lowercased = pc.utf8_lower(vocabulary)
    padded_text = " ".join(["", *lowercased.to_numpy(zero_copy_only=False), ""])
    codepoints = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(codepoints.view("U1"))
    codepoints = np.where(is_letter, codepoints, 0).astype(np.uint64)
    letter_pos = np.flatnonzero(is_letter)
    word_ids = lengths_to_parent_indices(pc.utf8_length(lowercased).to_numpy() + 1)[
        letter_pos
    ]
    unigrams = codepoints[letter_pos] << 21
    trigrams = (
        codepoints[letter_pos - 1] << 42
        | unigrams
        | codepoints[letter_pos + 1]
        | 1 << 63
    )
    ngrams = (mix64(np.stack([unigrams, trigrams])) & GRAM_BUCKETS - 1).view(np.int64)

    word_starts = run_offsets(word_ids)[:-1]
    scripts = np.full(len(vocabulary), _NO_LETTER)
    scripts[word_ids[word_starts]] = _detect_scripts(
        codepoints[letter_pos[word_starts]]
    )
    return word_ids, ngrams, scripts


def _detect_scripts(codepoints: np.ndarray) -> np.ndarray:
    scripts = np.full(len(codepoints), len(SCRIPT_RANGES))
    for script, blocks in enumerate(SCRIPT_RANGES.values()):
        for low, high in blocks:
            scripts[(codepoints >= low) & (codepoints <= high)] = script
    return scripts


def _count_features(chunk: pa.RecordBatch) -> dict:
    languages = chunk["lang"].unique()
    counts = np.zeros((len(languages), _N_FEATURES), np.int64)
    for row, language in zip(counts, languages, strict=True):
        words = split_words(
            chunk["text"].filter(pc.equal(chunk["lang"], language)), _WORD_BYTES
        )
        word_ids, ngrams, scripts = _extract_features(words.vocabulary)
        word_counts = np.bincount(words.ids)
        row[:GRAM_BUCKETS] = sum(
            np.bincount(buckets, word_counts[word_ids], GRAM_BUCKETS)
            for buckets in ngrams
        )
        row[GRAM_BUCKETS:] = np.bincount(scripts, word_counts, _N_SCRIPTS)[:_N_SCRIPTS]
    language, feature = np.nonzero(counts)
    return {
        "lang": languages.take(language),
        "feature": feature,
        "n": counts[language, feature],
    }


def _score_words(
    vocabulary: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return scores and probabilities by language and word, and a mask of words with letters."""
    word_ids, ngrams, scripts = _extract_features(vocabulary)
    ngram_scores = np.array(
        [
            np.bincount(word_ids, row[ngrams].mean(axis=0), len(scripts))
            for row in model.gram_scores
        ],
        np.float32,
    )
    is_candidate = np.pad(model.writes_script, [(0, 0), (0, 1)])[:, scripts]
    log_ratios = ngram_scores - ngram_scores.max(
        axis=0, where=is_candidate, initial=-np.inf
    )
    scores = np.where(
        is_candidate, np.maximum(log_ratios, -MAX_SPELLING_COST), -WRONG_SCRIPT_COST
    )
    likelihoods = np.exp(scores) * is_candidate
    return (
        scores,
        likelihoods / np.maximum(likelihoods.sum(axis=0), 1),
        scripts != _NO_LETTER,
    )


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> dict:
    n_texts = len(texts)
    n_languages = len(model.languages)
    if not n_languages:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "lang_spans": []}
        return {name: [value] * n_texts for name, value in defaults.items()}
    words = split_words(texts, _WORD_BYTES)
    scores, probs, has_letter = _score_words(words.vocabulary, model)
    valid_pos = np.flatnonzero(has_letter[words.ids])
    ids = words.ids[valid_pos]
    doc_indices = words.owners[valid_pos]
    offsets = np.searchsorted(valid_pos, words.offsets)
    labels = viterbi_decode(scores.take(ids, axis=1), offsets, penalty)

    votes = np.bincount(
        doc_indices * n_languages + labels, minlength=n_texts * n_languages
    )
    predictions = votes.reshape(n_texts, n_languages).argmax(axis=1)
    n_words = np.diff(offsets)
    languages = pa.array([*model.languages, UNDETERMINED])
    bounds = run_offsets(labels, doc_indices)
    first, last = bounds[:-1], bounds[1:] - 1
    spans = words.character_spans(
        doc_indices[first], valid_pos[first], valid_pos[last] + 1
    )
    return {
        "lang_pred": languages.take(np.where(n_words > 0, predictions, n_languages)),
        "score": np.bincount(doc_indices, probs[predictions[doc_indices], ids], n_texts)
        / n_words.clip(1),
        "lang_spans": to_struct_list_array(
            doc_indices[first], n_texts, **spans, lang=languages.take(labels[first])
        ),
    }
