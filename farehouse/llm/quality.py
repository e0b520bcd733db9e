"""Quality filtering: remove non-prose lines, then reject documents that lose too many words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farehouse.llm.arrays import (
    segmented_count,
    merge_spans,
    find_parent_indices,
    segmented_sum,
)
from farehouse.llm.steps import append_computed_columns
from farehouse.llm.texts import (
    TokenizedTexts,
    byte_class,
    is_continuation_byte,
    split_words,
    remove_spans,
)

LINE_RULES = ("punctuation", "navigation", "boilerplate")
QUALITY_COLUMNS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    **{f"n_{rule}_lines": "bigint" for rule in LINE_RULES},
    "lost_share": "double",
    "clean_text": "string",
}
REPEAT_WINDOW = 5

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
# Terminal punctuation in Latin, East Asian, Arabic and Indic scripts.
_SENTENCE_END = r"[.!?…。！？؟۔।]"
_MENU_SEPARATOR = r"\s[|>»›·•/]\s"
# Lines that consist of a single site navigation link.
_MENU_ENTRY = (
    r"(?i)^\W*(home|menu|search|log ?in|sign (in|up)|next( page)?|previous( page)?|read more"
    r"|back to top|skip to (main )?content|contact us|share this)\W*$"
)
# Common phrases in legal and technical notices.
_BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|copyright (\(c\)|©|\d{4})|© ?\d{4}|(licensed|released) under"
    r"|spdx-license|terms of (use|service)|(privacy|cookie) policy|uses? cookies"
    r"|enable javascript|lorem ipsum"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing lines and rejecting documents."""

    max_mark_share: float = 0.2
    """Maximum ratio of symbols and exclamation marks to characters in a line."""
    max_separator_share: float = 0.25
    """Maximum ratio of menu separators to words in a line."""
    max_notice_words: int = 20
    """Longer lines are treated as prose even if they contain a boilerplate phrase."""
    min_repeated_line_words: int = 3
    """Shorter lines, such as dialogue replies, are exempt from line deduplication."""
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add `QUALITY_COLUMNS` to each row, in one pass without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. A non-blank line fails the rule for
    - punctuation, if it has no terminal punctuation or too many symbols and exclamation marks;
    - navigation, if it is a menu entry or a delimited list of links;
    - boilerplate, if it is a short notice or duplicates an earlier line.

    `clean_text` omits the failed lines, and `lost_share` is the fraction of words removed.
    `base_failed` is true if the document has too few words, or too many in repeated 5-grams.
    `kept` is true unless `base_failed` is true or `lost_share` exceeds its threshold.

    Null and empty texts have no words and are rejected. Each text is evaluated independently and in
    full, so IDs and duplicate rows do not affect the result. Empty input produces empty output.
    Existing columns are preserved unless an output column of the same name replaces them.
    """
    return append_computed_columns(
        docs,
        lambda texts: _evaluate_quality(texts, limits),
        QUALITY_COLUMNS,
        limit=1 << 20,
    )


def _evaluate_quality(texts: pa.Array, limits: QualityThresholds) -> dict:
    words = split_words(texts)
    data = words.data
    text_offsets = words.text_offsets
    newlines = np.flatnonzero(data == ord("\n"))
    line_offsets = np.union1d(text_offsets, newlines + 1)
    lines = remove_spans(data, line_offsets, newlines, newlines + 1).view(
        pa.large_string()
    )
    doc_line_offsets = np.searchsorted(line_offsets, text_offsets)
    words_per_line = np.diff(np.searchsorted(words.starts, line_offsets))
    is_symbol = _SYMBOLS.take(data)
    is_continuation = is_continuation_byte(data)

    is_duplicate = (words_per_line > 0) & _flag_duplicate_lines(
        find_parent_indices(text_offsets, line_offsets[:-1]), lines
    )
    mark_counts = segmented_count(is_symbol | (data == ord("!")), line_offsets)
    char_counts = np.diff(line_offsets) - segmented_count(is_continuation, line_offsets)
    is_symbol_heavy = (mark_counts > 1) & (
        mark_counts > limits.max_mark_share * char_counts
    )
    failures = _check_line_rules(
        lines, words_per_line, is_symbol_heavy, is_duplicate, limits
    )
    failed = np.logical_or.reduce(list(failures.values()))

    n_words = words.counts
    n_repeat_words = _find_repeated_ngram_words(words)
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )
    removed_ratio = segmented_sum(
        words_per_line * failed, doc_line_offsets
    ) / np.maximum(n_words, 1)
    word_bytes = segmented_sum(words.ends - words.starts, words.offsets)
    return {
        "n_words": n_words,
        "word_chars": word_bytes - segmented_count(is_continuation, text_offsets),
        "n_symbols": segmented_count(is_symbol, text_offsets),
        "n_dup_lines": segmented_count(is_duplicate, doc_line_offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_ratio <= limits.max_lost_share),
        **{
            f"n_{rule}_lines": segmented_count(mask, doc_line_offsets)
            for rule, mask in failures.items()
        },
        "lost_share": removed_ratio,
        "clean_text": remove_spans(
            data, text_offsets, line_offsets[:-1][failed], line_offsets[1:][failed]
        ),
    }


def _check_line_rules(
    lines: pa.Array,
    n_words: np.ndarray,
    is_symbol_heavy: np.ndarray,
    is_duplicate: np.ndarray,
    limits: QualityThresholds,
) -> dict[str, np.ndarray]:
    """Return a boolean mask of the failing lines for each rule in `LINE_RULES`."""

    def matches(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    separator_counts = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    return {
        "punctuation": (n_words > 0) & (is_symbol_heavy | ~matches(_SENTENCE_END)),
        "navigation": matches(_MENU_ENTRY)
        | (separator_counts > limits.max_separator_share * n_words),
        "boilerplate": (
            matches(_BOILERPLATE_NOTICE) & (n_words <= limits.max_notice_words)
        )
        | (is_duplicate & (n_words >= limits.min_repeated_line_words)),
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based integer code, in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _flag_duplicate_lines(doc_indices: np.ndarray, lines: pa.Array) -> np.ndarray:
    codes = _factorize_pairs(doc_indices, lines.dictionary_encode().indices.to_numpy())
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _find_repeated_ngram_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are extended one word at a time, pruning those that occur only once in their text.
    """
    doc_indices = words.owners
    starts = np.flatnonzero(
        np.arange(len(doc_indices)) + REPEAT_WINDOW <= words.offsets[1:][doc_indices]
    )
    codes = doc_indices[starts]
    for step in range(REPEAT_WINDOW):
        codes = _factorize_pairs(codes, words.ids[starts + step])
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
    _, starts, ends = merge_spans(doc_indices[starts], starts, starts + REPEAT_WINDOW)
    return segmented_sum(ends - starts, np.searchsorted(starts, words.offsets))
