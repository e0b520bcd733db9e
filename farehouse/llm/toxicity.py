"""Score texts for toxicity per clause, using `abuse_grammar` and a learned insult lexicon."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.abuse_grammar import (
    INSULT,
    NEGATION,
    REPORT,
    TARGET,
    THREAT,
    WORD,
    abuse_grammar,
)
from farehouse.llm.arrays import to_struct_list_array, run_offsets, find_parent_indices
from farehouse.llm.steps import append_computed_columns, map_chunks
from farehouse.llm.texts import TokenizedTexts, byte_class, split_words
from farehouse.sources.scratch import materialize_for_join

TOXICITY_COLUMNS = {
    "score": "double",
    "predicted": "int",
    "toxic_clauses": "array<struct<start: bigint, end: bigint, pattern: string, score: double>>",
}
# The grammar's closed word classes in English, German, French and Spanish.
CUE_WORDS = {
    TARGET: "you your you're yourself du dich dir euch tu te toi vous tú usted ustedes eres",
    NEGATION: (
        "not no never don't won't isn't aren't wouldn't nicht nie kein keine pas jamais nunca"
    ),
    REPORT: "said says wrote called shouted sagte schrieb nannte dit écrit traité dijo llamó",
    THREAT: "kill murder strangle stab hurt töten töte umbringen tuer étrangler matar mataré",
}
# A stem such as `idio*` matches all longer words with that prefix, regardless of inflection.
STEM_LENGTHS = (6, 4)
_WORD_BYTES = byte_class(rb"[A-Za-z0-9'\x80-\xFF]")
_CLAUSE_END = byte_class(rb"[.!?;\n]")
_MARKS_AROUND_WORDS = "'‘’“”„«»¡¿…"


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    max_terms: int = 10_000,
    min_support: float = 0.005,
    min_precision: float = 0.5,
) -> dict[str, float]:
    """Return the words and stems that predict the `toxic` label, each mapped to its precision.

    A term must occur in at least `min_support` of the toxic examples, and the lower confidence
    bound of its precision must reach `min_precision` and clearly exceed the toxic base rate. At
    most `max_examples` labels are used, sampled by id hash, and at most `max_terms` terms are
    returned. A stem must also stay precise when any one of its words is excluded, so `pathetic`
    does not cause `paths` to be flagged.

    Rows with a null id, label or text contribute no terms, an id with several labels is toxic if
    any of them is, and duplicate documents count once per row. The result is empty unless both
    classes are present.
    """
    sampled_labels = materialize_for_join(_sample_labels(labels, max_examples))
    n_examples, n_toxic = sampled_labels.agg(F.count("*"), F.count_if("toxic")).first()
    if n_toxic in (0, n_examples):
        return {}
    base_rate = n_toxic / n_examples
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    partial_counts = map_chunks(
        examples, _count_terms, {"term": "string", "n": "int", "toxic": "int"}
    )
    total_col, toxic_col = F.col("n"), F.col("toxic")
    terms = (
        partial_counts.groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter(toxic_col >= min_support * n_toxic)
        .filter(
            _wilson_lower_bound(toxic_col, total_col)
            >= max(min_precision, (1 + 3 * base_rate) / 4)
        )
        .orderBy(toxic_col.desc(), "term")
        .limit(max_terms)
    )
    term_counts = {row.term: (row.toxic, row.n) for row in terms.collect()}
    spurious_stems = _find_spurious_stems(term_counts, min_precision)
    return {
        term: toxic_count / (total_count + 1)
        for term, (toxic_count, total_count) in term_counts.items()
        if term not in spurious_stems
    }


def score_toxicity(
    docs: DataFrame,
    insults: Mapping[str, float],
    cue_words: Mapping[int, str] = CUE_WORDS,
) -> DataFrame:
    """Add `TOXICITY_COLUMNS`, computed from the text alone and without a shuffle.

    `insults` maps lowercase words and stems to a strength from 0 to 1. A matched clause's score is
    the grammar's weight times its maximum word strength, and `toxic_clauses` holds its character
    range. A text's `score` is the probability that at least one of its clauses is abusive, and
    `predicted` is 1 when `score` >= 0.5.

    Null or empty texts score 0. Each row is scored independently on its full text, so ids, ties and
    duplicate rows have no effect, and empty input produces empty output. Other columns pass
    through, except that output columns overwrite existing columns of the same name.
    """
    return append_computed_columns(
        docs, _ClauseScorer(insults, cue_words).score, TOXICITY_COLUMNS
    )


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample the labelled ids with the lowest hashes.

    A hash threshold limits the sort to about twice `sample_size` rows.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        labels_by_id.filter(normalized_hash * labels_by_id.count() <= 2 * sample_size)
        .orderBy(normalized_hash)
        .limit(sample_size)
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 2.0) -> Column:
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _find_spurious_stems(
    term_counts: Mapping[str, tuple[int, int]], min_precision: float
) -> set[str]:
    """Return stems whose precision depends on one longer term, given (toxic, total) text counts."""
    spurious_stems = set()
    for term, (toxic_count, total_count) in term_counts.items():
        stems = {f"{term[:n]}*" for n in STEM_LENGTHS if len(term.rstrip("*")) > n}
        for stem in stems & term_counts.keys():
            stem_toxic_count, stem_total_count = term_counts[stem]
            if stem_toxic_count - toxic_count <= min_precision * (
                stem_total_count - total_count
            ):
                spurious_stems.add(stem)
    return spurious_stems


def _extract_terms(words: TokenizedTexts) -> list[pa.Array]:
    """Return the vocabulary normalized for lexicon lookup, followed by its stems of each length."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _MARKS_AROUND_WORDS)
    normalized = pc.replace_substring(trimmed, "’", "'")
    lengths = pc.utf8_length(normalized)
    stems = [
        pc.if_else(
            pc.greater(lengths, n),
            pc.utf8_replace_slice(normalized, n, 1 << 31, "*"),
            normalized,
        )
        for n in STEM_LENGTHS
    ]
    return [normalized, *stems]


def _count_terms(chunk: pa.RecordBatch) -> dict:
    """Compute each term's document frequency, overall and among toxic texts."""
    words = split_words(chunk["text"], _WORD_BYTES)
    variants = _extract_terms(words)
    terms = pa.concat_arrays(variants).dictionary_encode()
    variant_term_ids = terms.indices.to_numpy().reshape(len(variants), -1)
    text_term_keys = np.sort(
        words.owners << 32 | variant_term_ids.take(words.ids, axis=1), axis=None
    )
    text_indices, term_ids = np.divmod(
        text_term_keys[run_offsets(text_term_keys)[:-1]], 1 << 32
    )
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
    return {
        "term": terms.dictionary,
        "n": np.bincount(term_ids),
        "toxic": np.bincount(
            term_ids[is_toxic[text_indices]], minlength=len(terms.dictionary)
        ),
    }


class _ClauseScorer:
    def __init__(
        self, insults: Mapping[str, float], cue_words: Mapping[int, str]
    ) -> None:
        lexicon = {word: (INSULT, strength) for word, strength in insults.items()}
        for word_class, class_words in cue_words.items():
            lexicon |= dict.fromkeys(
                class_words.split(), (word_class, float(word_class == THREAT))
            )
        self.terms = pa.array(list(lexicon), pa.large_string())
        classes, strengths = zip(*lexicon.values(), (WORD, 0.0), strict=True)
        self.classes = np.array(classes, np.int8)
        self.strengths = np.array(strengths)
        self.grammar = abuse_grammar()

    def score(self, texts: pa.Array) -> dict:
        words = split_words(texts, _WORD_BYTES)
        vocab_to_lexicon = pc.coalesce(
            *(pc.index_in(variant, self.terms) for variant in _extract_terms(words))
        )
        lexicon_indices = vocab_to_lexicon.fill_null(-1).to_numpy()[words.ids]
        classes = self.classes[lexicon_indices]
        strengths = self.strengths[lexicon_indices]
        clause_ends = np.searchsorted(
            words.starts, np.flatnonzero(_CLAUSE_END.take(words.data))
        )
        clause_offsets = np.sort(np.concatenate([words.offsets, clause_ends]))

        # Skip clauses without an insult or a violent verb, since no pattern can match them.
        matched_clauses, patterns, scores = [], [], []
        for clause in np.unique(
            find_parent_indices(clause_offsets, np.flatnonzero(strengths))
        ).tolist():
            clause_slice = slice(clause_offsets[clause], clause_offsets[clause + 1])
            if match := self.grammar.match(classes[clause_slice].tolist()):
                matched_clauses.append(clause)
                patterns.append(match[0])
                scores.append(match[1] * strengths[clause_slice].max())

        starts = clause_offsets[:-1][matched_clauses]
        ends = clause_offsets[1:][matched_clauses]
        scores = np.array(scores)
        text_indices = find_parent_indices(words.offsets, starts)
        nontoxic_prob = np.ones(len(texts))
        np.multiply.at(nontoxic_prob, text_indices, 1 - scores)
        spans = words.character_spans(text_indices, starts, ends)
        return {
            "score": 1 - nontoxic_prob,
            "predicted": (1 - nontoxic_prob >= 0.5).astype(np.int32),
            "toxic_clauses": to_struct_list_array(
                text_indices,
                len(texts),
                **spans,
                pattern=pa.array(patterns, pa.string()),
                score=scores,
            ),
        }
