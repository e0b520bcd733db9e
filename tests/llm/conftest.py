"""Fixtures and helpers for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pytest

SYLLABLES = "ba de ki lo mu na pe ri so tu va wé xi yö zu".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, with little overlap between different seeds."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return (
        " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))
        + "!"
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, "naïve 東京 🙂 ǅ İ \x00 \x1c\x85  é"),
    (6, generate_text(6, 60)),
    (6, generate_text(6, 60)),
    (7, generate_text(70, 60)),
    (7, generate_text(71, 60)),
    (None, generate_text(8, 60)),
    (None, None),
    (-9, "ha " * 3000),
    (10, generate_text(10, 50_000)),
]
"""Null, blank, unusual Unicode and very long texts; duplicate rows; duplicate/null/negative IDs."""


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""

    def make_corpus(rows):
        ids, texts = zip(*rows, strict=True) if rows else ((), ())
        columns = {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
        return spark.createDataFrame(pa.table(columns))

    return make_corpus
