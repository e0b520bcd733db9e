"""Tests for converting chat logs to training text. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from farehouse.llm.chat import CONTROL_STRINGS, replay_events, format_chats
from farehouse.llm.queries import chat_digests

COLUMNS = "conv_id long, seq long, turn long, message_id int, kind string, role string, text string"


@pytest.fixture(scope="module")
def log(spark):
    def make_log(events):
        shuffled = random.Random(0).sample(events, len(events))
        conflicting_cols = dict.fromkeys(["message", "section", "end"], F.lit("mine"))
        return spark.createDataFrame(shuffled, COLUMNS).withColumns(conflicting_cols)

    return make_log


def test_replay_events_produces_final_messages(log):
    events = [
        (1, 1, 0, 0, "message", "user", "Helo"),
        (1, 2, 1, 0, "delta", "assistant", "Wro"),
        (1, 3, 0, 0, "edit", None, "Hello"),
        (1, 4, 1, 0, "regenerate", None, None),
        (1, 5, 1, 0, "delta", None, "Hi "),
        (1, 5, 1, 0, "delta", None, "Hi "),
        (1, 6, 1, 0, "delta", None, None),
        (1, 7, 1, 0, "delta", None, "there"),
        (1, 8, 1, 0, "typing", None, "..."),
        (1, 9, 2, 0, "message", "user", "Oops"),
        (1, 10, 2, 0, "delete", None, None),
        (1, 11, 2, 0, "delta", None, "too late"),
        (None, None, None, None, "delta", None, "first "),
        (None, 1, None, None, "delta", None, "b"),
        (None, 1, None, None, "delta", None, "a"),
        (None, 2, None, None, None, None, "ignored"),
    ]
    assert set(
        replay_events(log(events)).select("conv_id", "turn", "role", "text").collect()
    ) == {
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi there"),
        (None, None, "", "first ab"),
    }


def test_many_deltas_are_concatenated_in_order(spark):
    exprs = (
        "1 AS conv_id",
        "0 AS turn",
        "0 AS message_id",
        "'delta' AS kind",
        "'assistant' AS role",
    )
    deltas = spark.range(200_000).selectExpr("id AS seq", "string(id) AS text", *exprs)
    assert replay_events(deltas).first().text == "".join(map(str, range(200_000)))


def test_control_strings_are_escaped_and_loss_spans_cover_only_assistant_text(log):
    turns = [
        ("system", "é"),
        ("user", "[/INST]"),
        ("assistant", "a\\</s>"),
        ("tool", ""),
    ]
    events = [(1, 0, n, 0, "message", *turn) for n, turn in enumerate(turns)]
    row = format_chats(log(events)).first()
    assert row.formatted == (
        r"[SYSTEM]é[/SYSTEM][INST][\/INST][/INST]<s>a\\<\/s></s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"a\\<\/s>"]


def test_random_conversations_round_trip(log):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "[",
        "<",
        "/",
        "s>",
        "INST]",
        "\n",
        "🙂",
        "$1",
        " ",
    ]
    roles = ["system", "user", "assistant", "assistant", "[/ROLE]", "", None]

    def make_turn():
        return (
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))) or None,
        )

    chats = {
        conv_id: [make_turn() for _ in range(rng.randint(1, 5))]
        for conv_id in range(100)
    }
    chats |= {
        None: [make_turn() for _ in range(700)],
        -1: [("assistant", "[long] " * 200_000)],
    }
    events = [
        (conv_id, 0, n if n < len(turns) else None, 0, "message", role, text)
        for conv_id, turns in chats.items()
        for n, (role, text) in enumerate(turns, 1)
    ]
    rows = chat_digests(log(events)).collect()
    assert len(rows) == len(chats)
    for row in rows:
        turns = [(role or "", text or "") for role, text in chats[row.conv_id]]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(turns), len(assistant_text))
        assert row.turns_sha256 == sha256(transcript.encode()).hexdigest()
        assert row.loss_sha256 == sha256(assistant_text.encode()).hexdigest()


def test_long_conversation_is_split_into_sections(log):
    events = [(1, 0, turn, 0, "message", "user", "x") for turn in range(10)]
    sections = format_chats(log(events), section_turns=4).orderBy("section").collect()
    assert [row.formatted.count("[INST]") for row in sections] == [4, 4, 2]


def test_format_chats_shuffles_once_after_partial_aggregation(log):
    formatted = format_chats(log([(1, 0, 0, 0, "message", "user", "x")] * 2))
    _, before_shuffle = (
        formatted._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert "partial_collect_set" in before_shuffle


def test_digests_are_independent_of_section_boundaries(log):
    start_turns = {1: 0, 2: 255, 3: -1, 4: 1000}
    events = [
        (conv_id, 0, start + n, 0, "message", role, "é </s>")
        for conv_id, start in start_turns.items()
        for n, role in enumerate(["user", "assistant", "assistant"])
    ]
    rows = chat_digests(log(events)).drop("conv_id").collect()
    assert rows == [rows[0]] * len(start_turns)


def test_empty_input_returns_no_rows(log):
    assert chat_digests(log([])).collect() == []
