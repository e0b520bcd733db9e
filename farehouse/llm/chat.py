"""Convert a chat service's event log into training text with a loss mask.

Each log row has `conv_id`, `seq`, `turn`, `message_id`, `kind`, `role` and `text`. Messages are
ordered by `turn`, then `message_id`. A message's events are applied in `seq` order:

    message, edit   set the text
    regenerate      discard the current response and restart from this event's text
    delta           append to the text
    delete          mark the message as deleted until a later message, edit or regenerate

Conversations are split into sections with a fixed number of turns so that none is too large for a
task. The full text is the concatenation of the sections, and most conversations have only one. A
single shuffle co-locates each section's events for both replay and rendering.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Opening and closing delimiters by role. Other roles are written between ROLE_OPEN and ROLE_CLOSE.
TURN_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"
CONTROL_STRINGS = (
    *sum(TURN_DELIMITERS.values(), ()),
    ROLE_OPEN,
    ROLE_CLOSE,
    TURN_CLOSE,
)
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
SECTION_TURNS = 256


def section_number(section_turns: int = SECTION_TURNS) -> Column:
    """Return the section number for a row's `turn`."""
    return F.floor(F.col("turn") / section_turns)


def replay_events(
    events_df: DataFrame, section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Return each message's final `conv_id`, `section`, `turn`, `message_id`, `role` and `text`.

    Events are deduplicated. Those with a null `seq` sort first, and ties are broken by kind, role
    and text. Null text is treated as empty, a null role keeps the previous role (initially empty),
    and events with a null or unknown kind are ignored. Null ids and turns are valid grouping keys.
    Empty input produces empty output, and extra columns are ignored.
    """

    def build_state(role: Column, n_live_events: Column, deleted: Column) -> Column:
        return F.struct(
            role.alias("role"), n_live_events.alias("live"), deleted.alias("deleted")
        )

    def apply_event(state: Column, event: Column) -> Column:
        is_delta = event["kind"] == "delta"
        return build_state(
            F.coalesce(event["role"], state["role"]),
            F.when(is_delta, state["live"] + 1).otherwise(1),
            F.when(is_delta, state["deleted"]).otherwise(event["kind"] == "delete"),
        )

    # Only count the trailing events that make up the text, so it is concatenated just once.
    final_state = F.aggregate(
        "history", build_state(F.lit(""), F.lit(0), F.lit(False)), apply_event
    )
    text = F.expr(
        "array_join(slice(history.text, -message.live, message.live), '') AS text"
    )
    return (
        _build_message_histories(events_df, section_turns)
        .withColumn("message", final_state)
        .filter("NOT message.deleted")
        .select(
            "conv_id", "section", "place.turn", "place.message_id", "message.role", text
        )
    )


def format_chats(events_df: DataFrame, section_turns: int = SECTION_TURNS) -> DataFrame:
    """Render the output of `replay_events` as `conv_id`, `section`, `formatted` and `loss_spans`.

    Loss spans are the character ranges of assistant text in `formatted`, excluding delimiters.
    Null turns sort last, in a null section. Empty messages still produce a turn, and long messages
    are not truncated.
    """
    role = F.col("role")
    opening = F.concat(F.lit(ROLE_OPEN), escape(role), F.lit(ROLE_CLOSE))
    closing = F.lit(TURN_CLOSE)
    for role_name, (prefix, suffix) in TURN_DELIMITERS.items():
        opening = F.when(role == role_name, prefix).otherwise(opening)
        closing = F.when(role == role_name, suffix).otherwise(closing)
    turns_df = replay_events(events_df, section_turns).withColumns(
        {"opening": opening, "text": escape(F.col("text")), "closing": closing}
    )

    section_window = Window.partitionBy("conv_id", "section").orderBy(
        F.asc_nulls_last("turn"), F.asc_nulls_last("message_id")
    )
    rendered = F.concat("opening", "text", "closing")
    offsets_df = turns_df.withColumn(
        "end", F.sum(F.length(rendered)).over(section_window) - F.length("closing")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", rendered.alias("rendered")))
    )
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    return offsets_df.groupBy("conv_id", "section").agg(
        F.array_join(sorted_turns["rendered"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(role == "assistant", span))).alias(
            "loss_spans"
        ),
    )


def escape(text: Column) -> Column:
    """Double backslashes and insert one after the first character of each control string."""
    patterns = [
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    ]
    return F.regexp_replace(text, rf"(?=[\\<\[])(\\|{'|'.join(patterns)})", r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by `escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with its `role` and original `text`."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE)
        )
        role = unescape(F.get(parts, 0))
        text = F.get(parts, 1)
        for role_name, (opening, _) in TURN_DELIMITERS.items():
            matches_role = turn.startswith(opening)
            role = F.when(matches_role, role_name).otherwise(role)
            text = F.when(
                matches_role, F.substr(turn, F.lit(len(opening) + 1))
            ).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    closing_delimiters = [
        TURN_CLOSE,
        *(closing for _, closing in TURN_DELIMITERS.values()),
    ]
    turns = F.array_remove(
        F.split(formatted, "|".join(map(re.escape, closing_delimiters))), ""
    )
    return F.transform(turns, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _build_message_histories(events_df: DataFrame, section_turns: int) -> DataFrame:
    """Return each message's key (`place`) and sorted `history`, deduplicated before the shuffle."""
    message_key = F.struct("turn", "message_id").alias("place")
    events = F.col("events")
    boundaries = F.col("edges")

    def is_boundary(i: Column) -> Column:
        return ~F.get(events, i - 1)["place"].eqNullSafe(F.get(events, i)["place"])

    def build_message(message_number: Column) -> Column:
        first = boundaries[message_number - 1]
        last = boundaries[message_number] - 1
        history = F.transform(F.sequence(first, last), lambda i: events[i])
        return F.struct(events[first]["place"].alias("place"), history.alias("history"))

    distinct_events = F.collect_set(
        F.struct(message_key, "seq", "kind", "role", "text")
    )
    messages = F.transform(F.sequence(F.lit(1), F.size(boundaries) - 1), build_message)
    return (
        events_df.filter(F.col("kind").isin(*EVENT_KINDS))
        .groupBy("conv_id", section_number(section_turns).alias("section"))
        .agg(F.sort_array(distinct_events).alias("events"))
        .withColumn(
            "edges", F.filter(F.sequence(F.lit(0), F.size(events)), is_boundary)
        )
        .select("conv_id", "section", F.inline(messages))
    )
