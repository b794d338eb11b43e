"""Rebuild conversations from their event logs, and render them as training text with a loss mask.

An event is a row of ``conv_id, turn, message_id, seq, kind, role, text``, applied in ``seq`` order:

* ``message`` starts a message, and ``delta`` appends streamed text to it;
* ``edit`` replaces its text, and ``regenerate`` resets it for subsequent deltas;
* ``delete`` removes it, along with any subsequent deltas.

The log is partitioned by conversation and *part*, a range of ``turns_per_part`` turns. Replay and
rendering share this single shuffle, and very long conversations are spread across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard.llm.words import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

_ROLE_NEWLINE = "<|newline|>"
_TEXT_RESET_EVENTS = ("message", "edit", "regenerate", "delete")
_PART_KEY = ("conv_id", "part")


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final ``conv_id, part, turn, message_id, role, text`` of every message.

    Redelivered events are deduplicated and unknown kinds are ignored. Null text is treated as empty.
    The role is the last non-null value, or empty. A null ``seq`` sorts first; on equal ``seq``,
    deltas sort last and content breaks remaining ties. Null ids and turns are valid grouping keys.
    """
    is_delta = (F.col("kind") == "delta").alias("is_delta")
    event = F.struct("seq", is_delta, "kind", "role", text_or_empty().alias("text"))
    message_logs = (
        events.filter(F.col("kind").isin("delta", *_TEXT_RESET_EVENTS))
        .select("conv_id", "turn", "message_id", event.alias("event"))
        .withColumn("part", F.floor(F.col("turn") / turns_per_part))
        .repartition(*_PART_KEY)
        .groupBy(*_PART_KEY, "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("log"))
    )
    log = F.col("log")
    last_reset_index = F.array_max(
        F.transform(log, lambda e, i: F.when(e["is_delta"], 0).otherwise(i))
    )
    role = F.try_element_at(F.array_compact(log["role"]), F.lit(-1))
    return (
        message_logs.withColumn(
            "current", F.slice(log, last_reset_index + 1, F.size(log))
        )
        .filter(F.col("current")[0]["kind"] != "delete")
        .select(
            *_PART_KEY,
            "turn",
            "message_id",
            text_or_empty(role).alias("role"),
            F.array_join("current.text", "").alias("text"),
        )
    )


def render_conversations(
    messages: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render the output of ``replay_events`` as ``conv_id, part, text, loss_spans``.

    A conversation consists of its parts in ascending order; null turns form a null part, which comes
    last. All messages in a turn are kept, ordered by role and text. ``loss_spans`` marks the text of
    ``trained_roles`` using zero-based, end-exclusive code point offsets.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(_ROLE_NEWLINE))
    turns = messages.select(
        *_PART_KEY,
        F.struct("turn", "role", "text", "message_id").alias("order"),
        F.col("role").isin(*trained_roles).alias("trained"),
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
    )
    cumulative_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered_turn = F.concat("head", "body", F.lit(TURN_END))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", rendered_turn.alias("piece")))
    )
    return (
        turns.withColumn(
            "end",
            F.sum(F.length(rendered_turn)).over(cumulative_window) - len(TURN_END),
        )
        .groupBy(*_PART_KEY)
        .agg(
            F.array_join(sorted_turns["piece"], "").alias("text"),
            F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
                "loss_spans"
            ),
        )
    )


def escape(text: Column) -> Column:
    """Escape control tokens by inserting an extra backslash between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(rendered: Column) -> Column:
    """Parse rendered text into an array of ``role, text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body_length = F.length(turn) - F.length(role) - 1 - len(TURN_END)
        return F.struct(
            unescape(F.replace(role, F.lit(_ROLE_NEWLINE), F.lit("\n"))).alias("role"),
            unescape(F.substring(turn, F.length(role) + 2, body_length)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(rendered, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_texts(rendered: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(rendered, span["start"] + 1, span["end"] - span["start"])
        )

    return F.transform(loss_spans, extract_span)
