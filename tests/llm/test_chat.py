"""Tests for chat event replay and lossless template rendering. All chat turns are synthetic."""

import random
import re

from pyspark.sql import functions as F

from railboard.llm import chat, queries
from tests.builders import make_df, records, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, sha256, with_conflicting_columns

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, message_id bigint, seq bigint, "
    "kind string, role string, text string"
)


def log(spark, rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return with_conflicting_columns(make_df(spark, EVENT_SCHEMA, shuffled)).withColumn(
        "part", F.lit("clash")
    )


def test_replay_applies_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 0, 10, 1, "message", "user", "Helo"),
        (1, 1, 11, 2, "message", "assistant", None),
        (1, 1, 11, 3, "delta", None, "Wrong"),
        (1, 0, 10, 4, "edit", None, "Hello"),
        (1, 1, 11, 5, "regenerate", None, None),
        (1, 1, 11, 5, "delta", None, "Good "),
        (1, 1, 11, 7, "delta", None, "day"),
        (1, 1, 11, 7, "delta", None, "day"),
        (1, 1, 11, 8, "typing", None, "ignored"),
        (1, 1, 11, 9, None, None, "ignored"),
        (1, 2, 12, 10, "message", "user", "Withdrawn"),
        (1, 2, 12, 11, "delete", None, None),
        (1, 2, 12, 12, "delta", None, "late"),
        (None, None, None, None, "delta", None, "no "),
        (None, None, None, 1, "delta", None, "opening"),
    ]
    assert collect_sorted(
        chat.replay_events(log(spark, events)), "conv_id", "turn", "role", "text"
    ) == [
        (None, None, "", "no opening"),
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Good day"),
    ]


def test_renders_chat_template_and_loss_mask(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "<|a"),
        (1, 1, 1, 1, "message", "assistant", "é!"),
    ]
    (row,) = records(chat.render_conversations(chat.replay_events(log(spark, events))))
    assert (
        row["text"]
        == "<|im_start|>user\n<\\|a<|im_end|>\n<|im_start|>assistant\né!<|im_end|>\n"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "é!"
    ]


def test_long_conversation_with_adversarial_turns_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        ">",
        "$1",
        chat.TURN_END,
        "<|im_start|>",
        "<|newline|>",
        "😀",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, "long " * 100_000, *adversarial_texts]
    roles = rng.choices(
        ["assistant", "assistant", "user", None, *adversarial_texts[:4]], k=len(texts)
    )
    turns = [*(i // 2 - 3 for i in range(len(texts) - 1)), None]
    events = [
        (7, turn, i, i, "message", roles[i], texts[i]) for i, turn in enumerate(turns)
    ]
    rendered_df = chat.render_conversations(
        chat.replay_events(log(spark, events), turns_per_part=16)
    )
    assert rendered_df.count() > 5

    rows = zip(turns, roles, texts)
    expected_turns = sorted(
        (turn is None, turn, role or "", text or "") for turn, role, text in rows
    )
    loss_text = "".join(
        text for *_, role, text in expected_turns if role == "assistant"
    )
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in expected_turns)
    digests_df = queries.conversation_digests(rendered_df).drop("formatted_chars")
    assert collect_sorted(digests_df) == [
        (7, len(texts), sha256(transcript), len(loss_text), sha256(loss_text))
    ]


def test_empty_log_returns_no_conversations(spark):
    assert queries.conversation_digests(
        chat.render_conversations(chat.replay_events(log(spark, [])))
    ).isEmpty()


def test_replay_and_rendering_use_single_shuffle(spark, capsys):
    chat.render_conversations(
        chat.replay_events(log(spark, [(1, 0, 0, 0, "message", "user", "Hi")]))
    ).explain()
    assert len(re.findall("Exchange", capsys.readouterr().out)) == 1
