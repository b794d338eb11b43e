"""Tests for pattern- and entropy-based secret detection. All keys and passwords here are fake."""

import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest

from railboard.llm import queries
from railboard.llm.secret_scan import (
    SecretScanner,
    Span,
    redacted,
    find_secret_spans,
    window_entropies,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    make_edge_case_rows,
    read_fixture_rows,
    sha256,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected_pattern_findings(text: str) -> tuple[int, int, int, str]:
    matches = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = sorted(
        (m.start(), n, k, m.end()) for n, k in enumerate(matches) for m in matches[k]
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (*map(len, matches.values()), sha256(serialized_spans))


def test_pattern_findings_match_reference_regexes(spark, data_sets, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token=",
        "API_KEY' : '",
        "ſecret=",
        "AKIA",
        "Q7ZT3W9",
        "0badc0de",
        "😀",
        " ",
        "x.",
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(fragments, k=30))) for n in range(100, 400)),
        *(
            (doc["doc_id"], doc["text"])
            for doc in read_fixture_rows(data_sets["medium"], "documents")
        ),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = queries.secret_findings(spark, str(tmp_path)).drop("spans")
    assert collect_sorted(findings_df) == sort_nulls_first(
        (n, *expected_pattern_findings(text or "")) for n, text in rows
    )


def test_sliding_window_entropy_matches_naive_computation():
    text = "".join(random.Random(1).choices("aaabcdeXYZ019", k=500))
    distributions = (
        [n / 20 for n in Counter(text[start : start + 20]).values()]
        for start in range(481)
    )
    expected = [
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "alphabet",
    [
        f"{string.ascii_letters}0123456789+/",
        f"{string.ascii_uppercase}234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_random_keys_by_entropy(alphabet):
    rng = random.Random(2)
    texts = [f"é {''.join(rng.choices(alphabet, k=40))}." for _ in range(300)]
    findings = SecretScanner().scan(pa.array(texts))
    assert sum(Span("entropy", 2, 42) in spans for spans in findings) >= 294


def test_allow_list_match_suppresses_only_its_own_segment():
    # Fake key for testing.
    key = "Zk3pQ9vXb2LmT7yRw4HcN8dJ"
    expected = {
        f"host.com/examples/hooks/{key}": [f"hooks/{key}"],
        f"{key}/01234567/{key}": [key, key],
        f"placeholder_{key}-example": [key],
        f"host.com/examples/{key}EXAMPLE": [],
        "host.com/examples/a01234567/src/main/java/org/quickly/brown_fox-v2": [],
        f"sha256-{key[:18]}/{key}=": [],
    }
    for text, spans in zip(
        expected, SecretScanner().scan(pa.array(list(expected))), strict=True
    ):
        assert [text[span.start : span.end] for span in spans] == expected[text]


@pytest.mark.parametrize("length", range(16, 20))
def test_uses_full_key_entropy_when_shorter_than_window(length):
    # Fake keys for testing.
    keys = ["Zk3pQ9vXb2LmT7yRw4H", "Q7ZT3WQ7K2MZT5XB4WN", "9F3A7C9F3A1E7C0B5D2"]
    findings = SecretScanner().scan(
        pa.array([key[:length] for key in [*keys, "a1B2" * 5]])
    )
    assert findings == [[Span("entropy", 0, length)]] * len(keys) + [[]]


def test_no_false_positives_on_benign_strings_or_fixture_prose(data_sets):
    benign_strings = [
        "123e4567-e89b-42d3-a456-9f66c4174b0d",
        "QuickBrownFoxJumpsOverLazyDog",
        "src/main/java/org/quickly/brown_fox-v2",
        "sha256-Zk3pQ9vXb2LmT7yRw4HcN8dJ",
        "Zk3pQ9vXb2LmT7yRw4HcEXAMPLE",
        string.ascii_letters + string.digits,
    ]
    assert not any(SecretScanner().scan(pa.array(benign_strings)))
    assert all(SecretScanner(allow_list=()).scan(pa.array(benign_strings[1:])))
    texts = pa.array(
        [doc["text"] for doc in read_fixture_rows(data_sets["large"], "documents")]
    )
    assert not any(
        span.kind == "entropy"
        for spans in SecretScanner().scan(texts)
        for span in spans
    )


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark):
    text_with_secrets = (
        '😀 token = "0badc0de0badc0de1234" and Zk3pQ9vXb2LmT7yRw4HcN8dJ.'
    )
    rows = make_edge_case_rows()
    docs_df = documents(spark, [*rows, (99, text_with_secrets)])
    redacted_df = docs_df.select("doc_id", redacted("text").alias("text"))
    expected = [
        *((n, text or "") for n, text in rows),
        (99, '😀 [SECRET]" and [SECRET].'),
    ]
    assert collect_sorted(redacted_df) == sort_nulls_first(expected)
    assert documents(spark, []).select(find_secret_spans("text")).isEmpty()
