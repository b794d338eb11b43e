"""Tests that all readers validate JSON objects consistently. Malformed inputs are synthetic."""

import hashlib
import json
import random

from pyspark.sql import functions as F

from railboard import tables
from railboard.functions import documents
from railboard.functions.fingerprints import with_event_hash
from railboard.jobs import steps
from railboard.plans import envelopes, events
from tests.builders import (
    make_df,
    messages,
    report,
    reports,
    response,
    responses,
    train,
    collect_sorted,
)

JSON_WRAPPER_SUFFIXES = [
    ",null]}",
    ",{}]}",
    ',{"a":2}]}',
    ",null]",
    "]}",
    "]",
    ",{}",
    " {}",
    ',{"a":"',
]


def make_nested_json(depth: int) -> str:
    return '{"a":1,"b":' + "[" * (depth - 1) + "]" * (depth - 1) + "}"


def parses_as_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_validation_is_consistent_for_malformed_nested_and_long_json(spark):
    rng = random.Random(0)
    valid_json = '{"a":1,"b":[{"a":"x\\"]},"},{"c":[null,2.5e3,true]}],"d":{}}'
    size = len(valid_json)
    bounds = (
        sorted(rng.choices([0, size, rng.randrange(size)], k=2)) for _ in range(600)
    )
    fuzzed = [
        valid_json[a:b] + rng.choice(["", "", " \n", *JSON_WRAPPER_SUFFIXES])
        for a, b in bounds
    ]
    long_key_prefix = '{"' + "k" * 60_000
    expected = {text: parses_as_json_object(text) for text in fuzzed} | {
        make_nested_json(1100): True,
        make_nested_json(documents.MAX_DEPTH): True,
        make_nested_json(documents.MAX_DEPTH + 1): False,
        make_nested_json(100_000): False,
        long_key_prefix + '":0,"a":1}': True,
        long_key_prefix + '\\q":0,"a":1}': False,
        long_key_prefix + '":0},null]}': False,
        '{"a":1,"n":' + "9" * 5000 + "}": True,
    }
    json_df = make_df(spark, "number int, text string", enumerate(expected))
    validity_df = documents.with_json_object(json_df, "body", "text", "a int").select(
        "number",
        documents.is_json_object("text").alias("checked"),
        F.isnotnull("body").alias("opened"),
        F.isnotnull(documents.canonicalize_json_body("text", F.lit("b"))["text"]).alias(
            "rewritten"
        ),
    )
    assert collect_sorted(validity_df) == [
        (n, *[is_valid] * 3) for n, is_valid in enumerate(expected.values())
    ]


def test_extracts_records_from_polls_with_deep_nesting_or_long_keys(spark):
    positions_json = '"TrainPositions":' + json.dumps([train("T", 101)])
    bodies = [
        f'{{"x":{make_nested_json(1100)},{positions_json}}}',
        f'{{"{"k" * 60_000}":0,{positions_json}}}',
    ]
    polls_df = responses(
        spark, *[response("train_positions", *entry) for entry in enumerate(bodies)]
    )
    assert collect_sorted(events.flatten_responses(polls_df), "train_id") == [
        ("T",),
        ("T",),
    ]
    assert collect_sorted(envelopes.position_messages(polls_df), "message_key") == [
        ("T",),
        ("T",),
    ]


def test_canonical_json_escapes_ascii_only_where_required(spark):
    cases = {
        '{"b": 2.0, "a": "\\u007f\x7f\\u001f\\/é"}': '{"a":"\x7f\x7f\\u001f/\\u00e9","b":2.0}',
        '{"a": "\\\\u007f Infinity"}': '{"a":"\\\\u007f Infinity"}',
        '{"a": [1e999, -2E400]}': '{"a":[1e999,-1e999]}',
    }
    json_df = make_df(spark, "text string", [(text,) for text in cases])
    canonical = documents.canonicalize_json_body("text", F.lit("a"))["text"]
    assert dict(collect_sorted(json_df.withColumn("canonical", canonical))) == cases


def test_event_hash_input_escapes_all_but_printable_ascii(spark):
    hashed_df = with_event_hash(reports(spark, report("~\x7fé", 0, 101)))
    hash_input = r'["poll0","~\u007f\u00e9",null,"RD",1,101,null,null]'
    assert collect_sorted(hashed_df, "event_hash") == [
        (hashlib.sha256(hash_input.encode()).hexdigest(),)
    ]
