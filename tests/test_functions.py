"""Test column expressions on edge cases. The malformed JSON strings are synthetic."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from railboard.functions import documents, labels, times
from railboard.functions.fingerprints import EVENT_KEY_COLUMNS, with_event_hash
from railboard.plans.events import with_validity
from tests.builders import timestamp_at, make_df, records, report, reports


def evaluate(spark, schema: str, inputs, column) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    result_df = make_df(spark, schema, rows).select(column.alias("result"))
    return [row["result"] for row in records(result_df)]


def assert_cases(spark, schema: str, column, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, schema, cases, column), strict=True)) == cases
    )


def test_event_hash_matches_sha256_of_json_array(spark):
    texts = [
        None,
        "",
        "007",
        " 7",
        "a+b%22",
        'say "hi"',
        "\\u0041",
        "\b\t\n\f\r\x01\x1f",
        "é🚆/[]~",
    ]
    rows = [report(text, 0, 2**40, destination_station_code=text) for text in texts]
    hashes = [
        row["event_hash"] for row in records(with_event_hash(reports(spark, *rows)))
    ]
    json_arrays = [
        json.dumps(list(map(row.get, EVENT_KEY_COLUMNS)), separators=(",", ":"))
        for row in rows
    ]
    assert hashes == [
        hashlib.sha256(json_array.encode()).hexdigest() for json_array in json_arrays
    ]
    assert len(set(hashes)) == len(texts)


def test_missing_train_id_error_takes_precedence_over_missing_circuit(spark):
    cases = {
        ("123", 456): None,
        ("0", 0): None,
        (" ", -1): None,
        ("", 456): "missing TrainId",
        (None, None): "missing TrainId",
        ("123", None): "missing CircuitId",
    }
    validated_rows = records(
        with_validity(make_df(spark, "train_id string, circuit_id bigint", cases))
    )
    assert [row["validation_error"] for row in validated_rows] == list(cases.values())
    assert [row["is_valid"] for row in validated_rows] == [
        error is None for error in cases.values()
    ]


def test_parses_only_valid_iso_timestamps_and_normalizes_to_utc(spark):
    cases = {
        "2026-05-04T00:15:30+00:00": "2026-05-04T00:15:30+00:00",
        "2025-10-31T23:59:58.0004Z": "2025-10-31T23:59:58.000400+00:00",
        "2025-03-09T02:30:00": "2025-03-09T02:30:00+00:00",
        "2025-11-01T05:29:58.123456789+0530": "2025-10-31T23:59:58.123456+00:00",
        "2025-10-31T20:00:00,5-04": "2025-11-01T00:00:00.500000+00:00",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59.500000+00:00",
    }
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025-10-31T24:00:00Z",
        "2025-10-31 23:59:58",
        "2025-10-31",
    ]
    invalid += [
        "2025-10-31T23:59:58Z\n",
        "2025-10-31T23:59:58 UTC",
        "2025-10-31T23:59Z",
        "",
        None,
    ]
    normalized = times.utc_text(times.parse_iso_timestamp(F.col("text")))
    assert_cases(spark, "text string", normalized, cases | dict.fromkeys(invalid))


def test_month_and_hour_boundaries_use_utc(spark):
    before_midnight = timestamp_at(-0.000001)
    midnight = timestamp_at(0)
    month = times.utc_month("t")
    assert_cases(
        spark, "t timestamp", month, {before_midnight: "2025-10", midnight: "2025-11"}
    )
    hour = times.period_start("t", times.HOUR)
    assert_cases(
        spark,
        "t timestamp",
        hour,
        {before_midnight: timestamp_at(-3600), midnight: midnight},
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["{}", ' {"a": 1} ', '{"a": "one"}', '{"a": [1], "b": {"c": null}}'], True),
        (
            [
                None,
                "",
                "null",
                "5",
                '"{}"',
                "[]",
                "[{}]",
                "<html>",
                '{"a":',
                '{"a":1,}',
            ],
            False,
        ),
        (
            ["{} x", "{}{}", "{},{}", "{}]", "{'a':1}", '{"a":NaN}', '{"b":{"c":01}}'],
            False,
        ),
    ],
)
def test_json_parsers_detect_objects_consistently(spark, texts, expected):
    df = make_df(spark, "text string", [(text,) for text in texts])
    result_df = documents.with_json_object(df, "parsed", "text", "a int").select(
        F.isnotnull("parsed"),
        documents.is_json_object("text"),
        F.isnotnull(documents.canonicalize_json_body("text", F.lit("a"))["text"]),
    )
    assert [tuple(row) for row in result_df.collect()] == [(expected,) * 3] * len(texts)


def test_canonical_json_normalizes_formatting_but_preserves_array_order_and_decimals(
    spark,
):
    cases = {
        '{ "b": "\\u00E9\\/", "L": [2.0, 1] }': ('{"L":[2.0,1],"b":"\\u00e9/"}', 2),
        '{"L":[2.00,1],"b":"é/"}': ('{"L":[2.0,1],"b":"\\u00e9/"}', 2),
        '{"L":[1,2]}': ('{"L":[1,2]}', 2),
        '{"L":"[1]"}': ('{"L":"[1]"}', None),
    }
    bodies = evaluate(
        spark,
        "text string",
        cases,
        documents.canonicalize_json_body("text", F.lit("L")),
    )
    assert [tuple(body.values()) for body in bodies] == list(cases.values())


def test_train_is_stale_only_when_age_exceeds_threshold(spark):
    status_by_age = {
        10: "fresh",
        45: "fresh",
        -1: "fresh",
        45.000001: "stale",
        90: "stale",
    }
    status = labels.freshness_status("seen", F.lit(timestamp_at(0)), 45)
    assert_cases(
        spark,
        "seen timestamp",
        status,
        {timestamp_at(-age): label for age, label in status_by_age.items()},
    )


def test_only_known_directions_have_labels(spark):
    cases = {
        1: "Northbound / Eastbound",
        2: "Southbound / Westbound",
        0: None,
        3: None,
        None: None,
    }
    assert_cases(spark, "direction_num int", labels.direction_label(), cases)


def test_origin_is_terminal_opposite_destination(spark):
    cases = {
        ("A15", "A01", "A15"): "A01",
        ("A01", "A01", "A15"): "A15",
        ("A07", "A01", "A15"): None,
        (None, None, "A15"): "A15",
        ("A01", None, None): None,
    }
    origin = labels.opposite_terminal(F.col("bound"), F.col("first"), F.col("last"))
    assert_cases(spark, "bound string, first string, last string", origin, cases)


def test_percent_label_matches_python_formatting(spark):
    ratios = {count / total for total in range(1, 90) for count in range(total + 1)}
    cases = {ratio: format(ratio, ".1%") for ratio in ratios}
    assert cases[1 / 16] == "6.2%"
    assert_cases(spark, "share double", labels.percent_label(F.col("share")), cases)
