"""Test queries that use content hashes against brute-force Python reference implementations."""

import hashlib
import json
import re
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from railboard.feeds import FEEDS, REFERENCE_FEED_NAMES
from railboard.queries import history, operations, raw, raw_sql, streams
from tests.builders import records, collect_sorted
from tests.comparison import connect_duckdb

LIST_NAMES = {feed.name: feed.list_name for feed in FEEDS}
BY_TIME = itemgetter("fetched_at", "ingestion_batch_id")
FEED_STATE = itemgetter("record_count", "response_status", "content_hash")


@pytest.fixture(params=["small", "odd"])
def folder(request, data_sets) -> str:
    return data_sets[request.param]


def parse_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def content(feed: str, body: dict | None) -> dict:
    if body is None:
        return {"body": None, "record_count": None, "content_hash": None}
    feed_records = body.get(LIST_NAMES.get(feed))
    canonical_json = json.JSONEncoder(sort_keys=True, separators=(",", ":")).encode(
        body
    )
    return {
        "body": body,
        "record_count": len(feed_records) if isinstance(feed_records, list) else None,
        "content_hash": hashlib.sha256(canonical_json.encode()).hexdigest(),
    }


def read_landed_rows(folder: str) -> list[dict]:
    """Return deduplicated responses with parsed body, record count and hash, oldest first."""
    rows_by_key = {
        (row["source_name"], row["ingestion_batch_id"]): row
        for name in ("position_responses", "reference_responses")
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    }
    return [
        row
        | content(row["source_name"], parse_object(row["response_body"]))
        | {
            "request_url": row["endpoint"],
            "request_params": row["request_params"] or "{}",
        }
        for row in sorted(rows_by_key.values(), key=BY_TIME)
    ]


def usable(folder: str, *feeds: str) -> list[dict]:
    rows = [row for row in read_landed_rows(folder) if row["source_name"] in feeds]
    return [row for row in rows if row["response_status"] < 400 and row["content_hash"]]


def header(row: dict, payload_kind: str) -> dict:
    passthrough_fields = (
        "source_name",
        "endpoint",
        "ingestion_batch_id",
        "response_status",
    )
    return {
        name: row[name]
        for name in (*passthrough_fields, "record_count", "content_hash")
    } | {
        "message_version": 1,
        "request_params": json.loads(row["request_params"]),
        "fetched_at": row["fetched_at"].isoformat(),
        "payload_kind": payload_kind,
    }


def read_landed_snapshots(folder: str) -> list[dict]:
    rows = []
    for message in pq.read_table(f"{folder}/reference_messages.parquet").to_pylist():
        envelope = parse_object(message["message_value"]) or {}
        required_values = map(
            envelope.get, ("endpoint", "ingestion_batch_id", "response_status")
        )
        if (
            envelope.get("source_name") not in REFERENCE_FEED_NAMES
            or not isinstance(envelope.get("response_body"), dict)
            or None in required_values
            or not re.match(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", envelope.get("fetched_at") or ""
            )
        ):
            continue
        try:
            fetched_at = datetime.fromisoformat(envelope["fetched_at"])
        except ValueError:
            continue
        params = dict(sorted((envelope.get("request_params") or {}).items()))
        derived_fields = {
            "fetched_at": (
                fetched_at if fetched_at.tzinfo else fetched_at.replace(tzinfo=UTC)
            ),
            "request_url": envelope["endpoint"],
            "request_params": json.dumps(params, separators=(",", ":")),
        }
        content_fields = content(envelope["source_name"], envelope["response_body"])
        rows.append(message | envelope | content_fields | derived_fields)
    return rows


def assert_rows(actual_df, expected: list[dict]) -> None:
    assert actual_df.count() == len(expected) > 0
    assert set(collect_sorted(actual_df)) == set(
        map(itemgetter(*actual_df.columns), expected)
    )


def test_bronze_responses_include_record_count_and_hash(spark, folder):
    assert_rows(raw.bronze_responses(spark, folder), read_landed_rows(folder))


def test_bronze_reference_envelopes_recompute_record_count_and_hash(spark, folder):
    assert_rows(
        raw.bronze_reference_envelopes(spark, folder), read_landed_snapshots(folder)
    )


def test_publishes_one_message_per_train_record(spark, folder):
    expected = {
        (row["ingestion_batch_id"], index): header(row, "record")
        | {"record_index": index, "record": row["body"]["TrainPositions"][index]}
        for row in usable(folder, "train_positions")
        for index in range(row["record_count"] or 0)
    }
    messages = records(raw.publish_position_messages(spark, folder))
    assert len(messages) == len(expected)
    partition_by_key = {}
    for message in messages:
        envelope = expected[message["ingestion_batch_id"], message["record_index"]]
        key = envelope["record"].get("TrainId") or envelope["ingestion_batch_id"]
        assert json.loads(message["message_value"]) == envelope
        assert (message["topic"], message["message_key"]) == (
            "rail.train_positions.raw",
            key,
        )
        assert message["content_hash"] == envelope["content_hash"]
        assert (
            partition_by_key.setdefault(key, message["partition_num"])
            == message["partition_num"]
        )
    assert set(partition_by_key.values()) == {0, 1, 2}


def test_publishes_one_message_per_snapshot(spark, folder):
    snapshots = usable(folder, *REFERENCE_FEED_NAMES)
    expected = {
        f"{row['source_name']}:{row['ingestion_batch_id']}": row for row in snapshots
    }
    messages = records(raw.publish_reference_messages(spark, folder))
    assert sorted(message["message_key"] for message in messages) == sorted(expected)
    for message in messages:
        row, envelope = expected[message["message_key"]], json.loads(
            message["message_value"]
        )
        assert envelope == header(row, "snapshot") | {"response_body": row["body"]}
        assert (
            content("", envelope["response_body"])["content_hash"]
            == row["content_hash"]
        )
        assert (message["topic"], message["partition_num"]) == (
            f"rail.{row['source_name']}.raw",
            0,
        )


def expected_feed_health(rows_oldest_first: list[dict]) -> list[tuple]:
    latest_by_feed = {row["source_name"]: row for row in rows_oldest_first}
    return [
        (f"rail_{feed}", row["fetched_at"] if row["response_status"] < 400 else None)
        + FEED_STATE(row)
        for feed, row in sorted(latest_by_feed.items())
        if feed in LIST_NAMES
    ]


def test_feed_health_reflects_latest_response(spark, folder):
    actual = [
        tuple(row.values()) for row in records(history.feed_health(spark, folder))
    ]
    assert actual == expected_feed_health(read_landed_rows(folder))


def test_streaming_feed_health_reflects_latest_message(spark, folder):
    positions = (
        connect_duckdb(folder).sql(raw_sql.BRONZE_POSITION_ENVELOPES).to_arrow_table()
    )
    rows = read_landed_snapshots(folder)
    rows += [
        dict(row, source_name="train_positions", topic="")
        for row in positions.to_pylist()
    ]
    rows.sort(key=itemgetter("topic", "partition_num", "message_offset"))
    expected = expected_feed_health(sorted(rows, key=BY_TIME))
    assert collect_sorted(streams.all_feeds_stream_health(spark, folder)) == expected


@pytest.mark.parametrize("data_set", ["medium", "odd"])
def test_feed_history_records_health_as_of_each_poll(spark, data_sets, data_set):
    folder = data_sets[data_set]
    rows = read_landed_rows(folder)
    poll_times = sorted(
        {row["fetched_at"] for row in rows if row["source_name"] == "train_positions"}
    )
    expected = [
        (name, poll_time, *state)
        for poll_time in poll_times
        for name, _, *state in expected_feed_health(
            [row for row in rows if row["fetched_at"] <= poll_time]
        )
    ]
    history_rows = records(history.feed_health_history(spark, folder))
    assert [tuple(row.values()) for row in history_rows] == expected

    expected_recent = sorted(expected, key=itemgetter(1), reverse=True)[:1000]
    actual_recent = [
        tuple(row.values())
        for row in records(history.recent_feed_health(spark, folder))
    ]
    assert actual_recent == [
        (row_number, *row) for row_number, row in enumerate(expected_recent, 1)
    ]


@pytest.mark.parametrize("data_set", ["medium", "odd"])
def test_frozen_feed_periods_group_consecutive_identical_responses(
    spark, data_sets, data_set
):
    folder = data_sets[data_set]
    polls = usable(folder, "train_positions")
    runs = [list(run) for _, run in groupby(polls, itemgetter("content_hash"))]
    expected = [
        {
            "first_batch_id": run[0]["ingestion_batch_id"],
            "started_at": run[0]["fetched_at"],
            "ended_at": run[-1]["fetched_at"],
            "responses": len(run),
            "record_count": run[0]["record_count"],
        }
        for run in runs
        if len(run) > 1
    ]
    assert_rows(operations.frozen_feed_spells(spark, folder), expected)
