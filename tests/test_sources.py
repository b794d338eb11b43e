"""Round-trip tests for data written to a landing directory, topic or database."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from railboard.jobs.publish import publish_all, publish_positions
from railboard.plans.envelopes import position_messages
from railboard.session import new_work_dir, get_shared_dir
from railboard.settings import Settings
from railboard.sources.landing import read_landed_responses, write_landed_responses
from railboard.sources.topics import (
    FileTopicBackend,
    from_kafka_records,
    to_kafka_records,
)
from railboard.tables import MESSAGE_COLUMNS, Table
from tests.builders import (
    timestamp_at,
    make_df,
    poll,
    records,
    response,
    responses,
    train,
    collect_sorted,
)

NOTES = Table(
    "notes",
    {"code": "string", "noted_at": "timestamp", "note": "string"},
    key=("code", "noted_at"),
)


def notes(spark, *rows):
    return make_df(spark, "code string, noted_at timestamp, note string", rows)


def test_landed_responses_round_trip_unchanged(spark, tmp_path):
    bodies = [None, "", "null", 'two\r\nlines "quoted" \u2028 é🚆', '{"a": 1}']
    responses_df = responses(
        spark, *[response("lines", n + 0.000001, body) for n, body in enumerate(bodies)]
    )
    write_landed_responses(responses_df, str(tmp_path))
    assert collect_sorted(
        read_landed_responses(spark, str(tmp_path))
    ) == collect_sorted(responses_df)
    assert read_landed_responses(spark, str(tmp_path), stream=True).isStreaming


def test_file_topics_preserve_poll_order_per_key_across_publishes(spark, tmp_path):
    backend = FileTopicBackend(spark, str(tmp_path))
    settings = Settings(network_name="tram")
    for seconds in ([30, 10, 40, 20], [60, 50]):
        polls = [poll(second, train("T", second), train(None, 1)) for second in seconds]
        publish_all(
            backend,
            responses(spark, *polls, response("lines", seconds[0], {})),
            settings,
        )
    messages_df = backend.read().orderBy("message_offset")
    values = [
        json.loads(row["message_value"])
        for row in records(messages_df.filter("message_key = 'T'"))
    ]
    assert [value["record"]["CircuitId"] for value in values] == [
        10,
        20,
        30,
        40,
        50,
        60,
    ]
    assert (
        messages_df.select("topic", "partition_num", "message_offset")
        .distinct()
        .count()
        == 14
    )
    assert messages_df.filter("message_key = 'train_positions10'").count() == 1
    assert set(collect_sorted(messages_df, "topic")) == {
        ("tram.lines.raw",),
        ("tram.train_positions.raw",),
    }


def test_hot_key_is_published_in_ordered_bounded_batches(spark):
    batches = []
    broker = SimpleNamespace(
        publish=lambda df: batches.append(records(to_kafka_records(df)))
    )
    polls_df = responses(
        spark, *[poll(second, train("000", second)) for second in range(12, 0, -1)]
    )
    publish_positions(broker, polls_df, polls_per_send=4)
    circuits = [
        [json.loads(row["value"])["record"]["CircuitId"] for row in batch]
        for batch in batches
    ]
    assert sum(circuits, []) == list(range(1, 13)) and max(map(len, circuits)) <= 5


def test_messages_round_trip_through_kafka_records(spark):
    polls_df = responses(
        spark, *[poll(second, train("é", second)) for second in (3, 1, 2)]
    )
    published_df = position_messages(polls_df)
    kafka_df = to_kafka_records(published_df)
    assert dict(kafka_df.dtypes) == dict(
        topic="string", partition="int", key="binary", value="binary"
    )
    consumed_df = from_kafka_records(
        kafka_df.withColumns(
            {"offset": F.lit(0).cast("bigint"), "timestamp": F.lit(timestamp_at(0))}
        )
    )
    assert consumed_df.dtypes == list(MESSAGE_COLUMNS.items())
    assert records(consumed_df.select(*published_df.columns)) == records(published_df)


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = new_work_dir(spark, "test")
    second_dir = new_work_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", get_shared_dir(spark))
    )
