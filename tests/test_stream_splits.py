"""Tests that a larger message backlog increases task count rather than task size."""

import pytest
from pyspark.sql import functions as F

from railboard.sources import splits
from railboard.sources.replay import Replay
from railboard.sources.topics import FileTopicBackend
from railboard.streaming.sink import AVAILABLE_NOW_TRIGGER

SPLIT_BYTES, VALUE_BYTES = 100_000, 128


def make_backlog(spark, count):
    """Build synthetic messages in one partition. Values are hashes, so they barely compress."""
    return spark.range(0, count, 1, 1).selectExpr(
        "'trains' AS topic",
        "0 AS partition_num",
        "'000' AS message_key",
        "sha2(string(id), 512) AS message_value",
    )


def replayed(messages, folder):
    replay = Replay(messages, F.lit(0))
    replay.release()
    return replay.stream


def published(messages, folder):
    backend = FileTopicBackend(messages.sparkSession, str(folder / "topics"))
    backend.publish(messages)
    return backend.subscribe(["trains"])


def count_messages_per_task(stream_df, folder):
    counts = []

    def record_counts(batch_df, _):
        counts.extend(
            row[1] for row in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )

    writer = stream_df.writeStream.foreachBatch(record_counts).trigger(
        **AVAILABLE_NOW_TRIGGER
    )
    writer.option(
        "checkpointLocation", str(folder / "checkpoint")
    ).start().awaitTermination()
    return counts


@pytest.mark.parametrize("count", [4_000, 16_000])
@pytest.mark.parametrize("source", [replayed, published])
def test_split_size_is_bounded_for_any_backlog(
    spark, tmp_path, monkeypatch, source, count
):
    monkeypatch.setattr(splits, "SPLIT_BYTES", SPLIT_BYTES)
    original_conf = spark.conf.getAll
    counts = count_messages_per_task(
        source(make_backlog(spark, count), tmp_path), tmp_path
    )
    assert sum(counts) == count
    assert max(counts) * VALUE_BYTES < 1.5 * SPLIT_BYTES
    assert spark.conf.getAll == original_conf


def test_stream_starts_when_session_has_application_level_config(spark, tmp_path):
    """``getOrCreate`` copies application-level config onto an already running session."""
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    assert (
        sum(
            count_messages_per_task(
                replayed(make_backlog(session, 3), tmp_path), tmp_path
            )
        )
        == 3
    )
