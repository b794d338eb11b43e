"""Run the streaming jobs by replaying recorded tables in arrival order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railboard import feeds, tables
from railboard.jobs import monitor, publish, steps
from railboard.plans.events import get_latest_events_from_records
from railboard.queries.board import LATEST_EVENT_COLUMNS
from railboard.queries.silver import EVENT_VALUES
from railboard.queries.workspace import (
    read_data_columns,
    create_store,
    store_with_network,
)
from railboard.session import new_work_dir, run_concurrently
from railboard.settings import DEFAULT_SETTINGS, Settings
from railboard.sources.inputs import InputReader
from railboard.sources.replay import (
    Replay,
    run_replays,
    replay_hourly,
    replay_messages,
    replay_reports,
)
from railboard.sources.store import Store
from railboard.sources.topics import FileTopicBackend
from railboard.streaming import delivery, trains
from railboard.streaming.feeds import start_position_stream, start_snapshot_stream
from railboard.streaming.sink import AVAILABLE_NOW_TRIGGER

_NAMED_TOPICS = Settings(
    topic_names={
        "train_positions": "ops-trains.v2",
        "lines": "net_lines",
        "stations": "net_stops",
        "standard_routes": "net_tracks",
    }
)


def position_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the position topic into a store and return the final board."""
    return _consume_positions(spark, data_dir, replay_messages).read(tables.BOARD)


def position_stream_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the position topic in hourly micro-batches and return the line history."""
    return read_data_columns(
        _consume_positions(spark, data_dir, replay_hourly), tables.LINE_HISTORY
    )


def position_stream_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the position topic in hourly micro-batches and return the feed history."""
    return read_data_columns(
        _consume_positions(spark, data_dir, replay_hourly), tables.FEED_HISTORY
    )


def _consume_positions(
    spark: SparkSession, data_dir: str, cut: Callable[[DataFrame], Replay]
) -> Store:
    inputs = InputReader(spark, data_dir)
    store, replay = run_concurrently(
        spark,
        partial(store_with_network, spark, inputs),
        partial(cut, inputs.position_messages()),
    )
    run_replays((replay, start_position_stream(replay.stream, store)))
    return store


def reference_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a store with the recorded trains, consume the snapshot topics, and return the board."""
    inputs = InputReader(spark, data_dir)
    reports = inputs.reports()
    store = create_store(spark)
    with store.load("import_trains") as load:
        run_concurrently(
            spark,
            lambda: load.replace(
                tables.LATEST_EVENTS, get_latest_events_from_records(reports)
            ),
            partial(steps.advance_clock, load, reports),
            partial(steps.replace_network, load, inputs.network()),
        )
        steps.refresh_board(load, DEFAULT_SETTINGS)
    replay = replay_messages(inputs.reference_messages())
    run_replays((replay, start_snapshot_stream(replay.stream, store)))
    return store.read(tables.BOARD)


def all_feeds_stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the position and snapshot streams concurrently into one store and return feed health."""
    inputs = InputReader(spark, data_dir)
    store, positions, snapshots = run_concurrently(
        spark,
        lambda: store_with_network(spark, inputs),
        lambda: replay_messages(inputs.position_messages(), slices=2),
        lambda: replay_messages(inputs.reference_messages(), slices=2),
    )
    run_replays(
        (positions, start_position_stream(positions.stream, store)),
        (snapshots, start_snapshot_stream(snapshots.stream, store)),
    )
    return read_data_columns(store, tables.FEED_HEALTH).orderBy("source_name")


def streaming_path_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the responses of all four feeds, consume the topics, and return the board."""
    inputs = InputReader(spark, data_dir)
    topics = FileTopicBackend(spark, new_work_dir(spark, "topics"))
    store, _ = run_concurrently(
        spark,
        lambda: store_with_network(spark, inputs),
        lambda: publish.publish_all(topics, inputs.responses()),
    )
    _consume_topics(topics, store, DEFAULT_SETTINGS)
    return store.read(tables.BOARD)


def configured_topic_delivery(
    spark: SparkSession, data_dir: str, settings: Settings = _NAMED_TOPICS
) -> DataFrame:
    """Publish and consume all feeds using the configured topics, then reconcile delivery."""
    topics = FileTopicBackend(spark, new_work_dir(spark, "topics"))
    store = create_store(spark)
    publish.publish_all(topics, InputReader(spark, data_dir).responses(), settings)
    _consume_topics(topics, store, settings)
    return monitor.reconcile_feed_delivery(store.snapshot(), topics.read(), settings)


def _consume_topics(topics: FileTopicBackend, store: Store, settings: Settings) -> None:
    for start_stream, feed_names in (
        (start_snapshot_stream, feeds.REFERENCE_FEED_NAMES),
        (start_position_stream, [feeds.POSITION_FEED.name]),
    ):
        messages = topics.subscribe([settings.topic(name) for name in feed_names])
        start_stream(
            messages, store, settings, trigger=AVAILABLE_NOW_TRIGGER
        ).awaitTermination()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the message stream into events, deduplicating redeliveries regardless of lateness."""
    store = create_store(spark)
    replay = replay_messages(InputReader(spark, data_dir).position_messages())
    run_replays((replay, trains.start_event_stream(replay.stream, store)))
    return store.read(tables.EVENTS).select(
        "event_hash", "partition_num", "message_offset", *EVENT_VALUES
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest valid event for each train from the report stream."""
    store = create_store(spark)
    replay = replay_reports(InputReader(spark, data_dir).reports())
    run_replays((replay, trains.start_latest_state(replay.stream, store)))
    return store.read(tables.LATEST_EVENTS).select(*LATEST_EVENT_COLUMNS)


def stream_line_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trains in the report stream per line and one-minute event-time window."""
    store = create_store(spark)
    replay = _replay_projected_reports(InputReader(spark, data_dir), "service_type")
    run_replays((replay, trains.start_line_minute_counts(replay.stream, store)))
    return read_data_columns(store, trains.LINE_MINUTE_COUNTS)


def stream_stale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect from the stream when each train stops and resumes reporting."""
    store = create_store(spark)
    replay = _replay_projected_reports(InputReader(spark, data_dir))
    run_replays((replay, trains.start_stale_episodes(replay.stream, store)))
    return trains.read_stale_episodes(store.snapshot())


def stream_station_last_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live view of the last train seen at each platform."""
    inputs = InputReader(spark, data_dir)
    store = create_store(spark)
    replay = _replay_projected_reports(
        inputs, "direction_num", "destination_station_code"
    )
    run_replays(
        (replay, trains.start_platform_view(replay.stream, inputs.routes(), store))
    )
    return trains.read_platform_view(store.snapshot(), inputs.routes())


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    limits: delivery.QualityThresholds = delivery.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Alert when invalid, duplicate or late reports exceed their thresholds in a sliding window."""
    store = create_store(spark)
    replay = replay_reports(InputReader(spark, data_dir).reports())
    run_replays((replay, delivery.start_quality_alerts(replay.stream, store, limits)))
    return delivery.read_quality_alerts(store.snapshot())


def stream_poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check from the stream that every train message of each poll has arrived."""
    store = create_store(spark)
    replay = replay_messages(InputReader(spark, data_dir).position_messages())
    run_replays((replay, delivery.start_poll_completeness(replay.stream, store)))
    return read_data_columns(store, delivery.POLL_STATUS)


def _replay_projected_reports(inputs: InputReader, *extra_columns: str) -> Replay:
    """Replay all reports, selecting only the columns that the downstream view needs."""
    columns = (
        "report_id",
        "fetched_at",
        "train_id",
        "line_code",
        "circuit_id",
        *extra_columns,
    )
    return replay_reports(inputs.reports().select(*columns))
