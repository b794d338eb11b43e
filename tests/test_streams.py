"""Streaming tests for restarts, redelivery and late data. Malformed messages are synthetic."""

import pytest
from pyspark.sql import functions as F

from railboard import tables
from railboard.sources.replay import Replay
from railboard.sources.store import Store
from railboard.streaming import delivery, feeds, trains
from railboard.streaming.sink import AVAILABLE_NOW_TRIGGER, await_all, start_loading
from tests.builders import (
    timestamp_at,
    messages,
    report,
    reports,
    train,
    make_train_envelope,
    collect_sorted,
)


def run(start, replay: Replay, *args, **kwargs) -> None:
    """Release the next replay batch, if any, and restart the stream to process available data."""
    if replay.waiting:
        replay.release()
    await_all([start(replay.stream, *args, trigger=AVAILABLE_NOW_TRIGGER, **kwargs)])


def replay_row_by_row(df) -> Replay:
    return Replay(
        df, F.col("report_id" if "report_id" in df.columns else "message_offset")
    )


def inject_commit_failure(monkeypatch: pytest.MonkeyPatch, after_commit: bool) -> None:
    original_commit = Store._commit

    def fail_commit(*args) -> None:
        if after_commit:
            original_commit(*args)
        raise OSError("power cut")

    monkeypatch.setattr(Store, "_commit", fail_commit)


def test_micro_batch_is_retried_after_commit_conflict(spark, store):
    attempts = []

    def load_batch(load, batch_df):
        attempts.append(load.manifest.clock_micros)
        if len(attempts) == 1:
            with Store(spark, store.root.path).load("rival") as concurrent_load:
                concurrent_load.advance_clock(5)
        load.append(tables.BRONZE_REPORTS, batch_df)

    run(
        start_loading,
        replay_row_by_row(reports(spark, report("T", 0, 101))),
        store,
        "test",
        load_batch,
    )
    assert attempts == [None, 5]
    assert store.read(tables.BRONZE_REPORTS).count() == 1


def test_empty_micro_batch_writes_nothing(spark, store):
    with store.load("test") as load:
        feeds.load_position_messages(load, messages(spark))
        feeds.load_snapshot_messages(load, messages(spark))
    assert store.snapshot().manifest.folders == {}


def test_events_are_deduplicated_across_restarts(spark, store):
    original = make_train_envelope(0, train("T", 101, CarCount=8))
    late_duplicate = dict(
        original,
        fetched_at=timestamp_at(900_000).isoformat(),
        record=train("T", 101, CarCount=6),
    )
    replay = replay_row_by_row(messages(spark, original, late_duplicate))
    run(trains.start_event_stream, replay, store)
    run(trains.start_event_stream, replay, store)
    assert collect_sorted(store.read(tables.EVENTS), "fetched_at", "car_count") == [
        (timestamp_at(0), 8)
    ]


def test_latest_state_handles_restarts_and_late_reports(spark, store):
    reports_df = reports(
        spark, report("T", 20, 103), report("T", 10, 101), report("U", -9000, 101)
    )
    replay = Replay(reports_df, (F.col("report_id") > 1).cast("int"))
    run(trains.start_latest_state, replay, store)
    run(trains.start_latest_state, replay, store)
    latest = collect_sorted(store.read(tables.LATEST_EVENTS), "train_id", "circuit_id")
    assert latest == [("T", 103), ("U", 101)]


def test_late_reports_split_and_retract_stale_episodes(spark, store):
    seconds = (-100, 80, -10, -55)
    rows = [report("T", second, 101) for second in seconds] + [report(None, 126, None)]
    replay = replay_row_by_row(reports(spark, *rows))
    episodes_by_batch = []
    while replay.waiting:
        run(trains.start_stale_episodes, replay, store)
        episodes_df = trains.read_stale_episodes(store.snapshot())
        episodes_by_batch.append(
            collect_sorted(episodes_df, "last_seen_at", "recovered_at")
        )
    assert episodes_by_batch == [
        [],
        [(timestamp_at(-100), timestamp_at(80))],
        [
            (timestamp_at(-100), timestamp_at(-10)),
            (timestamp_at(-10), timestamp_at(80)),
        ],
        [(timestamp_at(-10), timestamp_at(80))],
        [(timestamp_at(-10), timestamp_at(80)), (timestamp_at(80), None)],
    ]


def test_alert_is_retracted_when_valid_reports_lower_invalid_rate(spark, store):
    reports_df = reports(
        spark, report(None, 0, 101), *[report(f"T{n}", 0, 101) for n in range(3)]
    )
    replay = Replay(reports_df, (F.col("report_id") > 1).cast("int"))
    thresholds = delivery.QualityThresholds(invalid_rate=0.25, period_minutes=2)
    run(delivery.start_quality_alerts, replay, store, thresholds)
    alerts = collect_sorted(
        delivery.read_quality_alerts(store.snapshot()), "window_start", "metric"
    )
    assert alerts == [
        (timestamp_at(-60), "invalid_rate"),
        (timestamp_at(0), "invalid_rate"),
    ]
    run(delivery.start_quality_alerts, replay, store, thresholds)
    assert delivery.read_quality_alerts(store.snapshot()).isEmpty()
