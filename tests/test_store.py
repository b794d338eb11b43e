"""Tests that loads are atomic, rewrite only affected partitions and preserve committed data."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from railboard.sources import store as store_module
from railboard.sources.store import ConcurrentLoadError, Store
from railboard.tables import Table, partition_by_date
from tests.builders import timestamp_at, make_df, collect_sorted

NAMES = Table("names", {"code": "string", "name": "string"}, key=("code",))
READINGS = Table(
    "readings",
    {"time": "timestamp", "value": "int"},
    lineage={"load_number": "int"},
    key=("time",),
    partition_by=(partition_by_date("day", "time"),),
)


def names(spark, *rows):
    return make_df(spark, "code string, name string", rows)


def readings(spark, values: dict):
    return make_df(
        spark,
        "time timestamp, value int",
        [(timestamp_at(t), v) for t, v in values.items()],
    )


def replace_names(store: Store, *rows) -> None:
    with store.load("test") as load:
        load.replace(NAMES, names(store.spark, *rows))


def test_unwritten_table_reads_as_empty(store):
    assert store.read(READINGS).dtypes == list(READINGS.stored_columns.items())
    assert store.read(READINGS).isEmpty()


def test_failed_load_is_rolled_back_and_recorded(spark, store):
    replace_names(store, ("A", "old"))
    failing_df = names(spark, ("A", "new")).withColumn(
        "name", F.raise_error("disk full")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"), store.load(
        "test", 7
    ) as load:
        load.append(READINGS, readings(spark, {0: 1}))
        assert load.read(READINGS).count() == 1
        assert store.read(READINGS).isEmpty()
        load.replace(NAMES, failing_df)

    reopened_store = Store(spark, store.root.path)
    assert collect_sorted(reopened_store.read(NAMES)) == [("A", "old")]
    assert reopened_store.read(READINGS).isEmpty()
    ledger = collect_sorted(
        reopened_store.ledger(), "load_number", "batch_id", "status"
    )
    assert ledger == [(1, None, "committed"), (2, 7, "failed")]


def test_conflicting_commit_fails_and_preserves_first_commit(spark, store):
    with pytest.raises(ConcurrentLoadError), store.load("slow") as load:
        load.replace(NAMES, names(spark, ("A", "loser")))
        replace_names(Store(spark, store.root.path), ("A", "winner"))
    assert collect_sorted(store.read(NAMES)) == [("A", "winner")]
    assert collect_sorted(store.ledger(), "writer", "status") == [
        ("slow", "failed"),
        ("test", "committed"),
    ]


def test_reopened_store_reads_latest_manifest(spark, store):
    for number in range(1, 12):
        with store.load("test") as load:
            load.advance_clock(number)
        assert Store(spark, store.root.path).snapshot().manifest.clock_micros == number


def test_upsert_rewrites_only_affected_partitions(spark, store):
    with store.load("test") as load:
        load.upsert(READINGS, readings(spark, {-1: 1, 0: 2, 5: 3}))
    october_files = store.snapshot().read(READINGS, ["day=2025-10-31"]).inputFiles()
    with store.load("test") as load:
        load.upsert(READINGS, readings(spark, {5: None, 9: 4}))
    assert collect_sorted(store.read(READINGS), "time", "value", "load_number") == [
        (timestamp_at(-1), 1, 1),
        (timestamp_at(0), 2, 1),
        (timestamp_at(5), None, 2),
        (timestamp_at(9), 4, 2),
    ]
    assert october_files and set(october_files) < set(store.read(READINGS).inputFiles())


def test_reader_keeps_snapshot_when_table_is_replaced(store):
    replace_names(store, ("A", "first"))
    snapshot_df = store.read(NAMES)
    replace_names(store, ("A", "second"))
    assert collect_sorted(snapshot_df) == [("A", "first")]


def test_appends_from_failed_and_conflicting_loads_are_not_visible(spark, store):
    def append_reading(target_store: Store, value: int) -> None:
        with target_store.load("test") as load:
            load.append(READINGS, readings(spark, {value: value}))

    append_reading(store, 1)
    initial_snapshot = store.snapshot()
    with pytest.raises(KeyboardInterrupt), store.load("killed") as load:
        load.append(READINGS, readings(spark, {2: 2}))
        raise KeyboardInterrupt
    with pytest.raises(ConcurrentLoadError), store.load("slow") as load:
        load.append(READINGS, readings(spark, {3: 3}))
        append_reading(Store(spark, store.root.path), 4)
        assert collect_sorted(load.read(READINGS), "value") == [(1,), (3,)]
    append_reading(store, 5)
    assert collect_sorted(store.read(READINGS), "value", "load_number") == [
        (1, 1),
        (4, 2),
        (5, 3),
    ]
    assert collect_sorted(initial_snapshot.read(READINGS), "value") == [(1,)]


def test_manifest_does_not_grow_with_appends(spark, store):
    for second in range(6):
        with store.load("test") as load:
            appended_df = load.append(READINGS, readings(spark, {second: second}))
            assert collect_sorted(appended_df, "value") == [(second,)]
    sizes = [
        path.stat().st_size for path in Path(store.root.path).rglob("_manifest.json")
    ]
    assert len(sizes) == 6 and len(set(sizes)) == 1
    assert collect_sorted(store.read(READINGS), "value", "load_number") == [
        (n, n + 1) for n in range(6)
    ]


def test_append_limits_files_per_partition_after_wide_shuffle(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FILES_PER_PARTITION", 1)
    with store.load("test") as load:
        load.append(
            READINGS, readings(spark, dict.fromkeys(range(-20, 20), 0)).repartition(8)
        )
    assert len(list(Path(store.root.path).rglob("*.parquet"))) == 2
