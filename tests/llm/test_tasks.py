"""Tests that Arrow map functions receive size-limited batches and complete groups."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railboard.llm import tasks
from tests.builders import collect_sorted

ROW_BYTES = 100_000


@pytest.fixture
def wide_rows(spark):
    spark.conf.unset(tasks.ARROW_BATCH_BYTES_KEY)
    yield spark.range(200, numPartitions=1).withColumn(
        "text", F.repeat(F.lit("x"), ROW_BYTES)
    )
    spark.conf.unset(tasks.ARROW_BATCH_BYTES_KEY)


def collect_batch_sizes(df) -> list[int]:
    sizes_df = tasks.map_partitions(
        df, lambda batches: ({"n": [len(b)]} for b in batches), "n int"
    )
    return [size for (size,) in collect_sorted(sizes_df)]


def test_limits_batch_size_for_wide_rows(wide_rows):
    sizes = collect_batch_sizes(wide_rows)
    assert (
        sum(sizes) == 200
        and (max(sizes) - 1) * ROW_BYTES <= tasks.MAX_ARROW_BATCH_BYTES
    )


def test_respects_session_batch_size_limit(spark, wide_rows):
    spark.conf.set(tasks.ARROW_BATCH_BYTES_KEY, "32m")
    assert collect_batch_sizes(wide_rows) == [200]


def test_groups_spanning_multiple_batches_are_not_split(wide_rows):
    def count_group_rows(group):
        return {"key": [group["key"][0].as_py()], "n": [len(group)]}

    keyed_df = wide_rows.withColumn("key", F.expr("id div 99"))
    counts_df = tasks.map_groups(
        keyed_df, ["key"], count_group_rows, "key bigint, n int"
    )
    assert collect_sorted(counts_df) == [(0, 99), (1, 99), (2, 2)]


def test_split_batches_preserves_order_and_keeps_oversized_rows():
    texts = ["a" * size for size in (10, 0, 500, 20, 30, 40)]
    batches = list(
        tasks.split_batches([pa.array([], pa.string()), pa.array(texts)], max_bytes=64)
    )
    assert [text for batch in batches for text in batch.to_pylist()] == texts
    assert all(len(batch) == 1 or 0 < batch.nbytes <= 64 for batch in batches)
