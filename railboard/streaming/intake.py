"""Offset tracking and deduplication, so that each message is ingested only once."""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from railboard import tables
from railboard.operators.keyed import filter_new_rows
from railboard.session import checkpoint_dataframe
from railboard.sources.store import LoadTransaction


class IntakeBatch(NamedTuple):
    """Parsed messages that the store has not ingested yet.

    Attributes:
        rejected: The number of messages that cannot be loaded.
        observed_micros: The latest fetch time of the accepted messages; ``None`` if there are none.
    """

    messages: DataFrame
    rejected: int
    observed_micros: int | None


def register_new_messages(
    load: LoadTransaction, parsed: DataFrame, feed_names: Sequence[str]
) -> IntakeBatch:
    """Drop already stored messages (e.g. after a lost checkpoint) and record the new offsets.

    Offsets are normally above the stored high-water mark, so no table scan is needed. Otherwise
    the scan is limited to the given feeds and to each topic partition's incoming offset range.
    """
    last_offsets = load.manifest.last_offsets
    summaries = _collect_partition_summaries(parsed)
    overlapping = [
        row
        for row in summaries
        if row.first_offset <= last_offsets.get(row.name, -math.inf)
    ]
    if overlapping:
        key = list(tables.MESSAGE_OFFSET_COLUMNS)
        bronze_rows = load.read(tables.BRONZE).filter(F.col("feed").isin(*feed_names))
        stored_offsets = bronze_rows.select(*key).union(
            load.read(tables.DEAD_LETTERS).select(*key)
        )
        in_range = reduce(operator.or_, map(_is_in_offset_range, overlapping))
        parsed = checkpoint_dataframe(
            filter_new_rows(parsed, stored_offsets.filter(in_range), key)
        )
        summaries = _collect_partition_summaries(parsed)

    for row in summaries:
        last_offsets[row.name] = max(
            row.last_offset, last_offsets.get(row.name, row.last_offset)
        )
    fetch_times = [
        row.observed_micros for row in summaries if row.observed_micros is not None
    ]
    return IntakeBatch(
        parsed, sum(row.rejected for row in summaries), max(fetch_times, default=None)
    )


def _is_in_offset_range(partition: Row) -> Column:
    return (
        (F.col("topic") == partition.topic)
        & (F.col("partition_num") == partition.partition_num)
        & F.col("message_offset").between(partition.first_offset, partition.last_offset)
    )


def _collect_partition_summaries(parsed: DataFrame) -> list[Row]:
    """Collect one summary row per topic partition."""
    return (
        parsed.groupBy("topic", "partition_num")
        .agg(
            F.concat_ws("/", "topic", "partition_num").alias("name"),
            F.min("message_offset").alias("first_offset"),
            F.max("message_offset").alias("last_offset"),
            F.count("fault").alias("rejected"),
            F.expr(
                "max(IF(fault IS NULL, unix_micros(fetched_at), NULL)) AS observed_micros"
            ),
        )
        .collect()
    )
