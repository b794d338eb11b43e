"""Replay a recorded table through a streaming query, one slice per micro-batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railboard.functions.times import HOUR, period_number
from railboard.session import new_work_dir
from railboard.sources.files import MICRO_BATCH_BYTES, Folder, iter_file_sizes
from railboard.sources.splits import small_row_group_options, stream_in_small_splits

DEFAULT_SLICES = 3


class Replay:
    """A file stream source that replays a table.

    The table is written once, in parallel and without a shuffle, partitioned by slice. Moving a
    partition into the stream's input directory then exposes the whole slice at once, at any size.
    """

    def __init__(self, rows: DataFrame, slice_number: Column) -> None:
        """``slice_number`` must be an integer column that is non-decreasing in arrival order."""
        spark = rows.sparkSession
        self._folder = Folder(spark, new_work_dir(spark, "replay"))
        writer = rows.withColumn("slice", slice_number).write.options(
            **small_row_group_options()
        )
        writer.partitionBy("slice").parquet(self._folder / "waiting")
        partition_dirs = self._folder.subfolders("waiting", 1)
        self.waiting = sorted(int(name.rpartition("=")[2]) for name in partition_dirs)
        self._folder.make("inbox")
        options = {"recursiveFileLookup": "true"}
        self.stream = stream_in_small_splits(
            spark, self._folder / "inbox", rows.schema, options
        )

    def release(self) -> None:
        """Make the next slice available to the stream."""
        partition_dir = f"slice={self.waiting.pop(0)}"
        self._folder.rename(f"waiting/{partition_dir}", f"inbox/{partition_dir}")

    def close(self) -> None:
        """Delete this replay's copy of the table."""
        self._folder.remove("waiting")
        self._folder.remove("inbox")


def replay_in_order(
    rows: DataFrame, order_col: Column, slices: int = DEFAULT_SLICES
) -> Replay:
    """Replay a table in equal-width ranges of a numeric column that increases in arrival order.

    ``slices`` is increased by one for every ``MICRO_BATCH_BYTES`` of input files.
    """
    slices += (
        sum(iter_file_sizes(rows.sparkSession, rows.inputFiles())) // MICRO_BATCH_BYTES
    )
    min_value, max_value = rows.agg(F.min(order_col), F.max(order_col)).first()
    min_value = min_value or 0
    max_value = max_value or 0
    fraction = (order_col.cast("double") - min_value) / float(max_value - min_value + 1)
    return Replay(rows, F.least(F.floor(fraction * slices), F.lit(slices - 1)))


def replay_reports(reports: DataFrame, slices: int = DEFAULT_SLICES) -> Replay:
    """Replay position reports in load order."""
    return replay_in_order(reports, F.col("report_id"), slices)


def replay_messages(messages: DataFrame, slices: int = DEFAULT_SLICES) -> Replay:
    """Replay a topic log in order of broker append time."""
    return replay_in_order(messages, F.unix_seconds("appended_at"), slices)


def replay_hourly(messages: DataFrame) -> Replay:
    """Replay a topic log with one micro-batch per UTC hour of append time."""
    return Replay(messages, period_number("appended_at", HOUR))


def run_replays(*replay_queries: tuple[Replay, StreamingQuery]) -> None:
    """Release slices to the running queries one at a time, then stop the queries and clean up."""
    try:
        while pending := [
            (replay, query) for replay, query in replay_queries if replay.waiting
        ]:
            for replay, _ in pending:
                replay.release()
            for _, query in pending:
                query.processAllAvailable()
    finally:
        for replay, query in replay_queries:
            query.stop()
            replay.close()
