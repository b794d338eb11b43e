"""An exactly-once ``foreachBatch`` sink that loads micro-batches into a store."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railboard.session import new_work_dir
from railboard.sources.files import Folder
from railboard.sources.splits import read_in_small_splits
from railboard.sources.store import ConcurrentLoadError, LoadTransaction, Store

Trigger = Mapping[str, str | bool] | None

# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

_STAGING_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": "100000"}


def start_loading(
    stream: DataFrame,
    store: Store,
    name: str,
    load_batch: Callable[[LoadTransaction, DataFrame], None],
    checkpoint: str | None = None,
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that loads each micro-batch in its own transaction.

    Spark replays a micro-batch if the query stopped between the commit and its checkpoint. The
    store records each query's last batch ID, so replays are skipped. A load that conflicts with
    a concurrent writer is retried against the latest snapshot.

    Args:
        name: Identifies the stream in the store's ledger and in the default checkpoint path.
        trigger: Arguments for ``DataStreamWriter.trigger``. By default it runs until stopped.
    """

    def load_once(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        writer = f"{name}:{query_id}"
        while store.snapshot().manifest.last_batches.get(writer, -1) < batch_id:
            with suppress(ConcurrentLoadError), store.load(writer, batch_id) as load:
                load_batch(load, batch)

    query = (
        stream.writeStream.foreachBatch(load_once)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint or store.root / f"checkpoints/{name}")
    )
    return (query.trigger(**trigger) if trigger else query).start()


def with_state_partitions(stream: DataFrame, count: int) -> DataFrame:
    """Move a stream to a new session with ``count`` shuffle partitions, to suit its state size.

    This setting permanently fixes the number of state store partitions when a query first starts.
    """
    shared_session = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    new_session = shared_session.newSession()
    for name, value in {
        **shared_session.conf.getAll,
        "spark.sql.shuffle.partitions": count,
    }.items():
        if new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    stream.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{new_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across several table writes, and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def staged(batch: DataFrame) -> Iterator[DataFrame]:
    """Stage a micro-batch in a temporary Parquet folder that is removed on exit.

    Use this instead of ``cached`` for full messages, which Spark's cache would hold uncompressed.
    Each task reads only the columns it needs from one small split.
    """
    spark = batch.sparkSession
    staging_dir = Folder(spark, new_work_dir(spark, "batch"))
    try:
        batch.write.options(**_STAGING_OPTIONS).parquet(staging_dir.path)
        yield read_in_small_splits(spark, staging_dir.path, batch.schema)
    finally:
        staging_dir.remove("")
