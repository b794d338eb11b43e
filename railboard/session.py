"""Helpers for Spark session setup, the shared working directory, and concurrent writes."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from railboard.sources.files import Folder

logger = logging.getLogger(__name__)

# These do not affect results. They allow pruning on timestamps and speed up writes and planning.
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

MAX_ARROW_BATCH_BYTES = 7 * 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("railboard")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless a limit is already configured.

    Several copies of a batch are held off-heap while it is transferred to a worker.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, MAX_ARROW_BATCH_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the working folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave the setting out.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="railboard-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    work_dir = f"{get_shared_dir(spark)}/railboard/{prefix}-{uuid.uuid4().hex}"
    logger.info("Writing %s to %s", prefix, work_dir)
    return work_dir


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, a compact, columnar alternative to checkpointing.

    The directory is deleted when the application exits.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_work_dir(spark, "intermediate"))
    df.write.parquet(folder.path)
    folder.remove_on_exit()
    return spark.read.schema(df.schema).parquet(folder.path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and return their results.

    The actions inherit the caller's job group, so stopping a stream also cancels its writes.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
