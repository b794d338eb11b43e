"""Read highly compressed Parquet with one small input split per task."""

import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railboard.sources.files import files_within_size_limit

# Feed records expand to about 25 times their on-disk size in a task that sorts or groups them.
SPLIT_BYTES = 16 * 2**20

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def read_in_small_splits(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet with at most ``SPLIT_BYTES``, or one row group, per task. Runs no Spark job."""
    df = spark.read.schema(schema).parquet(path)
    if _has_small_splits(spark) or files_within_size_limit(
        spark, df.inputFiles(), SPLIT_BYTES
    ):
        return df
    return _scan_in_isolated_session(
        spark, lambda session: session.read.schema(schema).parquet(path)
    )


def stream_in_small_splits(
    spark: SparkSession, path: str, schema: StructType | str, options: Mapping[str, str]
) -> DataFrame:
    """Stream Parquet in small splits, so larger micro-batches use more tasks, not larger ones."""

    def scan(session: SparkSession) -> DataFrame:
        return session.readStream.schema(schema).options(**options).parquet(path)

    return (
        scan(spark)
        if _has_small_splits(spark)
        else _scan_in_isolated_session(spark, scan)
    )


def small_row_group_options() -> dict[str, str]:
    """Return Parquet writer options that keep row groups small enough for small splits."""
    return {"parquet.block.size": str(SPLIT_BYTES // 4)}


def _has_small_splits(spark: SparkSession) -> bool:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return parse_bytes(spark.conf.get(_SPLIT_SETTING)) <= SPLIT_BYTES


def _scan_in_isolated_session(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Create a scan in an isolated session so the caller's other reads are unaffected.

    A scan takes its split size from the session that created it.
    """
    scan_session = spark.newSession()
    view_name = f"scan_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # The session config may include application-level settings that cannot be set at runtime.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    scan_session.conf.set(_SPLIT_SETTING, SPLIT_BYTES)
    scan(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        scan_session.catalog.dropGlobalTempView(view_name)
