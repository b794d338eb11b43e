"""Repartitioning helpers that derive the partition count from the row count.

Spark sizes a shuffle by compressed bytes, capped at the session's shuffle partition count. Highly
compressible rows then expand in the task that sorts them, which gets worse as the input grows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 500_000


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, using the estimated ``row_count`` to keep rows per task bounded."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(cores, row_count // MIN_ROWS_PER_TASK)
    return rows.repartition(
        max(1, min_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK)), *keys
    )


def colocate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition once for all downstream aggregations and windows whose keys include ``key``.

    Rows that arrived together, such as those of one poll, stay colocated and compress well. If any
    key value exceeds ``MAX_ROWS_PER_TASK`` rows, the input is returned unchanged and downstream steps
    shuffle by their own finer-grained keys. This skew check costs one scan of the key column.
    """
    total_rows, max_key_rows = (
        rows.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    )
    return (
        repartition_by_row_count(rows, [key], total_rows)
        if total_rows and max_key_rows <= MAX_ROWS_PER_TASK
        else rows
    )
