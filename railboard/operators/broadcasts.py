"""Size-checked broadcast join hints.

DataFrames over the limit get no broadcast hint, so Spark uses a shuffle join with adaptive skew
handling. The size is checked up front because adaptive query execution (AQE) would only learn it
after shuffling the large side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.session import checkpoint_dataframe
from railboard.sources.files import files_within_size_limit

MAX_FILE_BYTES = 8 * 2**20
MAX_ROW_BYTES = 64 * 2**20


def broadcast_by_file_size(lookup: DataFrame, source: DataFrame) -> DataFrame:
    """Broadcast ``lookup`` if the input files of its ``source`` table are within the size limit.

    Does not trigger a Spark job. Intended for lookups that contain each source row at most once.
    """
    files = source.inputFiles()
    is_small = bool(files) and files_within_size_limit(
        lookup.sparkSession, files, MAX_FILE_BYTES
    )
    return F.broadcast(lookup) if is_small else prepare_for_skew_join(lookup)


def broadcast_by_measured_size(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of data-dependent size and broadcast it if it is within the limit."""
    rows = checkpoint_dataframe(rows)
    return broadcast_by_known_size(
        rows, rows.agg(F.sum(estimate_row_bytes())).first()[0] or 0
    )


def broadcast_by_known_size(rows: DataFrame, total_bytes: float) -> DataFrame:
    """Broadcast ``rows`` if ``total_bytes`` is within the size limit.

    ``total_bytes`` is an upper bound on the sum of ``estimate_row_bytes`` over all rows.
    """
    return F.broadcast(rows) if total_bytes <= MAX_ROW_BYTES else rows


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before a shuffle join on its grouping keys with possibly skewed data.

    Spark splits a skewed key only if both sides come directly from a shuffle. Without the hint, it
    would reuse the aggregate's partitioning and join all rows for that key in one task.
    """
    return aggregated.hint("rebalance")


def estimate_row_bytes() -> Column:
    """Estimate row size from its JSON length, which scales with string data like in-memory size."""
    return F.octet_length(F.to_json(F.struct("*"))).cast("bigint")
