"""Key-based deduplication, upserts and new-row filtering.

Spark plans ``row_number() = 1`` as a group limit on both sides of the shuffle, so a skewed key
shuffles only one row per map task, regardless of its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order, with nulls first."""
    return _top_n_per_key(df, keys, [F.asc(column) for column in order_by], 1)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows per key in descending ``order_by`` order, with nulls last."""
    return _top_n_per_key(df, keys, [F.desc(column) for column in order_by], count)


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``. Keys must be non-null."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def upsert_by_key(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``. Matched rows are replaced entirely, even by nulls."""
    return (
        filter_new_rows(existing, incoming, keys)
        .unionByName(incoming)
        .select(*existing.columns)
    )


def _top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(f"_rank <= {count}").drop("_rank")
