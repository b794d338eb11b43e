"""Operators that sort rows for display and add a 1-based ``list_position`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard.session import checkpoint_dataframe


def sort_and_number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort and number rows globally without moving them to a single partition.

    The sort range-partitions the data, so a row's global position is its position within its
    partition plus the row counts of all preceding partitions. Only partition stats are collected.
    """
    sorted_df = checkpoint_dataframe(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partitions = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 1)
    position = 1
    for partition_id, first_row_id, row_count in partitions:
        offsets[partition_id] = position - first_row_id
        position += row_count
    offset = F.get(F.lit(offsets), "_range")
    return sorted_df.select(
        (F.col("_serial") + offset).alias("list_position"), *df.columns
    )


def number_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Select and number the top ``limit`` rows. Each task keeps only its local top ``limit``."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return (
        df.orderBy(*order_by).limit(limit).select(position.alias("list_position"), "*")
    )
