"""Store monitoring: row counts, freshness and message reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard import tables
from railboard.feeds import FEED_NAMES, POSITION_FEED
from railboard.plans import board
from railboard.settings import Settings
from railboard.sources.store import Snapshot, Store

RAW_POSITIONS = "bronze_train_positions"

_SAMPLED_TABLES = {
    "bronze_rows": RAW_POSITIONS,
    "silver_rows": tables.EVENTS.name,
    "line_history_rows": tables.LINE_HISTORY.name,
    "feed_history_rows": tables.FEED_HISTORY.name,
}


def get_row_counts(snapshot: Snapshot) -> DataFrame:
    """Count rows in the five main tables, including all raw position formats and archived events."""
    raw_positions = snapshot.read(tables.BRONZE).filter(
        F.col("feed") == POSITION_FEED.name
    )
    dfs_by_table = {
        RAW_POSITIONS: [raw_positions, snapshot.read(tables.BRONZE_REPORTS)],
        tables.EVENTS.name: [
            snapshot.read(tables.EVENTS),
            snapshot.read(tables.EVENT_ARCHIVE),
        ],
        tables.BOARD.name: [snapshot.read(tables.BOARD)],
        tables.LINE_HISTORY.name: [snapshot.read(tables.LINE_HISTORY)],
        tables.FEED_HISTORY.name: [snapshot.read(tables.FEED_HISTORY)],
    }
    counts = [
        reduce(DataFrame.union, [df.select() for df in dfs]).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name, dfs in dfs_by_table.items()
    ]
    return reduce(DataFrame.union, counts)


def reconcile_messages(snapshot: Snapshot, restarted_after_load: int) -> DataFrame:
    """Count each topic partition's messages by destination table, and before and after a restart.

    Every message must appear exactly once, in either the bronze table or the dead-letter table.
    """
    destinations = {
        "bronze_rows": snapshot.read(tables.BRONZE),
        "rejected_rows": snapshot.read(tables.DEAD_LETTERS),
        "event_rows": snapshot.read(tables.EVENTS).union(
            snapshot.read(tables.EVENT_ARCHIVE)
        ),
    }
    combined_df = reduce(
        DataFrame.union,
        [
            df.select(
                *tables.MESSAGE_OFFSET_COLUMNS,
                "load_number",
                F.lit(name).alias("destination"),
            )
            for name, df in destinations.items()
        ],
    )
    is_message = F.col("destination") != "event_rows"
    in_first_run = F.col("load_number") <= restarted_after_load
    return (
        combined_df.filter("message_offset IS NOT NULL")
        .groupBy("topic", "partition_num")
        .agg(
            *[
                F.count_if(F.col("destination") == name).alias(name)
                for name in destinations
            ],
            F.count_if(is_message & in_first_run).alias("first_run_rows"),
            F.count_if(is_message & ~in_first_run).alias("second_run_rows"),
            F.max("message_offset").alias("last_offset"),
        )
    )


def reconcile_feed_delivery(
    snapshot: Snapshot, published: DataFrame, settings: Settings
) -> DataFrame:
    """Compare published message counts with bronze row counts. Returns one row per feed."""
    feed_configs = [
        (name, settings.topic(name), settings.partitions(name)) for name in FEED_NAMES
    ]
    published_stats = published.groupBy("topic").agg(
        F.count("*").alias("published_messages"),
        F.count_distinct("message_key").alias("distinct_keys"),
    )
    bronze_stats = snapshot.read(tables.BRONZE).groupBy("source_name")
    bronze_stats = bronze_stats.agg(
        F.count("*").alias("bronze_rows"),
        F.count_distinct("ingestion_batch_id").alias("polls"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    schema = "source_name string, topic string, partitions int"
    feeds = snapshot.spark.createDataFrame(feed_configs, schema)
    return (
        feeds.join(published_stats, "topic", "left")
        .join(bronze_stats, "source_name", "left")
        .fillna(0)
    )


def measure_freshness(snapshot: Snapshot) -> DataFrame:
    """Measure the age of the stored board and the latest event against wall-clock time."""
    latest_partition = sorted(snapshot.partitions(tables.EVENTS))[-1:]
    latest_event_at = (
        snapshot.read(tables.EVENTS, latest_partition).agg(F.max("fetched_at")).scalar()
    )
    return board.freshness_summary(
        snapshot.read(tables.BOARD), F.current_timestamp(), latest_event_at
    )


def record_sample(store: Store, run_id: int, samples_path: str) -> None:
    """Append the store's current row counts and lag metrics to a timed run's monitoring samples."""
    snapshot = store.snapshot()
    counts = dict(get_row_counts(snapshot).collect())
    sample = measure_freshness(snapshot).select(
        F.unix_micros(F.current_timestamp()).alias("sample_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.current_timestamp().alias("captured_at"),
        *[
            F.lit(counts[table]).cast("bigint").alias(name)
            for name, table in _SAMPLED_TABLES.items()
        ],
        F.col("silver_lag_seconds").cast("int"),
        F.col("fresh_p50_seconds").cast("int").alias("age_p50_seconds"),
        F.col("fresh_p95_seconds").cast("int").alias("age_p95_seconds"),
    )
    sample.write.mode("append").parquet(samples_path)
