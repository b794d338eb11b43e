"""Maintenance jobs: archive completed daily event partitions and compact the poll index.

Each job runs as a regular load. It fails if a stream commits concurrently and can be retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard import tables
from railboard.sources.store import Snapshot, Store


def archive_events(store: Store) -> None:
    """Move all daily event partitions except the latest to the archive.

    Partitions are archived and dropped from the live table in one atomic load, so an interrupted
    run cannot lose or duplicate rows. Late-arriving events for an archived day move in the next run.
    """
    with store.load("archive_events") as load:
        completed_days = sorted(set(load.partitions(tables.EVENTS)))[:-1]
        if completed_days:
            load.append(tables.EVENT_ARCHIVE, load.read(tables.EVENTS, completed_days))
            load.drop(tables.EVENTS, completed_days)


def sort_poll_index(store: Store) -> None:
    """Compact and sort the poll index, which accumulates one small file per load."""
    with store.load("sort_poll_index") as load:
        load.replace(
            tables.POLL_INDEX, load.read(tables.POLL_INDEX).orderBy("poll_bucket")
        )


def summarize_events_by_tier(snapshot: Snapshot) -> DataFrame:
    """Aggregate event statistics by fetch date and storage tier (live or archive)."""
    live = snapshot.read(tables.EVENTS).withColumn("tier", F.lit("live"))
    archived = snapshot.read(tables.EVENT_ARCHIVE).withColumn("tier", F.lit("archive"))
    return (
        live.unionByName(archived)
        .groupBy("fetch_date", "tier")
        .agg(
            F.count("*").alias("events"),
            F.count_if("is_valid").alias("valid_events"),
            F.count_distinct(F.when(F.col("is_valid"), F.col("train_id"))).alias(
                "trains"
            ),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
