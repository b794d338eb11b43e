"""Queries for feed health and for backfilling line and feed history."""

from pyspark.sql import DataFrame, SparkSession

from railboard import tables
from railboard.functions.times import MINUTE, timestamp_literal, period_start
from railboard.plans import bronze, health, history
from railboard.queries.workspace import upsert_and_read
from railboard.sources.inputs import InputReader


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return each feed's health status based on its latest response."""
    latest_responses = bronze.with_content_metadata(
        bronze.get_latest_responses(InputReader(spark, data_dir).responses())
    )
    return upsert_and_read(
        tables.FEED_HEALTH, health.build_health_readings(latest_responses)
    ).orderBy("source_name")


def feed_health_history(
    spark: SparkSession, data_dir: str, newest_first: bool = False
) -> DataFrame:
    """Backfill, upsert and return every feed's health at each position poll."""
    health_history = health.build_health_history(
        bronze.with_content_metadata(InputReader(spark, data_dir).responses())
    )
    return health.sort_health_history(
        upsert_and_read(tables.FEED_HISTORY, health_history), newest_first
    )


def recent_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 rows of the feed health history."""
    return health.build_recent_health_history(InputReader(spark, data_dir).responses())


def line_activity_history(
    spark: SparkSession,
    data_dir: str,
    newest_first: bool = False,
    since: str | None = None,
) -> DataFrame:
    """Backfill, upsert and return the per-minute line history, sampling the board at every poll.

    ``since`` is an ISO timestamp, truncated to the minute, that sets the inclusive start of the backfill.
    """
    inputs = InputReader(spark, data_dir)
    start = period_start(timestamp_literal(since), MINUTE) if since else None
    line_history = history.line_history(inputs.reports(), inputs.network(), since=start)
    return history.activity_series(
        upsert_and_read(tables.LINE_HISTORY, line_history), newest_first
    )


def recent_line_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 rows of the line history."""
    inputs = InputReader(spark, data_dir)
    return history.recent_line_history(inputs.reports(), inputs.network())


def line_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the line history by replaying the live loads, including backlogs and late-arriving data."""
    inputs = InputReader(spark, data_dir)
    return history.line_history_as_loaded(inputs.reports(), inputs.network())


def line_freshness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's share of fresh trains over time, with a 15-minute trailing mean."""
    return history.freshness_trend(
        history.freshness_history(InputReader(spark, data_dir).reports())
    )
