"""Current and historical feed health, based on each feed's latest response."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard import tables
from railboard.feeds import FEED_NAMES, POSITION_FEED
from railboard.functions.labels import map_values
from railboard.functions.times import gap_exceeds, instant, seconds_between
from railboard.functions.validity import (
    HTTP_ERROR,
    UNREADABLE,
    USABLE,
    is_success_status,
    response_outcome,
)
from railboard.operators.keyed import last_per_key
from railboard.operators.listings import number_top_n_rows
from railboard.operators.sequences import (
    RUN_ID_COLUMNS,
    find_partial_runs,
    with_greatest_before,
)
from railboard.plans.bronze import (
    RESPONSE_ORDER,
    deduplicate_responses,
    summarize_responses,
    with_content_metadata,
)
from railboard.settings import DEFAULT_SETTINGS, STALE_AFTER_SECONDS, Settings

RECENT_ROW_LIMIT = 1000

_LOG_ORDER = (*RESPONSE_ORDER, *tables.MESSAGE_OFFSET_COLUMNS)


def build_health_readings(
    raw_log: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one health reading per raw row of a known feed, using only that row.

    After a failure ``last_successful_fetch_at`` is null, not the time of an earlier success.
    """
    health_names = {feed: settings.health_name(feed) for feed in FEED_NAMES}
    return raw_log.filter(F.col("source_name").isin(*FEED_NAMES)).select(
        map_values("source_name", health_names).alias("source_name"),
        F.when(is_success_status(), F.col("fetched_at")).alias(
            "last_successful_fetch_at"
        ),
        F.col("record_count").alias("latest_record_count"),
        F.col("response_status").alias("latest_response_status"),
        F.col("content_hash").alias("latest_content_hash"),
        *[name for name in _LOG_ORDER if name in raw_log.columns],
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per feed. A late-arriving row never replaces a newer one."""
    order_by = [name for name in _LOG_ORDER if name in readings.columns]
    return last_per_key(readings, ["source_name"], order_by)


def build_health_history(
    raw_log: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every feed's health as of each position poll.

    Readings are pivoted to one row per timestamp and one column per feed, then forward-filled.
    """
    readings = build_health_readings(raw_log, settings).drop("last_successful_fetch_at")
    order_by = [name for name in _LOG_ORDER if name in readings.columns]
    reading = F.struct(
        *order_by, *[name for name in readings.columns if name not in order_by]
    )

    def get_latest_reading(feed: str) -> Column:
        matches_feed = F.col("source_name") == settings.health_name(feed)
        return F.max(F.when(matches_feed, reading)).alias(feed)

    by_timestamp = readings.groupBy(F.col("fetched_at").alias("observed_at"))
    pivoted = by_timestamp.agg(*map(get_latest_reading, FEED_NAMES))
    prev_columns = {f"earlier_{feed}": feed for feed in FEED_NAMES}
    forward_filled = F.array(
        *[F.coalesce(feed, prev) for prev, feed in prev_columns.items()]
    )
    return (
        with_greatest_before(pivoted, [], ["observed_at"], prev_columns)
        .filter(F.isnotnull(POSITION_FEED.name))
        .select("observed_at", F.inline(forward_filled))
        .filter("source_name IS NOT NULL")
        .select(*tables.FEED_HISTORY.columns)
    )


def sort_health_history(history: DataFrame, newest_first: bool = False) -> DataFrame:
    """Sort the full feed history by time, then feed."""
    series = history.select(*tables.FEED_HISTORY.columns)
    return series.orderBy(
        "observed_at", "source_name", ascending=[not newest_first, True]
    )


def list_recent_health(history: DataFrame, limit: int = RECENT_ROW_LIMIT) -> DataFrame:
    """Return the latest ``limit`` rows of the feed history."""
    series = history.select(*tables.FEED_HISTORY.columns)
    return number_top_n_rows(series, [F.desc("observed_at"), "source_name"], limit)


def build_recent_health_history(
    responses: DataFrame, limit: int = RECENT_ROW_LIMIT
) -> DataFrame:
    """Build the latest feed history rows without hashing every poll's response body.

    Each poll timestamp yields at least one row, so only the latest ``limit`` timestamps are needed.
    """
    is_poll = F.col("source_name") == POSITION_FEED.name
    poll_times = (
        responses.filter(is_poll)
        .select(F.unix_micros("fetched_at").alias("micros"))
        .distinct()
    )
    cutoff = instant(
        poll_times.orderBy(F.desc("micros"))
        .limit(limit)
        .agg(F.min("micros"))
        .first()[0]
    )
    filtered = responses.filter(~is_poll | (F.col("fetched_at") >= cutoff))
    return list_recent_health(
        build_health_history(with_content_metadata(filtered)), limit
    )


def find_outages(
    responses: DataFrame, stale_after_seconds: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Find long gaps between a single feed's usable responses and count the failures in each."""
    outcome = F.col("outcome")
    outcomes = deduplicate_responses(
        responses.select(
            "source_name", *RESPONSE_ORDER, response_outcome().alias("outcome")
        )
    )
    outcomes_by_time = outcomes.groupBy("fetched_at").agg(
        F.max(F.when(outcome == USABLE, F.col("fetched_at"))).alias("usable_at"),
        F.count_if(outcome == HTTP_ERROR).alias("http_errors"),
        F.count_if(outcome == UNREADABLE).alias("unreadable_responses"),
    )
    failure_counts = [
        F.sum(F.when(F.isnull("usable_at"), F.col(name)).otherwise(0)).alias(name)
        for name in ("http_errors", "unreadable_responses")
    ]
    return (
        with_greatest_before(
            outcomes_by_time, [], ["fetched_at"], {"started_at": "usable_at"}
        )
        .groupBy("started_at")
        .agg(
            F.max("usable_at").alias("ended_at"),
            seconds_between("started_at", F.max("usable_at")).alias("outage_seconds"),
            *failure_counts,
        )
        .filter(gap_exceeds("started_at", "ended_at", stale_after_seconds))
    )


def find_frozen_periods(responses: DataFrame) -> DataFrame:
    """Find runs of consecutive responses with identical content from a single feed.

    Failed and unreadable responses are skipped, and do not end a run.
    """
    usable = summarize_responses(responses.filter(is_success_status())).filter(
        "content_hash IS NOT NULL"
    )
    sort_key = F.struct(*RESPONSE_ORDER)
    partial_runs = find_partial_runs(
        usable,
        [],
        RESPONSE_ORDER,
        state=["content_hash", "record_count"],
        measures=[F.min(sort_key).alias("first"), F.count("*").alias("responses")],
    )
    return (
        partial_runs.groupBy(*RUN_ID_COLUMNS)
        .agg(
            F.min("first")["ingestion_batch_id"].alias("first_batch_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("responses").alias("responses"),
            F.max("record_count").alias("record_count"),
        )
        .filter("responses > 1")
        .drop(*RUN_ID_COLUMNS)
    )
