"""Queries for the train board, its batch jobs and its reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard import feeds, tables
from railboard.jobs import batch, serving
from railboard.plans import board, events, history
from railboard.plans.network import with_line
from railboard.queries.workspace import create_store, store_with_network
from railboard.session import checkpoint_dataframe, run_concurrently
from railboard.settings import STALE_AFTER_SECONDS
from railboard.sources.database import Database
from railboard.sources.inputs import InputReader

# Spark config key for the JDBC URL that ``gold_database_export`` writes to.
JDBC_URL_SETTING = "spark.railboard.jdbc.url"

LATEST_EVENT_COLUMNS = (
    "train_id",
    "report_id",
    "ingestion_batch_id",
    "fetched_at",
    *[field.column for field in feeds.TRAIN_FIELDS if field.column != "train_id"],
)


def latest_event_per_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid event for each train across the full history."""
    latest_events = events.get_latest_events_from_records(
        InputReader(spark, data_dir).reports()
    )
    return latest_events.select(*LATEST_EVENT_COLUMNS)


def current_train_board(
    spark: SparkSession,
    data_dir: str,
    clock: datetime | None = None,
    stale_after_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Write and return the current train board. ``clock`` defaults to the latest fetch time."""
    store = create_store(spark)
    with store.load("current_train_board") as load:
        load.replace(
            tables.BOARD,
            _build_board(InputReader(spark, data_dir), clock, stale_after_seconds),
        )
    return store.read(tables.BOARD)


def batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline on the raw responses of all feeds and return the board."""
    inputs = InputReader(spark, data_dir)
    store = store_with_network(spark, inputs)
    batch.refresh(store, inputs.responses())
    return store.read(tables.BOARD)


def batch_poll_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest poll into a store preloaded with historical events and return the board."""
    inputs = InputReader(spark, data_dir)
    store = store_with_network(spark, inputs)
    batch.load_events(store, inputs.reports())
    batch.poll_once(store, inputs.position_responses())
    return store.read(tables.BOARD)


def gold_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the board and line history to a database and read the board back.

    The export runs twice to exercise idempotency: the second run must add no rows.
    Uses an embedded database if ``JDBC_URL_SETTING`` is not set.
    """
    inputs = InputReader(spark, data_dir)
    url = spark.conf.get(JDBC_URL_SETTING, None)
    database = Database(spark, url) if url else Database.embedded(spark)
    train_board, line_history = run_concurrently(
        spark,
        lambda: checkpoint_dataframe(_build_board(inputs)),
        lambda: checkpoint_dataframe(
            history.line_history(inputs.reports(), inputs.network())
        ),
    )
    serving.export_gold(database, train_board, line_history)
    serving.export_gold(database, train_board, line_history)
    return database.read(tables.BOARD)


def board_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full board in display order."""
    return board.build_board_listing(_build_board(InputReader(spark, data_dir)))


def board_for_line(
    spark: SparkSession, data_dir: str, line_code: str = "AM"
) -> DataFrame:
    """Return the board's display columns for one line, or for every line if given ``"All"``."""
    return board.board_for_line(_build_board(InputReader(spark, data_dir)), line_code)


def board_line_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that can be selected on the board."""
    return board.list_line_choices(
        events.get_latest_events_from_records(InputReader(spark, data_dir).reports())
    )


def board_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trains that are stale or are missing a line, destination or location."""
    return board.flag_anomalies(_build_board(InputReader(spark, data_dir)))


def board_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the board's KPIs."""
    return board.compute_board_kpis(_build_train_states(InputReader(spark, data_dir)))


def line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the board by line, with the stale percentage formatted for display."""
    return board.line_summary(_build_train_states(InputReader(spark, data_dir)))


def route_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and stale train counts per line, ordered by line code."""
    return board.route_reliability(_build_train_states(InputReader(spark, data_dir)))


def line_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each line's trains on the board by freshness, location availability and service status."""
    return board.line_activity(_build_board(InputReader(spark, data_dir)))


def freshness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the board and of the latest event as of the latest load."""
    reports = InputReader(spark, data_dir).reports()
    poll_stats = events.collect_poll_time_stats(reports)
    latest_candidates = checkpoint_dataframe(
        events.filter_latest_event_candidates(reports, poll_stats)
    )
    states = board.build_train_states(
        events.get_latest_events(latest_candidates), poll_stats.newest_fetch
    )
    return board.freshness_summary(
        states, poll_stats.newest_load, events.latest_fetch_time(latest_candidates)
    )


def _build_train_states(inputs: InputReader) -> DataFrame:
    reports = inputs.reports()
    poll_stats = events.collect_poll_time_stats(reports)
    latest_events = events.get_latest_events_from_records(reports, poll_stats)
    return board.build_train_states(
        with_line(latest_events, inputs.lines()), poll_stats.newest_fetch
    )


def _build_board(
    inputs: InputReader,
    clock: datetime | None = None,
    stale_after_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    reports = inputs.reports()
    poll_stats = events.collect_poll_time_stats(reports)
    return board.build_train_board(
        events.get_latest_events_from_records(reports, poll_stats),
        inputs.network(),
        poll_stats.newest_fetch if clock is None else F.lit(clock),
        stale_after_seconds,
    )
