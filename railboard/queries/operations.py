"""Operational monitoring queries: table sizes, data quality, outages and broker load."""

from pyspark.sql import DataFrame, SparkSession

from railboard import tables
from railboard.jobs import batch, monitor
from railboard.plans import health, presence, quality, timed_runs, traffic
from railboard.queries.workspace import store_with_network, upsert_and_read
from railboard.sources.inputs import InputReader


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store from historical data and return row counts for its five main tables."""
    inputs = InputReader(spark, data_dir)
    store = store_with_network(spark, inputs)
    batch.backfill(store, inputs.reports(), inputs.responses())
    return monitor.get_row_counts(store.snapshot())


def benchmark_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the throughput and freshness of each benchmark run from its monitor samples."""
    return timed_runs.build_timed_run_report(
        InputReader(spark, data_dir).table("monitor_samples")
    )


def micro_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each micro-batch with its history timestamp, flagging any that rewrite an earlier window."""
    return quality.build_load_ledger(InputReader(spark, data_dir).reports())


def feed_lag_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the poll-to-load latency of position records per minute."""
    return quality.compute_lag_by_minute(InputReader(spark, data_dir).reports())


def invalid_record_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invalid event rate per line and hour, with counts by validation error."""
    return quality.invalid_rate(InputReader(spark, data_dir).reports())


def duplicate_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly duplicate rate and count duplicates that conflict with the original event."""
    return quality.duplicate_rate(InputReader(spark, data_dir).reports())


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between usable position feed responses that exceed the staleness threshold."""
    return health.find_outages(InputReader(spark, data_dir).position_responses())


def frozen_feed_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the position feed kept returning unchanged content."""
    return health.find_frozen_periods(InputReader(spark, data_dir).position_responses())


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and key skew per partition and minute, for sizing brokers and consumers."""
    return traffic.compute_partition_throughput(
        InputReader(spark, data_dir).table("position_messages")
    )


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrived after a newer poll's message with the same partition and key."""
    return traffic.out_of_order_messages(
        InputReader(spark, data_dir).position_messages()
    )


def stale_train_alerts(
    spark: SparkSession, data_dir: str, min_trains: int = presence.MIN_STALE_TRAINS
) -> DataFrame:
    """Upsert and return an alert for each line and minute in which at least ``min_trains`` trains become stale."""
    alerts = presence.stale_train_alerts(
        InputReader(spark, data_dir).reports(), min_trains
    )
    return upsert_and_read(tables.STALE_ALERTS, alerts)
