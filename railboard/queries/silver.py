"""Silver-layer queries: typed event and dimension tables and their constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard import tables
from railboard.functions.times import HOUR, timestamp_literal, add_seconds
from railboard.jobs import archive, batch, steps
from railboard.jobs.redrive import redrive_dead_letters
from railboard.plans import bronze, dimensions, envelopes, events, quality
from railboard.queries.workspace import (
    CUTOVER,
    read_data_columns,
    create_store,
    store_with_network,
)
from railboard.session import checkpoint_dataframe
from railboard.sources.inputs import InputReader
from railboard.sources.store import Store
from railboard.streaming.feeds import load_position_messages

EVENT_VALUES = tuple(name for name in tables.EVENTS.columns if name != "event_hash")


def validate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reports with a missing train ID or circuit ID, without dropping any rows."""
    reports = InputReader(spark, data_dir).reports()
    return events.with_validity(reports.select("report_id", "train_id", "circuit_id"))


def position_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports, keeping the first copy, and store them as hashed, validated events."""
    store = _build_event_store(spark, InputReader(spark, data_dir).reports())
    return store.read(tables.EVENTS).select("event_hash", "report_id", *EVENT_VALUES)


def position_events_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reports loaded before the cutover, then append only new events from the rest."""
    reports = InputReader(spark, data_dir).reports()
    is_before_cutover = F.col("loaded_at") < timestamp_literal(CUTOVER)
    store = _build_event_store(
        spark, reports.filter(is_before_cutover), reports.filter(~is_before_cutover)
    )
    return store.read(tables.EVENTS).select(
        "event_hash", "load_number", "report_id", *EVENT_VALUES
    )


def event_history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events from completed days, then summarize events by day and storage tier."""
    store = _build_event_store(spark, InputReader(spark, data_dir).reports())
    archive.archive_events(store)
    return archive.summarize_events_by_tier(store.snapshot())


def _build_event_store(spark: SparkSession, *deliveries: DataFrame) -> Store:
    store = create_store(spark)
    for reports in deliveries:
        with store.load("add_events") as load:
            steps.add_events(load, reports)
    return store


def events_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten full position responses into events and store them."""
    responses = InputReader(spark, data_dir).position_responses()
    store = create_store(spark)
    with store.load("add_events") as load:
        steps.add_response_events(load, responses)
    return read_data_columns(store, tables.EVENTS)


def events_rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load position responses and messages into bronze, then rebuild events from bronze alone."""
    inputs = InputReader(spark, data_dir)
    parsed_df = envelopes.parse_position_envelopes(inputs.position_messages())
    store = create_store(spark)
    with store.load("land_positions") as load:
        steps.land_responses(load, inputs.position_responses())
        load.append(tables.BRONZE, envelopes.to_position_log_rows(parsed_df))
    batch.rebuild_events(store)
    record_format = events.infer_record_format().alias("shape")
    return store.read(tables.EVENTS).select("event_hash", record_format, *EVENT_VALUES)


def station_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest usable stations snapshot into the station dimension."""
    inputs = InputReader(spark, data_dir)
    return _apply_dimension_update(
        dimensions.STATION_DIMENSION, inputs.stations(), inputs.reference_responses()
    )


def line_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest usable lines snapshot into the line dimension."""
    inputs = InputReader(spark, data_dir)
    return _apply_dimension_update(
        dimensions.LINE_DIMENSION, inputs.lines(), inputs.reference_responses()
    )


def route_circuits_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the route dimension with the latest usable route snapshot."""
    inputs = InputReader(spark, data_dir)
    return _apply_dimension_update(
        dimensions.ROUTE_DIMENSION, inputs.routes(), inputs.reference_responses()
    )


def _apply_dimension_update(
    dimension: dimensions.Dimension, rows: DataFrame, responses: DataFrame
) -> DataFrame:
    store = create_store(rows.sparkSession)
    with store.load("import_dimension") as load:
        load.replace(dimension.table, rows)
    feed_responses = responses.filter(F.col("source_name") == dimension.feed.name)
    with store.load("update_dimension") as load:
        latest_responses = checkpoint_dataframe(
            bronze.get_latest_usable_responses(feed_responses)
        )
        steps.update_dimensions(load, latest_responses, [dimension])
    return read_data_columns(store, dimension.table)


def dimension_load_lineage(
    spark: SparkSession,
    data_dir: str,
    clock: str | None = None,
    overdue_hours: int = 24,
) -> DataFrame:
    """Import and refresh the dimensions, and return each row's last load time and source batch.

    ``clock`` is an ISO timestamp used as ``loaded_at`` for the refreshed rows. It defaults to the
    latest fetch time.
    """
    inputs = InputReader(spark, data_dir)
    store = store_with_network(spark, inputs)
    responses = inputs.reference_responses()
    now = timestamp_literal(clock) if clock else events.latest_fetch_time(responses)
    with store.load("update_dimensions") as load:
        latest_responses = bronze.get_latest_usable_responses(responses).withColumn(
            "loaded_at", now
        )
        steps.update_dimensions(load, checkpoint_dataframe(latest_responses))
    overdue_cutoff = add_seconds(now, -overdue_hours * HOUR)
    lineage_dfs = (
        dimensions.build_load_lineage(
            store.read(dimension.table), dimension, responses, overdue_cutoff
        )
        for dimension in dimensions.DIMENSIONS
    )
    return reduce(DataFrame.union, lineage_dfs)


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the position topic, repair and redrive its dead letters, and return their outcomes."""
    store = create_store(spark)
    with store.load("load_position_messages") as load:
        load_position_messages(load, InputReader(spark, data_dir).position_messages())
    redrive_dead_letters(store)
    return read_data_columns(store, tables.REDRIVE_OUTCOMES).drop("topic")


def station_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of station names and coordinates from the raw snapshots."""
    return dimensions.build_station_versions(
        InputReader(spark, data_dir).reference_responses()
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that violate not-null, uniqueness or lineage constraints."""
    inputs = InputReader(spark, data_dir)
    return quality.find_constraint_violations(
        inputs.reports(), inputs.reference_responses(), inputs.network()
    )
