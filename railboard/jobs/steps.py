"""Load steps shared by the batch and streaming jobs.

Each step is incremental: it reads new data and minimal stored state, never the full position history.
"""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard import tables
from railboard.functions.times import instant, utc_month
from railboard.operators.broadcasts import (
    broadcast_by_file_size,
    broadcast_by_known_size,
    broadcast_by_measured_size,
)
from railboard.operators.keyed import filter_new_rows, first_per_key
from railboard.operators.spreading import colocate_by_key
from railboard.plans import (
    board,
    bronze,
    dimensions,
    envelopes,
    events,
    health,
    history,
)
from railboard.plans.network import Network
from railboard.session import run_concurrently
from railboard.settings import Settings
from railboard.sources.store import LoadTransaction, Snapshot

_NETWORK_TABLES = (tables.LINES, tables.STATIONS, tables.ROUTES)
_HASH_ROW_BYTES = 81


class RejectedMessagesError(ValueError):
    """Raised when a load in strict mode encounters an invalid message."""


def read_network(store: Snapshot) -> Network:
    """Read the line, station and route dimension tables."""
    return Network(*map(store.read, _NETWORK_TABLES))


def read_events(
    store: Snapshot, partitions: Collection[str] | None = None
) -> DataFrame:
    """Read live and archived events, optionally limited to the given date partitions."""
    archived = store.read(tables.EVENT_ARCHIVE, partitions)
    return store.read(tables.EVENTS, partitions).unionByName(archived)


def replace_network(load: LoadTransaction, network: Network) -> None:
    """Overwrite the dimension tables with externally maintained data."""
    writes = [
        partial(load.replace, *pair)
        for pair in zip(_NETWORK_TABLES, network, strict=True)
    ]
    run_concurrently(load.spark, *writes)


def advance_clock(load: LoadTransaction, positions: DataFrame) -> None:
    """Advance the board's clock to the latest fetch time in ``positions``."""
    load.advance_clock(positions.agg(F.max(F.unix_micros("fetched_at"))).first()[0])


def read_raw_log_for_time_range(store: Snapshot, df: DataFrame) -> DataFrame:
    """Read the raw log, pruned to the months and fetch time range covered by ``df``."""
    fetched_micros = F.unix_micros("fetched_at")
    time_range = df.agg(
        F.collect_set(utc_month("fetched_at")),
        F.min(fetched_micros),
        F.max(fetched_micros),
    )
    months, min_micros, max_micros = time_range.first()
    in_range = F.col("fetched_at").between(instant(min_micros), instant(max_micros))
    return store.read(tables.BRONZE).filter(
        F.col("fetch_month").isin(months) & in_range
    )


def land_responses(load: LoadTransaction, responses: DataFrame) -> DataFrame:
    """Append responses not already in the raw log and return the appended rows."""
    if load.folders(tables.BRONZE):
        existing = read_raw_log_for_time_range(load, responses).filter(
            "message_offset IS NULL"
        )
        join_keys = list(bronze.RESPONSE_KEY)
        new_keys = filter_new_rows(
            responses.select(*join_keys).distinct(), existing, join_keys
        )
        responses = responses.join(
            broadcast_by_measured_size(new_keys), join_keys, "left_semi"
        )
    return load.append(tables.BRONZE, bronze.to_raw_log_rows(responses))


def quarantine_messages(
    load: LoadTransaction, opened: DataFrame, settings: Settings
) -> None:
    """Append invalid messages to the dead-letter table, or fail the load in strict mode."""
    rejects = envelopes.filter_dead_letters(opened)
    if not settings.strict:
        load.append(tables.DEAD_LETTERS, rejects)
    elif reject := rejects.select(
        *tables.MESSAGE_OFFSET_COLUMNS, "reason", "field"
    ).first():
        raise RejectedMessagesError(f"cannot load message {reject.asDict()}")


def add_events(
    load: LoadTransaction, records: DataFrame, poll_ranges: DataFrame | None = None
) -> DataFrame:
    """Append and return the events that are not already stored. The first write wins.

    ``poll_ranges`` is the output of ``compute_poll_time_ranges`` for the records. Pass it if it
    can be computed without parsing JSON.
    """
    if poll_ranges is None:
        poll_ranges = events.compute_poll_time_ranges(records)
        records = colocate_by_key(records, "ingestion_batch_id")
    append_poll_index = partial(
        load.append, tables.POLL_INDEX, poll_ranges.sortWithinPartitions("poll_bucket")
    )
    new_events = events.build_position_events(records)
    if not load.folders(tables.POLL_INDEX):
        append_events = partial(load.append, tables.EVENTS, new_events)
        added_events, _ = run_concurrently(load.spark, append_events, append_poll_index)
        return added_events
    previous_poll_index = load.read(tables.POLL_INDEX)
    existing_hashes = _read_events_for_polls(
        load, append_poll_index(), previous_poll_index
    ).select("event_hash")
    existing_hashes = broadcast_by_known_size(
        existing_hashes, existing_hashes.count() * _HASH_ROW_BYTES
    )
    return load.append(
        tables.EVENTS, filter_new_rows(new_events, existing_hashes, ["event_hash"])
    )


def add_response_events(load: LoadTransaction, responses: DataFrame) -> DataFrame:
    """Append new events from complete position responses.

    Duplicate events always share a poll, so deduplication shuffles the responses, not their records.
    """
    deduplicated = first_per_key(responses, ["ingestion_batch_id"], ["fetched_at"])
    return add_events(
        load,
        events.flatten_responses(deduplicated),
        events.compute_poll_time_ranges(responses),
    )


def _read_events_for_polls(
    store: Snapshot, polls: DataFrame, poll_index: DataFrame
) -> DataFrame:
    """Read the stored events for the given polls.

    A duplicate always belongs to the same poll as the original. The poll index records when the
    originals were fetched, so deduplication is exact however late data arrives, while scanning only
    the matching date partitions and time range. The index scan is pruned to these polls' buckets.
    """
    poll_ids = broadcast_by_file_size(polls.select("ingestion_batch_id"), polls)
    buckets = polls.agg(F.collect_set("poll_bucket")).first()[0]
    dates, min_micros, max_micros = (
        poll_index.filter(events.in_poll_buckets(buckets))
        .join(poll_ids, "ingestion_batch_id", "left_semi")
        .agg(
            F.collect_set(F.col("fetch_date").cast("string")),
            F.min(F.unix_micros("first_fetched_at")),
            F.max(F.unix_micros("last_fetched_at")),
        )
        .first()
    )
    return (
        read_events(store, {f"fetch_date={date}" for date in dates})
        .filter(F.col("fetched_at").between(instant(min_micros), instant(max_micros)))
        .join(poll_ids, "ingestion_batch_id", "left_semi")
    )


def update_latest_events(load: LoadTransaction, added_events: DataFrame) -> None:
    """Update the latest event per train. A late-arriving event never overwrites a newer one."""
    latest = load.read(tables.LATEST_EVENTS)
    merged = events.get_latest_events(
        latest.unionByName(added_events.select(*latest.columns))
    )
    load.replace(tables.LATEST_EVENTS, merged)


def update_dimensions(
    load: LoadTransaction,
    snapshots: DataFrame,
    target_dimensions: Sequence[dimensions.Dimension] = dimensions.DIMENSIONS,
) -> None:
    """Update dimensions from valid snapshots and quarantine records missing a required value.

    Lines and stations are upserted. Routes are overwritten with the latest snapshot across all
    loads, even if it is empty. Dimensions without a snapshot are unchanged. Rows are timestamped
    with the snapshots' ``loaded_at``, or with the load time if that column is absent.
    """
    is_target_feed = F.col("source_name").isin(
        [dimension.feed.name for dimension in target_dimensions]
    )
    available_feeds = (
        snapshots.filter(is_target_feed).agg(F.collect_set("source_name")).first()[0]
    )
    writes, rejected_dfs = [], []
    for dimension in target_dimensions:
        if dimension.feed.name not in available_feeds:
            continue
        records = dimensions.flatten_snapshots(snapshots, dimension)
        rejected_dfs.append(dimensions.get_rejected_records(records, dimension))
        if dimension is dimensions.ROUTE_DIMENSION:
            dimension_df = _get_effective_routes(load, snapshots)
        else:
            dimension_df = dimensions.upsert_dimension(
                load.read(dimension.table), records, dimension
            )
        writes.append(partial(load.replace, dimension.table, dimension_df))
    if writes:
        rejects = reduce(DataFrame.union, rejected_dfs)
        upsert_rejects = partial(load.upsert, tables.REJECTED_RECORDS, rejects)
        run_concurrently(load.spark, upsert_rejects, *writes)


def _get_effective_routes(store: Snapshot, snapshots: DataFrame) -> DataFrame:
    dimension = dimensions.ROUTE_DIMENSION
    feed = dimension.feed.name
    stored_snapshots = store.read(tables.BRONZE).filter(
        (F.col("feed") == feed) & bronze.is_loadable()
    )
    latest_snapshot = (
        stored_snapshots.unionByName(
            snapshots.filter(F.col("source_name") == feed), allowMissingColumns=True
        )
        .orderBy(
            *bronze.RESPONSE_ORDER, *tables.MESSAGE_OFFSET_COLUMNS, ascending=False
        )
        .limit(1)
    )
    return dimensions.get_latest_records(
        dimensions.flatten_snapshots(latest_snapshot, dimension), dimension
    )


def get_board_reference_time(load: LoadTransaction, settings: Settings) -> Column:
    """Return the reference time this load uses to check whether a train is stale."""
    return instant(
        load.started_micros if settings.wall_clock else load.manifest.clock_micros
    )


def refresh_board(load: LoadTransaction, settings: Settings) -> DataFrame:
    """Rebuild the board from the latest events, re-evaluating even trains with no new events."""
    board_df = board.build_train_board(
        load.read(tables.LATEST_EVENTS),
        read_network(load),
        get_board_reference_time(load, settings),
        settings.stale_after_seconds,
    )
    return load.replace(tables.BOARD, board_df)


def update_feed_health(
    load: LoadTransaction, raw_rows: DataFrame, settings: Settings
) -> DataFrame:
    """Upsert feed health from new raw rows, keeping the latest reading per feed."""
    readings = load.read(tables.FEED_HEALTH).unionByName(
        health.build_health_readings(raw_rows, settings), allowMissingColumns=True
    )
    return load.replace(tables.FEED_HEALTH, health.get_latest_readings(readings))


def sample_line_history(
    load: LoadTransaction, observed_at: Column, settings: Settings
) -> None:
    """Upsert a sample of the stored board's line activity for the minute of ``observed_at``."""
    sample = history.board_sample(
        load.read(tables.BOARD), observed_at, get_board_reference_time(load, settings)
    )
    load.upsert(tables.LINE_HISTORY, sample)


def sample_feed_history(load: LoadTransaction, observed_at: Column) -> None:
    """Upsert a sample of each feed's stored health at the exact ``observed_at`` timestamp."""
    sample = load.read(tables.FEED_HEALTH).withColumn("observed_at", observed_at)
    load.upsert(tables.FEED_HISTORY, sample)


def append_and_read_affected_groups(
    load: LoadTransaction, table: tables.Table, df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Append ``df`` and return all stored rows in the affected groups for re-aggregation.

    A group must not span partitions, as only the partitions written to are read.
    """
    is_first_write = not load.folders(table)
    appended = load.append(table, df)
    if is_first_write:
        return appended
    affected_groups = broadcast_by_file_size(
        appended.select(*group_keys).distinct(), appended
    )
    return load.read(table, load.touched_partitions(table)).join(
        affected_groups, list(group_keys), "left_semi"
    )
