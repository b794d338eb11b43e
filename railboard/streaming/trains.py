"""Streaming train views: events, latest state, stale episodes, counts and last train per platform.

Reports can arrive hours late and must still be included, so these views cannot use a watermark.
Unbounded state is therefore stored in date-partitioned tables, and each micro-batch reads only the
partitions it affects. State bounded by the size of the rail network stays in Spark's state store.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railboard.functions.labels import NORMAL_SERVICE, display_line_code
from railboard.functions.times import (
    MINUTE,
    instant,
    period_start,
    add_seconds,
    seconds_between,
    utc_date,
)
from railboard.functions.validity import is_valid_position
from railboard.jobs import steps
from railboard.plans import envelopes, presence
from railboard.plans.events import extract_envelope_records
from railboard.plans.movement import is_at_station
from railboard.plans.network import match_circuits
from railboard.plans.service import PLATFORM
from railboard.settings import STALE_AFTER_SECONDS
from railboard.sources.store import LoadTransaction, Snapshot, Store
from railboard.streaming.sink import (
    Trigger,
    cached,
    start_loading,
    with_state_partitions,
)
from railboard.tables import PartitionColumn, Table, partition_by_date

# Reports are pre-aggregated to one row per platform, so a few state store partitions are enough.
_PLATFORM_STATE_PARTITIONS = 4

LINE_MINUTE_TRAINS = Table(
    "silver_line_minute_trains",
    {
        "window_start": "timestamp",
        "line_code": "string",
        "train_id": "string",
        "in_service": "boolean",
        "last_seen_at": "timestamp",
    },
    partition_by=(partition_by_date("window_date", "window_start"),),
)
LINE_MINUTE_COUNTS = Table(
    "gold_line_minute_counts",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "line_code": "string",
        "trains": "bigint",
        "passenger_trains": "bigint",
        "last_seen_at": "timestamp",
    },
    key=("window_start", "line_code"),
    partition_by=LINE_MINUTE_TRAINS.partition_by,
)
# Partitioned by recovery date. Spans with no recovery yet go in "open", which sorts after any date.
PRESENCE_SPANS = Table(
    "silver_presence_spans",
    {
        "train_id": "string",
        "first_seen_at": "timestamp",
        "last_seen_at": "timestamp",
        "report_id": "bigint",
        "line_code": "string",
        "circuit_id": "bigint",
        "recovered_at": "timestamp",
    },
    partition_by=(
        PartitionColumn(
            "recovered_on",
            "string",
            lambda: F.coalesce(utc_date("recovered_at").cast("string"), F.lit("open")),
        ),
    ),
)
PLATFORM_CALLS = Table(
    "gold_platform_last_train",
    {
        "line_code": "string",
        "track_num": "int",
        "station_code": "string",
        "train_id": "string",
        "destination_station_code": "string",
        "last_train_at": "timestamp",
    },
    key=PLATFORM,
)


def start_event_stream(
    messages: DataFrame,
    store: Store,
    checkpoint: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Load only events from train messages, dropping duplicates however late they arrive."""

    def load_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        parsed_df = envelopes.parse_position_envelopes(batch_df)
        with cached(
            extract_envelope_records(envelopes.filter_accepted_messages(parsed_df))
        ) as records_df:
            steps.add_events(load, records_df)

    return start_loading(messages, store, "events", load_batch, checkpoint, trigger)


def start_latest_state(
    reports: DataFrame,
    store: Store,
    checkpoint: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain the latest valid event for each train from a stream of typed reports.

    Events are also stored, since the history is needed to tell new reports from late duplicates.
    """

    def load_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        steps.update_latest_events(load, steps.add_events(load, batch_df))

    return start_loading(
        reports, store, "latest_state", load_batch, checkpoint, trigger
    )


def start_line_minute_counts(
    reports: DataFrame,
    store: Store,
    checkpoint: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain exact distinct train counts per line in one-minute event-time windows."""
    return start_loading(
        reports,
        store,
        "line_minute_counts",
        _load_line_minute_counts,
        checkpoint,
        trigger,
    )


def _load_line_minute_counts(load: LoadTransaction, reports: DataFrame) -> None:
    key_cols = list(LINE_MINUTE_COUNTS.key)
    train_minutes_df = (
        reports.filter(is_valid_position())
        .groupBy(
            period_start("fetched_at", MINUTE).alias("window_start"),
            display_line_code().alias("line_code"),
            "train_id",
        )
        .agg(
            F.max(F.col("service_type").eqNullSafe(NORMAL_SERVICE)).alias("in_service"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    counts_df = (
        steps.append_and_read_affected_groups(
            load, LINE_MINUTE_TRAINS, train_minutes_df, key_cols
        )
        .groupBy(*key_cols, "train_id")
        .agg(
            F.max("in_service").alias("in_service"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .groupBy(*key_cols)
        .agg(
            add_seconds("window_start", MINUTE).alias("window_end"),
            F.count("*").alias("trains"),
            F.count_if("in_service").alias("passenger_trains"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    load.upsert(LINE_MINUTE_COUNTS, counts_df)


def start_stale_episodes(
    reports: DataFrame,
    store: Store,
    stale_after_seconds: int = STALE_AFTER_SECONDS,
    checkpoint: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Track when each train becomes stale and when it recovers. See ``read_stale_episodes``."""
    load_batch = partial(_load_presence, stale_after_seconds=stale_after_seconds)
    return start_loading(
        reports, store, "stale_episodes", load_batch, checkpoint, trigger
    )


def _load_presence(
    load: LoadTransaction, reports: DataFrame, stale_after_seconds: int
) -> None:
    """Merge a micro-batch into the presence spans, rewriting only the affected partitions.

    A report can shorten, split or cancel only stale episodes that had not ended by its event time.
    """
    min_date, max_micros = reports.agg(
        utc_date(F.min("fetched_at")).cast("string"), F.unix_micros(F.max("fetched_at"))
    ).first()
    if min_date is None:
        return
    load.advance_clock(max_micros)
    affected_partitions = {
        name
        for name in load.partitions(PRESENCE_SPANS)
        if name.partition("=")[2] >= min_date
    }
    new_spans_df = presence.sighting_spans(reports, stale_after_seconds)
    spans_df = (
        load.read(PRESENCE_SPANS, affected_partitions)
        .select(*new_spans_df.columns)
        .union(new_spans_df)
    )
    load.replace(
        PRESENCE_SPANS,
        presence.merged_spans(spans_df, stale_after_seconds),
        affected_partitions,
    )


def read_stale_episodes(
    store: Snapshot, stale_after_seconds: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Return stale episodes, including those still open as of the store's event-time clock."""
    as_of = instant(store.manifest.clock_micros)
    return presence.stale_episodes(
        store.read(PRESENCE_SPANS), as_of, stale_after_seconds
    )


def start_platform_view(
    reports: DataFrame,
    routes: DataFrame,
    store: Store,
    checkpoint: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Track the last train seen at each platform. See ``read_platform_view``.

    The state store holds one row per platform, plus a null-key row for all other reports so that
    they still advance the event-time clock. Routes are read as of query start, so restart the query
    after they change.
    """
    platform_key = F.when(is_valid_position() & is_at_station(), F.struct(*PLATFORM))
    visit = F.struct(
        F.col("fetched_at").alias("last_train_at"),
        F.bitwise_not("report_id").alias("precedence"),
        "train_id",
        "destination_station_code",
    )
    latest_visits_df = (
        match_circuits(reports, routes)
        .groupBy(platform_key.alias("platform"))
        .agg(F.max(visit).alias("call"))
    )

    def load_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        load.replace(PLATFORM_CALLS, batch_df.select("platform.*", "call.*"))

    state_df = with_state_partitions(latest_visits_df, _PLATFORM_STATE_PARTITIONS)
    return start_loading(
        state_df,
        store,
        "platforms",
        load_batch,
        checkpoint,
        trigger,
        output_mode="complete",
    )


def read_platform_view(store: Snapshot, routes: DataFrame) -> DataFrame:
    """Return every platform with its last train, if any, and the seconds since it was seen."""
    latest_visits_df = store.read(PLATFORM_CALLS)
    as_of = latest_visits_df.agg(F.max("last_train_at")).scalar()
    platforms_df = routes.filter(is_at_station()).select(*PLATFORM).distinct()
    return platforms_df.join(latest_visits_df, list(PLATFORM), "left").withColumn(
        "seconds_since", seconds_between("last_train_at", as_of)
    )
