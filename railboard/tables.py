"""Table definitions for the raw (bronze), typed (silver) and serving (gold) layers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from railboard import feeds
from railboard.feeds import column_types
from railboard.functions.times import utc_date, utc_month
from railboard.functions.validity import response_outcome


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


class PartitionColumn(NamedTuple):
    """A column derived at write time that determines a row's partition directory."""

    name: str
    data_type: str
    value: Callable[[], Column]


def partition_by_date(name: str, timestamp_col: str) -> PartitionColumn:
    """Partition by the UTC date of a timestamp column."""
    return PartitionColumn(name, "date", lambda: utc_date(timestamp_col))


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a table.

    Attributes:
        columns: Names and types of the columns that every writer supplies.
        lineage: Metadata columns recording where and when a row was ingested. A load populates
            ``load_number``, ``loaded_at`` and ``refreshed_at`` if missing. Others may be left null.
        key: The upsert key columns. They determine the partition.
        partition_by: The partition columns, outermost first.
        lookup_by: A column to write Bloom filters for, enabling data skipping on scans.
    """

    name: str
    columns: Mapping[str, str]
    lineage: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    partition_by: tuple[PartitionColumn, ...] = ()
    lookup_by: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        partition_types = {
            partition.name: partition.data_type for partition in self.partition_by
        }
        return {**self.columns, **self.lineage, **partition_types}


MESSAGE_OFFSET_COLUMNS = {
    "topic": "string",
    "partition_num": "int",
    "message_offset": "bigint",
}
MESSAGE_ARRIVAL_COLUMNS = {**MESSAGE_OFFSET_COLUMNS, "appended_at": "timestamp"}
MESSAGE_COLUMNS = {
    **MESSAGE_ARRIVAL_COLUMNS,
    "message_key": "string",
    "message_value": "string",
}
RESPONSE_COLUMNS = {
    "ingestion_batch_id": "string",
    "source_name": "string",
    "endpoint": "string",
    "request_params": "string",
    "fetched_at": "timestamp",
    "response_status": "int",
    "response_body": "string",
}
RECORD_COLUMNS = {
    "ingestion_batch_id": "string",
    "record_index": "int",
    "fetched_at": "timestamp",
    **column_types(feeds.TRAIN_FIELDS),
}
ACTIVITY_COUNT_COLUMNS = (
    "active_trains",
    "stale_trains",
    "location_unavailable_trains",
    "normal_service_trains",
    "no_passenger_trains",
)

_LOAD_LINEAGE = {"load_number": "int"}
_SNAPSHOT_LINEAGE = {"fetched_at": "timestamp", **MESSAGE_OFFSET_COLUMNS}
_DIMENSION_LINEAGE = {**_SNAPSHOT_LINEAGE, "loaded_at": "timestamp"}
_FEED_STATE_COLUMNS = {
    "latest_record_count": "int",
    "latest_response_status": "int",
    "latest_content_hash": "string",
}


def _feed_partition_value() -> Column:
    """Map unknown source names to "other" so that untrusted input never ends up in a path."""
    source_name = F.col("source_name")
    return F.when(source_name.isin(*feeds.FEED_NAMES), source_name).otherwise("other")


_BY_FEED = PartitionColumn("feed", "string", _feed_partition_value)
_BY_FETCH_MONTH = PartitionColumn(
    "fetch_month", "string", lambda: utc_month("fetched_at")
)
_BY_FETCH_DATE = partition_by_date("fetch_date", "fetched_at")

# Only the partition of usable responses is loaded into silver.
SCREENED_RESPONSES = Table(
    "landing_screened_responses",
    RESPONSE_COLUMNS,
    partition_by=(PartitionColumn("outcome", "string", response_outcome),),
)
BRONZE = Table(
    "bronze_feed_log",
    {
        "source_name": "string",
        "ingestion_batch_id": "string",
        "fetched_at": "timestamp",
        "response_status": "int",
        "request_url": "string",
        "request_params": "string",
        "response_body": "string",
        "record_count": "int",
        "content_hash": "string",
    },
    lineage={**MESSAGE_ARRIVAL_COLUMNS, **_LOAD_LINEAGE},
    partition_by=(_BY_FEED, _BY_FETCH_MONTH),
)
BRONZE_REPORTS = Table(
    "bronze_position_reports",
    {"report_id": "bigint", "loaded_at": "timestamp", **RECORD_COLUMNS},
    lineage=_LOAD_LINEAGE,
    partition_by=(_BY_FETCH_MONTH,),
)
DEAD_LETTERS = Table(
    "bronze_dead_letters",
    {**MESSAGE_COLUMNS, "reason": "string", "field": "string"},
    lineage=_LOAD_LINEAGE,
)
REDRIVE_OUTCOMES = Table(
    "bronze_redrive_outcomes",
    {
        **MESSAGE_OFFSET_COLUMNS,
        "reason": "string",
        "outcome": "string",
        "event_hash": "string",
        "fetched_at": "timestamp",
        "train_id": "string",
        "is_valid": "boolean",
    },
    key=tuple(MESSAGE_OFFSET_COLUMNS),
)
REJECTED_RECORDS = Table(
    "bronze_rejected_records",
    {
        "source_name": "string",
        "source_batch_id": "string",
        "record_position": "array<int>",
        "record": "string",
    },
    key=("source_name", "source_batch_id", "record_position"),
)

EVENTS = Table(
    "silver_train_position_events",
    {
        "event_hash": "string",
        **RECORD_COLUMNS,
        "is_valid": "boolean",
        "validation_error": "string",
    },
    lineage={
        "report_id": "bigint",
        **MESSAGE_ARRIVAL_COLUMNS,
        **_LOAD_LINEAGE,
        "loaded_at": "timestamp",
    },
    partition_by=(_BY_FETCH_DATE,),
)
EVENT_ARCHIVE = Table(
    "silver_event_archive",
    EVENTS.columns,
    EVENTS.lineage,
    partition_by=EVENTS.partition_by,
)
LATEST_EVENTS = Table(
    "silver_latest_events", RECORD_COLUMNS, EVENTS.lineage, key=("train_id",)
)
POLL_INDEX = Table(
    "silver_poll_index",
    {
        "ingestion_batch_id": "string",
        "fetch_date": "date",
        "first_fetched_at": "timestamp",
        "last_fetched_at": "timestamp",
        "poll_bucket": "int",
    },
    lookup_by="poll_bucket",
)
# Usable position responses that have been ingested but not yet parsed into events.
POLL_BACKLOG = Table(
    "silver_poll_backlog", {"ingestion_batch_id": "string", "fetched_at": "timestamp"}
)
STATIONS = Table(
    "silver_station_reference",
    {**column_types(feeds.STATION_FIELDS), "source_batch_id": "string"},
    lineage=_DIMENSION_LINEAGE,
    key=("station_code",),
)
LINES = Table(
    "silver_line_reference",
    {**column_types(feeds.LINE_FIELDS), "source_batch_id": "string"},
    lineage=_DIMENSION_LINEAGE,
    key=("line_code",),
)
ROUTES = Table(
    "silver_route_circuits",
    {
        **column_types(feeds.ROUTE_FIELDS + feeds.CIRCUIT_FIELDS),
        "source_batch_id": "string",
    },
    lineage=_DIMENSION_LINEAGE,
    key=("line_code", "track_num", "seq_num", "circuit_id"),
)

BOARD = Table(
    "gold_current_train_board",
    {
        "train_id": "string",
        "train_number": "string",
        "line_code": "string",
        "line_name": "string",
        "current_location": "string",
        "current_station_code": "string",
        "current_station_name": "string",
        "next_station_code": "string",
        "next_station_name": "string",
        "origin_station_code": "string",
        "origin_station_name": "string",
        "destination_station_code": "string",
        "destination_station_name": "string",
        "direction_num": "int",
        "direction_label": "string",
        "car_count": "int",
        "service_status": "string",
        "seconds_at_location": "int",
        "last_seen_at": "timestamp",
        "refreshed_at": "timestamp",
        "freshness_status": "string",
    },
    key=("train_id",),
)
FEED_HEALTH = Table(
    "gold_feed_health",
    {
        "source_name": "string",
        "last_successful_fetch_at": "timestamp",
        **_FEED_STATE_COLUMNS,
    },
    lineage={
        "refreshed_at": "timestamp",
        "ingestion_batch_id": "string",
        **_SNAPSHOT_LINEAGE,
    },
    key=("source_name",),
)
LINE_HISTORY = Table(
    "gold_line_activity_history",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "line_code": "string",
        "line_name": "string",
        **dict.fromkeys(ACTIVITY_COUNT_COLUMNS, "int"),
        "refreshed_at": "timestamp",
    },
    key=("window_start", "line_code"),
    partition_by=(partition_by_date("window_date", "window_start"),),
)
FEED_HISTORY = Table(
    "gold_feed_health_history",
    {"source_name": "string", "observed_at": "timestamp", **_FEED_STATE_COLUMNS},
    lineage={"refreshed_at": "timestamp"},
    key=("source_name", "observed_at"),
    partition_by=(partition_by_date("observed_date", "observed_at"),),
)
STALE_ALERTS = Table(
    "gold_stale_train_alerts",
    {
        "window_start": "timestamp",
        "line_code": "string",
        "stale_trains": "bigint",
        "first_stale_at": "timestamp",
    },
    key=("window_start", "line_code"),
    partition_by=LINE_HISTORY.partition_by,
)
TRAIN_SKETCHES = Table(
    "gold_train_sketches",
    {
        "line_code": "string",
        "hour_start": "timestamp",
        "reports": "bigint",
        "train_sketch": "binary",
    },
    key=("line_code", "hour_start"),
)
SCORECARD = Table(
    "gold_daily_line_scorecard",
    {
        "service_date": "date",
        "line_code": "string",
        "trains": "bigint",
        "placed_share": "double",
        "trips": "bigint",
        "visits": "bigint",
        "held_visits": "bigint",
        "headway_p50_seconds": "double",
        "headway_p95_seconds": "double",
        "stale_episodes": "bigint",
    },
    key=("service_date", "line_code"),
    partition_by=(
        PartitionColumn("service_date", "date", lambda: F.col("service_date")),
    ),
)
SCORED_REPORTS = Table(
    "silver_scored_reports",
    {"report_id": "bigint", **RECORD_COLUMNS},
    partition_by=(_BY_FETCH_DATE,),
)
SCORED_ARRIVALS = Table(
    "silver_scored_arrivals",
    {
        "line_code": "string",
        "track_num": "int",
        "station_code": "string",
        "arrived_at": "timestamp",
        "train_id": "string",
        "occupied_until": "timestamp",
    },
    partition_by=(partition_by_date("service_date", "arrived_at"),),
)

CORE_TABLES = (
    BRONZE,
    BRONZE_REPORTS,
    DEAD_LETTERS,
    REDRIVE_OUTCOMES,
    REJECTED_RECORDS,
    EVENTS,
    EVENT_ARCHIVE,
    POLL_INDEX,
    POLL_BACKLOG,
    LATEST_EVENTS,
    STATIONS,
    LINES,
    ROUTES,
    BOARD,
    FEED_HEALTH,
    LINE_HISTORY,
    FEED_HISTORY,
    STALE_ALERTS,
    TRAIN_SKETCHES,
    SCORECARD,
)
