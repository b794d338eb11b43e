"""Schemas for the four JSON feeds and their message envelope."""

from collections.abc import Iterable
from typing import NamedTuple

# HTTP status codes at or above this value indicate a failed response.
MIN_HTTP_ERROR_STATUS = 400
MESSAGE_VERSION = 1
# The ID the feed assigns to all unidentified trains.
PLACEHOLDER_TRAIN_ID = "000"


class Field(NamedTuple):
    """A mapping from a JSON record field to a table column."""

    member: str
    column: str
    data_type: str


class Feed(NamedTuple):
    """A feed whose response body is a JSON object with one array of records."""

    name: str
    list_name: str
    record_schema: str

    @property
    def body_schema(self) -> str:
        return f"{self.list_name} array<struct<{self.record_schema}>>"


# Field mappings for each feed. JSON field names match the source exactly.
TRAIN_FIELDS = (
    Field("TrainId", "train_id", "string"),
    Field("TrainNumber", "train_number", "string"),
    Field("LineCode", "line_code", "string"),
    Field("DirectionNum", "direction_num", "int"),
    Field("CircuitId", "circuit_id", "bigint"),
    Field("DestinationStationCode", "destination_station_code", "string"),
    Field("SecondsAtLocation", "seconds_at_location", "int"),
    Field("ServiceType", "service_type", "string"),
    Field("CarCount", "car_count", "int"),
)
STATION_FIELDS = (
    Field("Code", "station_code", "string"),
    Field("Name", "station_name", "string"),
    Field("Lat", "lat", "double"),
    Field("Lon", "lon", "double"),
    Field("LineCode1", "line_code_1", "string"),
    Field("LineCode2", "line_code_2", "string"),
    Field("LineCode3", "line_code_3", "string"),
    Field("LineCode4", "line_code_4", "string"),
    Field("StationTogether1", "station_together_1", "string"),
    Field("StationTogether2", "station_together_2", "string"),
)
LINE_FIELDS = (
    Field("LineCode", "line_code", "string"),
    Field("DisplayName", "display_name", "string"),
    Field("StartStationCode", "start_station_code", "string"),
    Field("EndStationCode", "end_station_code", "string"),
    Field("InternalDestination1", "internal_destination_1", "string"),
    Field("InternalDestination2", "internal_destination_2", "string"),
)
ROUTE_FIELDS = (
    Field("LineCode", "line_code", "string"),
    Field("TrackNum", "track_num", "int"),
)
CIRCUIT_FIELDS = (
    Field("SeqNum", "seq_num", "int"),
    Field("CircuitId", "circuit_id", "bigint"),
    Field("StationCode", "station_code", "string"),
)
CIRCUIT_LIST = "TrackCircuits"


def column_types(fields: Iterable[Field]) -> dict[str, str]:
    """Map each field's column name to its data type."""
    return {field.column: field.data_type for field in fields}


def select_expressions(struct_col: str, fields: Iterable[Field]) -> list[str]:
    """Build the select expressions that flatten a parsed record into table columns."""
    return [f"{struct_col}.{field.member} AS {field.column}" for field in fields]


def _schema_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.member} {field.data_type}" for field in fields)


POSITION_FEED = Feed("train_positions", "TrainPositions", _schema_ddl(TRAIN_FIELDS))
LINE_FEED = Feed("lines", "Lines", _schema_ddl(LINE_FIELDS))
STATION_FEED = Feed("stations", "Stations", _schema_ddl(STATION_FIELDS))
ROUTE_FEED = Feed(
    "standard_routes",
    "StandardRoutes",
    f"{_schema_ddl(ROUTE_FIELDS)}, {CIRCUIT_LIST} array<struct<{_schema_ddl(CIRCUIT_FIELDS)}>>",
)

REFERENCE_FEEDS = (LINE_FEED, STATION_FEED, ROUTE_FEED)
FEEDS = (POSITION_FEED, *REFERENCE_FEEDS)
REFERENCE_FEED_NAMES = tuple(feed.name for feed in REFERENCE_FEEDS)
FEED_NAMES = tuple(feed.name for feed in FEEDS)

# Source response metadata included in every envelope.
ENVELOPE_HEADER_SCHEMA = (
    "source_name string, endpoint string, request_params map<string, string>, fetched_at string, "
    "ingestion_batch_id string, response_status int, record_count int, content_hash string"
)
POSITION_ENVELOPE_SCHEMA = f"{ENVELOPE_HEADER_SCHEMA}, record_index int, record struct<{POSITION_FEED.record_schema}>"
