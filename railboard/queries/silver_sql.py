"""DuckDB SQL equivalents of the ``silver`` queries."""

from railboard.queries.raw_sql import (
    ACCEPTED_POSITION_MESSAGES,
    REJECTED_POSITION_MESSAGES,
)
from railboard.queries.sql_text import (
    EVENT_KEY_COLUMNS,
    IS_USABLE_RESPONSE,
    IS_VALID,
    explode_json_array,
    json_object_or_null,
)
from railboard.queries.workspace import CUTOVER

_VALIDITY = f"""{IS_VALID} AS is_valid,
    CASE WHEN coalesce(train_id, '') = '' THEN 'missing TrainId'
         WHEN circuit_id IS NULL THEN 'missing CircuitId' END AS validation_error"""

_EVENT_HASH = rf"""sha256(array_to_string([
    CASE WHEN unicode(c) > 65535
             THEN printf('\u%04x\u%04x', 55232 + (unicode(c) >> 10), 56320 + unicode(c) % 1024)
         WHEN unicode(c) > 126 THEN printf('\u%04x', unicode(c))
         WHEN length(c) > 1 THEN lower(c) ELSE c END
    FOR c IN regexp_extract_all(json_array({EVENT_KEY_COLUMNS}), '\\u....|\\?.')], ''))"""

_TRAIN_FIELDS = """item ->> 'TrainId' AS train_id, item ->> 'TrainNumber' AS train_number,
    item ->> 'LineCode' AS line_code, (item ->> 'DirectionNum')::INT AS direction_num,
    (item ->> 'CircuitId')::BIGINT AS circuit_id,
    item ->> 'DestinationStationCode' AS destination_station_code,
    (item ->> 'SecondsAtLocation')::INT AS seconds_at_location,
    item ->> 'ServiceType' AS service_type, (item ->> 'CarCount')::INT AS car_count"""


def _events_sql(records: str, dedup_order: str, lineage_columns: str = "") -> str:
    return f"""
    SELECT {_EVENT_HASH} AS event_hash, {lineage_columns} ingestion_batch_id,
           record_index, fetched_at, train_id, train_number, line_code, direction_num, circuit_id,
           destination_station_code, seconds_at_location, service_type, car_count, {_VALIDITY}
    FROM ({records})
    QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY_COLUMNS} ORDER BY {dedup_order}) = 1
    """


VALIDATE_POSITIONS = (
    f"SELECT report_id, train_id, circuit_id, {_VALIDITY} FROM position_reports"
)

POSITION_EVENTS_LOAD = _events_sql("FROM position_reports", "report_id", "report_id,")

POSITION_EVENTS_APPEND = _events_sql(
    f"SELECT *, if(loaded_at < '{CUTOVER}', 1, 2) AS load_number FROM position_reports",
    "load_number, report_id",
    "load_number, report_id,",
)

EVENT_HISTORY_ARCHIVE = f"""
SELECT fetch_date, if(fetch_date = max(fetch_date) OVER (), 'live', 'archive') AS tier,
       count(*) AS events, count(*) FILTER (is_valid) AS valid_events,
       count(DISTINCT train_id) FILTER (is_valid) AS trains,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date FROM ({POSITION_EVENTS_LOAD}))
GROUP BY fetch_date
"""

EVENTS_FROM_SNAPSHOTS = _events_sql(
    f"""
    SELECT ingestion_batch_id, place AS record_index, fetched_at, {_TRAIN_FIELDS}
    FROM position_responses, {explode_json_array(json_object_or_null("response_body"), "TrainPositions")}
    WHERE response_status < 400
    """,
    "record_index",
)

ENVELOPE_EVENTS = _events_sql(
    f"SELECT *, envelope -> 'record' AS item, {_TRAIN_FIELDS} FROM ({ACCEPTED_POSITION_MESSAGES})",
    "appended_at, partition_num, message_offset",
    "appended_at, partition_num, message_offset,",
)

EVENTS_REBUILD_FROM_BRONZE = f"""
SELECT DISTINCT ON (event_hash) * FROM (
    SELECT event_hash, 'response' AS shape, * EXCLUDE (event_hash) FROM ({EVENTS_FROM_SNAPSHOTS})
    UNION ALL
    SELECT event_hash, 'envelope',
           * EXCLUDE (event_hash, appended_at, partition_num, message_offset)
    FROM ({ENVELOPE_EVENTS})
) ORDER BY shape DESC
"""

# ``body`` is the JSON payload. ``age`` ranks each feed's snapshots by recency (1 is the latest).
USABLE_SNAPSHOTS = f"""
SELECT source_name, ingestion_batch_id AS source_batch_id, fetched_at,
       {json_object_or_null("response_body")} AS body,
       row_number() OVER (PARTITION BY source_name
                          ORDER BY fetched_at DESC, ingestion_batch_id DESC) AS age
FROM (SELECT DISTINCT * FROM reference_responses) WHERE {IS_USABLE_RESPONSE}
"""
LATEST_SNAPSHOTS = f"FROM ({USABLE_SNAPSHOTS}) WHERE age = 1"


def _station_records_sql(snapshots: str) -> str:
    return f"""
    SELECT item ->> 'Code' AS station_code, item ->> 'Name' AS station_name,
           (item ->> 'Lat')::DOUBLE AS lat, (item ->> 'Lon')::DOUBLE AS lon,
           item ->> 'LineCode1' AS line_code_1, item ->> 'LineCode2' AS line_code_2,
           item ->> 'LineCode3' AS line_code_3, item ->> 'LineCode4' AS line_code_4,
           item ->> 'StationTogether1' AS station_together_1,
           item ->> 'StationTogether2' AS station_together_2,
           source_batch_id, fetched_at, age, place
    FROM ({snapshots}), {explode_json_array("body", "Stations")} WHERE source_name = 'stations'
    """


def _line_records_sql(snapshots: str) -> str:
    return f"""
    SELECT item ->> 'LineCode' AS line_code, item ->> 'DisplayName' AS display_name,
           item ->> 'StartStationCode' AS start_station_code,
           item ->> 'EndStationCode' AS end_station_code,
           item ->> 'InternalDestination1' AS internal_destination_1,
           item ->> 'InternalDestination2' AS internal_destination_2,
           source_batch_id, fetched_at, age, place
    FROM ({snapshots}), {explode_json_array("body", "Lines")} WHERE source_name = 'lines'
    """


def _route_records_sql(snapshots: str) -> str:
    return f"""
    SELECT line_code, track_num, (item ->> 'SeqNum')::INT AS seq_num,
           (item ->> 'CircuitId')::BIGINT AS circuit_id, item ->> 'StationCode' AS station_code,
           source_batch_id, age, route_place, place
    FROM (SELECT item ->> 'LineCode' AS line_code, (item ->> 'TrackNum')::INT AS track_num,
                 source_batch_id, age, item AS route, place AS route_place
          FROM ({snapshots}), {explode_json_array("body", "StandardRoutes")}
          WHERE source_name = 'standard_routes'), {explode_json_array("route", "TrackCircuits")}
    """


def _upsert_sql(table: str, key: str, records: str) -> str:
    return f"""
    SELECT DISTINCT ON ({key}) * EXCLUDE (loaded_at, fetched_at, age, place)
    FROM (FROM {table} UNION ALL BY NAME FROM ({records}) WHERE {key} IS NOT NULL)
    ORDER BY age NULLS LAST, place DESC
    """


def upsert_stations_sql(snapshots: str) -> str:
    """Build SQL that returns ``rail_stations`` with the snapshot records upserted."""
    named_stations = (
        f"FROM ({_station_records_sql(snapshots)}) WHERE station_name IS NOT NULL"
    )
    return _upsert_sql("rail_stations", "station_code", named_stations)


def upsert_lines_sql(snapshots: str) -> str:
    """Build SQL that returns ``rail_lines`` with the snapshot records upserted."""
    return _upsert_sql("rail_lines", "line_code", _line_records_sql(snapshots))


def snapshot_routes_sql(snapshots: str) -> str:
    """Build SQL that returns the valid, deduplicated route circuits of each snapshot."""
    return f"""
    SELECT DISTINCT ON (age, line_code, track_num, seq_num, circuit_id)
           * EXCLUDE (age, route_place, place)
    FROM ({_route_records_sql(snapshots)})
    WHERE line_code IS NOT NULL AND track_num IS NOT NULL
      AND seq_num IS NOT NULL AND circuit_id IS NOT NULL
    ORDER BY route_place DESC, place DESC
    """


def replace_routes_sql(snapshots: str) -> str:
    """Build SQL for the latest snapshot's routes, or ``route_circuits`` if no snapshot exists."""
    latest_snapshot = (
        f"FROM ({snapshots}) WHERE source_name = 'standard_routes' AND age = 1"
    )
    return f"""
    SELECT * FROM ({snapshot_routes_sql(latest_snapshot)})
    UNION ALL SELECT * EXCLUDE (loaded_at) FROM route_circuits WHERE NOT EXISTS ({latest_snapshot})
    """


STATION_DIMENSION_UPSERT = upsert_stations_sql(LATEST_SNAPSHOTS)
LINE_DIMENSION_UPSERT = upsert_lines_sql(LATEST_SNAPSHOTS)
ROUTE_CIRCUITS_REPLACE = replace_routes_sql(LATEST_SNAPSHOTS)

_ROUTE_KEY = "line_code, track_num, seq_num, circuit_id"

DIMENSION_LOAD_LINEAGE = f"""
WITH clock AS (SELECT max(fetched_at) AS now FROM reference_responses), refreshed AS (
    SELECT 'lines' AS feed, line_code AS row_ref, source_batch_id
    FROM ({_line_records_sql(LATEST_SNAPSHOTS)}) WHERE line_code IS NOT NULL
    UNION SELECT 'stations', station_code, source_batch_id
    FROM ({_station_records_sql(LATEST_SNAPSHOTS)})
    WHERE station_code IS NOT NULL AND station_name IS NOT NULL
    UNION SELECT 'standard_routes', concat_ws(':', {_ROUTE_KEY}), source_batch_id
    FROM ({snapshot_routes_sql(LATEST_SNAPSHOTS)})
), imported AS (
    SELECT 'lines' AS feed, line_code AS row_ref, source_batch_id, loaded_at FROM rail_lines
    UNION ALL SELECT 'stations', station_code, source_batch_id, loaded_at FROM rail_stations
    UNION ALL SELECT 'standard_routes', concat_ws(':', {_ROUTE_KEY}), source_batch_id, loaded_at
    FROM route_circuits WHERE 'standard_routes' NOT IN (SELECT source_name {LATEST_SNAPSHOTS})
)
SELECT s.*, (SELECT min(fetched_at) FROM reference_responses r
             WHERE r.source_name = feed AND r.ingestion_batch_id = source_batch_id)
           AS source_fetched_at,
       coalesce(loaded_at < now - INTERVAL 24 HOUR, false) AS is_overdue
FROM (SELECT refreshed.*, now AS loaded_at FROM refreshed, clock
      UNION ALL FROM imported ANTI JOIN refreshed USING (feed, row_ref)) s, clock
"""

DEAD_LETTER_REDRIVE = f"""
WITH letters AS MATERIALIZED ({REJECTED_POSITION_MESSAGES}), donors AS (
    SELECT DISTINCT ON (ingestion_batch_id) ingestion_batch_id, fetched_at AS donated_at
    FROM ({ACCEPTED_POSITION_MESSAGES}) ORDER BY appended_at, partition_num, message_offset
), repaired AS (
    SELECT partition_num, message_offset, {_EVENT_HASH} AS event_hash, donated_at, train_id,
           {IS_VALID} AS is_valid, row_number() OVER (
               PARTITION BY {EVENT_KEY_COLUMNS} ORDER BY appended_at, partition_num, message_offset) AS copy
    FROM (SELECT *, envelope -> 'record' AS item, {_TRAIN_FIELDS}
          FROM letters JOIN donors USING (ingestion_batch_id))
)
SELECT partition_num, message_offset, reason,
       CASE WHEN event_hash IS NULL THEN 'unrepairable'
            WHEN copy > 1 OR event_hash IN (SELECT event_hash FROM ({ENVELOPE_EVENTS}))
                THEN 'duplicate' ELSE 'recovered' END AS outcome,
       event_hash, donated_at AS fetched_at, train_id, is_valid
FROM letters LEFT JOIN repaired USING (partition_num, message_offset)
"""

STATION_CHANGE_HISTORY = f"""
WITH records AS (
    SELECT DISTINCT ON (age, station_code) * FROM ({_station_records_sql(USABLE_SNAPSHOTS)})
    WHERE station_code IS NOT NULL AND station_name IS NOT NULL ORDER BY place DESC
), changes AS (
    SELECT * FROM records WINDOW w AS (PARTITION BY station_code ORDER BY age DESC)
    QUALIFY lag(station_name) OVER w IS DISTINCT FROM station_name
         OR lag(lat) OVER w IS DISTINCT FROM lat OR lag(lon) OVER w IS DISTINCT FROM lon
)
SELECT station_code, (row_number() OVER w)::INT AS version, station_name, lat, lon,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY station_code ORDER BY age DESC)
"""

CONSTRAINT_AUDIT = f"""
SELECT 'train_positions' AS feed, 'duplicate_key' AS rule, report_id::VARCHAR AS row_ref
FROM position_reports QUALIFY report_id > min(report_id) OVER (PARTITION BY {EVENT_KEY_COLUMNS})
UNION ALL
SELECT 'stations', 'null_required', concat_ws(':', source_batch_id, place)
FROM ({_station_records_sql(USABLE_SNAPSHOTS)}) WHERE station_code IS NULL OR station_name IS NULL
UNION ALL
SELECT 'lines', 'null_required', concat_ws(':', source_batch_id, place)
FROM ({_line_records_sql(USABLE_SNAPSHOTS)}) WHERE line_code IS NULL
UNION ALL
SELECT 'standard_routes', 'null_required', concat_ws(':', source_batch_id, route_place, place)
FROM ({_route_records_sql(USABLE_SNAPSHOTS)})
WHERE line_code IS NULL OR track_num IS NULL OR seq_num IS NULL OR circuit_id IS NULL
UNION ALL
SELECT feed, 'missing_source', row_ref FROM (
    SELECT 'stations' AS feed, station_code AS row_ref, source_batch_id FROM rail_stations
    UNION ALL SELECT 'lines', line_code, source_batch_id FROM rail_lines
    UNION ALL SELECT 'standard_routes', concat_ws(':', line_code, track_num, seq_num, circuit_id),
                     source_batch_id FROM route_circuits
) WHERE NOT EXISTS (
    FROM reference_responses WHERE source_name = feed AND ingestion_batch_id = source_batch_id)
"""
