"""DuckDB batch queries equivalent to the final results of ``streams``."""

from railboard.queries.board_sql import (
    LATEST_EVENT_PER_TRAIN,
    REPORT_CLOCK,
    train_board_sql,
    latest_events_sql,
)
from railboard.queries.history_sql import sampled_history_sql
from railboard.queries.raw_sql import ACCEPTED_POSITION_MESSAGES, opened
from railboard.queries.route_sql import match_circuits_sql
from railboard.queries.silver_sql import (
    ENVELOPE_EVENTS,
    EVENTS_FROM_SNAPSHOTS,
    USABLE_SNAPSHOTS,
)
from railboard.queries.sql_text import (
    DISPLAY_LINE,
    EVENT_KEY_COLUMNS,
    IS_VALID,
    seconds_between,
    floor_timestamp,
)

_LATEST_ARRIVAL_ORDER = "appended_at DESC, partition_num DESC, message_offset DESC"
_LATEST_MESSAGE_ORDER = """fetched_at DESC, ingestion_batch_id DESC, topic DESC, partition_num DESC,
    message_offset DESC"""
_ARRIVAL_HOUR = floor_timestamp("appended_at", 3600)

POSITION_STREAM = train_board_sql(
    latest_events_sql(ENVELOPE_EVENTS, f", {_LATEST_ARRIVAL_ORDER}"),
    f"SELECT max(fetched_at) FROM ({ACCEPTED_POSITION_MESSAGES})",
)

_HOURLY_BATCHES = f"""
SELECT *, max(observed_at) OVER (ORDER BY taken_at) AS refreshed_at
FROM (SELECT {_ARRIVAL_HOUR} AS taken_at, max(fetched_at) AS observed_at
      FROM ({ACCEPTED_POSITION_MESSAGES}) GROUP BY 1)
"""

POSITION_STREAM_LINE_HISTORY = sampled_history_sql(
    f"SELECT *, {_ARRIVAL_HOUR} AS known_at FROM ({ENVELOPE_EVENTS})",
    _HOURLY_BATCHES,
    _LATEST_ARRIVAL_ORDER,
)

POSITION_STREAM_FEED_HISTORY = f"""
SELECT DISTINCT ON (observed_at) 'rail_train_positions' AS source_name, observed_at,
       1 AS latest_record_count, response_status AS latest_response_status,
       content_hash AS latest_content_hash
FROM ({_HOURLY_BATCHES}) JOIN ({ACCEPTED_POSITION_MESSAGES}) ON {_ARRIVAL_HOUR} <= taken_at
ORDER BY taken_at DESC, {_LATEST_MESSAGE_ORDER}
"""

_STREAMED_SNAPSHOTS = f"""
SELECT source_name, ingestion_batch_id AS source_batch_id, fetched_at,
       envelope -> 'response_body' AS body,
       row_number() OVER (PARTITION BY source_name ORDER BY {_LATEST_MESSAGE_ORDER}) AS age
FROM ({opened("reference_messages")})
WHERE json_type(envelope, '$.response_body') = 'OBJECT' AND response_status < 400
  AND endpoint IS NOT NULL AND ingestion_batch_id IS NOT NULL AND fetched_at IS NOT NULL
"""

REFERENCE_STREAM = train_board_sql(
    LATEST_EVENT_PER_TRAIN, REPORT_CLOCK, _STREAMED_SNAPSHOTS
)

STREAMING_PATH_END_TO_END = train_board_sql(
    latest_events_sql(EVENTS_FROM_SNAPSHOTS),
    f"SELECT max(fetched_at) FROM ({EVENTS_FROM_SNAPSHOTS})",
    USABLE_SNAPSHOTS,
)

STREAM_EVENT_DEDUP = f"SELECT * EXCLUDE (appended_at) FROM ({ENVELOPE_EVENTS})"

STREAM_LINE_MINUTE_COUNTS = f"""
SELECT {floor_timestamp("fetched_at", 60)} AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       {DISPLAY_LINE} AS line_code, count(DISTINCT train_id) AS trains,
       count(DISTINCT train_id) FILTER (service_type = 'Normal') AS passenger_trains,
       max(fetched_at) AS last_seen_at
FROM position_reports WHERE {IS_VALID} GROUP BY 1, 3
"""

STREAM_STATION_LAST_TRAIN = f"""
SELECT line_code, track_num, station_code, train_id, destination_station_code,
       fetched_at AS last_train_at, {seconds_between("fetched_at", f"({REPORT_CLOCK})")} AS seconds_since
FROM (SELECT DISTINCT line_code, track_num, station_code FROM route_circuits
      WHERE station_code <> '')
LEFT JOIN (SELECT DISTINCT ON (line_code, track_num, station_code) *
           FROM ({match_circuits_sql("FROM position_reports")}) WHERE {IS_VALID}
           ORDER BY fetched_at DESC, report_id) USING (line_code, track_num, station_code)
"""

STREAM_QUALITY_ALERTS = f"""
WITH periods AS (
    SELECT {floor_timestamp("loaded_at", 60)} - to_minutes(back) AS window_start, count(*) AS reports,
           count(*) FILTER (NOT {IS_VALID}) AS invalid_rate,
           count(*) - count(DISTINCT row({EVENT_KEY_COLUMNS})) AS duplicate_rate,
           count(*) FILTER ({seconds_between("fetched_at", "loaded_at")} > 45) AS late_rate
    FROM (SELECT *, unnest(range(5)) AS back FROM position_reports) GROUP BY 1
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, metric, reports, affected,
       affected / reports AS rate
FROM periods UNPIVOT (affected FOR metric IN (invalid_rate, duplicate_rate, late_rate))
WHERE rate > if(metric = 'late_rate', 0.10, 0.05)
"""

STREAM_POLL_COMPLETENESS = f"""
SELECT ingestion_batch_id, min(fetched_at) AS fetched_at, count(*) AS messages, expected_records,
       (count(DISTINCT record_index) FILTER (awaited))::INT AS received_records,
       received_records >= expected_records AS is_complete,
       if(is_complete, max(arrived_at) FILTER (awaited), NULL) AS completed_at
FROM (SELECT *, coalesce(max(record_count) OVER (PARTITION BY ingestion_batch_id), 0)
                    AS expected_records,
             record_index BETWEEN 0 AND expected_records - 1 AS awaited,
             min(appended_at) OVER (PARTITION BY ingestion_batch_id, record_index) AS arrived_at
      FROM ({ACCEPTED_POSITION_MESSAGES}))
GROUP BY ingestion_batch_id, expected_records
"""
