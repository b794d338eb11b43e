"""DuckDB reference SQL for the ``board`` queries."""

from railboard import tables
from railboard.queries import silver_sql
from railboard.queries.route_sql import journey_labels_sql, position_location_sql
from railboard.queries.silver_sql import EVENTS_FROM_SNAPSHOTS, POSITION_EVENTS_LOAD
from railboard.queries.sql_text import IS_USABLE_RESPONSE, seconds_between

REPORT_CLOCK = "SELECT max(fetched_at) FROM position_reports"

ACTIVITY_MEASURES = """max(line_name) AS line_name, count(*)::INT AS active_trains,
    (count(*) FILTER (freshness_status = 'stale'))::INT AS stale_trains,
    (count(*) FILTER (current_location = 'Location unavailable'))::INT
        AS location_unavailable_trains,
    (count(*) FILTER (service_status = 'Normal'))::INT AS normal_service_trains,
    (count(*) FILTER (service_status = 'NoPassengers'))::INT AS no_passenger_trains"""

_AGE = seconds_between("fetched_at", "refreshed_at")
FRESHNESS = f"if({_AGE} > 45, 'stale', 'fresh') AS freshness_status"
NEWEST_FIRST = "fetched_at DESC, ingestion_batch_id DESC, record_index DESC NULLS LAST"


def latest_events_sql(events: str, tiebreakers: str = "") -> str:
    """Build SQL for each train's latest valid event. ``tiebreakers`` is appended to the ORDER BY."""
    return f"""
    SELECT DISTINCT ON (train_id) * FROM ({events}) WHERE is_valid ORDER BY {NEWEST_FIRST} {tiebreakers}
    """


def train_board_sql(
    latest_events: str, clock: str, snapshots: str | None = None
) -> str:
    """Build SQL for the board, enriched from the dimension tables after applying any snapshots."""
    lines = "FROM rail_lines"
    stations = "FROM rail_stations"
    routes = "FROM route_circuits"
    if snapshots:
        lines = silver_sql.upsert_lines_sql(snapshots)
        stations = silver_sql.upsert_stations_sql(snapshots)
        routes = silver_sql.replace_routes_sql(snapshots)
    located_events = position_location_sql(
        "FROM newest", "FROM routes", "FROM stations"
    )
    return f"""
    WITH newest AS MATERIALIZED ({latest_events}), lines AS MATERIALIZED ({lines}),
         stations AS MATERIALIZED ({stations}), routes AS MATERIALIZED ({routes})
    SELECT {", ".join(tables.BOARD.columns)} FROM (
        SELECT *, service_type AS service_status, fetched_at AS last_seen_at, {FRESHNESS}
        FROM (SELECT *, ({clock}) AS refreshed_at
              FROM ({journey_labels_sql(located_events, "FROM lines", "FROM stations")})))
    """


LATEST_EVENT_PER_TRAIN = f"""
SELECT train_id, report_id, ingestion_batch_id, fetched_at, train_number, line_code, direction_num,
       circuit_id, destination_station_code, seconds_at_location, service_type, car_count
FROM ({latest_events_sql(POSITION_EVENTS_LOAD, ", report_id DESC")})
"""

CURRENT_TRAIN_BOARD = train_board_sql(LATEST_EVENT_PER_TRAIN, REPORT_CLOCK)

BATCH_REFRESH = train_board_sql(
    latest_events_sql(EVENTS_FROM_SNAPSHOTS),
    "SELECT max(fetched_at) FROM position_responses",
    silver_sql.LATEST_SNAPSHOTS,
)

_LATEST_POLL = f"""
FROM position_responses WHERE {IS_USABLE_RESPONSE} ORDER BY fetched_at DESC, ingestion_batch_id DESC LIMIT 1
"""
_EVENTS_AFTER_POLL = f"""
FROM ({POSITION_EVENTS_LOAD})
UNION ALL BY NAME
FROM ({EVENTS_FROM_SNAPSHOTS}) SEMI JOIN ({_LATEST_POLL}) USING (ingestion_batch_id)
ANTI JOIN ({POSITION_EVENTS_LOAD}) USING (event_hash)
"""
BATCH_POLL_ONCE = train_board_sql(
    latest_events_sql(_EVENTS_AFTER_POLL, ", report_id DESC NULLS FIRST"),
    f"SELECT greatest(max(fetched_at), ({REPORT_CLOCK})) FROM ({_LATEST_POLL})",
)

BOARD_LISTING = f"""
SELECT row_number() OVER (ORDER BY line_code, direction_num NULLS LAST, train_number NULLS LAST,
                          train_id) AS list_position, *
FROM ({CURRENT_TRAIN_BOARD})
"""

BOARD_FOR_LINE = f"""
SELECT line_code, train_number, train_id, current_location, next_station_name, origin_station_name,
       destination_station_name, direction_label, car_count, service_status, seconds_at_location,
       freshness_status, last_seen_at
FROM ({CURRENT_TRAIN_BOARD}) WHERE line_code = 'AM'
"""

BOARD_LINE_CHOICES = f"""
SELECT line_code, row_number() OVER (ORDER BY line_code) AS list_position
FROM ({CURRENT_TRAIN_BOARD}) GROUP BY line_code
"""

BOARD_ANOMALY_FLAGS = f"""
SELECT train_id, line_code, last_seen_at, freshness_status = 'stale' AS is_stale,
       line_code = 'UNASSIGNED' AS missing_line,
       coalesce(destination_station_code, '') = '' AS missing_destination,
       current_location = 'Location unavailable' AS location_unavailable,
       is_stale::INT + missing_line::INT + missing_destination::INT + location_unavailable::INT
           AS anomalies
FROM ({CURRENT_TRAIN_BOARD}) WHERE anomalies > 0
"""

_TRAIN_COUNTS = """count(*) AS active_trains,
    count(*) FILTER (freshness_status = 'stale') AS stale_trains"""

BOARD_KPIS = f"""
SELECT {_TRAIN_COUNTS}, stale_trains / greatest(active_trains, 1) AS stale_share,
       printf('%.1f%%', round_even(stale_share * 100, 1)) AS stale_share_label,
       count(DISTINCT nullif(line_code, 'UNASSIGNED')) AS service_lines_active,
       count(*) FILTER (line_code = 'UNASSIGNED') AS unassigned_trains
FROM ({CURRENT_TRAIN_BOARD})
"""

LINE_SUMMARY = f"""
SELECT line_code, max(line_name) AS line_name, {_TRAIN_COUNTS}, max(last_seen_at) AS last_seen_at,
       printf('%.1f%%', round_even(stale_trains / active_trains * 100, 1)) AS stale_pct
FROM ({CURRENT_TRAIN_BOARD}) GROUP BY 1
"""

ROUTE_RELIABILITY = f"""
SELECT row_number() OVER (ORDER BY line_code) AS list_position, * EXCLUDE (stale_pct)
FROM ({LINE_SUMMARY})
"""

LINE_ACTIVITY = (
    f"SELECT line_code, {ACTIVITY_MEASURES} FROM ({CURRENT_TRAIN_BOARD}) GROUP BY 1"
)

_NOW = "(SELECT max(loaded_at) FROM position_reports)"
_LATEST_EVENT_TIME = f"(SELECT max(fetched_at) FROM ({POSITION_EVENTS_LOAD}))"

FRESHNESS_SUMMARY = f"""
SELECT count(*) AS board_rows, count(*) FILTER (fresh) AS fresh_rows,
       count(*) FILTER (NOT fresh) AS stale_rows,
       coalesce(round(quantile_cont(age, 0.5) FILTER (fresh)), -1)::BIGINT AS fresh_p50_seconds,
       coalesce(round(quantile_cont(age, 0.95) FILTER (fresh)), -1)::BIGINT AS fresh_p95_seconds,
       coalesce(round(min(age)), -1)::BIGINT AS latest_board_lag_seconds,
       coalesce(round({seconds_between(_LATEST_EVENT_TIME, _NOW)}), -1)::BIGINT AS silver_lag_seconds
FROM (SELECT freshness_status = 'fresh' AS fresh, {seconds_between("last_seen_at", _NOW)} AS age
      FROM ({CURRENT_TRAIN_BOARD}))
"""
