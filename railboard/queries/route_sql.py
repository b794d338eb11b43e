"""DuckDB SQL builders for matching positions to routes and tracking train movement."""

from railboard.queries.sql_text import SIGHTINGS, seconds_between


def match_circuits_sql(
    positions: str, routes: str = "FROM route_circuits", extra_condition: str = "true"
) -> str:
    """Build SQL that joins each position to its best-matching route row and adds the match type."""
    return f"""
    SELECT p.*, CASE WHEN m.track_num IS NULL THEN 'none' WHEN m.track_num = p.direction_num
                     THEN 'exact' ELSE 'fallback' END AS match_kind, m.*
    FROM ({positions}) p LEFT JOIN LATERAL (
        SELECT r.track_num, r.seq_num, r.station_code FROM ({routes}) r
        WHERE r.line_code = p.line_code AND r.circuit_id = p.circuit_id AND {extra_condition}
          AND p.line_code <> '' AND p.direction_num IS NOT NULL
        ORDER BY r.track_num <> p.direction_num, r.track_num, r.seq_num LIMIT 1) m ON true
    """


def adjacent_stations_sql(
    route_positions: str, routes: str = "FROM route_circuits"
) -> str:
    """Build SQL that adds the previous and next station codes to each route position."""
    station_lookup = f"""SELECT s.station_code FROM ({routes}) s WHERE s.station_code IS NOT NULL
                AND s.line_code = p.line_code AND s.track_num = p.track_num"""
    return f"""
    SELECT p.*,
           ({station_lookup} AND s.seq_num <= p.seq_num ORDER BY s.seq_num DESC, s.circuit_id DESC LIMIT 1)
               AS previous_station_code,
           ({station_lookup} AND s.seq_num > p.seq_num ORDER BY s.seq_num, s.circuit_id LIMIT 1)
               AS next_station_code
    FROM ({route_positions}) p
    """


def _station_name_sql(code_column: str, stations: str) -> str:
    return f"(SELECT n.station_name FROM ({stations}) n WHERE n.station_code = nullif({code_column}, ''))"


def position_location_sql(
    positions: str,
    routes: str = "FROM route_circuits",
    stations: str = "FROM rail_stations",
) -> str:
    """Build SQL that adds the current station, next station and location label to each position."""
    return f"""
    SELECT *, CASE
        WHEN station_code <> '' AND current_station_name <> '' THEN 'At ' || current_station_name
        WHEN current_station_name <> '' AND next_station_name <> ''
            THEN 'Between ' || current_station_name || ' and ' || next_station_name
        WHEN next_station_name <> '' THEN 'Approaching ' || next_station_name
        ELSE 'Location unavailable' END AS current_location
    FROM (SELECT *, {_station_name_sql("current_station_code", stations)} AS current_station_name,
                 {_station_name_sql("next_station_code", stations)} AS next_station_name
          FROM (SELECT *, coalesce(nullif(station_code, ''), previous_station_code)
                              AS current_station_code
                FROM ({adjacent_stations_sql(match_circuits_sql(positions, routes), routes)})))
    """


def journey_labels_sql(
    positions: str, lines: str = "FROM rail_lines", stations: str = "FROM rail_stations"
) -> str:
    """Build SQL that adds line, origin, destination and direction labels to each position."""
    return f"""
    SELECT *, {_station_name_sql("origin_station_code", stations)} AS origin_station_name,
           {_station_name_sql("destination_station_code", stations)} AS destination_station_name,
           CASE direction_num WHEN 1 THEN 'Northbound / Eastbound'
                              WHEN 2 THEN 'Southbound / Westbound' END AS direction_label
    FROM (SELECT p.* REPLACE (coalesce(nullif(p.line_code, ''), 'UNASSIGNED') AS line_code),
                 coalesce(nullif(display_name, ''), 'Unassigned / Non-Revenue') AS line_name,
                 CASE WHEN destination_station_code IS NOT DISTINCT FROM start_station_code
                          THEN end_station_code
                      WHEN destination_station_code IS NOT DISTINCT FROM end_station_code
                          THEN start_station_code END AS origin_station_code
          FROM ({positions}) p LEFT JOIN ({lines}) l ON l.line_code = nullif(p.line_code, ''))
    """


def numbered_runs_sql(
    state_columns: str, max_gap_seconds: int, sightings: str = SIGHTINGS
) -> str:
    """Build SQL that matches sightings to routes and sessionizes them into numbered runs per train.

    A new run starts when ``state_columns`` change or the gap exceeds ``max_gap_seconds``.
    """
    return f"""
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY train_id ORDER BY fetched_at) AS run
    FROM (SELECT *, lag(row({state_columns})) OVER w IS DISTINCT FROM row({state_columns})
                    OR {seconds_between("lag(fetched_at) OVER w", "fetched_at")} > {max_gap_seconds}
                    AS starts
          FROM ({match_circuits_sql(sightings)}) WINDOW w AS (PARTITION BY train_id ORDER BY fetched_at))
    """
