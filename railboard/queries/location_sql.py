"""DuckDB reference SQL for the ``location`` queries."""

from railboard.queries.route_sql import (
    journey_labels_sql,
    position_location_sql,
    match_circuits_sql,
    adjacent_stations_sql,
)
from railboard.queries.service_sql import SEGMENT_RUNS
from railboard.queries.silver_sql import USABLE_SNAPSHOTS, snapshot_routes_sql
from railboard.queries.sql_text import (
    DISPLAY_LINE,
    IS_VALID,
    SIGHTINGS,
    seconds_between,
)

_REPORTS = "FROM position_reports"

CIRCUIT_MATCH = f"""
SELECT report_id, match_kind, track_num, seq_num, station_code FROM ({match_circuits_sql(_REPORTS)})
"""

POINT_IN_TIME_CIRCUIT_MATCH = f"""
WITH snapshots AS (FROM ({USABLE_SNAPSHOTS}) WHERE source_name = 'standard_routes'),
routes AS MATERIALIZED ({snapshot_routes_sql("FROM snapshots")}),
dated AS (
    SELECT *, (SELECT arg_min(source_batch_id, age) FROM snapshots s
               WHERE s.fetched_at <= p.fetched_at) AS route_batch_id
    FROM position_reports p
)
SELECT report_id, route_batch_id, match_kind, track_num, seq_num, station_code
FROM ({match_circuits_sql("FROM dated", "FROM routes", "r.source_batch_id = p.route_batch_id")})
"""

ROUTE_ADJACENT_STATIONS = adjacent_stations_sql(
    "SELECT line_code, track_num, seq_num, circuit_id FROM route_circuits"
)

ROUTE_POSITION = f"""
SELECT report_id, current_location, current_station_code, current_station_name, next_station_code,
       next_station_name
FROM ({position_location_sql(_REPORTS)})
"""

JOURNEY_LABELS = f"""
SELECT report_id, line_code, line_name, origin_station_code, origin_station_name,
       destination_station_name, direction_label
FROM ({journey_labels_sql(_REPORTS)})
"""

UNMAPPED_CIRCUITS = f"""
SELECT {DISPLAY_LINE} AS line_code, circuit_id, reason, count(*) AS reports,
       count(DISTINCT train_id) AS trains, min(fetched_at) AS first_seen_at,
       max(fetched_at) AS last_seen_at
FROM (SELECT *, CASE
          WHEN circuit_id NOT IN (SELECT circuit_id FROM route_circuits) THEN 'unknown_circuit'
          WHEN coalesce(line_code, '') = '' THEN 'no_line'
          WHEN NOT EXISTS (FROM route_circuits r WHERE r.line_code = u.line_code
                           AND r.circuit_id = u.circuit_id) THEN 'off_line'
          ELSE 'no_direction' END AS reason
      FROM ({match_circuits_sql(_REPORTS)}) u WHERE {IS_VALID} AND match_kind = 'none')
GROUP BY 1, 2, 3
"""

UNMAPPED_CIRCUIT_ANCHORS = f"""
WITH RECURSIVE seen AS ({SIGHTINGS}), moves AS (
    SELECT circuit_id AS a, lead(circuit_id) OVER w AS b FROM seen
    WINDOW w AS (PARTITION BY train_id ORDER BY fetched_at)
    QUALIFY a <> b AND {seconds_between("fetched_at", "lead(fetched_at) OVER w")} <= 45
), steps AS (
    SELECT a, b FROM (SELECT a, b FROM moves UNION ALL SELECT b, a FROM moves) GROUP BY a, b
    QUALIFY 20 * count(*) >= sum(count(*)) OVER (PARTITION BY a)
), reached(circuit_id, hops, anchor_circuit_id) USING KEY (circuit_id) AS (
    SELECT DISTINCT circuit_id, 0, circuit_id FROM route_circuits
    UNION ALL
    SELECT a, min(hops) + 1, min(anchor_circuit_id) FROM reached JOIN steps ON b = circuit_id
    WHERE a NOT IN (SELECT circuit_id FROM recurring.reached) GROUP BY a
)
SELECT circuit_id, count(*) AS sightings, hops, anchor_circuit_id
FROM seen LEFT JOIN reached USING (circuit_id) WHERE hops IS DISTINCT FROM 0 GROUP BY ALL
"""

STATION_COMPLEXES = """
WITH RECURSIVE named AS (
    SELECT s.station_code AS a, t.station_code AS b FROM rail_stations s JOIN rail_stations t
    ON nullif(t.station_code, '') IN (s.station_together_1, s.station_together_2)
), reach AS (
    SELECT station_code, station_code AS other FROM rail_stations
    UNION
    SELECT station_code, b FROM reach JOIN (FROM named UNION SELECT b, a FROM named) ON a = other
)
SELECT station_code, min(other) AS complex_code, count(*) AS platforms FROM reach GROUP BY 1
"""

FASTEST_JOURNEY_TIMES = f"""
WITH RECURSIVE complexes AS MATERIALIZED ({STATION_COMPLEXES}), ways AS MATERIALIZED (
    SELECT from_station_code AS a, to_station_code AS b, median(run_seconds) AS took
    FROM ({SEGMENT_RUNS}) GROUP BY 1, 2
    UNION ALL
    SELECT s.station_code, t.station_code, 120
    FROM complexes s JOIN complexes t USING (complex_code)
), best(a, b, took) USING KEY (a, b) AS (
    SELECT DISTINCT a, a, 0::DOUBLE FROM ways
    UNION ALL
    SELECT best.a, ways.b, min(best.took + ways.took)
    FROM best JOIN ways ON ways.a = best.b
    LEFT JOIN recurring.best known ON known.a = best.a AND known.b = ways.b
    WHERE known.took IS NULL OR best.took + ways.took < known.took GROUP BY 1, 2
)
SELECT a AS from_station_code, b AS to_station_code, took AS journey_seconds FROM best WHERE a <> b
"""
