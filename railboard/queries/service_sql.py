"""DuckDB SQL equivalents of the ``service`` queries."""

from railboard.queries.board_sql import LATEST_EVENT_PER_TRAIN, REPORT_CLOCK
from railboard.queries.operations_sql import STALE_EPISODES
from railboard.queries.route_sql import (
    match_circuits_sql,
    numbered_runs_sql,
    adjacent_stations_sql,
)
from railboard.queries.sql_text import (
    DISPLAY_LINE,
    IS_VALID,
    SIGHTINGS,
    seconds_between,
    floor_timestamp,
)

_HOUR = floor_timestamp("fetched_at", 3600)

_TRIP_SIGHTINGS = numbered_runs_sql(
    "line_code, direction_num, destination_station_code", 300
)
_PASSENGER_SIGHTINGS = f"""
SELECT * FROM position_reports WHERE {IS_VALID} AND service_type = 'Normal' AND train_id <> '000'
QUALIFY row_number() OVER (PARTITION BY train_id, fetched_at ORDER BY report_id) = 1
"""


def _dwell_periods_sql(sightings: str) -> str:
    return f"""
    SELECT train_id, min(fetched_at) AS arrived_at, max(fetched_at) AS departed_at, line_code,
           track_num, seq_num, station_code, count(*) AS sightings,
           max(seconds_at_location) AS dwell_seconds
    FROM ({numbered_runs_sql("circuit_id, line_code, direction_num", 45, sightings)})
    GROUP BY train_id, run, line_code, track_num, seq_num, station_code
    """


def _headways_sql(sightings: str) -> str:
    return f"""
    SELECT line_code, track_num, station_code, {floor_timestamp("arrived_at", 3600)} AS hour_start,
           lag(arrived_at) OVER w AS previous_at, arrived_at,
           {seconds_between("lag(arrived_at) OVER w", "arrived_at")} AS headway
    FROM ({_dwell_periods_sql(sightings)}) WHERE station_code <> ''
    WINDOW w AS (PARTITION BY line_code, track_num, station_code ORDER BY arrived_at, train_id)
    QUALIFY lag(train_id) OVER w <> train_id
    """


def _daily_aggregate_sql(
    source_query: str, timestamp_column: str, measures: str
) -> str:
    return f"""(
    SELECT ({timestamp_column} AT TIME ZONE 'UTC')::DATE AS service_date, {DISPLAY_LINE} AS line_code,
           {measures}
    FROM ({source_query}) GROUP BY 1, 2)"""


_DWELL_PERIODS = _dwell_periods_sql(SIGHTINGS)

STATION_VISITS = f"SELECT * FROM ({_DWELL_PERIODS}) WHERE station_code <> ''"

SEGMENT_RUNS = f"""
WITH visits AS (
    SELECT *, row_number() OVER (PARTITION BY train_id ORDER BY arrived_at) AS n
    FROM ({adjacent_stations_sql(STATION_VISITS)})
)
SELECT a.train_id, a.departed_at, b.arrived_at, a.line_code, a.track_num,
       a.station_code AS from_station_code, b.station_code AS to_station_code,
       b.seq_num - a.seq_num AS circuits, {seconds_between("a.departed_at", "b.arrived_at")} AS run_seconds
FROM visits a JOIN visits b ON b.train_id = a.train_id AND b.n = a.n + 1
WHERE b.line_code = a.line_code AND b.track_num = a.track_num
  AND b.station_code = a.next_station_code AND run_seconds <= 1800
"""

TRAIN_TRIPS = f"""
SELECT train_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, line_code,
       direction_num, destination_station_code, count(*) AS sightings,
       count(DISTINCT circuit_id) AS circuits,
       arg_min(station_code, fetched_at) FILTER (station_code <> '') AS first_station_code,
       arg_max(station_code, fetched_at) FILTER (station_code <> '') AS last_station_code
FROM ({_TRIP_SIGHTINGS})
GROUP BY train_id, run, line_code, direction_num, destination_station_code
"""

STATION_HEADWAYS = f"""
SELECT * EXCLUDE (previous_at, arrived_at, headway),
       count(*) AS headways, avg(headway) AS mean_seconds,
       max(headway) AS max_seconds, var_samp(headway) AS variance_seconds
FROM ({_headways_sql(SIGHTINGS)}) GROUP BY ALL
"""

PASSENGER_WAIT_TIMES = f"""
WITH pauses AS (
    SELECT lag(fetched_at) OVER (ORDER BY fetched_at) AS paused_at, fetched_at AS resumed_at
    FROM (SELECT DISTINCT fetched_at FROM position_reports)
    QUALIFY {seconds_between("paused_at", "resumed_at")} > 300
), observed AS (
    SELECT * FROM ({_headways_sql(_PASSENGER_SIGHTINGS)})
    WHERE NOT EXISTS (FROM pauses WHERE paused_at < arrived_at AND resumed_at > previous_at)
)
SELECT line_code, hour_start, count(*) AS headways,
       sum(headway * headway / 2) / nullif(sum(headway), 0) AS mean_wait_seconds,
       sum(headway * (headway - usual) / 2) / nullif(sum(headway), 0) AS excess_wait_seconds
FROM (SELECT *, avg(headway) OVER (PARTITION BY line_code, track_num, station_code, hour_start)
                    AS usual FROM observed)
GROUP BY 1, 2
"""

TRAIN_ARRIVAL_ESTIMATES = f"""
WITH seen AS MATERIALIZED ({_TRIP_SIGHTINGS}), samples AS (
    SELECT t.train_id, b.station_code, t.line_code, t.fetched_at AS last_seen_at,
           min({seconds_between("a.fetched_at", "b.fetched_at")}) AS seconds
    FROM ({LATEST_EVENT_PER_TRAIN}) t
    JOIN seen a ON a.circuit_id = t.circuit_id AND a.line_code IS NOT DISTINCT FROM t.line_code
        AND a.direction_num IS NOT DISTINCT FROM t.direction_num
        AND a.destination_station_code IS NOT DISTINCT FROM t.destination_station_code
    JOIN seen b ON b.train_id = a.train_id AND b.run = a.run AND b.fetched_at > a.fetched_at
        AND b.station_code <> '' AND b.station_code IS DISTINCT FROM a.station_code
    WHERE '000' NOT IN (t.train_id, a.train_id) AND t.service_type = 'Normal'
      AND {seconds_between("t.fetched_at", f"({REPORT_CLOCK})")} <= 45
    GROUP BY 1, 2, 3, 4, a.train_id, a.fetched_at
)
SELECT train_id, station_code, station_name, line_code, last_seen_at, count(*) AS samples,
       quantile_cont(seconds, 0.5) AS eta_p50_seconds,
       quantile_cont(seconds, 0.9) AS eta_p90_seconds
FROM samples LEFT JOIN rail_stations USING (station_code) GROUP BY ALL
"""

_TRACKING_MEASURES = "count(DISTINCT train_id) AS trains, avg((match_kind <> 'none')::INT) AS placed_share"
_HOLD_MEASURES = (
    "count(*) AS visits, count(*) FILTER (dwell_seconds > 90) AS held_visits"
)
_HEADWAY_MEASURES = """quantile_cont(headway, 0.5) AS headway_p50_seconds,
    quantile_cont(headway, 0.95) AS headway_p95_seconds"""

DAILY_LINE_SCORECARD = f"""
SELECT * REPLACE (coalesce(trips, 0) AS trips, coalesce(visits, 0) AS visits,
                  coalesce(held_visits, 0) AS held_visits,
                  coalesce(stale_episodes, 0) AS stale_episodes)
FROM {_daily_aggregate_sql(match_circuits_sql(SIGHTINGS), "fetched_at", _TRACKING_MEASURES)}
NATURAL LEFT JOIN {_daily_aggregate_sql(TRAIN_TRIPS, "started_at", "count(*) AS trips")}
NATURAL LEFT JOIN {_daily_aggregate_sql(STATION_VISITS, "arrived_at", _HOLD_MEASURES)}
NATURAL LEFT JOIN {_daily_aggregate_sql(_headways_sql(SIGHTINGS), "hour_start", _HEADWAY_MEASURES)}
NATURAL LEFT JOIN {_daily_aggregate_sql(STALE_EPISODES, "last_seen_at", "count(*) AS stale_episodes")}
"""

TRAIN_TURNAROUNDS = f"""
SELECT a.train_id, a.arrived_at, b.departed_at, a.line_code, a.station_code,
       {seconds_between("a.arrived_at", "b.departed_at")} AS layover_seconds
FROM ({STATION_VISITS}) a
ASOF JOIN ({STATION_VISITS}) b ON a.train_id = b.train_id AND a.arrived_at < b.arrived_at
WHERE a.line_code = b.line_code AND a.station_code = b.station_code AND a.track_num <> b.track_num
  AND {seconds_between("a.departed_at", "b.arrived_at")} <= 1800
"""

TRAIN_ID_HANDOVERS = f"""
WITH edges AS (
    SELECT *, coalesce({seconds_between("lag(fetched_at) OVER w", "fetched_at")} > 45, true) AS appears,
           coalesce({seconds_between("fetched_at", "lead(fetched_at) OVER w")} > 45, true) AS vanishes
    FROM ({match_circuits_sql(SIGHTINGS)}) WINDOW w AS (PARTITION BY train_id ORDER BY fetched_at)
    QUALIFY appears OR vanishes
)
SELECT train_id AS old_train_id, fetched_at AS last_seen_at, lead(train_id) OVER w AS new_train_id,
       lead(fetched_at) OVER w AS first_seen_at, line_code, train_number
FROM edges WHERE train_number <> '' AND match_kind <> 'none'
WINDOW w AS (PARTITION BY line_code, track_num, train_number ORDER BY fetched_at, train_id)
QUALIFY vanishes AND lead(appears) OVER w AND new_train_id <> train_id
    AND lead(seq_num) OVER w - seq_num BETWEEN 0 AND 3
    AND {seconds_between("fetched_at", "first_seen_at")} <= 45
"""

STATION_COVERAGE = f"""
WITH served AS (
    SELECT DISTINCT line_code, {_HOUR} AS hour_start, station_code
    FROM ({match_circuits_sql("FROM position_reports")}) WHERE {IS_VALID} AND service_type = 'Normal'
)
SELECT stops.line_code, hours.hour_start, count(*) AS stations,
       count(served.station_code) AS served_stations, served_stations / stations AS coverage
FROM (SELECT DISTINCT line_code, station_code FROM route_circuits WHERE station_code <> '') stops
JOIN (SELECT DISTINCT {_HOUR} AS hour_start FROM position_reports) hours ON true
LEFT JOIN served USING (line_code, hour_start, station_code)
GROUP BY 1, 2
"""

STATION_DELAY_HOTSPOTS = f"""
SELECT *, rank() OVER (ORDER BY held_visits DESC) AS hotspot_rank FROM (
    SELECT station_code, station_name, count(*) AS visits,
           count(*) FILTER (dwell_seconds > 90) AS held_visits, held_visits / visits AS held_share,
           quantile_cont(dwell_seconds, 0.5) AS dwell_p50_seconds,
           quantile_cont(dwell_seconds, 0.95) AS dwell_p95_seconds
    FROM ({STATION_VISITS}) LEFT JOIN rail_stations USING (station_code)
    WHERE dwell_seconds >= 0 GROUP BY 1, 2)
"""

TRAIN_BUNCHING = f"""
SELECT fetched_at, train_id, line_code, track_num, seq_num,
       lead(train_id) OVER w AS leader_train_id,
       lead(seq_num) OVER w - seq_num AS gap_circuits
FROM ({match_circuits_sql(SIGHTINGS)}) WHERE match_kind <> 'none'
WINDOW w AS (PARTITION BY fetched_at, line_code, track_num ORDER BY seq_num, train_id)
QUALIFY gap_circuits <= 3
"""

TRAIN_COUNT_VARIANCE = f"""
WITH polls AS (
    SELECT DISTINCT ingestion_batch_id, fetched_at, {_HOUR} AS hour_start FROM position_reports
), counts AS (
    SELECT ingestion_batch_id, fetched_at, {DISPLAY_LINE} AS line_code,
           count(DISTINCT train_id) AS n
    FROM position_reports WHERE {IS_VALID} GROUP BY 1, 2, 3
)
SELECT hour_start, line_code, count(*) AS polls, min(coalesce(n, 0)) AS min_trains,
       max(n) AS max_trains, avg(coalesce(n, 0)) AS mean_trains,
       var_samp(coalesce(n, 0)) AS variance_trains
FROM polls JOIN (SELECT DISTINCT {_HOUR} AS hour_start, line_code FROM counts) USING (hour_start)
LEFT JOIN counts USING (ingestion_batch_id, fetched_at, line_code)
GROUP BY 1, 2
"""

DISRUPTION_CLUSTERS = f"""
WITH RECURSIVE held AS (
    SELECT row_number() OVER (ORDER BY arrived_at, train_id) AS n, train_id,
           arrived_at AS started_at, departed_at AS ended_at, line_code, track_num, seq_num
    FROM ({_DWELL_PERIODS}) WHERE seq_num IS NOT NULL AND dwell_seconds >= 120
), links AS (
    SELECT a.n AS a, b.n AS b FROM held a JOIN held b USING (line_code, track_num)
    WHERE abs(a.seq_num - b.seq_num) <= 10 AND {seconds_between("a.ended_at", "b.started_at")} <= 300
      AND {seconds_between("b.ended_at", "a.started_at")} <= 300
), reach AS (
    SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT held.* EXCLUDE (n), earliest.train_id AS first_train_id,
       earliest.started_at AS first_started_at, holds
FROM held JOIN (SELECT a, min(b) AS b, count(*) AS holds FROM reach GROUP BY a) ON held.n = a
JOIN held earliest ON earliest.n = b
"""
