"""DuckDB reference SQL for the only ``estimates`` query with an exact result."""

from railboard.queries.service_sql import STATION_VISITS
from railboard.queries.workspace import CUTOVER

_BASELINE = """median(dwell_seconds::DOUBLE) AS usual,
    CASE WHEN count(*) > 0 THEN greatest(1.4826 * mad(dwell_seconds::DOUBLE), 1) END AS spread"""

DWELL_ANOMALY_SCORES = f"""
WITH visits AS (FROM ({STATION_VISITS}) WHERE dwell_seconds >= 0),
training AS (FROM visits WHERE arrived_at < '{CUTOVER}'),
overall AS (SELECT {_BASELINE} FROM training),
stations AS (SELECT station_code, {_BASELINE} FROM training GROUP BY 1 HAVING count(*) >= 5)
SELECT *, (dwell_seconds - usual_seconds) / spread_seconds AS score,
       coalesce(score > 3.5, false) AS is_anomaly
FROM (SELECT train_id, arrived_at, station_code, dwell_seconds,
             coalesce(usual, (SELECT usual FROM overall)) AS usual_seconds,
             coalesce(spread, (SELECT spread FROM overall)) AS spread_seconds
      FROM visits LEFT JOIN stations USING (station_code) WHERE arrived_at >= '{CUTOVER}')
"""
