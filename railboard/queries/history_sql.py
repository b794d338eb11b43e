"""DuckDB reference SQL for the line histories in ``history``. Recomputes the board at every sample."""

from railboard.queries.board_sql import ACTIVITY_MEASURES, FRESHNESS, NEWEST_FIRST
from railboard.queries.route_sql import journey_labels_sql, position_location_sql
from railboard.queries.silver_sql import POSITION_EVENTS_LOAD
from railboard.queries.sql_text import floor_timestamp


def sampled_history_sql(events: str, samples: str, tiebreakers: str) -> str:
    """Build SQL for the line history using a point-in-time join of samples to events.

    Each sample includes the events with ``known_at`` at or before its ``taken_at``. Its ``observed_at``
    determines the one-minute window, and its ``refreshed_at`` is the reference time for freshness.
    """
    return f"""
    WITH ranked AS MATERIALIZED (
        SELECT *, service_type AS service_status,
               row_number() OVER (ORDER BY {NEWEST_FIRST}, {tiebreakers}) AS age
        FROM ({journey_labels_sql(position_location_sql(events))}) WHERE is_valid
    ), shown AS (
        SELECT taken_at, observed_at, refreshed_at, min(age) AS age
        FROM ({samples}) JOIN ranked ON known_at <= taken_at
        GROUP BY taken_at, observed_at, refreshed_at, train_id
    )
    SELECT DISTINCT ON (window_start, line_code)
           window_start, window_start + INTERVAL 1 MINUTE AS window_end, line_code,
           {ACTIVITY_MEASURES}, refreshed_at
    FROM (SELECT *, {floor_timestamp("observed_at", 60)} AS window_start, {FRESHNESS}
          FROM shown JOIN ranked USING (age))
    GROUP BY taken_at, window_start, refreshed_at, line_code ORDER BY taken_at DESC
    """


LINE_ACTIVITY_HISTORY = sampled_history_sql(
    f"SELECT *, fetched_at AS known_at FROM ({POSITION_EVENTS_LOAD})",
    """SELECT DISTINCT fetched_at AS taken_at, fetched_at AS observed_at, fetched_at AS refreshed_at
       FROM position_reports""",
    "report_id DESC",
)

LINE_HISTORY_REPLAY = sampled_history_sql(
    f"""SELECT e.*, r.loaded_at AS known_at
        FROM ({POSITION_EVENTS_LOAD}) e JOIN position_reports r USING (report_id)""",
    """SELECT loaded_at AS taken_at, max(fetched_at) AS observed_at, loaded_at AS refreshed_at
       FROM position_reports GROUP BY loaded_at""",
    "report_id DESC",
)

RECENT_LINE_ACTIVITY = f"""
SELECT row_number() OVER (ORDER BY window_start DESC, line_code) AS list_position, *
FROM ({LINE_ACTIVITY_HISTORY}) QUALIFY list_position <= 1000
"""

LINE_FRESHNESS_TREND = f"""
SELECT *, (count(*) OVER w)::INT AS trailing_minutes, avg(fresh_trains) OVER w AS mean_fresh_trains,
       avg(fresh_share) OVER w AS mean_fresh_share
FROM (SELECT window_start, line_code, active_trains - stale_trains AS fresh_trains,
             fresh_trains / active_trains AS fresh_share FROM ({LINE_ACTIVITY_HISTORY}))
WINDOW w AS (PARTITION BY line_code ORDER BY window_start RANGE INTERVAL 14 MINUTE PRECEDING)
"""
