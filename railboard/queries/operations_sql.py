"""DuckDB reference SQL for the ``operations`` queries."""

from railboard.queries.board_sql import CURRENT_TRAIN_BOARD, REPORT_CLOCK
from railboard.queries.history_sql import LINE_ACTIVITY_HISTORY
from railboard.queries.raw_sql import ACCEPTED_POSITION_MESSAGES
from railboard.queries.silver_sql import POSITION_EVENTS_LOAD
from railboard.queries.sql_text import (
    ALL_RESPONSES,
    DISPLAY_LINE,
    EVENT_KEY_COLUMNS,
    IS_USABLE_RESPONSE,
    RECORD_LIST_NAME,
    SIGHTINGS,
    seconds_between,
    floor_timestamp,
)

TABLE_ROW_COUNTS = f"""
SELECT 'bronze_train_positions' AS table_name, count(*) AS row_count FROM position_reports
UNION ALL SELECT 'silver_train_position_events', count(*) FROM ({POSITION_EVENTS_LOAD})
UNION ALL SELECT 'gold_current_train_board', count(*) FROM ({CURRENT_TRAIN_BOARD})
UNION ALL SELECT 'gold_line_activity_history', count(*) FROM ({LINE_ACTIVITY_HISTORY})
UNION ALL SELECT 'gold_feed_health_history', count(*)
FROM (SELECT DISTINCT fetched_at FROM position_responses)
JOIN (SELECT min(fetched_at) AS first_at FROM {ALL_RESPONSES}
      WHERE {RECORD_LIST_NAME} IS NOT NULL GROUP BY source_name) ON first_at <= fetched_at
"""


def _growth_sql(column: str) -> str:
    order_by = "ORDER BY captured_at, sample_id"
    return f"last({column} {order_by}) - first({column} {order_by}) AS {column}_added"


def _nearest_rank_percentile_sql(column: str, percentile: int) -> str:
    non_negative_filter = f"FILTER ({column} >= 0)"
    rank = f"({percentile} * count(*) {non_negative_filter} + 99) // 100"
    return f"coalesce((list({column} ORDER BY {column}) {non_negative_filter})[{rank}], -1)"


BENCHMARK_RUN_REPORT = f"""
SELECT run_id, count(*) AS samples,
       {seconds_between("min(captured_at)", "max(captured_at)")} AS elapsed_seconds,
       {_growth_sql("bronze_rows")}, {_growth_sql("silver_rows")},
       {_growth_sql("line_history_rows")}, {_growth_sql("feed_history_rows")},
       silver_rows_added / nullif(elapsed_seconds, 0) AS silver_rows_per_second,
       last(silver_lag_seconds ORDER BY captured_at, sample_id) AS end_lag_seconds,
       {_nearest_rank_percentile_sql("age_p50_seconds", 50)} AS freshness_p50_seconds,
       {_nearest_rank_percentile_sql("age_p95_seconds", 95)} AS freshness_p95_seconds
FROM monitor_samples GROUP BY run_id
"""

MICRO_BATCH_LEDGER = f"""
WITH loads AS (
    SELECT loaded_at, count(*) AS reports, count(DISTINCT ingestion_batch_id) AS polls,
           min(fetched_at) AS oldest_fetched_at, max(fetched_at) AS observed_at,
           {floor_timestamp("observed_at", 60)} AS window_start
    FROM position_reports GROUP BY loaded_at
)
SELECT *, EXISTS (FROM loads earlier WHERE earlier.loaded_at < loads.loaded_at
                  AND earlier.window_start > loads.window_start) AS rewrites_past
FROM loads
"""

FEED_LAG_BY_MINUTE = f"""
SELECT {floor_timestamp("fetched_at", 60)} AS window_start, count(*) AS records,
       count(*) FILTER (delay > 45) AS late_records, quantile_cont(delay, 0.5) AS lag_p50_seconds,
       quantile_cont(delay, 0.95) AS lag_p95_seconds, max(delay) AS lag_max_seconds
FROM (SELECT DISTINCT ON (ingestion_batch_id, record_index)
             fetched_at, {seconds_between("fetched_at", "loaded_at")} AS delay
      FROM position_reports ORDER BY report_id)
GROUP BY 1
"""

INVALID_RECORD_RATE = f"""
SELECT {floor_timestamp("fetched_at", 3600)} AS hour_start, {DISPLAY_LINE} AS line_code, count(*) AS events,
       count(*) FILTER (validation_error = 'missing TrainId') AS missing_train_id,
       count(*) FILTER (validation_error = 'missing CircuitId') AS missing_circuit_id,
       (missing_train_id + missing_circuit_id) / count(*) AS invalid_rate
FROM ({POSITION_EVENTS_LOAD}) GROUP BY 1, 2
"""

DUPLICATE_EVENT_RATE = f"""
SELECT {floor_timestamp("loaded_at", 3600)} AS hour_start, count(*) AS reports,
       count(*) FILTER (is_repeat) AS duplicates,
       count(*) FILTER (differs) AS conflicting_duplicates,
       duplicates / reports AS duplicate_rate
FROM (SELECT loaded_at, row_number() OVER w > 1 AS is_repeat,
             service_type IS DISTINCT FROM first_value(service_type) OVER w
             OR car_count IS DISTINCT FROM first_value(car_count) OVER w AS differs
      FROM position_reports WINDOW w AS (PARTITION BY {EVENT_KEY_COLUMNS} ORDER BY report_id))
GROUP BY 1
"""

FEED_OUTAGES = f"""
SELECT started_at, ended_at, {seconds_between("started_at", "ended_at")} AS outage_seconds,
       count(*) FILTER (response_status >= 400) AS http_errors,
       count(*) FILTER (response_status < 400) AS unreadable_responses
FROM (SELECT fetched_at AS started_at, lead(fetched_at) OVER (ORDER BY fetched_at) AS ended_at
      FROM position_responses WHERE {IS_USABLE_RESPONSE})
LEFT JOIN (SELECT DISTINCT * FROM position_responses)
    ON fetched_at > started_at AND fetched_at < ended_at
WHERE outage_seconds > 45 GROUP BY 1, 2
"""

PARTITION_THROUGHPUT = f"""
SELECT partition_num, window_start, count(*) AS messages,
       coalesce(sum(strlen(message_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT message_key) AS distinct_keys, max(same_key) AS top_key_messages,
       count(*) / max(same_minute) AS topic_share
FROM (SELECT *, count(message_key) OVER (PARTITION BY partition_num, window_start, message_key)
                    AS same_key, count(*) OVER (PARTITION BY window_start) AS same_minute
      FROM (SELECT *, {floor_timestamp("appended_at", 60)} AS window_start FROM position_messages))
GROUP BY 1, 2
"""

OUT_OF_ORDER_MESSAGES = f"""
SELECT partition_num, message_offset, message_key, fetched_at,
       max(fetched_at) OVER (PARTITION BY partition_num, message_key ORDER BY message_offset)
           AS newest_before,
       {seconds_between("fetched_at", "newest_before")} AS behind_seconds
FROM ({ACCEPTED_POSITION_MESSAGES}) WHERE message_key IS NOT NULL QUALIFY fetched_at < newest_before
"""

STALE_EPISODES = f"""
SELECT * FROM (
    SELECT train_id, fetched_at AS last_seen_at, line_code, circuit_id,
           fetched_at + INTERVAL 45 SECOND AS stale_from,
           lead(fetched_at) OVER (PARTITION BY train_id ORDER BY fetched_at) AS recovered_at
    FROM ({SIGHTINGS})
) WHERE coalesce(recovered_at, ({REPORT_CLOCK})) > stale_from
"""

STALE_TRAIN_ALERTS = f"""
SELECT {floor_timestamp("stale_from", 60)} AS window_start, {DISPLAY_LINE} AS line_code,
       count(DISTINCT train_id) AS stale_trains, min(stale_from) AS first_stale_at
FROM ({STALE_EPISODES}) GROUP BY 1, 2 HAVING stale_trains >= 3
"""
