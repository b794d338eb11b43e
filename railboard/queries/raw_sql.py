"""DuckDB SQL equivalents of the ``raw`` queries. Content hashes cannot be reproduced here."""

from railboard.queries.sql_text import (
    ALL_RESPONSES,
    IS_USABLE_RESPONSE,
    json_object_or_null,
)

LANDED_RESPONSE_SCAN = f"""
SELECT *, CASE WHEN response_status >= 400 THEN 'http_error'
               WHEN {IS_USABLE_RESPONSE} THEN 'usable' ELSE 'unreadable' END AS outcome
FROM {ALL_RESPONSES}
"""

BRONZE_MONTHLY_PARTITIONS = """
SELECT strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS fetch_month, count(*) AS responses,
       count(*) FILTER (response_status >= 400) AS failed_responses,
       coalesce(sum(strlen(response_body)), 0)::BIGINT AS body_bytes,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT DISTINCT * FROM position_responses) GROUP BY 1
"""

LATEST_SNAPSHOT_PER_FEED = f"""
SELECT source_name, newest.ingestion_batch_id, newest.fetched_at, newest.response_status,
       newest.response_body, usable.ingestion_batch_id AS usable_batch_id,
       usable.fetched_at AS usable_fetched_at
FROM (SELECT DISTINCT ON (source_name) * FROM {ALL_RESPONSES}
      ORDER BY fetched_at DESC, ingestion_batch_id DESC) newest
LEFT JOIN (SELECT DISTINCT ON (source_name) * FROM {ALL_RESPONSES} WHERE {IS_USABLE_RESPONSE}
           ORDER BY fetched_at DESC, ingestion_batch_id DESC) usable USING (source_name)
"""

_ISO_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def opened(messages_table: str) -> str:
    """Build SQL that parses each message's envelope, header fields and fetch timestamp."""
    return f"""
    SELECT *, envelope ->> 'source_name' AS source_name, envelope ->> 'endpoint' AS endpoint,
           envelope ->> 'ingestion_batch_id' AS ingestion_batch_id,
           envelope ->> 'content_hash' AS content_hash,
           (envelope ->> 'response_status')::INT AS response_status,
           (envelope ->> 'record_count')::INT AS record_count,
           (envelope ->> 'record_index')::INT AS record_index,
           envelope ->> 'fetched_at' AS fetched_text,
           try_cast(CASE
               WHEN regexp_full_match(fetched_text, '{_ISO_TIME}') THEN fetched_text || 'Z'
               WHEN regexp_full_match(fetched_text, '{_ISO_TIME}{_ISO_OFFSET}') THEN fetched_text
           END AS TIMESTAMPTZ) AS fetched_at
    FROM (SELECT *, {json_object_or_null("message_value")} AS envelope FROM {messages_table})
    """


_VALIDATED_POSITION_MESSAGES = f"""
SELECT *, CASE WHEN envelope IS NULL THEN NULL
               WHEN fetched_text IS NULL THEN 'fetched_at'
               WHEN response_status IS NULL THEN 'response_status'
               WHEN endpoint IS NULL THEN 'endpoint'
               WHEN content_hash IS NULL THEN 'content_hash'
               WHEN ingestion_batch_id IS NULL THEN 'ingestion_batch_id' END AS missing,
       CASE WHEN envelope IS NULL THEN 'not_json_object'
            WHEN missing IS NOT NULL THEN 'missing_field'
            WHEN fetched_at IS NULL THEN 'bad_timestamp' END AS reason
FROM ({opened("position_messages")})
"""

ACCEPTED_POSITION_MESSAGES = (
    f"FROM ({_VALIDATED_POSITION_MESSAGES}) WHERE reason IS NULL"
)
REJECTED_POSITION_MESSAGES = (
    f"FROM ({_VALIDATED_POSITION_MESSAGES}) WHERE reason IS NOT NULL"
)

POSITION_DEAD_LETTERS = f"""
SELECT partition_num, message_offset, message_key, message_value, reason,
       if(reason = 'bad_timestamp', 'fetched_at', missing) AS field
FROM ({_VALIDATED_POSITION_MESSAGES}) WHERE reason IS NOT NULL
"""

BRONZE_POSITION_ENVELOPES = f"""
SELECT partition_num, message_offset, fetched_at, response_status, endpoint AS request_url,
       coalesce(to_json(map_from_entries(list_sort(map_entries(
           (envelope -> 'request_params')::MAP(VARCHAR, VARCHAR)))))::VARCHAR, '{{}}')
               AS request_params,
       message_value AS response_body, 1 AS record_count, content_hash, ingestion_batch_id
FROM ({ACCEPTED_POSITION_MESSAGES})
"""

NORMALIZE_ENVELOPE_TIMES = f"""
SELECT fetched_text, fetched_at,
       replace(strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
           AS utc_text,
       count(*) AS messages
FROM ({opened("position_messages")}) WHERE fetched_text IS NOT NULL GROUP BY ALL
"""
