"""SQL fragments shared by the DuckDB equivalents of the Spark queries.

The DuckDB queries compute each result directly, using correlated subqueries and simple window
functions. They are intended for small tables, as an independent check on the Spark plans.
"""

RECORD_LIST_NAME = """CASE source_name
    WHEN 'train_positions' THEN 'TrainPositions' WHEN 'lines' THEN 'Lines'
    WHEN 'stations' THEN 'Stations' WHEN 'standard_routes' THEN 'StandardRoutes' END"""

EVENT_KEY_COLUMNS = """ingestion_batch_id, train_id, train_number, line_code, direction_num, circuit_id,
    destination_station_code, seconds_at_location"""

IS_VALID = "coalesce(train_id <> '' AND circuit_id IS NOT NULL, false)"
DISPLAY_LINE = "coalesce(nullif(line_code, ''), 'UNASSIGNED')"
ALL_RESPONSES = "(FROM position_responses UNION ALL BY NAME FROM reference_responses)"

SIGHTINGS = f"""
SELECT * FROM position_reports WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY train_id, fetched_at ORDER BY report_id) = 1
"""


def json_object_or_null(text: str) -> str:
    """Build SQL that returns ``text`` if it is a well-formed JSON object, otherwise NULL."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def explode_json_array(document: str, array_field: str) -> str:
    """Build a lateral subquery that explodes a JSON array.

    Each row contains an element (``item``) and its zero-based index (``place``).
    """
    items = f"json_extract({document}, '$.{array_field}[*]')"
    return f"""LATERAL (
        SELECT unnest({items}) AS item, (generate_subscripts({items}, 1) - 1)::INT AS place
        WHERE json_type({document}, '$.{array_field}') = 'ARRAY')"""


def floor_timestamp(timestamp: str, interval_seconds: int) -> str:
    """Build SQL that rounds a timestamp down to the start of its UTC interval."""
    return f"to_timestamp(floor(epoch({timestamp}) / {interval_seconds}) * {interval_seconds})"


def seconds_between(start: str, end: str) -> str:
    """Build SQL that computes the seconds elapsed from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


IS_USABLE_RESPONSE = (
    f"(response_status < 400 AND {json_object_or_null('response_body')} IS NOT NULL)"
)
