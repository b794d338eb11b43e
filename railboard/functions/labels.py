"""Display labels for the train board."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from railboard.functions.times import gap_exceeds

# Display values that consumers of the board and its history depend on.
UNASSIGNED_LINE_CODE = "UNASSIGNED"
UNASSIGNED_LINE_NAME = "Unassigned / Non-Revenue"
LOCATION_UNAVAILABLE = "Location unavailable"
DIRECTION_LABELS = {1: "Northbound / Eastbound", 2: "Southbound / Westbound"}
FRESH = "fresh"
STALE = "stale"
ALL_LINES = "All"

# Service type values as they appear in the position feed.
NORMAL_SERVICE = "Normal"
NO_PASSENGERS = "NoPassengers"


def map_values(value: Column | str, mapping: Mapping) -> Column:
    """Look up a value in a small literal map, returning null if there is no match."""
    pairs = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*pairs), value)


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def display_line_code(line_code: Column | str = "line_code") -> Column:
    """Default null or empty line codes to ``UNASSIGNED``. Unknown codes are left unchanged."""
    return F.coalesce(null_if_empty(line_code), F.lit(UNASSIGNED_LINE_CODE))


def display_line_name(display_name: Column | str) -> Column:
    """Return the line's display name, with a fallback for unknown or unnamed lines."""
    return F.coalesce(null_if_empty(display_name), F.lit(UNASSIGNED_LINE_NAME))


def direction_label(direction_num: Column | str = "direction_num") -> Column:
    """Return the label for direction 1 or 2, or null for any other value."""
    return map_values(direction_num, DIRECTION_LABELS)


def freshness_status(
    last_seen_at: Column | str, as_of: Column | str, stale_after_seconds: int
) -> Column:
    """Label a train stale if its age is strictly above the threshold, otherwise fresh."""
    return F.when(
        gap_exceeds(last_seen_at, as_of, stale_after_seconds), STALE
    ).otherwise(FRESH)


def opposite_terminal(destination: Column, start: Column, end: Column) -> Column:
    """Infer a train's origin as the terminal opposite its destination.

    Short-turning trains get a null origin. A null destination matches a null terminal.
    """
    return F.when(destination.eqNullSafe(start), end).when(
        destination.eqNullSafe(end), start
    )


def location_label(
    at_station: Column, current_name: Column | str, next_name: Column | str
) -> Column:
    """Build the most specific location label from the available station names."""
    current_station = null_if_empty(current_name)
    next_station = null_if_empty(next_name)
    return F.coalesce(
        F.when(at_station, F.concat(F.lit("At "), current_station)),
        F.concat(F.lit("Between "), current_station, F.lit(" and "), next_station),
        F.concat(F.lit("Approaching "), next_station),
        F.lit(LOCATION_UNAVAILABLE),
    )


def percent_label(ratio: Column) -> Column:
    """Format a ratio from 0 to 1 as a percentage, e.g. ``6.2%``, using half-even rounding."""
    return F.concat(F.format_number(ratio * 100, 1), F.lit("%"))
