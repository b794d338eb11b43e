"""Time arithmetic in UTC and microseconds, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# ISO-8601: date and time to the second, optional fractional seconds, and the UTC offset.
_LOCAL_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d([.,]\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other period."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add whole seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def gap_exceeds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether ``end`` is strictly more than ``seconds`` after ``start``."""
    return micros_between(start, end) > seconds * MICROS_PER_SECOND


def instant(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def timestamp_literal(text: str) -> Column:
    """Convert an ISO-8601 date or datetime to a timestamp literal. The offset defaults to UTC."""
    parsed = datetime.fromisoformat(text)
    return F.lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Format a timestamp as its UTC month, e.g. ``2025-11``."""
    return F.substring_index(utc_date(timestamp).cast("string"), "-", 2)


def format_utc_hour(timestamp: Column | str) -> Column:
    """Format a timestamp as its UTC hour, e.g. ``2025-10-31T23``."""
    hour = F.pmod(period_number(timestamp, HOUR), 24)
    return F.concat(utc_date(timestamp).cast("string"), F.format_string("T%02d", hour))


def utc_text(timestamp: Column | str) -> Column:
    """Spell a time like ``2025-10-31T23:59:58.000400+00:00``, leaving out a zero fraction."""
    minute = F.pmod(period_number(timestamp, MINUTE), 60)
    second = F.pmod(F.unix_seconds(timestamp), 60)
    fraction = F.pmod(F.unix_micros(timestamp), MICROS_PER_SECOND)
    return F.concat(
        format_utc_hour(timestamp),
        F.format_string(":%02d:%02d", minute, second),
        F.when(fraction > 0, F.format_string(".%06d", fraction)).otherwise(""),
        F.lit("+00:00"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null for other input. The offset defaults to UTC.

    The patterns are needed because Spark's cast also accepts bare dates, zone names and padding.
    """
    with_offset = F.when(
        text.rlike(rf"{_LOCAL_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return F.replace(with_offset, F.lit(","), F.lit(".")).try_cast("timestamp")
