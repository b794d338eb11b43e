"""Event hashing for deduplicating redelivered position records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.feeds import TRAIN_FIELDS

# Deduplication key for events. It excludes service type, car count and timestamps but includes
# the poll's batch ID, so a stationary train produces a new event in every poll.
EVENT_KEY_COLUMNS = (
    "ingestion_batch_id",
    "train_id",
    "train_number",
    "line_code",
    "direction_num",
    "circuit_id",
    "destination_station_code",
    "seconds_at_location",
)

_NUMERIC_COLUMNS = {
    field.column for field in TRAIN_FIELDS if field.data_type != "string"
}

# Characters that have a two-character JSON escape sequence.
_SHORT_ESCAPES = {
    "\b": "b",
    "\t": "t",
    "\n": "n",
    "\f": "f",
    "\r": "r",
    '"': '"',
    "\\": "\\",
}


def with_event_hash(records: DataFrame) -> DataFrame:
    """Add ``event_hash``: the SHA-256 of the event key as a compact, ASCII-only JSON array.

    String values are URL-encoded first. This is usually a no-op, and the array is hashed as is.
    Otherwise the encoding marks exactly the characters that may need JSON escaping.
    """
    quote = F.lit('"')
    values = [
        (
            F.col(name).cast("string")
            if name in _NUMERIC_COLUMNS
            else F.concat(quote, F.url_encode(name), quote)
        )
        for name in EVENT_KEY_COLUMNS
    ]
    json_array = F.concat(
        F.lit("["), F.array_join(F.array(*values), ",", "null"), F.lit("]")
    )
    encoded = F.col("event_hash")
    escaped = F.when(
        encoded.contains("%") | encoded.contains("+"), _url_to_json_escapes(encoded)
    )
    return records.withColumn("event_hash", json_array).withColumn(
        "event_hash", F.sha2(escaped.otherwise(encoded), 256)
    )


def _url_to_json_escapes(url_encoded: Column) -> Column:
    r"""Convert URL escapes to JSON escapes.

    Applies the short escapes, encodes every UTF-16 code unit as ``\uXXXX``, then unescapes the
    printable ASCII characters.
    """
    for character, escape in _SHORT_ESCAPES.items():
        url_encoded = F.replace(
            url_encoded, F.lit(f"%{ord(character):02X}"), F.lit(f"\\{escape}")
        )
    utf16_hex = F.lower(F.hex(F.encode(F.url_decode(url_encoded), "UTF-16BE")))
    unicode_escaped = F.regexp_replace(utf16_hex, "(....)", r"\\u$1")
    return F.url_decode(
        F.regexp_replace(unicode_escaped, r"\\u00([2-6].|7[0-9a-e])", "%$1")
    )
