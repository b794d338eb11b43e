"""Strict JSON parsing and canonical serialization.

All parsers share one definition of a valid object. Strings, keys and numbers may have any length.
Documents nested deeper than ``MAX_DEPTH`` are rejected by every parser and recorded as unreadable.
"""

import hashlib
import json
import re
import secrets
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DEPTH = 5000

_WRAPPER_DEPTH = 2
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxNestingDepth": str(MAX_DEPTH + _WRAPPER_DEPTH),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
# Randomized so that input cannot forge the sentinel and close its JSON wrapper early.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

# Spark's parser rejects keys over 50,000 UTF-16 code units. The keys we read are much shorter.
_MAX_KEY_CHARS = 12_000
_JSON_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_KEY_OR_STRING_PATTERN = rf'("{_JSON_CHAR_PATTERN}{{0,{_MAX_KEY_CHARS}}}+){_JSON_CHAR_PATTERN}*+("\s*+:)|("{_JSON_CHAR_PATTERN}*+"?)'


def prevent_filter_pushdown(expr: Column) -> Column:
    """Prevent downstream filters from re-evaluating an expensive expression.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot do so through a generator, even one that yields a single row.
    """
    return F.explode(F.array(expr))


def _parse_with_sentinel(text: Column | str, schema: str = "") -> Column:
    """Parse text as an array element followed by a sentinel, to detect trailing content.

    Spark's parsers stop at the end of the first value and would accept ``{} garbage``.
    """
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    fields = ", ".join(filter(None, [schema, f"{_END_SENTINEL} boolean"]))
    return F.from_json(
        wrapped, f"items array<struct<{fields}>>, error string", _STRICT_JSON_OPTIONS
    )


def _truncate_json_keys(text: Column | str) -> Column:
    return F.regexp_replace(text, _KEY_OR_STRING_PATTERN, "$1$2$3")


def is_json_object(text: Column | str) -> Column:
    """Check whether text is one well-formed JSON object (parses as ``{}`` with fields ignored)."""

    def parses_as_empty_object(candidate: Column | str) -> Column:
        return _parse_with_sentinel(candidate).eqNullSafe(
            _parse_with_sentinel(F.lit("{}"))
        )

    return (
        F.when(parses_as_empty_object(text), True)
        .when(
            F.length(text) > _MAX_KEY_CHARS,
            parses_as_empty_object(_truncate_json_keys(text)),
        )
        .otherwise(False)
    )


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema: str
) -> DataFrame:
    """Parse ``json_col`` into the struct column ``output_col``; null if it is not a JSON object.

    Missing fields and fields of the wrong type are null, and unknown fields are ignored.
    """
    items = F.col(f"{output_col}.items")
    error = F.col(f"{output_col}.error")
    parsed = F.when(F.get(items, 1)[_END_SENTINEL], F.get(items, 0))
    reparsed = F.get(
        _parse_with_sentinel(_truncate_json_keys(json_col), schema)["items"], 0
    )
    value = F.when(error.isNull(), parsed).when(is_json_object(json_col), reparsed)
    return (
        df.withColumn(output_col, _parse_with_sentinel(json_col, schema))
        .withColumn(output_col, prevent_filter_pushdown(value))
        .withColumn(output_col, F.col(output_col).dropFields(_END_SENTINEL))
    )


def to_sorted_json(map_col: Column) -> Column:
    """Serialize a map as compact JSON with sorted keys; null becomes ``{}``."""
    sorted_map = F.map_from_entries(F.sort_array(F.map_entries(map_col)))
    return F.coalesce(F.to_json(sorted_map), F.lit("{}"))


def canonicalize_json_body(
    text: Column | str,
    list_name: Column,
    inside: str | None = None,
    hashed: bool = False,
) -> Column:
    """Serialize a JSON object in canonical form and count its records.

    Returns a struct of ``text`` (sorted keys, no whitespace, ASCII only) and ``record_count``
    (the length of the ``list_name`` field, if it is an array). Both are null for anything but an
    object. If ``inside`` is set, that field is used as the body. ASCII is escaped only where
    JSON requires it, and numbers that overflow a double are serialized as ``1e999``.
    If ``hashed`` is set, ``text`` is the SHA-256 of the canonical JSON, and a worker holds only
    one canonical string in memory at a time.

    This is the only Python UDF on the ingest path: Spark's writer turns ``2.0`` into ``2``,
    so its hashes would differ from those that publishers compute for the same content.
    The helpers are nested so they are serialized with the task and need no package on executors.
    """

    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def get_nesting_depth(value: object) -> int:
        nodes, depth = [value], 0
        while nodes := [node for node in nodes if isinstance(node, dict | list)]:
            child_groups = (
                node.values() if isinstance(node, dict) else node for node in nodes
            )
            nodes, depth = [
                child for children in child_groups for child in children
            ], depth + 1
        return depth

    def normalize_token(token: re.Match) -> str:
        if token[0] == "Infinity":
            return "1e999"
        return "\\\\".join(
            part.replace("\\u007f", "\x7f") for part in token[0].split("\\\\")
        )

    def canonicalize(
        document: str | None, records_key: str | None
    ) -> tuple[str | None, int | None]:
        try:
            body = json.loads(document or "", parse_constant=reject_constant)
        except (ValueError, RecursionError):
            return None, None
        if (
            document.count("{") + document.count("[") > MAX_DEPTH
            and get_nesting_depth(body) > MAX_DEPTH
        ):
            return None, None
        if inside and isinstance(body, dict):
            body = body.get(inside)
        if not isinstance(body, dict):
            return None, None
        canonical = json.dumps(body, sort_keys=True, separators=(",", ":"))
        if "Infinity" in canonical or "\\u007f" in canonical:
            canonical = re.sub(
                r'"(?:[^"\\]++|\\.)*+"|Infinity', normalize_token, canonical
            )
        if hashed:
            canonical = hashlib.sha256(canonical.encode()).hexdigest()
        records = body.get(records_key)
        return canonical, len(records) if isinstance(records, list) else None

    @F.arrow_udf("text string, record_count int")
    def canonical_json(documents: pa.Array, records_keys: pa.Array) -> pa.Array:
        sys.set_int_max_str_digits(0)
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * MAX_DEPTH))
        json_strings = (document.as_py() for document in documents)
        results = list(map(canonicalize, json_strings, records_keys.to_pylist()))
        return pa.array(
            results, pa.struct({"text": pa.string(), "record_count": pa.int32()})
        )

    return canonical_json(text, list_name)
