"""Serialization format for shuffling model data: rows of ``key, part, parcel``.

``key`` identifies a cell, a stripe or a block of documents, ``part`` is the payload kind, and
``parcel`` is a binary payload of compressed columns.
"""

import enum
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from railboard.llm import tasks

PAYLOAD_SCHEMA = "key bigint, part int, parcel binary"


class PayloadKind(enum.IntEnum):
    """The type of data in a payload. Model payloads sort before those of the documents to score."""

    WORDS = 0
    CONTEXTS = 1
    DISHES = 2
    REPEATED = 3
    SINGLE = 4
    SEATING = 5
    DOCUMENTS = 6
    TOKENS = 7


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns of non-negative integers. The first column must be sorted.

    Bytes of equal significance are stored together, which shrinks a bigram to about three bytes.
    """
    encoded_columns = [np.diff(columns[0], prepend=0), *columns[1:]]
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8)
        for column in encoded_columns
    ]
    byte_planes = [
        np.ascontiguousarray(column, "<i8").view(np.uint8)[byte_index::8].tobytes()
        for column, width in zip(encoded_columns, widths)
        for byte_index in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    body = b"".join(
        compressor.compress(plane) + compressor.flush(flush_mode)
        for plane in byte_planes
    )
    return bytes([len(widths), *widths]) + body + compressor.flush()


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Decompress a payload written by ``pack_columns`` into its columns."""
    widths = parcel[1 : 1 + parcel[0]]
    body = (
        zstandard.ZstdDecompressor().decompressobj().decompress(parcel[1 + parcel[0] :])
    )
    byte_planes = iter(
        np.frombuffer(body, np.uint8).reshape(sum(widths), len(body) // sum(widths))
    )
    columns = [np.zeros(len(body) // sum(widths), "<i8") for _ in widths]
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            column.view(np.uint8)[byte_index::8] = next(byte_planes)
    return [np.cumsum(columns[0]), *columns[1:]]


def unpack_and_concat(payloads: list[bytes]) -> list[np.ndarray]:
    """Unpack payloads and concatenate their corresponding columns."""
    return [np.concatenate(chunks) for chunks in zip(*map(unpack, payloads))]


def rows_to_columns(*rows: tuple[int, PayloadKind, bytes]) -> dict[str, list]:
    """Transpose ``(key, part, parcel)`` tuples into a dict of columns."""
    return dict(zip(("key", "part", "parcel"), map(list, zip(*rows))))


def apply_by_key(
    payloads_df: DataFrame,
    func: Callable[[int, dict], tasks.Columns],
    extra_columns: str = "",
) -> DataFrame:
    """Call ``func`` once per key, passing the key and its payloads grouped by kind."""

    def apply_to_group(group: pa.RecordBatch) -> tasks.Columns:
        payloads_by_kind = defaultdict(list)
        for kind, payload in zip(
            group["part"].to_pylist(), group["parcel"].to_pylist()
        ):
            payloads_by_kind[kind].append(payload)
        return func(group["key"][0].as_py(), payloads_by_kind)

    input_df = payloads_df.select("key", "part", "parcel")
    return tasks.map_groups(
        input_df, ["key"], apply_to_group, PAYLOAD_SCHEMA + extra_columns
    )
