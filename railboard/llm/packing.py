"""Hierarchical multi-length packing of documents into training sequences.

Each document is assigned to the shortest tier that fits it. Tiers are processed longest first with
best-fit bin packing, and remaining capacity is filled from shorter tiers: with whole documents
where they fit, then with a document prefix for the last few tokens. Sequences with similar
attention cost are then grouped into training steps.

Each task packs its own partition using a bounded buffer, so tokens are never shuffled. Documents
are processed in a deterministic order, so a retried task produces the same sequences.
"""

import bisect
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.llm import tasks
from railboard.llm.vocabulary import broadcast_vocabulary
from railboard.llm.words import text_or_empty

PIECE_COLUMNS = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "bigint",
    "ids": "binary",
    "doc_tokens": "bigint",
    "sequence_id": "bigint",
    "offset": "bigint",
    "tier": "int",
    "step_id": "bigint",
    "device": "int",
}

_IDS_PER_PARTITION = 2**33
# Encoding uses many times the text's size in memory, on top of the vocabulary and packing buffer.
_ENCODED_BYTES = tasks.SLICE_BYTES // 2
_PIECES_PER_BATCH = 512
_length = attrgetter("length")


@dataclass(frozen=True)
class PackingConfig:
    """Context lengths (ascending, each a divisor of the longest) and training step settings.

    In a step, each of the ``devices`` gets sequences of one tier totalling the longest tier's length.
    ``end_id`` is the end-of-document token. A task buffers ``pool_tokens`` tokens before packing.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    devices: int = 8
    end_id: int = 0
    pool_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        is_ascending = list(self.tiers) == sorted(set(self.tiers))
        if (
            not self.tiers
            or not is_ascending
            or any(t < 1 or self.tiers[-1] % t for t in self.tiers)
        ):
            raise ValueError("tiers must rise, and each must divide the longest")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    doc_ids: np.ndarray
    start: int
    length: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(
            start=self.start + length, length=self.length - length
        )
        return self._replace(length=length), remainder


def pack_documents(
    docs: DataFrame, vocabulary_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack ``doc_id, text`` rows, returning one row of ``PIECE_COLUMNS`` per piece.

    ``ids`` holds little-endian 32-bit token ids. All sequences and steps are full, except for each
    partition's last sequence and its last step per tier. A null or empty text yields only the
    end-of-document token. Duplicate rows and rows with null ids are packed like any other.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        packer = _Packer(config, TaskContext.get().partitionId() * _IDS_PER_PARTITION)
        for batch in tasks.split_batches(batches, _ENCODED_BYTES):
            encoded = vocabulary.value.encode(batch["text"])
            end_offsets = encoded.offsets.to_numpy()[1:]
            token_ids = np.insert(
                encoded.values.to_numpy(), end_offsets, config.end_id
            ).astype("<u4")
            documents = np.split(
                token_ids, end_offsets[:-1] + np.arange(1, len(end_offsets))
            )
            for doc_id, doc_token_ids in zip(batch["doc_id"].to_pylist(), documents):
                packer.route(doc_id, doc_token_ids)
                if packer.gathered >= config.pool_tokens:
                    yield from _iter_batches(packer.drain(final=False))
        yield from _iter_batches(packer.drain(final=True))

    rows = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in PIECE_COLUMNS.items()
    )
    return tasks.map_partitions(
        rows.sortWithinPartitions("doc_id", "text"), pack_partition, schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with token ``ids`` and piece ``lengths`` for attention masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    keys = ("sequence_id", "tier", "step_id", "device")
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces.groupBy(*keys)
        .agg(sorted_pieces.alias("pieces"))
        .select(*keys, token_ids.alias("ids"), F.col("pieces.length").alias("lengths"))
    )


class _Packer:
    """Buffers one partition's pieces, packs them into sequences and groups those into steps."""

    def __init__(self, config: PackingConfig, start_id: int) -> None:
        self.gathered = 0
        self._plan = config
        self._waiting: list[Piece] = []
        self._sequences: dict[int, list[list[Piece]]] = {
            tier: [] for tier in config.tiers
        }
        self._sequence_ids = itertools.count(start_id)
        self._step_ids = itertools.count(start_id)

    def route(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Split a document into full sequences of the longest tier and buffer the remainder."""
        max_length = self._plan.tiers[-1]
        n_full, remainder = divmod(len(token_ids), max_length)
        for i in range(n_full):
            self._sequences[max_length].append(
                [Piece(doc_id, token_ids, i * max_length, max_length)]
            )
        if remainder:
            self._waiting.append(
                Piece(doc_id, token_ids, n_full * max_length, remainder)
            )
        self.gathered += max(len(token_ids), self._plan.tiers[0])

    def drain(self, final: bool) -> Iterator[tuple]:
        """Pack buffered pieces and yield rows for complete steps, or for all steps if ``final``."""
        pending, self._waiting, self.gathered = (
            sorted(self._waiting, key=_length),
            [],
            0,
        )
        for lower_tier, tier in reversed(
            list(itertools.pairwise((0, *self._plan.tiers)))
        ):
            tier_start = bisect.bisect_right(pending, lower_tier, key=_length)
            windows = _best_fit(pending[tier_start:], tier)
            pending = pending[:tier_start]
            for window in _fill_windows(windows, pending):
                if final or sum(map(_length, window)) == tier:
                    self._sequences[tier].append(window)
                else:
                    self._waiting += window
            yield from self._steps(tier, final)

    def _steps(self, tier: int, final: bool) -> Iterator[tuple]:
        """Group sequences into steps by attention cost and assign them to devices in zigzag order."""
        devices = self._plan.devices
        sequences = self._sequences[tier]
        per_step = devices * self._plan.tiers[-1] // tier
        count = len(sequences) if final else len(sequences) - len(sequences) % per_step
        by_cost = sorted(
            sequences[:count], key=lambda window: -sum(p.length**2 for p in window)
        )
        self._sequences[tier] = sequences[count:]
        for step_start in range(0, count, per_step):
            step_id = next(self._step_ids)
            device_order = itertools.cycle([*range(devices), *reversed(range(devices))])
            for window, device in zip(
                by_cost[step_start : step_start + per_step], device_order
            ):
                sequence_id, offset = next(self._sequence_ids), 0
                for doc_id, token_ids, start, length in window:
                    piece = (
                        doc_id,
                        start,
                        length,
                        token_ids[start : start + length].tobytes(),
                        len(token_ids),
                    )
                    yield (*piece, sequence_id, offset, tier, step_id, device)
                    offset += length


def _best_fit(pieces: list[Piece], tier: int) -> list[tuple[int, list[Piece]]]:
    """Pack length-sorted pieces using best-fit decreasing. Return windows sorted by free space."""
    windows: list[tuple[int, list[Piece]]] = []
    for piece in reversed(pieces):
        index = bisect.bisect_left(windows, piece.length, key=itemgetter(0))
        free_space, window = windows.pop(index) if index < len(windows) else (tier, [])
        window.append(piece)
        bisect.insort(windows, (free_space - piece.length, window), key=itemgetter(0))
    return windows


def _fill_windows(
    windows: list[tuple[int, list[Piece]]], fillers: list[Piece]
) -> Iterator[list[Piece]]:
    """Fill each window's free space from sorted ``fillers``. Only the last window may be partial.

    When the fillers run out, the emptiest window's pieces are redistributed to the others.
    """
    spare_pieces: list[Piece] = []
    while windows:
        free_space, window = windows.pop(0)
        while free_space and (fillers or spare_pieces or windows):
            if not (fillers or spare_pieces):
                spare_pieces = sorted(windows.pop()[1], key=_length)
            window.append(_take_piece(fillers or spare_pieces, free_space))
            free_space -= window[-1].length
        yield window
    if spare_pieces:
        yield spare_pieces


def _take_piece(pieces: list[Piece], free_space: int) -> Piece:
    """Pop the longest of the sorted pieces that fits, or split a prefix off the shortest."""
    if n_fitting := bisect.bisect_right(pieces, free_space, key=_length):
        return pieces.pop(n_fitting - 1)
    prefix, pieces[0] = pieces[0].cut(free_space)
    return prefix


def _iter_batches(rows: Iterator[tuple]) -> Iterator[tasks.Columns]:
    while batch := list(itertools.islice(rows, _PIECES_PER_BATCH)):
        yield dict(zip(PIECE_COLUMNS, map(list, zip(*batch))))
