"""Partition the bigrams of a corpus over a square 2D grid.

The vocabulary is split into ``side`` stripes. A bigram belongs to the cell whose row is its first
word's stripe and whose column is its second word's stripe. This limits skew, as the bigrams of even
the most frequent word are spread over a whole row and column, and each cell needs only two stripes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railboard.llm import tasks
from railboard.llm.language_model.parcels import (
    PAYLOAD_SCHEMA,
    PayloadKind,
    rows_to_columns,
    apply_by_key,
    pack_columns,
    unpack,
)
from railboard.llm.words import find_run_starts, tokenize_on_whitespace

# End-of-document token, which also serves as the context of a document's first word.
BOUNDARY_HASH = np.uint64(1 << 63)

_BLOCK_TOKENS = 1_200_000
_MERGE_PAIRS = 1_000_000
_STRIPE_WORDS = 500_000


class TokenBlock(NamedTuple):
    """Consecutive documents of a partition. ``tokens`` are indices into the ``words`` hashes."""

    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Tokenize ``doc_id, text`` rows and group them into blocks of bounded size."""
    buffer, num_tokens = [], 0
    for batch in tasks.split_batches(batches):
        hashes, row_indices = tokenize_on_whitespace(batch["text"])
        counts = np.bincount(row_indices, minlength=len(batch))
        buffer.append(
            (
                batch["doc_id"],
                counts + 1,
                np.insert(hashes, counts.cumsum(), BOUNDARY_HASH),
            )
        )
        num_tokens += len(hashes) + len(batch)
        if num_tokens >= _BLOCK_TOKENS:
            block = _build_token_block(buffer)
            buffer = []
            num_tokens = 0
            yield block
    if buffer:
        yield _build_token_block(buffer)


def _build_token_block(
    tokenized_batches: list[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> TokenBlock:
    doc_ids, lengths, hashes = zip(*tokenized_batches)
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    words = encoded.dictionary.to_numpy()
    tokens = encoded.indices.to_numpy()
    return TokenBlock(pa.concat_arrays(doc_ids), np.concatenate(lengths), words, tokens)


def count_words(docs_df: DataFrame) -> DataFrame:
    """Return ``word, count`` per token hash in ``doc_id, text`` rows, including boundary tokens."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for block in blocks(batches):
            yield {
                "word": block.words.view(np.int64),
                "count": np.bincount(block.tokens),
            }

    partial_counts_df = tasks.map_partitions(
        docs_df, count_partition, "word bigint, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Grid:
    """A grid partitioner: the stripe count and a broadcast lookup of codes for frequent words.

    The short codes only reduce payload size. Other words are identified by their hash and are
    processed the same way.
    """

    side: int
    frequent: Broadcast

    @classmethod
    def plan(
        cls, word_counts_df: DataFrame, tokens_per_cell: int, max_broadcast_words: int
    ) -> "Grid":
        """Size a grid from ``count_words`` output, broadcasting at most ``max_broadcast_words``."""
        # The unpartitioned window stays small: N tokens have fewer than sqrt(2N) distinct counts.
        histogram_df = word_counts_df.groupBy("count").agg(F.count("*").alias("words"))
        cumulative_words = F.sum("words").over(Window.orderBy(F.desc("count")))
        num_tokens, vocab_size, min_count = (
            histogram_df.withColumn("as_frequent", cumulative_words)
            .agg(
                F.sum(F.col("count") * F.col("words")),
                F.sum("words"),
                F.min(
                    F.when(F.col("as_frequent") <= max_broadcast_words, F.col("count"))
                ),
            )
            .first()
        )
        frequent_words = word_counts_df.filter(
            F.col("count") >= F.lit(min_count)
        ).toArrow()
        hashes = frequent_words["word"].to_numpy().view(np.uint64)
        hash_order = np.argsort(hashes)
        ranks = np.empty(len(hashes), np.int32)
        count_order = np.argsort(
            -frequent_words["count"].to_numpy()[hash_order], kind="stable"
        )
        ranks[count_order] = np.arange(len(hashes))
        side = max(
            1,
            math.sqrt((num_tokens or 0) / tokens_per_cell),
            (vocab_size or 0) / _STRIPE_WORDS,
        )
        rank_lookup = word_counts_df.sparkSession.sparkContext.broadcast(
            (hashes[hash_order], ranks)
        )
        return cls(math.ceil(side), rank_lookup)

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's stripe and its code within that stripe."""
        frequent_hashes, ranks = self.frequent.value
        word_ids = (hashes >> np.uint64(2)).astype(np.int64) + len(frequent_hashes)
        order = np.argsort(hashes)
        indices, found = search_sorted(frequent_hashes, hashes[order])
        word_ids[order[found]] = ranks[indices[found]]
        return word_ids % self.side, word_ids // self.side

    def pairs(
        self, block: TokenBlock, by_document: bool
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield the block's bigram counts for each cell, sorted by word code.

        The columns are first word, second word, document index (if ``by_document``) and count.
        """
        stripes, codes = self.locate(block.words)
        order = np.argsort(codes)
        inverse_order = np.empty(len(order), np.int64)
        inverse_order[order] = np.arange(len(order))
        stripes, codes, second_words = (
            stripes[order],
            codes[order],
            inverse_order[block.tokens],
        )
        first_words = np.roll(second_words, 1)
        num_docs = len(block.lengths) if by_document else 1
        keys = (first_words * len(codes) + second_words) * num_docs
        if by_document:
            keys += np.repeat(np.arange(num_docs), block.lengths)
        cells = stripes[first_words] * self.side + stripes[second_words]
        cell_order = np.argsort(
            cells.astype(np.min_scalar_type(self.side**2)), kind="stable"
        )
        for token_indices in np.split(
            cell_order, find_run_starts(cells[cell_order])[1:]
        ):
            unique_keys, counts = np.unique(keys[token_indices], return_counts=True)
            pair_keys, doc_indices = np.divmod(unique_keys, num_docs)
            columns = [
                codes[word_indices] for word_indices in np.divmod(pair_keys, len(codes))
            ]
            yield int(cells[token_indices[0]]), [
                *columns,
                *[doc_indices] * by_document,
                counts,
            ]


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up values in a sorted array, returning their indices and a mask of those found."""
    if not len(sorted_array):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values


def replicate_to_cells(stripes_df: DataFrame, side: int) -> DataFrame:
    """Replicate each stripe across its grid row as ``CONTEXTS`` and its column as ``DISHES``."""
    stripe = F.col("key")
    other_stripe = F.col("other")
    replicated_df = stripes_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    )
    cell_and_kind = F.stack(
        F.lit(2),
        *(stripe * side + other_stripe, F.lit(PayloadKind.CONTEXTS.value)),
        *(other_stripe * side + stripe, F.lit(PayloadKind.DISHES.value)),
    )
    return replicated_df.select(cell_and_kind.alias("key", "part"), "parcel")


def count_pairs(docs_df: DataFrame, grid: Grid) -> DataFrame:
    """Return each cell's sorted ``REPEATED`` and ``SINGLE`` bigram counts and ``tokens`` total."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        for block in blocks(batches):
            cells = grid.pairs(block, by_document=False)
            yield rows_to_columns(
                *(
                    (cell, PayloadKind.TOKENS, pack_columns(*columns))
                    for cell, columns in cells
                )
            )

    def merge_counts(cell: int, payloads_by_kind: dict) -> tasks.Columns:
        partial_counts, num_unmerged = [], 0
        for columns in map(unpack, payloads_by_kind[PayloadKind.TOKENS]):
            partial_counts.append(columns)
            num_unmerged += len(columns[0])
            if num_unmerged > _MERGE_PAIRS:
                partial_counts = [_sum_pair_counts(partial_counts)]
                num_unmerged = 0
        first_codes, second_codes, counts = _sum_pair_counts(partial_counts)
        masks = {PayloadKind.REPEATED: counts > 1, PayloadKind.SINGLE: counts == 1}
        packed_rows = (
            (
                cell,
                kind,
                pack_columns(first_codes[mask], second_codes[mask], counts[mask]),
            )
            for kind, mask in masks.items()
        )
        return {**rows_to_columns(*packed_rows), "tokens": [counts.sum(), 0]}

    return apply_by_key(
        tasks.map_partitions(docs_df, emit_partial_counts, PAYLOAD_SCHEMA),
        merge_counts,
        ", tokens bigint",
    )


def _sum_pair_counts(partial_counts: list[list[np.ndarray]]) -> list[np.ndarray]:
    first_codes, second_codes, counts = map(np.concatenate, zip(*partial_counts))
    keys = _dense_ranks(first_codes) << 32 | _dense_ranks(second_codes)
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return [
        first_codes[order[starts]],
        second_codes[order[starts]],
        np.add.reduceat(counts[order], starts),
    ]


def _dense_ranks(codes: np.ndarray) -> np.ndarray:
    encoded = pa.array(codes).dictionary_encode()
    return np.argsort(np.argsort(encoded.dictionary.to_numpy()))[
        encoded.indices.to_numpy()
    ]
