"""Score documents in three stages: route bigrams to cells, score them, and aggregate by block.

A token's probability is the mean of its predictive probabilities over the retained samples.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from railboard.llm import tasks
from railboard.llm.language_model.gibbs import ParentTotals, Stripe
from railboard.llm.language_model.grid import Grid, blocks, search_sorted
from railboard.llm.language_model.parcels import (
    PayloadKind,
    rows_to_columns,
    pack_columns,
    unpack,
    unpack_and_concat,
)
from railboard.llm.language_model.seating import PitmanYorPrior

_HEADER_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
# Log probabilities are summed in fixed point with this unit, so the total is order-independent.
_LOG_UNIT = -(2.0**-32)


def ask_cells(
    batches: Iterator[pa.RecordBatch], grid: Grid, cell_shares: dict[int, int]
) -> Iterator[tasks.Columns]:
    """Route each block's bigrams to their grid cells, salting skewed cells round-robin."""
    partition_id = TaskContext.get().partitionId()
    for block_index, block in enumerate(blocks(batches)):
        rows = [
            (cell, PayloadKind.TOKENS, pack_columns(*cols))
            for cell, cols in grid.pairs(block, by_document=True)
        ]
        header = pa.record_batch([block.doc_ids, block.lengths], schema=_HEADER_SCHEMA)
        rows.append(
            (rows[0][0], PayloadKind.DOCUMENTS, header.serialize().to_pybytes())
        )
        salts = [
            (partition_id + block_index) % cell_shares.get(cell, 1)
            for cell, _, _ in rows
        ]
        yield {
            **rows_to_columns(*rows),
            "number": [partition_id << 32 | block_index] * len(rows),
            "share": salts,
        }


def answer_blocks(
    batches: Iterator[pa.RecordBatch],
    prior: PitmanYorPrior,
    parents: list[ParentTotals],
    train_tokens: int,
) -> Iterator[tasks.Columns]:
    """Yield each cell's partial scores, keyed by block. A cell's model rows must come first."""
    rows = (row for batch in tasks.split_batches(batches) for row in batch.to_pylist())
    for _, group in itertools.groupby(rows, lambda row: (row["key"], row["share"])):
        payloads_by_kind, scorer = defaultdict(list), None
        for row in group:
            if row["part"] == PayloadKind.TOKENS:
                scorer = scorer or _CellScorer(
                    payloads_by_kind, prior, parents, train_tokens
                )
                yield rows_to_columns(
                    (row["number"], PayloadKind.TOKENS, scorer.score(row["parcel"]))
                )
            elif row["part"] == PayloadKind.DOCUMENTS:
                yield rows_to_columns(
                    (row["number"], PayloadKind.DOCUMENTS, row["parcel"])
                )
            else:
                payloads_by_kind[row["part"]].append(row["parcel"])


class _CellScorer:
    """One cell's shard of the model. Each value array ends with a sentinel for unseen keys."""

    def __init__(
        self,
        payloads_by_kind: dict,
        prior: PitmanYorPrior,
        parents: list[ParentTotals],
        train_tokens: int,
    ) -> None:
        self._prior = prior
        self._log_total = math.log10(train_tokens + parents[0].words + 1)
        empty = np.zeros(0, np.int64)
        empty_stripes = [Stripe(*[empty] * 5).packed()] * len(parents)
        self._all_tables, self._shared = [], []
        for contexts in map(
            Stripe.read, payloads_by_kind[PayloadKind.CONTEXTS] or empty_stripes
        ):
            self._all_tables.append(np.append(contexts.tables, 0))
        for targets, parent in zip(
            map(Stripe.read, payloads_by_kind[PayloadKind.DISHES] or empty_stripes),
            parents,
        ):
            parent_counts = np.append(targets.parent_customers, 0), np.append(
                targets.parent_tables, 0
            )
            self._shared.append(parent.predictive(*parent_counts))
        self._contexts = contexts.codes
        self._all_customers = np.append(contexts.counts, 0)
        self._dishes = targets.codes
        self._dish_counts = np.append(targets.counts, 0)

        pairs = (
            unpack_and_concat(
                payloads_by_kind[PayloadKind.REPEATED]
                + payloads_by_kind[PayloadKind.SINGLE]
            )
            or [empty] * 3
        )
        keys = self._places(*pairs[:2])[2]
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._counts = np.append(pairs[2][order], 0)
        sampled_tables = [
            unpack(payload)[1] for payload in payloads_by_kind[PayloadKind.SEATING]
        ] or [empty] * len(parents)
        singleton_tables = np.ones(len(keys) - len(sampled_tables[0]), np.int64)
        self._tables = [
            np.append(np.append(tables, singleton_tables)[order], 0)
            for tables in sampled_tables
        ]

    def score(self, payload: bytes) -> bytes:
        """Return packed per-document partial scores for a block's bigrams in this cell."""
        first_codes, second_codes, doc_indices, pair_counts = unpack(payload)
        context_indices, target_indices, keys = self._places(first_codes, second_codes)
        pair_indices = _index_or_sentinel(self._keys, keys)
        customers = self._counts[pair_indices]
        total_customers = self._all_customers[context_indices]
        sample_probs = [
            self._prior.predictive(
                customers,
                tables[pair_indices],
                total_customers,
                total_tables[context_indices],
                parent_probs[target_indices],
            )
            for tables, total_tables, parent_probs in zip(
                self._tables, self._all_tables, self._shared
            )
        ]
        unigram_counts = self._dish_counts[target_indices]
        terms = (
            unigram_counts > 0,
            (np.log10(unigram_counts + 1) - self._log_total) / _LOG_UNIT,
            np.log10(np.mean(sample_probs, axis=0)) / _LOG_UNIT,
        )
        unique_docs = np.flatnonzero(np.bincount(doc_indices))
        partial_sums = (
            np.bincount(doc_indices, pair_counts * term)[unique_docs] for term in terms
        )
        return pack_columns(
            unique_docs, *(np.rint(total).astype(np.int64) for total in partial_sums)
        )

    def _places(
        self, first_codes: np.ndarray, second_codes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        context_indices = _index_or_sentinel(self._contexts, first_codes)
        target_indices = _index_or_sentinel(self._dishes, second_codes)
        return context_indices, target_indices, context_indices << 32 | target_indices


def _index_or_sentinel(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    indices, found = search_sorted(sorted_array, values)
    return np.where(found, indices, len(sorted_array))


def add_up_block(answers: pa.RecordBatch) -> tasks.Columns:
    kinds = answers["part"].to_pylist()
    payloads = answers["parcel"].to_pylist()
    header_buffer = pa.py_buffer(payloads.pop(kinds.index(PayloadKind.DOCUMENTS)))
    header = pa.ipc.read_record_batch(header_buffer, _HEADER_SCHEMA)
    totals = np.zeros((3, len(header)), np.int64)
    for doc_indices, *partial_sums in map(unpack, payloads):
        totals[:, doc_indices] += partial_sums
    return {
        "doc_id": header["doc_id"],
        "n_tokens": header["n_tokens"],
        "n_known": totals[0],
        "base_score": totals[1] * _LOG_UNIT,
        "score": totals[2] * _LOG_UNIT,
    }
