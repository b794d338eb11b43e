"""Gibbs sampler state and the sweep that updates it.

Each grid cell resamples table counts for the context restaurants, conditioned on the parent. Each
stripe (vocabulary partition) then aggregates table counts per word and resamples the parent. Only
bigrams seen at least twice are resampled, as a singleton always has exactly one table.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.llm import tasks
from railboard.llm.language_model.grid import Grid, replicate_to_cells
from railboard.llm.language_model.parcels import (
    PAYLOAD_SCHEMA,
    PayloadKind,
    rows_to_columns,
    apply_by_key,
    pack_columns,
    unpack,
    unpack_and_concat,
)
from railboard.llm.language_model.seating import PitmanYorPrior, sample_table_counts
from railboard.session import materialize_as_parquet


class Stripe(NamedTuple):
    """A vocabulary partition with per-word token, context table, parent customer and parent table counts."""

    codes: np.ndarray
    counts: np.ndarray
    tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray

    @classmethod
    def read(cls, payload: bytes) -> "Stripe":
        codes, counts, table_deltas, customer_deltas, parent_tables = unpack(payload)
        return cls(
            codes,
            counts,
            counts - table_deltas,
            counts - customer_deltas,
            parent_tables,
        )

    def packed(self) -> bytes:
        codes, counts, tables, parent_customers, parent_tables = self
        return pack_columns(
            codes, counts, counts - tables, counts - parent_customers, parent_tables
        )


class ParentTotals(NamedTuple):
    """Aggregate counts for the parent restaurant shared by all contexts."""

    prior: PitmanYorPrior
    words: int
    customers: int
    tables: int

    def predictive(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        uniform_prob = 1 / (self.words + 1)
        return self.prior.predictive(
            customers, tables, self.customers, self.tables, uniform_prob
        )

    @property
    def new_table_weight(self) -> float:
        return self.prior.new_table_weight(self.tables) / (self.words + 1)


class SamplerState(NamedTuple):
    """The state of the Gibbs sampler between sweeps."""

    stripes: DataFrame
    seating: DataFrame
    parent: ParentTotals


def build_initial_stripes(word_counts: DataFrame, grid: Grid) -> DataFrame:
    """Build the stripes for the initial sampler state, with one table per token."""

    def assign_stripes(batch: pa.RecordBatch) -> tasks.Columns:
        stripe_ids, codes = grid.locate(batch["word"].to_numpy().view(np.uint64))
        return {"key": stripe_ids, "code": codes, "count": batch["count"]}

    def build_stripe(batch: pa.RecordBatch) -> tasks.Columns:
        order = np.argsort(batch["code"].to_numpy())
        codes = batch["code"].to_numpy()[order]
        counts = batch["count"].to_numpy()[order]
        state = Stripe(codes, counts, counts, counts, np.ones_like(counts))
        return rows_to_columns(
            (batch["key"][0].as_py(), PayloadKind.WORDS, state.packed())
        )

    keyed_counts = tasks.map_slices(
        word_counts, assign_stripes, "key bigint, code bigint, count bigint"
    )
    return tasks.map_groups(keyed_counts, ["key"], build_stripe, PAYLOAD_SCHEMA)


@dataclass(frozen=True)
class GibbsSweep:
    """One Gibbs sweep. RNGs depend only on ``seed`` and grid position, so task retries are deterministic."""

    side: int
    prior: PitmanYorPrior
    parent: ParentTotals
    candidates: tuple[PitmanYorPrior, ...]
    seed: tuple[int, int]

    def run(
        self, cells: DataFrame, state: SamplerState
    ) -> tuple[SamplerState, PitmanYorPrior]:
        """Return the next state and the prior that best fits the input state."""
        repeated_bigrams = cells.filter(
            F.col("part") == PayloadKind.REPEATED.value
        ).drop("tokens")
        cell_inputs = repeated_bigrams.union(
            replicate_to_cells(state.stripes, self.side)
        )
        if self.candidates:
            cell_inputs = cell_inputs.union(state.seating)
        cell_outputs = materialize_as_parquet(
            apply_by_key(cell_inputs, self._reseat_cell, ", fits array<double>")
        )
        is_seating = F.col("part") == PayloadKind.SEATING.value
        stripe_inputs = (
            cell_outputs.filter(~is_seating).drop("fits").union(state.stripes)
        )
        stripes = materialize_as_parquet(
            apply_by_key(
                stripe_inputs, self._reseat_parent, ", customers bigint, tables bigint"
            )
        )
        customers, tables = stripes.agg(F.sum("customers"), F.sum("tables")).first()
        parent = self.parent._replace(customers=customers or 0, tables=tables or 0)
        seating = cell_outputs.filter(is_seating).drop("fits")
        return SamplerState(
            stripes.drop("customers", "tables"), seating, parent
        ), self._best(cell_outputs)

    def _best(self, cell_outputs: DataFrame) -> PitmanYorPrior:
        if not self.candidates or not self.parent.words:
            return self.prior
        log_likelihoods = cell_outputs.agg(
            *(F.sum(F.get("fits", i)) for i in range(len(self.candidates)))
        ).first()
        return self.candidates[np.argmax(log_likelihoods)]

    def _random(self, kind: PayloadKind, key: int) -> np.random.Generator:
        return np.random.default_rng([*self.seed, kind, key])

    def _reseat_cell(self, cell_id: int, payloads: dict) -> tasks.Columns:
        row, column = divmod(cell_id, self.side)
        if not all(
            payloads[kind] for kind in (PayloadKind.CONTEXTS, PayloadKind.DISHES)
        ):
            return {"key": [], "part": [], "parcel": [], "fits": []}
        contexts = Stripe.read(*payloads[PayloadKind.CONTEXTS])
        targets = Stripe.read(*payloads[PayloadKind.DISHES])
        context_codes, target_codes, counts = unpack_and_concat(
            payloads[PayloadKind.REPEATED]
        ) or np.zeros((3, 0), np.int64)
        context_idx = contexts.codes.searchsorted(context_codes)
        target_idx = targets.codes.searchsorted(target_codes)

        # Cells in the same grid row or column draw identical samples for the stripe they share.
        row_rng = self._random(PayloadKind.CONTEXTS, row)
        new_table_weights = self.prior.draw_new_table_weights(contexts.tables, row_rng)
        discounted_counts = (
            targets.parent_customers
            - self.parent.prior.discount * targets.parent_tables
        )
        masses = self._random(PayloadKind.DISHES, column).standard_gamma(
            discounted_counts
        )[target_idx]
        sampled_probs = (masses + self.parent.new_table_weight) / (
            self.parent.prior.strength + self.parent.customers
        )
        cell_rng = self._random(PayloadKind.SEATING, cell_id)
        tables = sample_table_counts(
            counts,
            new_table_weights[context_idx] * sampled_probs,
            self.prior.discount,
            cell_rng,
        )

        log_likelihoods = []
        if self.candidates:
            _, previous_tables = unpack(*payloads[PayloadKind.SEATING])
            parent_probs = self.parent.predictive(
                targets.parent_customers, targets.parent_tables
            )[target_idx]
            gain_args = (
                counts,
                previous_tables,
                contexts.tables[context_idx],
                parent_probs,
            )
            log_likelihoods = [
                _repeat_log_likelihood_gain(prior, *gain_args)
                for prior in self.candidates
            ]
            if row == column:
                log_likelihoods = np.add(
                    log_likelihoods,
                    [_backoff_log_likelihood(p, contexts) for p in self.candidates],
                )
        output_columns = rows_to_columns(
            (
                cell_id,
                PayloadKind.SEATING,
                pack_columns(np.arange(len(tables)), tables),
            ),
            (row, PayloadKind.CONTEXTS, _pack_totals(context_idx, counts - tables)),
            (column, PayloadKind.DISHES, _pack_totals(target_idx, counts - tables)),
        )
        return {**output_columns, "fits": [log_likelihoods, None, None]}

    def _reseat_parent(self, stripe_id: int, payloads: dict) -> tasks.Columns:
        words = Stripe.read(*payloads[PayloadKind.WORDS])
        tables = words.counts.copy()
        customers = words.counts.copy()
        for totals, kind in (
            (tables, PayloadKind.CONTEXTS),
            (customers, PayloadKind.DISHES),
        ):
            for indices, deltas in map(unpack, payloads[kind]):
                totals[indices] -= deltas
        weights = np.full(len(customers), self.parent.new_table_weight)
        rng = self._random(PayloadKind.WORDS, stripe_id)
        parent_tables = sample_table_counts(
            customers, weights, self.parent.prior.discount, rng
        )
        state = Stripe(words.codes, words.counts, tables, customers, parent_tables)
        output_columns = rows_to_columns((stripe_id, PayloadKind.WORDS, state.packed()))
        return {
            **output_columns,
            "customers": [customers.sum()],
            "tables": [parent_tables.sum()],
        }


def _pack_totals(indices: np.ndarray, values: np.ndarray) -> bytes:
    totals = np.bincount(indices, values).astype(np.int64)
    return pack_columns(np.flatnonzero(totals), totals[totals > 0])


def _backoff_log_likelihood(prior: PitmanYorPrior, contexts: Stripe) -> float:
    """Return the leave-one-out log likelihood, up to a constant, assuming every token backs off."""
    weights = prior.new_table_weight(contexts.tables * (1 - 1 / contexts.counts))
    return contexts.counts @ np.log(weights / (prior.strength + contexts.counts - 1))


def _repeat_log_likelihood_gain(
    prior: PitmanYorPrior,
    counts: np.ndarray,
    tables: np.ndarray,
    context_tables: np.ndarray,
    parent_probs: np.ndarray,
) -> float:
    """Return the log likelihood gain over pure backoff from repeated bigrams joining existing tables."""
    existing_table_weights = (
        counts - 1 - prior.discount * np.maximum(tables * (1 - 1 / counts), 1)
    )
    new_table_weights = (
        prior.new_table_weight(context_tables - tables / counts) * parent_probs
    )
    return counts @ np.log1p(existing_table_weights / new_table_weights)
