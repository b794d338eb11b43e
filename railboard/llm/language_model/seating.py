"""Blocked Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process.

A restaurant is a context, a dish is a word, and a customer is one occurrence of that word.
Predictions depend on the seating arrangement only through each dish's table count. Given the rest
of the model, the probability that a dish's ``c`` customers occupy ``t`` tables is proportional to
``S(c, t) * w**t``. Here ``S`` are the generalised Stirling numbers, which sum over all such
arrangements, and ``w`` is the dish's new-table weight. All customers of a dish can therefore be
resampled in one draw.
"""

import functools
from typing import NamedTuple

import numpy as np

from railboard.llm.words import find_run_starts

MAX_EXACT_CUSTOMERS = 256

_BISECTION_STEPS = 50
_MAX_TRIALS = 2**50
_DRAWS_PER_BATCH = 2**20


class PitmanYorPrior(NamedTuple):
    """The parameters of a Pitman-Yor process: ``0 < discount < 1`` and ``strength > 0``."""

    discount: float
    strength: float

    def new_table_weight(self, total_tables: np.ndarray | float) -> np.ndarray | float:
        """Return the weight of a new table, given the restaurant's current table count."""
        return self.strength + self.discount * total_tables

    def predictive(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | float,
        total_tables: np.ndarray | float,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return a word's predictive probability, given its probability under the parent."""
        weight = (
            customers
            - self.discount * tables
            + self.new_table_weight(total_tables) * parent_prob
        )
        return weight / (self.strength + total_customers)

    def draw_new_table_weights(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary weight that makes each context's words conditionally independent."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + total_tables
        )


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each customer count and its new-table weight.

    Sampling is exact up to ``MAX_EXACT_CUSTOMERS`` customers. Larger counts use a saddle-point
    approximation of the same distribution, so the cost does not grow with the count.
    """
    tables = np.minimum(customers, 1)
    is_large = customers > MAX_EXACT_CUSTOMERS
    tables[is_large] = _approximate_table_counts(
        customers[is_large], weights[is_large], discount, rng
    )
    exact_indices = np.flatnonzero((customers > 1) & ~is_large)
    exact_indices = exact_indices[
        np.argsort(customers[exact_indices].astype(np.int16), kind="stable")
    ]
    for group in np.split(exact_indices, find_run_starts(customers[exact_indices]))[1:]:
        num_customers = customers[group[0]]
        for batch in np.array_split(
            group, 1 + len(group) * num_customers // _DRAWS_PER_BATCH
        ):
            logits = np.outer(np.arange(num_customers), np.log(weights[batch]))
            logits += _log_stirling(discount)[
                num_customers, 1 : num_customers + 1, None
            ]
            cumulative = np.exp(np.maximum(logits - logits.max(axis=0), -50)).cumsum(
                axis=0
            )
            thresholds = rng.random(len(batch)) * cumulative[-1]
            tables[batch] = 1 + (cumulative < thresholds).sum(axis=0)
    return tables


@functools.lru_cache(maxsize=8)
def _log_stirling(discount: float) -> np.ndarray:
    log_values = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    log_values[1, 1] = 0
    for n in range(1, MAX_EXACT_CUSTOMERS):
        existing_table_term = log_values[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_values[n + 1, 1 : n + 1] = np.logaddexp(
            existing_table_term, log_values[n, :n]
        )
        log_values[n + 1, n + 1] = 0
    return log_values


def _approximate_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts as one plus a binomial matching the saddle-point mean and variance.

    Seating arrangements have the generating function ``exp(w * (1 - (1 - z)**d) / d)``. Bisection
    finds the ``1 - z`` at which the expected customer count equals the observed count.
    """
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        exceeds_target = np.log(-weights * np.expm1(mid)) + (
            discount - 1
        ) * mid > np.log(customers)
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    one_minus_z = np.exp(low)
    mean = -weights * np.expm1(discount * low) / discount * (1 - 1 / customers)
    mean_minus_variance = (
        (customers - 1) * one_minus_z / (1 - discount * (1 - one_minus_z))
    )
    trials = np.ceil(
        mean**2 / np.maximum(mean_minus_variance, mean**2 / _MAX_TRIALS)
    ).astype(np.int64)
    return np.minimum(1 + rng.binomial(trials, np.minimum(mean / trials, 1)), customers)
