"""Tests for the language model's token counts, sampling distribution and probabilities."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from railboard.llm import queries
from railboard.llm.language_model import LanguageModel, Sampling, seating
from railboard.llm.language_model.parcels import pack_columns, unpack
from tests.builders import records, collect_sorted
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    make_edge_case_rows,
    read_fixture_rows,
    split_words,
)

FAST_SAMPLING = Sampling(burn_in=0, samples=1)


def tokenize_text(text: str | None) -> list[str]:
    return [*split_words(text), " end"]


def compute_base_scores(
    text: str | None, counts: Counter, total_tokens: int
) -> tuple[int, int, float]:
    frequencies = [counts[token] for token in tokenize_text(text)]
    score = sum(
        math.log10((count + 1) / (total_tokens + len(counts) + 1))
        for count in frequencies
    )
    return len(frequencies), np.count_nonzero(frequencies), score


def test_counts_are_exact_and_held_out_scores_beat_baseline(spark, data_sets):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_fixture_rows(data_sets["medium"], "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize_text(texts[doc_id])
    )
    total_tokens = counts.total()
    scores = records(queries.language_model_scores(spark, data_sets["medium"]))
    assert len(scores) == len(texts)
    for row in scores:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            total_tokens,
        )
        expected = compute_base_scores(texts[row["doc_id"]], counts, total_tokens)
        actual = row["n_tokens"], row["n_known"], row["base_score"]
        assert actual == pytest.approx(expected, rel=1e-9)
    beats_baseline = [
        row["score"] > row["base_score"] for row in scores if row["held_out"]
    ]
    assert np.mean(beats_baseline) > 0.9


def test_handles_skewed_bigram_with_fine_grid_and_few_coded_words(spark):
    rng = random.Random(0)
    cycle = [f"w{i}" for i in range(12)]
    starts = (rng.randrange(12) for _ in range(100))
    train_rows = [
        (doc_id, " ".join((cycle * 3)[start : start + 20]))
        for doc_id, start in enumerate(starts)
    ]
    train_rows += [(None, "hot " * 3000), *make_edge_case_rows(long_words=300)]
    sampling = Sampling(burn_in=2, samples=2, cell_tokens=400, coded_words=5)
    model = LanguageModel.fit(documents(spark, train_rows), sampling)
    assert model.grid.side > 3 and max(model.cell_shares.values()) > 1

    rows = [
        *make_edge_case_rows(),
        (60, " ".join(cycle)),
        (61, " ".join(reversed(cycle))),
        (62, "hot hot"),
    ]
    scores = collect_sorted(model.score(documents(spark, rows)))
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    expected = sort_nulls_first(
        (doc_id, *compute_base_scores(text, counts, counts.total()))
        for doc_id, text in rows
    )
    for actual_row, expected_row in zip(scores, expected, strict=True):
        assert actual_row[:4] == pytest.approx(expected_row)
    perplexities = {row[0]: row[-1] for row in scores}
    assert perplexities[60] < 3 and perplexities[61] > 100


def test_probabilities_match_closed_form_for_deterministic_seating(spark):
    sampling = Sampling(
        0,
        1,
        seating.PitmanYorPrior(0.5, 1.0),
        parent_prior=seating.PitmanYorPrior(0.25, 2.0),
    )
    model = LanguageModel.fit(documents(spark, [(1, "a b")]), sampling)
    p_unknown = (2 + 0.25 * 3) / 4 / (2 + 3)
    p_known = (1 - 0.25) / (2 + 3) + p_unknown
    assert 3 * p_known + p_unknown == pytest.approx(1)
    p_seen_bigram = (0.5 + 1.5 * p_known) / 2
    backoff_weight = 1.5 / 2
    expected_probs = {
        "A b": p_seen_bigram**3,
        "": backoff_weight * p_known,
        "a new": p_seen_bigram * backoff_weight * p_unknown * p_known,
    }
    scores = collect_sorted(
        model.score(documents(spark, enumerate(expected_probs))), "doc_id", "score"
    )
    assert [10**score for _, score in scores] == pytest.approx(
        list(expected_probs.values())
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = LanguageModel.fit(documents(spark, []), FAST_SAMPLING)
    assert collect_sorted(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()


def table_count_distribution(
    customers: int, weight: float, discount: float
) -> np.ndarray:
    """Compute the exact table count PMF of a Chinese restaurant process, one customer at a time."""
    pmf = np.array([0.0, 1.0])
    for num_seated in range(1, customers):
        existing_table_weights = pmf * (num_seated - discount * np.arange(len(pmf)))
        pmf = np.append(existing_table_weights, 0) + np.append(0, pmf * weight)
        pmf /= pmf.sum()
    return pmf


@pytest.mark.parametrize("customers", [2, 9, 256, 400])
@pytest.mark.parametrize("weight", [0.05, 4, 300])
def test_sampled_table_counts_match_conditional_distribution(customers, weight):
    expected_pmf = table_count_distribution(customers, weight, 0.7)
    num_samples = 20_000
    customer_counts = np.full(num_samples, customers)
    weights = np.full(num_samples, weight, float)
    table_counts = seating.sample_table_counts(
        customer_counts, weights, 0.7, np.random.default_rng(0)
    )
    observed_pmf = np.bincount(table_counts, minlength=len(expected_pmf)) / num_samples
    tolerance = 0.015 if customers <= seating.MAX_EXACT_CUSTOMERS else 0.05
    assert np.abs(observed_pmf.cumsum() - expected_pmf.cumsum()).max() < tolerance


@pytest.mark.parametrize("values", [[], [0], [0, 255, 256, 2**62 + 5]])
def test_packed_columns_round_trip(values):
    columns = [np.array(values, np.int64), np.array(values[::-1], np.int64)]
    assert np.array_equal(unpack(pack_columns(*columns)), columns)
