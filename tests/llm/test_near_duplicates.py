"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railboard.llm import queries, shingles, tasks, tiles
from railboard.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from railboard.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.builders import collect_sorted
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    generate_prose,
    connect_duckdb_documents,
)


def test_fixture_document_groups_match_brute_force(spark, data_sets):
    connection = connect_duckdb_documents(
        pq.read_table(f"{data_sets['medium']}/documents.parquet")
    )
    groups_df = queries.near_duplicate_groups(spark, data_sets["medium"])
    assert_same_rows(groups_df, connection, NEAR_DUPLICATE_GROUPS)


def test_chains_borderline_clusters_and_shared_passages_match_brute_force(spark):
    rng = random.Random(1)
    chain = [generate_prose(rng, 100)]
    for _ in range(25):
        chain.append(mutate_words(rng, chain[-1], 1))
    base_text = generate_prose(rng, 110)
    shared_passage = generate_prose(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        *chain,
        *(mutate_words(rng, base_text, rng.choice([1, 1, 2])) for _ in range(150)),
        *(
            f"{shared_passage} {generate_prose(rng, rng.randint(2, 40))}"
            for _ in range(100)
        ),
        *[generate_prose(rng, 20_000)] * 2,
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, enumerate(texts, -5))
    groups_df = find_duplicate_groups(
        docs_df, SimilarityConfig(percent=85, tile_rows=48, proposals=3)
    )
    connection = connect_duckdb_documents(docs_df.select("doc_id", "text").toArrow())
    assert_same_rows(groups_df, connection, NEAR_DUPLICATE_GROUPS)


def test_dense_cluster_is_not_searched_once_per_lsh_table(spark, monkeypatch):
    tiled_row_counts = []
    original_deal_to_tiles = tiles.deal_to_tiles

    def spy(rows, identity):
        tiled_row_counts.append(original_deal_to_tiles(rows, identity).count())
        return original_deal_to_tiles(rows, identity)

    rng = random.Random(4)
    base_text = generate_prose(rng, 150)
    docs_df = documents(
        spark, enumerate(mutate_words(rng, base_text, 2) for _ in range(300))
    )
    monkeypatch.setattr(tiles, "deal_to_tiles", spy)
    groups_df = find_duplicate_groups(docs_df, SimilarityConfig(percent=85))
    connection = connect_duckdb_documents(docs_df.select("doc_id", "text").toArrow())
    assert_same_rows(groups_df, connection, NEAR_DUPLICATE_GROUPS)
    assert 0 < sum(tiled_row_counts) < 40 * 300


@pytest.mark.parametrize("words", [64, 75])
def test_does_not_enumerate_all_pairs_in_dense_cluster(spark, monkeypatch, words):
    """Synthetic one-word edits: many pairs just miss the threshold at 64 words but meet it at 75."""
    pair_counts = []
    original_map_groups = tasks.map_groups

    def spy(*args):
        pair_counts.append(original_map_groups(*args).count())
        return original_map_groups(*args)

    base_words = [f"word{position}" for position in range(words)]
    texts = [
        " ".join(
            [
                *base_words[:position],
                f"other{variant}",
                *base_words[position + 1 : -1],
                last_word,
            ]
        )
        for position in (10, 25, 40)
        for variant in range(100)
        for last_word in ("yes", "no")
    ]
    docs_df = documents(spark, enumerate(texts))
    monkeypatch.setattr(tasks, "map_groups", spy)
    groups_df = find_duplicate_groups(docs_df, SimilarityConfig(percent=85))
    connection = connect_duckdb_documents(docs_df.select("doc_id", "text").toArrow())
    assert_same_rows(groups_df, connection, NEAR_DUPLICATE_GROUPS)
    assert sum(pair_counts) < 16 * len(texts)


def test_finds_matches_beyond_nearest_candidates(spark):
    """Synthetic near-duplicate clusters connect to each other only through lower-similarity pairs."""
    words = [f"word{position}" for position in range(400)]
    texts = [
        " ".join([*words[start : start + 200], f"other{variant}"])
        for start in (0, 14, 28, 42, 58, 72)
        for variant in range(20)
    ]
    docs_df = documents(spark, enumerate(texts))
    groups_df = find_duplicate_groups(
        docs_df, SimilarityConfig(percent=85, tile_rows=16, proposals=1)
    )
    assert collect_sorted(groups_df.filter("kept"), "doc_id") == [(0,), (80,)]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(2)
    first, second, third, fourth = (generate_prose(rng, 200) for _ in range(4))
    expected_rows = [
        (None, fourth),
        (1, first),
        (1, second),
        (3, third),
        (0, None),
        (None, ""),
    ]
    duplicate_rows = [
        (1, first),
        (2, mutate_words(rng, first, 1)),
        (None, third),
        (4, third.upper()),
    ]
    docs_df = documents(spark, expected_rows + duplicate_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df) == collect_sorted(
        documents(spark, expected_rows)
    )


def test_empty_table_has_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()


def test_similarity_threshold_is_inclusive():
    hashes = np.arange(100, dtype=np.uint64)
    assert shingles.are_similar(hashes[:85], hashes, 85)
    assert not shingles.are_similar(hashes[:84], hashes, 85)


def test_similarity_mask_matches_pairwise_comparison():
    hashes = np.arange(200, dtype=np.uint64) << np.uint64(56)
    candidates = [
        hashes[start:end] for start in range(30, 70) for end in range(130, 170)
    ]
    expected = [
        shingles.are_similar(hashes[50:150], candidate, 85) for candidate in candidates
    ]
    assert shingles.similarity_mask(hashes[50:150], candidates, 85).tolist() == expected


def test_lsh_collision_rate_matches_theoretical_probability():
    banding = shingles.TensoredBanding()
    rng = np.random.default_rng(0)
    unions = rng.integers(2**64, size=(2000, 100), dtype=np.uint64)
    key_matches = banding.half_keys(list(unions[:, :70])) == banding.half_keys(
        list(unions[:, 30:])
    )
    collided = key_matches.reshape(2000, 2, -1).any(axis=2).all(axis=1)
    assert abs(collided.mean() - banding.collision_chance(0.4)) < 0.04
    assert banding.collision_chance(0.8) > 0.999


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    rng = random.Random(3)
    base_text = generate_prose(rng, 530)
    texts = [
        mutate_words(rng, base_text[: rng.randint(2000, 3500)], n) for n in range(30)
    ]
    shingle_sets = shingles.build_shingle_sets(pa.array(texts), 5)
    bitmaps = shingles.align_bitmaps(
        [shingles.parity_bitmap(hashes) for hashes in shingle_sets]
    )
    hamming_distances = np.bitwise_count(bitmaps ^ bitmaps[:, :1]).sum(axis=0)
    assert all(
        hamming_distances
        <= [len(np.setxor1d(hashes, shingle_sets[0])) for hashes in shingle_sets]
    )
