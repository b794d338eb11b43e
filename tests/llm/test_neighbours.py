"""Tests for nearest-neighbour search over learned partitions, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from railboard.llm import queries, routing
from railboard.llm.neighbours import Index, IndexConfig
from tests.builders import collect_sorted
from tests.llm.corpus import read_fixture_rows, with_conflicting_columns

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def table(spark, rows):
    columns = [[row[0] for row in rows], [row[1] for row in rows]]
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns, schema=SCHEMA)).coalesce(2)
    )


def cosine_similarity(left: list[float], right: list[float]) -> float:
    return math.sumprod(left, right) / math.hypot(*left) / math.hypot(*right)


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int]
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        neighbours += [(query_id, rank, n) for rank, (_, n) in enumerate(ranked[:5], 1)]
    return neighbours


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = np.tile(rng.standard_normal((16, 24)), (count // 16, 1))
    points += 0.3 * rng.standard_normal(points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_recall_and_scores_on_fixture_embeddings(spark, data_sets):
    rows = read_fixture_rows(data_sets["large"], "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    actual = collect_sorted(queries.nearest_embeddings(spark, data_sets["large"]))
    expected = brute_force_neighbours(
        vectors, [n for n in sorted(vectors) if n % 50 == 0]
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(query_id, n) for query_id, _, n, _ in actual} & {
        (query_id, n) for query_id, _, n in expected
    }
    assert len(hits) >= 0.9 * len(expected)
    for query_id, _, n, score in actual:
        assert score == pytest.approx(
            cosine_similarity(vectors[query_id], vectors[n]), abs=1e-14
        )


def test_clustered_vectors_need_few_probes(spark):
    vectors_df = table(
        spark, list(enumerate(generate_clustered_vectors(2400).tolist()))
    )
    index = Index.build(vectors_df)
    assert index.probes <= index.router.partitions // 4
    assert index.recall(vectors_df.filter("vec_id % 25 = 0"), 5) >= 0.9


def test_handles_duplicates_ties_and_invalid_rows_with_small_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = {
        n: rng.normal(size=3).tolist() if n % 3 else [1.0, 2.0, 3.0] for n in range(300)
    }
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 1],
        [math.nan, 1, 1],
        [-math.inf, 1, 1],
        [1, 2],
    ]
    rows = [
        *vectors.items(),
        *[(3, vectors[3])] * 9,
        (None, vectors[0]),
        *enumerate(invalid_vectors, -7),
    ]
    index = Index.build(table(spark, rows), IndexConfig(tile_rows=16, tile_queries=4))
    result_df = index.search(
        table(spark, rows).filter("vec_id < 12"), 5, index.router.partitions
    )
    assert collect_sorted(
        result_df, "query_id", "rank", "vec_id"
    ) == brute_force_neighbours(vectors, list(range(12)))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_rows_than_requested_neighbours(spark, count):
    vectors = {n: [1.0, n**2] for n in range(count)}
    vectors_df = table(spark, list(vectors.items()))
    result_df = Index.build(vectors_df).search(vectors_df, 5)
    assert collect_sorted(
        result_df, "query_id", "rank", "vec_id"
    ) == brute_force_neighbours(vectors, list(vectors))


def test_partitions_are_balanced_and_cut_few_edges():
    points = generate_clustered_vectors(1600)
    knn_graph = routing.find_nearest_rows(points, points, 10)
    partition_ids = routing.partition_graph(knn_graph, 8, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 1.05 * 200
    assert (partition_ids[knn_graph] != partition_ids[:, None]).mean() < 0.15
