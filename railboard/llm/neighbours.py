"""Approximate nearest neighbour search by cosine similarity over learned partitions.

The router assigns each row to its most probable partition. A query probes its top few partitions,
whose rows are reranked exactly in tiles of bounded size.

Rows and queries have columns ``vec_id, embedding``. A row is ignored if its id is null, or if its
vector is null, all zeros, not of the most common dimension, or has a null or non-finite element.
Duplicate ids are counted once, using the highest score.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard.llm import tasks, tiles
from railboard.llm.routing import Router
from railboard.llm.sampling import bounded_sample
from railboard.operators.keyed import last_per_key
from railboard.session import materialize_as_parquet

_MIN_SAMPLE_ROWS_PER_PARTITION = 64
_VALIDATION_QUERIES = 256
_VALIDATION_NEIGHBOURS = 10
_PAIR_BATCH_SIZE = 16_384
_QUERY_BATCH_SIZE = 64
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching an index.

    The router is fitted on at most ``sample_rows`` vectors. A few are held out as queries for a
    brute-force search over all rows, which determines how many partitions a query must probe to
    reach ``target_recall``. Tile sizes do not affect the result.
    """

    sample_rows: int = 8192
    target_recall: float = 0.97
    tile_rows: int = 16_384
    tile_queries: int = 16_384


@dataclass(frozen=True)
class Index:
    """A vector index holding all valid rows, their assigned ``partition`` and the fitted router."""

    rows: DataFrame
    dimensions: int
    router: Router
    probes: int
    plan: IndexConfig

    @classmethod
    def build(cls, vectors: DataFrame, config: IndexConfig = IndexConfig()) -> "Index":
        """Learn the partitions from a sample and assign every row. The input may be empty."""
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("dimensions"))
            .count()
        )
        dimensions, n_rows = dimension_counts.orderBy(
            F.desc("count"), "dimensions"
        ).first() or (1, 0)
        rows = _filter_valid_vectors(vectors).filter(F.size("embedding") == dimensions)
        sample = bounded_sample(
            rows, config.sample_rows, "vec_id", "embedding"
        ).toArrow()
        sample_vectors = (
            _to_unit_vectors(sample["embedding"].combine_chunks())
            if n_rows
            else np.ones((1, 1))
        )
        validation, training = np.split(
            sample_vectors, [min(_VALIDATION_QUERIES, len(sample_vectors) // 4)]
        )
        n_partitions = min(
            math.isqrt(n_rows), len(training) // _MIN_SAMPLE_ROWS_PER_PARTITION
        )
        router = Router.learn(training, max(n_partitions, 1))
        assigned = materialize_as_parquet(
            rows.withColumn("partition", _route_to_partitions(router, 1)[0])
        )
        probes = 1
        if n_partitions > 1:
            neighbours = _find_exact_neighbours(
                assigned, sample["vec_id"].to_numpy()[: len(validation)], validation
            )
            required_probes = router.probes_to_reach(
                validation[neighbours["trial"]], neighbours["partition"].to_numpy()
            )
            probes = int(
                np.quantile(
                    [1, *required_probes], config.target_recall, method="higher"
                )
            )
        return cls(assigned, dimensions, router, probes, config)

    def search(
        self, queries: DataFrame, count: int, probes: int | None = None
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's nearest rows, excluding itself.

        Ties go to the smaller id. Probing all ``router.partitions`` is a brute-force search.
        """
        routed_queries = (
            _filter_valid_vectors(queries)
            .filter(F.size("embedding") == self.dimensions)
            .withColumn(
                "partition",
                F.explode(_route_to_partitions(self.router, probes or self.probes)),
            )
        )
        # Small enough to broadcast: one row per router partition.
        block_counts = F.broadcast(
            _count_blocks_per_partition(
                routed_queries, self.plan.tile_queries, "probe_blocks"
            ).join(
                _count_blocks_per_partition(
                    self.rows, self.plan.tile_rows, "member_blocks"
                ),
                "partition",
            )
        )
        combined = routed_queries.withColumn("is_probe", F.lit(True)).unionByName(
            self.rows.withColumn("is_probe", F.lit(False))
        )
        candidates = tasks.map_groups(
            tiles.deal_to_tiles(combined.join(block_counts, "partition"), "vec_id"),
            ["partition", *tiles.TILE_KEYS],
            functools.partial(_rerank, count=count),
            "query_id bigint, vec_id bigint, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            candidates.groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= count)
        )

    def recall(self, queries: DataFrame, count: int) -> float:
        """Compute recall against a brute-force search, or return 1 if there are no neighbours."""
        approximate = self.search(queries, count).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        exact = self.search(queries, count, self.router.partitions)
        hits = exact.join(approximate, ["query_id", "vec_id"], "left").fillna(
            {"hit": 0}
        )
        return hits.agg(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    return rows.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _route_to_partitions(router: Router, count: int) -> Column:
    def route(vectors: pa.Array) -> list[np.ndarray]:
        return list(
            router.most_probable(_to_unit_vectors(vectors), count).astype(np.int32)
        )

    return tasks.map_column(F.col("embedding"), route, "array<int>")


def _find_exact_neighbours(
    rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray
) -> pa.Table:
    """Search by brute force for a few queries and return ``trial, partition`` per neighbour."""

    def search_batch(batch: pa.RecordBatch) -> tasks.Columns:
        ids = batch["vec_id"].to_numpy()
        scores = queries @ _to_unit_vectors(batch["embedding"]).T
        scores[query_ids[:, None] == ids] = -np.inf
        count = min(_VALIDATION_NEIGHBOURS, len(ids))
        top_idx = np.argpartition(scores, -count)[:, -count:].ravel()
        query_idx = np.repeat(np.arange(len(queries)), count)
        partitions = batch["partition"].take(top_idx)
        return {
            "trial": query_idx,
            "partition": partitions,
            "score": scores[query_idx, top_idx],
        }

    candidates = tasks.map_slices(
        rows, search_batch, "trial int, partition int, score double"
    )
    non_self_matches = candidates.filter(F.col("score") > -math.inf)
    return last_per_key(
        non_self_matches, ["trial"], ["score", "partition"], _VALIDATION_NEIGHBOURS
    ).toArrow()


def _count_blocks_per_partition(
    rows: DataFrame, block_rows: int, output_col: str
) -> DataFrame:
    return rows.groupBy("partition").agg(
        tiles.block_count(F.count("*"), block_rows).alias(output_col)
    )


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rerank(tile: pa.RecordBatch, count: int) -> tasks.Columns:
    """Find each query's nearest neighbours within one tile.

    A matrix product selects the candidates. Its rounding depends on a row's position in the tile,
    so candidates are rescored row by row to ensure identical vectors always get identical scores.
    """
    is_query = tile["is_probe"].to_numpy(zero_copy_only=False)
    all_ids = tile["vec_id"].to_numpy()
    vectors = _to_unit_vectors(tile["embedding"])
    row_ids = all_ids[~is_query]
    row_vectors = vectors[~is_query]
    queries = np.flatnonzero(is_query) if len(row_ids) else []
    top_k = min(len(row_ids), count + 1 + len(row_ids) - len(np.unique(row_ids)))
    results = [(row_ids[:0], row_ids[:0], np.zeros(0))]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        approx_scores = vectors[batch] @ row_vectors.T
        is_candidate = (
            approx_scores
            >= np.partition(approx_scores, -top_k)[:, [-top_k]] - _ROUNDING_TOLERANCE
        )
        query_idx, row_idx = np.nonzero(
            is_candidate & (row_ids != all_ids[batch, None])
        )
        pairs = np.array_split(
            np.stack([batch[query_idx], row_idx]),
            1 + len(row_idx) // _PAIR_BATCH_SIZE,
            axis=1,
        )
        scores = np.concatenate(
            [(vectors[q] * row_vectors[r]).sum(axis=1) for q, r in pairs]
        )
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_idx = np.lexsort((row_ids[row_idx], -scores, query_idx))[ranks < top_k]
        results.append(
            (
                all_ids[batch[query_idx[top_idx]]],
                row_ids[row_idx[top_idx]],
                scores[top_idx],
            )
        )
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )
