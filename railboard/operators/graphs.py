"""Connected components and shortest paths over an edge table with ``source`` and ``target``.

Each algorithm runs until convergence and checkpoints every iteration to truncate the query plan.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.operators.keyed import first_per_key
from railboard.session import checkpoint_dataframe, materialize_as_parquet

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` linked to another node with a representative node of its ``component``.

    Each iteration merges the nodes that are connected within a partition, then continues with the
    edges between merged nodes. Representatives (roots) are chosen with a new hash seed each time,
    so even a long chain shrinks by a constant factor per iteration (randomised contraction).
    """
    edges = materialize_as_parquet(
        edges.select("source", "target").where("source != target")
    )
    components = edges.toDF("node", "component")
    for seed in itertools.count():
        num_tasks = math.ceil(edges.count() / edges_per_task)
        if not num_tasks:
            return components
        roots = materialize_as_parquet(
            _find_local_representatives(edges.coalesce(num_tasks), seed, edges_per_task)
        )
        components = (
            materialize_as_parquet(
                _map_to_representatives(components, "component", roots)
            )
            if seed
            else roots
        )
        if num_tasks == 1:
            return components
        contracted = _map_to_representatives(
            _map_to_representatives(edges, "source", roots), "target", roots
        )
        edges = materialize_as_parquet(contracted.where("source != target").distinct())


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    joined = df.join(representatives.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def _find_local_representatives(
    edges: DataFrame, seed: int, chunk_size: int
) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any single chunk of edges."""

    def run_union_find(frames: list[pd.DataFrame]) -> pd.DataFrame:
        edges_pdf = pd.concat(frames)
        endpoints = np.concatenate([edges_pdf["source"], edges_pdf["target"]])
        hashes = np.concatenate([edges_pdf["source_hash"], edges_pdf["target_hash"]])
        nodes = pd.Index(endpoints[np.argsort(hashes)]).unique()
        pairs = nodes.get_indexer(endpoints).reshape(2, -1)
        parent = np.arange(len(nodes))
        while (pairs[0] != pairs[1]).any():
            np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            pairs = parent[pairs]
        return pd.DataFrame({"node": nodes, "component": nodes[parent]})

    def merge_within_partition(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        frames = []
        for batch in batches:
            frames.append(batch)
            if sum(map(len, frames)) >= chunk_size:
                yield run_union_find(frames)
                frames = []
        if frames:
            yield run_union_find(frames)

    node_type = edges.schema["source"].dataType.simpleString()
    hash_cols = {
        f"{end}_hash": F.xxhash64(end, F.lit(seed)) for end in ("source", "target")
    }
    sort_key = F.struct(F.xxhash64("component", F.lit(seed)), "component")
    return (
        edges.withColumns(hash_cols)
        .mapInPandas(merge_within_partition, f"node {node_type}, component {node_type}")
        .groupBy("node")
        .agg(F.min_by("component", sort_key).alias("component"))
    )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its path ``cost`` for each reachable ``node``.

    Ties go to the smallest origin. Each iteration adds one edge to the paths that improved in the
    previous iteration.
    """
    edges = checkpoint_dataframe(
        edges.selectExpr("source AS node", "target", "cost AS edge_cost")
    )
    best_paths = origins.distinct().selectExpr(
        "origin", "origin AS node", "0D AS cost", "true AS improved"
    )
    while True:
        candidates = (
            best_paths.where("improved")
            .join(edges, "node")
            .selectExpr(
                "origin", "target AS node", "cost + edge_cost AS cost", "improved"
            )
        )
        current = best_paths.withColumn("improved", F.lit(False))
        best_paths = checkpoint_dataframe(
            first_per_key(
                current.unionByName(candidates),
                ["node"],
                ["cost", "origin", "improved"],
            )
        )
        if best_paths.where("improved").isEmpty():
            return best_paths.drop("improved")


def find_shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to itself and every reachable ``node``.

    Each iteration doubles the hop limit by appending any known path to the shortest paths whose
    hop count equals the current limit (path doubling).
    """

    def keep_shortest(paths: DataFrame) -> DataFrame:
        non_loops = paths.where("origin != node")
        return materialize_as_parquet(
            first_per_key(non_loops, ["origin", "node"], ["cost", "hops"])
        )

    best_paths = keep_shortest(
        edges.selectExpr(
            "source AS origin", "target AS node", "double(cost) AS cost", "1 AS hops"
        )
    )
    max_hops = 1
    while not (prefixes := best_paths.where(F.col("hops") == max_hops)).isEmpty():
        joined = prefixes.join(
            best_paths.toDF("node", "end", "tail_cost", "tail_hops"), "node"
        )
        candidates = joined.selectExpr(
            "origin", "end", "cost + tail_cost", "hops + tail_hops"
        )
        best_paths = keep_shortest(best_paths.union(candidates))
        max_hops = 2 * max_hops
    origins = origins.select("origin").distinct()
    self_paths = origins.selectExpr("origin", "origin AS node", "0D AS cost")
    return (
        best_paths.join(origins, "origin", "left_semi").drop("hops").union(self_paths)
    )
