"""Learn a vector space partitioning by splitting a sample's k-NN graph and training a router."""

import math
from dataclasses import dataclass

import numpy as np

from railboard.llm.learning import Adam, Weights, init_layer_weights, softmax

_GRAPH_NEIGHBOURS = 40
_BLOCK_ROWS = 512
_SMOOTHING_STEPS = 40
_REFINEMENT_STEPS = 8
_CAPACITY_FACTOR = 1.05
_HIDDEN_UNITS = 128
_EPOCHS = 20
_MIN_STEPS = 300
_BATCH_ROWS = 256


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that ranks the partitions for a unit vector."""

    weights: Weights

    @classmethod
    def learn(cls, sample: np.ndarray, num_partitions: int, seed: int = 0) -> "Router":
        """Partition the sample's k-NN graph and learn to predict the partitions of a vector's neighbours."""
        rng = np.random.default_rng(seed)
        graph = find_nearest_rows(sample, sample, _GRAPH_NEIGHBOURS + 1)
        partition_ids = partition_graph(graph, num_partitions, rng)
        targets = np.eye(num_partitions, dtype=np.float32)[partition_ids[graph]].mean(
            axis=1
        )
        inputs = _scale_vectors(sample)
        weights = {
            "hidden": init_layer_weights(rng, sample.shape[1], _HIDDEN_UNITS),
            "hidden_bias": np.zeros(_HIDDEN_UNITS, np.float32),
            "output": init_layer_weights(rng, _HIDDEN_UNITS, num_partitions),
            "output_bias": np.zeros(num_partitions, np.float32),
        }
        router = cls(weights)
        num_steps = max(_MIN_STEPS, _EPOCHS * len(sample) // _BATCH_ROWS)
        optimiser = Adam(weights, 0.01, num_steps)
        for batch in rng.integers(len(sample), size=(num_steps, _BATCH_ROWS)):
            hidden, logits = router._forward(inputs[batch])
            logits_grad = (softmax(logits) - targets[batch]) / _BATCH_ROWS
            hidden_grad = logits_grad @ weights["output"].T * (hidden > 0)
            optimiser.update(
                {
                    "hidden": inputs[batch].T @ hidden_grad,
                    "hidden_bias": hidden_grad.sum(axis=0),
                    "output": hidden.T @ logits_grad,
                    "output_bias": logits_grad.sum(axis=0),
                }
            )
        return router

    @property
    def partitions(self) -> int:
        return len(self.weights["output_bias"])

    def most_probable(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the top ``count`` partitions for each vector, in descending order of probability."""
        _, logits = self._forward(_scale_vectors(vectors))
        return np.argsort(-logits, axis=1)[:, :count]

    def probes_to_reach(
        self, queries: np.ndarray, target_partitions: np.ndarray
    ) -> np.ndarray:
        """Return the number of partitions each query must probe to reach its target partition."""
        ranked_partitions = self.most_probable(queries, self.partitions)
        return (ranked_partitions == target_partitions[:, None]).argmax(axis=1) + 1

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            inputs @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]


def find_nearest_rows(
    queries: np.ndarray, vectors: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each query's ``count`` nearest unit vectors, in arbitrary order."""
    count = min(count, len(vectors))
    blocks = np.array_split(
        queries.astype(np.float32), math.ceil(len(queries) / _BLOCK_ROWS)
    )
    negated_vectors = -vectors.astype(np.float32).T
    return np.vstack(
        [
            np.argpartition(b @ negated_vectors, count - 1)[:, :count].copy()
            for b in blocks
        ]
    )


def partition_graph(
    graph: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph, given as an adjacency list, into ``count`` roughly balanced partitions.

    Recursive spectral bisection provides the initial assignment. Each node is then moved to the
    partition containing the most of its neighbours, subject to that partition's capacity.
    """
    num_nodes = len(graph)
    edges = np.stack([np.repeat(np.arange(num_nodes), graph.shape[1]), graph.ravel()])
    edges = np.hstack([edges, edges[::-1]])
    partition_ids = _spectral_bisect(edges, num_nodes, count, rng)
    capacity = math.ceil(_CAPACITY_FACTOR * num_nodes / count)
    for _ in range(_REFINEMENT_STEPS):
        votes = np.bincount(
            edges[0] * count + partition_ids[edges[1]], minlength=num_nodes * count
        )
        votes = votes.reshape(num_nodes, count)
        best_partitions = votes.argmax(axis=1)
        gains = votes.max(axis=1) - votes[np.arange(num_nodes), partition_ids]
        partition_sizes = np.bincount(partition_ids, minlength=count)
        for node in np.argsort(-gains, kind="stable")[: np.count_nonzero(gains)]:
            if partition_sizes[best_partitions[node]] < capacity:
                partition_sizes[partition_ids[node]] -= 1
                partition_sizes[best_partitions[node]] += 1
                partition_ids[node] = best_partitions[node]
    return partition_ids


def _spectral_bisect(
    edges: np.ndarray, num_nodes: int, count: int, rng: np.random.Generator
) -> np.ndarray:
    partition_ids = np.zeros(num_nodes, np.int64)
    if count == 1 or num_nodes < 2:
        return partition_ids
    degrees = np.bincount(edges[0], minlength=num_nodes) + 1
    embedding = rng.standard_normal(num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        embedding = (
            embedding + np.bincount(edges[0], embedding[edges[1]], num_nodes)
        ) / degrees
        embedding -= np.average(embedding, weights=degrees)
    lower_count = count // 2
    is_upper = np.argsort(np.argsort(embedding)) >= num_nodes * lower_count // count
    for mask, offset, num_partitions in (
        (~is_upper, 0, lower_count),
        (is_upper, lower_count, count - lower_count),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        partition_ids[mask] = offset + _spectral_bisect(
            subgraph_edges, mask.sum(), num_partitions, rng
        )
    return partition_ids


def _scale_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors * math.sqrt(vectors.shape[1])).astype(np.float32)
