"""Toxicity classifier: FTRL-proximal logistic regression over hashed words, bigrams and skip-grams.

Shards of the labelled sample are trained in parallel, and their weights are averaged. The L1 term
keeps the weights sparse, and the hash space bounds their number, so the model can be broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.llm import tasks
from railboard.llm.learning import sigmoid
from railboard.llm.sampling import bounded_sample
from railboard.llm.words import (
    tokenize_without_punctuation,
    combine_hashes,
    find_run_starts,
    text_or_empty,
)
from railboard.session import materialize_as_parquet

# Words and word pairs use separate halves of the hash space, so that a text's many pairs cannot
# collide with a heavily weighted word.
_HALF_BITS = 21
_BIAS_INDEX = 2 << _HALF_BITS
NUM_FEATURES = _BIAS_INDEX + 1

_PAIR_DISTANCES = (1, 2)
_PAIR_SCALE = 0.3
_TYPICAL_WORDS = 300
_SMOOTHING_DOCUMENTS = 6
# Extracting all features of a text takes many times its size in memory, in addition to the shard.
_TRAINING_SLICE_BYTES = tasks.SLICE_BYTES // 8
_FEATURES_PER_BATCH = 2**17


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Up to ``max_examples`` labelled documents are sampled by id hash."""

    max_examples: int = 60_000
    shard_examples: int = 10_000
    epochs: int = 3
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights of a fitted model."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the documents (``doc_id, text``) that have a matching label (``doc_id, toxic``).

        Null ids and labels are ignored, and a document is toxic if any of its labels is positive.
        With no training examples, the model has no weights and scores every text 0.
        """
        doc_labels_df = (
            labels_df.select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        sample_df = materialize_as_parquet(
            bounded_sample(doc_labels_df, config.max_examples, "doc_id")
        )
        num_shards = max(1, math.ceil(sample_df.count() / config.shard_examples))
        examples_df = (
            docs_df.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(sample_df), "doc_id")
            .select("text", "toxic")
            .distinct()
            .withColumn("lot", F.xxhash64("text", "toxic"))
            .withColumn("shard", F.pmod("lot", F.lit(num_shards)))
        )
        shard_weights_df = tasks.map_groups(
            examples_df,
            ["shard"],
            lambda shard: _train_shard(shard, config),
            "feature int, weight double",
        )
        mean_weight = (F.sum("weight") / num_shards).alias("weight")
        return cls.from_table(shard_weights_df.groupBy("feature").agg(mean_weight))

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "ToxicityModel":
        """Load a model from ``feature, weight`` rows, of which there are at most ``NUM_FEATURES``."""
        table = weights_df.toArrow().sort_by("feature")
        return cls(
            table["feature"].to_numpy(), table["weight"].to_numpy().astype(np.float32)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a ``feature, weight`` DataFrame for saving."""
        return spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text gets the prior."""
        if not len(self.features):
            return F.lit(0.0)
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.features, self.weights)
        )
        return tasks.map_column(
            text_or_empty(text),
            lambda texts: _predict_probabilities(texts, *broadcast_model.value),
            "double",
        )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows that score below the threshold, with all their columns unchanged."""
    return docs_df.filter(model.score() < threshold)


def _extract_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, feature and value arrays sorted by row, optionally filtered by ``feature_mask``.

    Values grow with the square root of the feature count and shrink with the square root of the
    text length, so in long texts they depend only on the feature's relative frequency.
    """
    word_hashes, word_rows = tokenize_without_punctuation(texts)
    shift = np.uint64(64 - _HALF_BITS)
    occurrences = [
        (np.arange(len(texts)), np.full(len(texts), _BIAS_INDEX)),
        (word_rows, word_hashes >> shift),
    ]
    for distance in _PAIR_DISTANCES:
        pair_hashes = combine_hashes(
            word_hashes[:-distance] + np.uint64(distance), word_hashes[distance:]
        )
        is_same_row = word_rows[:-distance] == word_rows[distance:]
        occurrences.append(
            (
                word_rows[distance:][is_same_row],
                (pair_hashes[is_same_row] >> shift) + (1 << _HALF_BITS),
            )
        )
    keys = []
    for row_ids, feature_ids in occurrences:
        feature_ids = feature_ids.astype(np.int64)
        selector = slice(None) if feature_mask is None else feature_mask[feature_ids]
        keys.append(row_ids[selector] * NUM_FEATURES + feature_ids[selector])
    keys = np.sort(np.concatenate(keys))
    starts = find_run_starts(keys)
    row_ids, feature_ids = np.divmod(keys[starts], NUM_FEATURES)
    word_counts = np.bincount(word_rows, minlength=len(texts))
    length_norm = np.sqrt(2 * _TYPICAL_WORDS / (word_counts + _TYPICAL_WORDS))
    values = np.sqrt(np.diff(starts, append=len(keys))) * length_norm[row_ids]
    values[feature_ids >= 1 << _HALF_BITS] *= _PAIR_SCALE
    values[feature_ids == _BIAS_INDEX] = 1
    return row_ids, feature_ids.astype(np.int32), values.astype(np.float32)


def _predict_probabilities(
    texts: pa.Array, model_features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    feature_mask = np.zeros(NUM_FEATURES, bool)
    feature_mask[model_features] = True
    row_ids, feature_ids, values = _extract_features(texts, feature_mask)
    terms = values * weights[np.searchsorted(model_features, feature_ids)]
    return sigmoid(np.bincount(row_ids, terms, minlength=len(texts)))


def _train_shard(shard: pa.RecordBatch, config: TrainingConfig) -> tasks.Columns:
    """Run FTRL-proximal over a shard in a deterministic order, independent of the input row order."""
    labels = shard["toxic"].to_pylist()
    scales = _compute_feature_relevance(shard)
    examples, feature_mask = [], scales > 0
    for texts in tasks.split_batches([shard["text"]], _TRAINING_SLICE_BYTES):
        row_ids, feature_ids, values = _extract_features(texts, feature_mask)
        values *= scales.take(feature_ids)
        starts = find_run_starts(row_ids)[1:]
        examples += zip(np.split(feature_ids, starts), np.split(values, starts))
    z_state = np.zeros(NUM_FEATURES, np.float32)
    sqrt_n_state = np.zeros(NUM_FEATURES, np.float32)
    order = np.argsort(shard["lot"].to_numpy())
    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for example_index in rng.permutation(order):
            feature_ids, values = examples[example_index]
            z = z_state.take(feature_ids)
            sqrt_n = sqrt_n_state.take(feature_ids)
            weights = _proximal_weights(z, sqrt_n, config)
            gradient = (sigmoid(weights @ values) - labels[example_index]) * values
            new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
            z_state.put(
                feature_ids,
                z + gradient - (new_sqrt_n - sqrt_n) / config.alpha * weights,
            )
            sqrt_n_state.put(feature_ids, new_sqrt_n)
    nonzero_ids = np.flatnonzero((z_state > config.l1) | (z_state < -config.l1))
    weights = (
        _proximal_weights(z_state[nonzero_ids], sqrt_n_state[nonzero_ids], config)
        * scales[nonzero_ids]
    )
    return {"feature": nonzero_ids, "weight": weights}


def _compute_feature_relevance(shard: pa.RecordBatch) -> np.ndarray:
    """Compute each feature's scale from how far its documents' toxic rate is from the base rate.

    Without scaling, frequent benign words accumulate enough gradient noise to overcome the L1 term.
    Features that appear in only one document do not generalise, and get a scale of zero.
    """
    doc_freq, toxic_freq = np.zeros((2, NUM_FEATURES), np.int32)
    for batch in tasks.split_batches([shard], _TRAINING_SLICE_BYTES):
        row_ids, feature_ids, _ = _extract_features(batch["text"])
        np.add.at(doc_freq, feature_ids, np.int32(1))
        np.add.at(
            toxic_freq,
            feature_ids[batch["toxic"].to_numpy(zero_copy_only=False)[row_ids]],
            np.int32(1),
        )
    scales = np.zeros(NUM_FEATURES, np.float32)
    for offset in range(0, NUM_FEATURES, _FEATURES_PER_BATCH):
        shared_ids = offset + np.flatnonzero(
            doc_freq[offset : offset + _FEATURES_PER_BATCH] > 1
        )
        expected = doc_freq[shared_ids] * (shard["toxic"].true_count / len(shard))
        scales[shared_ids] = np.abs(toxic_freq[shared_ids] - expected) / (
            doc_freq[shared_ids] + _SMOOTHING_DOCUMENTS
        )
    scales[_BIAS_INDEX] = 1
    return scales


def _proximal_weights(
    z: np.ndarray, sqrt_n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute the closed-form FTRL-proximal weights from the accumulated adjusted gradients ``z``.

    ``sqrt_n`` is the L2 norm of each feature's past gradients, which sets its learning rate.
    """
    soft_thresholded = np.minimum(np.maximum(z, -config.l1), config.l1) - z
    return soft_thresholded / ((config.beta + sqrt_n) / config.alpha + config.l2)
