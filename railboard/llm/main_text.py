"""Extract the main text of web pages with a recurrent block labeller.

Each leaf block is encoded as a feature vector of its tag path and hashed words. A bidirectional
LSTM classifies every block as main text or boilerplate, using the whole page as context.

Training needs no manual labels, as weak labels are inferred from semantic markup. Data
augmentation masks or randomises that markup so that the model generalises to pages without it.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from railboard.llm import lstm, tasks
from railboard.llm.html_blocks import PATH_BITS, Block, Region, extract_leaf_blocks
from railboard.llm.learning import Adam, Weights
from railboard.llm.sampling import bounded_sample
from railboard.llm.words import tokenize_on_whitespace, text_or_empty

# Layout of a block's feature vector.
_WORD_BUCKETS = 64
_PATH_FEATURES = slice(0, PATH_BITS)
_WORD_FEATURES = slice(_PATH_FEATURES.stop, _PATH_FEATURES.stop + _WORD_BUCKETS)
_REGION_FEATURES = slice(_WORD_FEATURES.stop, _WORD_FEATURES.stop + len(Region))
_NUM_FEATURES = _REGION_FEATURES.stop + 5
_LINK_SHARE, _HEADING, _LENGTH, _FULL_STOP, _COPYRIGHT = range(
    _REGION_FEATURES.stop, _NUM_FEATURES
)

# Semantic regions get more weight: unlike a tag or class name, they mean the same on every site.
_TAG_WEIGHT, _REGION_WEIGHT = 0.15, 2.0

_BATCH_WINDOWS = 24
_AUGMENTATIONS = (
    "same",
    "rearranged",
    "rearranged",
    "rearranged",
    "half_marked",
    "unmarked",
    "bare",
)
_TAG_NOISE_PROBABILITY = 0.04


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The model is trained on at most ``sample_pages`` whole pages.

    Each page is labelled as a whole, then split into consecutive windows of up to
    ``window_blocks`` blocks.
    """

    sample_pages: int = 512
    window_blocks: int = 40
    units: int = 16
    steps: int = 300


@dataclass(frozen=True)
class BlockLabeller:
    """A trained LSTM that classifies HTML blocks as main text or boilerplate."""

    weights: Weights

    @classmethod
    def fit(
        cls, pages_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "BlockLabeller":
        """Fit on a sample of ``page_id, html``. If it has no text, the model rejects all blocks."""

        def extract_features(html_batch: pa.Array) -> list[np.ndarray]:
            return [
                _vectorize_blocks(extract_leaf_blocks(page)).ravel()
                for page in html_batch.to_pylist()
            ]

        non_empty_df = pages_df.select("page_id", "html").filter("html != ''")
        sample_df = bounded_sample(non_empty_df, config.sample_pages, "page_id", "html")
        features_col = tasks.map_column(
            text_or_empty("html"), extract_features, "array<float>"
        )
        rows = (
            row.values.to_numpy() for row in sample_df.select(features_col).toArrow()[0]
        )
        return cls(
            _train(
                [values.reshape(-1, _NUM_FEATURES) for values in rows if len(values)],
                config,
            )
        )

    def main_text(self, html: Column | str = "html") -> Column:
        """Return a page's main text blocks joined by newlines, or ``""`` if it is null or blank."""
        return tasks.map_column(text_or_empty(html), self._extract, "string")

    def _extract(self, html_batch: pa.Array) -> list[str]:
        pages = [extract_leaf_blocks(page) for page in html_batch.to_pylist()]
        inputs = _vectorize_blocks(list(itertools.chain.from_iterable(pages)))
        lengths = np.array([len(page) for page in pages])
        predictions = iter((lstm.predict(self.weights, inputs, lengths) > 0.5).tolist())
        return [
            "\n".join(block.text for block in page if next(predictions))
            for page in pages
        ]


def _train(pages: list[np.ndarray], config: TrainingConfig) -> Weights:
    rng = np.random.default_rng(0)
    weights = lstm.init_weights(_NUM_FEATURES, config.units, rng)
    if not pages:
        return {name: np.zeros_like(values) for name, values in weights.items()}
    optimiser = Adam(weights, 0.03, config.steps)
    windows = [
        window
        for page in pages
        for window in _build_labelled_windows(page, config.window_blocks)
    ]
    for batch_indices in rng.integers(
        len(windows), size=(config.steps, _BATCH_WINDOWS)
    ):
        inputs, labels = zip(
            *(_augment_window(*windows[index], rng) for index in batch_indices)
        )
        lengths = np.array([len(window_labels) for window_labels in labels])
        optimiser.update(
            lstm.compute_gradients(
                weights, np.vstack(inputs), lengths, np.hstack(labels)
            )
        )
    return weights


def _build_labelled_windows(
    features: np.ndarray, max_blocks: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Label a whole page, then split its features and labels evenly into consecutive windows."""
    num_windows = math.ceil(len(features) / max_blocks)
    return list(
        zip(
            np.array_split(features, num_windows),
            np.array_split(_infer_labels_from_markup(features), num_windows),
        )
    )


def _vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    features = np.zeros((len(blocks), _NUM_FEATURES), np.float32)
    if not blocks:
        return features
    texts, paths, regions, headings, link_densities = zip(*blocks)
    hashes, row_indices = tokenize_on_whitespace(pa.array(texts))
    word_counts = np.bincount(row_indices, minlength=len(blocks))
    buckets = row_indices * _WORD_BUCKETS + (hashes % np.uint64(_WORD_BUCKETS)).astype(
        np.int64
    )
    bucket_counts = np.bincount(buckets, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        len(blocks), -1
    )
    features[:, _WORD_FEATURES] = bucket_counts / (word_counts[:, None] + 1)
    path_bits = np.unpackbits(np.array(paths, "<u8").view(np.uint8))
    features[:, _PATH_FEATURES] = _TAG_WEIGHT * path_bits.reshape(-1, PATH_BITS)
    _set_regions(features, np.array(regions))
    features[:, _LINK_SHARE], features[:, _HEADING] = link_densities, headings
    features[:, _LENGTH] = word_counts / (word_counts + 20)
    features[:, _FULL_STOP] = [text[-1] in ".!?" for text in texts]
    features[:, _COPYRIGHT] = ["©" in text for text in texts]
    return features


def _set_regions(features: np.ndarray, regions: np.ndarray) -> None:
    features[:, _REGION_FEATURES] = _REGION_WEIGHT * np.eye(len(Region))[regions]


def _infer_labels_from_markup(features: np.ndarray) -> np.ndarray:
    """Label the most specific region as main text, excluding link-heavy blocks outside articles."""
    regions = features[:, _REGION_FEATURES].argmax(axis=1)
    main_region = max(regions.max(), Region.UNMARKED)
    return (regions == main_region) & (
        (main_region == Region.ARTICLE) | (features[:, _LINK_SHARE] < 0.5)
    )


def _augment_window(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return a training window, either unchanged or augmented to simulate another site's markup."""
    features = features.copy()
    augmentation = _AUGMENTATIONS[rng.integers(len(_AUGMENTATIONS))]
    if augmentation == "same":
        return features, labels
    if augmentation == "rearranged":
        features = rng.permutation(features)[: rng.integers(len(features)) + 1]
        region_choices = [
            Region.FURNITURE,
            *rng.integers(Region.UNMARKED, len(Region), size=2),
        ]
        segment_ids = np.cumsum(rng.random(len(features)) < 0.3)
        _set_regions(
            features, rng.choice(region_choices, size=len(features) + 1)[segment_ids]
        )
        labels = _infer_labels_from_markup(features)
    elif augmentation == "half_marked":
        main_region = rng.choice([Region.MAIN, Region.ARTICLE])
        _set_regions(features, np.where(labels, main_region, Region.UNMARKED))
    else:
        features[:, _PATH_FEATURES] = 0
        _set_regions(features, np.full(len(features), Region.UNMARKED))
        if augmentation == "bare" and labels.any():
            features = features[labels]
            labels = labels[labels]
    path_features = features[:, _PATH_FEATURES]
    path_features *= rng.random(PATH_BITS) < 0.7
    path_features[rng.random(path_features.shape) < _TAG_NOISE_PROBABILITY] = (
        _TAG_WEIGHT
    )
    path_features[:, rng.random(PATH_BITS) < _TAG_NOISE_PROBABILITY] = _TAG_WEIGHT
    return features, labels
