"""Shingle sets, MinHash LSH keys and bitmap sketches for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from railboard.llm.words import combine_hashes, sorted_unique, tokenize_on_whitespace

_MIN_BITMAP_BITS = 512
_BITMAP_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class TensoredBanding:
    """Tensored LSH banding, where each pair of left and right half keys indexes one hash table.

    The defaults produce 144 tables with six minhashes per key, using 72 minhashes instead of 864.
    """

    halves_per_side: int = 12
    minhashes_per_half: int = 3
    seed: int = 1

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a table key."""
        side_probability = (
            1 - (1 - similarity**self.minhashes_per_half) ** self.halves_per_side
        )
        return side_probability**2

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: left half keys, then right half keys. Empty sets get zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        shingles = np.concatenate(shingle_sets)
        shape = (2 * self.halves_per_side, self.minhashes_per_half)
        multipliers = np.random.default_rng(self.seed).integers(
            2**64, size=shape, dtype=np.uint64
        )
        keys = np.zeros((len(shingle_sets), len(multipliers)), np.uint64)
        for half_index, permutations in enumerate(multipliers | np.uint64(1)):
            key = np.full(len(starts), half_index, np.uint64)
            for multiplier in permutations:
                key = combine_hashes(
                    key, np.minimum.reduceat(shingles * multiplier, starts)
                )
            keys[sizes > 0, half_index] = key
        return keys.view(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words produces a single shingle; one with no words has none.
    """
    word_hashes, row_ids = tokenize_on_whitespace(texts)
    word_counts = np.bincount(row_ids, minlength=len(texts))
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(word_hashes)) + row_ids * width] = word_hashes
    shingle_hashes = padded[:-width]
    for shift in range(1, width):
        shingle_hashes = combine_hashes(shingle_hashes, padded[shift : shift - width])
    starts = np.cumsum(word_counts + width) - word_counts - width
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        sorted_unique(shingle_hashes[start:end]) for start, end in zip(starts, ends)
    ]


def are_similar(left: np.ndarray, right: np.ndarray, threshold_pct: int) -> bool:
    """Return whether the Jaccard similarity of two sets is at least ``threshold_pct`` percent."""
    union_size = len(sorted_unique(np.concatenate([left, right])))
    return 100 * (len(left) + len(right) - union_size) >= threshold_pct * union_size


def similarity_mask(
    query: np.ndarray, candidates: list[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Like ``are_similar``, for one sorted query set and many candidates. No set may be empty."""
    sizes = np.array([len(candidate) for candidate in candidates])
    candidate_shingles = np.concatenate(candidates)
    is_in_query = (
        query.take(np.searchsorted(query, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    intersection_sizes = np.add.reduceat(
        is_in_query, np.cumsum(sizes) - sizes, dtype=np.int64
    )
    return 100 * intersection_sizes >= threshold_pct * (
        len(query) + sizes - intersection_sizes
    )


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    min_bits = max(_MIN_BITMAP_BITS, _BITMAP_BITS_PER_SHINGLE * len(shingles))
    num_bits = 1 << (min_bits - 1).bit_length()
    flip_counts = np.bincount(
        (shingles % np.uint64(num_bits)).astype(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def align_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold bitmaps to the shortest length, one column each. The lower bound still holds."""
    num_words = min(map(len, bitmaps)) // 8
    chunked_bitmaps = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, num_words) for bitmap in bitmaps
    )
    return np.column_stack(
        [np.bitwise_xor.reduce(chunks) for chunks in chunked_bitmaps]
    )
