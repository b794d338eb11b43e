"""Tokenization of texts into arrays of 64-bit word hashes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "«»‹›“”„‘’‚…–—¡¿·•"
_EMPTY_WORD_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))


class Words(NamedTuple):
    """Word hashes for a batch of texts in reading order, each with its source row index."""

    hashes: np.ndarray
    rows: np.ndarray


def text_or_empty(column: Column | str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text_col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text_col.cast("string")), F.lit(""))


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and lowercase A-Z, keeping punctuation attached to words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    return _hash_words(word_lists, words.indices, words.dictionary)


def tokenize_without_punctuation(texts: pa.Array) -> Words:
    """Split on whitespace and punctuation, and apply Unicode lowercasing."""
    lowercased = pc.ascii_lower(texts)
    validity, offsets, data = lowercased.buffers()
    cleaned_data = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    word_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            lowercased.type, len(lowercased), [validity, offsets, cleaned_data]
        )
    )
    words = word_lists.flatten().dictionary_encode()
    dictionary = pc.utf8_trim(pc.utf8_lower(words.dictionary), _TYPOGRAPHIC_MARKS)
    return _hash_words(word_lists, words.indices, dictionary)


def _hash_words(word_lists: pa.Array, indices: pa.Array, dictionary: pa.Array) -> Words:
    word_bytes = dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        indices.to_numpy()
    ]
    is_nonempty = hashes != _EMPTY_WORD_HASH
    return Words(
        hashes[is_nonempty], pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed + second


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in sorted columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values."""
    values = np.sort(values)
    return values[find_run_starts(values)]
