"""A byte-pair encoding (BPE) vocabulary for batch encoding and decoding within a Spark task."""

import functools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_FILE_BYTES = 64 * 2**20

_MAX_CACHED_WORDS = 1_500_000
_MAX_CACHED_IDS_PER_WORD = 11
_TOKENIZER_BATCH_WORDS = 512
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "It's  one, two.\n\nThree \n four!\n(5) 678\tnine"


class Vocabulary:
    """A ``tokenizers`` wrapper that caches token IDs per word to avoid repeating BPE merges.

    The IDs match the library's as long as no token crosses the boundary just before the last
    whitespace character preceding a word.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        dtype = np.min_scalar_type(self._tokenizer.get_vocab_size())
        fields = [
            ("tag", np.int64),
            ("count", np.int16),
            ("ids", dtype, _MAX_CACHED_IDS_PER_WORD),
        ]
        self._memory = np.zeros(_MAX_CACHED_WORDS, fields)
        added = self._tokenizer.get_added_tokens_decoder()
        self._marks = {
            token.content.encode(): token_id for token_id, token in added.items()
        }
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in self._marks)]
        ] = False

    def __reduce__(self) -> tuple[type, tuple[str]]:
        """Pickle only the tokenizer definition, excluding the word cache."""
        return Vocabulary, (self._definition,)

    def encode_text(self, text: str) -> np.ndarray:
        """Encode a single text without adding special tokens."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode an array of non-null texts, producing the same IDs as ``encode_text``."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._starts_word[data[spaces + 1]]]] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary.to_numpy(zero_copy_only=False))
        ids, word_offsets = _get_bytes_and_offsets(encoded.take(words.indices))
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token IDs, keeping special tokens and skipping null or unknown IDs."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_valid), offsets).astype(
            np.int32
        )
        if self._tokenizer.decoder is None:
            tokens = pa.ListArray.from_arrays(
                offsets, self._spellings.take(flat_ids[is_valid])
            )
            return pc.binary_join(tokens, " ")
        id_lists = [
            part.tolist() for part in np.split(flat_ids[is_valid], offsets[1:-1])
        ]
        return pa.array(
            self._tokenizer.decode_batch(id_lists, skip_special_tokens=False)
        )

    @functools.cached_property
    def _spellings(self) -> pa.Array:
        vocab_size = self._tokenizer.get_vocab_size()
        return pa.array(
            [self._tokenizer.id_to_token(token_id) for token_id in range(vocab_size)]
        )

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        """Return each word's token IDs as packed int32 bytes.

        Half of a word's 128-bit hash selects its cache slot. The other half is a tag that
        identifies the word stored in that slot.
        """
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.int64)
        slots = hashes[::2] % len(self._memory)
        tags = hashes[1::2]
        entries = self._memory.take(slots)
        is_miss = entries["tag"] != tags
        hits = entries.compress(~is_miss)
        positions = np.arange(_MAX_CACHED_IDS_PER_WORD)
        new_ids, new_counts = self._merge(words[is_miss])

        fits = new_counts <= _MAX_CACHED_IDS_PER_WORD
        updates = np.zeros(fits.sum(), self._memory.dtype)
        updates["tag"], updates["count"] = tags[is_miss][fits], new_counts[fits]
        updates["ids"][positions < new_counts[fits, None]] = new_ids[
            np.repeat(fits, new_counts)
        ]
        self._memory.put(slots[is_miss][fits], updates)

        ids = np.concatenate([hits["ids"][positions < hits["count"][:, None]], new_ids])
        offsets = 4 * np.concatenate([[0], hits["count"], new_counts]).cumsum()
        encoded = _to_binary_array(ids.astype(np.int32), offsets)
        return encoded.take(
            np.where(is_miss, len(hits) + is_miss.cumsum(), (~is_miss).cumsum()) - 1
        )

    def _merge(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize uncached words and return their concatenated IDs and per-word token counts.

        Words are encoded in one batch with a special token as the separator. The batch is split
        recursively if it is too large, a word contains the separator, or none is available.
        """
        if len(words) < 2:
            ids = self.encode_text(b"".join(words).decode())
            return ids, np.full(len(words), len(ids))
        if self._marks and len(words) <= _TOKENIZER_BATCH_WORDS:
            sep_token, sep_id = min(self._marks.items())
            ids = self.encode_text(sep_token.join(words).decode())
            counts = (
                np.diff(np.flatnonzero(ids == sep_id), prepend=-1, append=len(ids)) - 1
            )
            if len(counts) == len(words):
                return ids[ids != sep_id], counts
        ids, counts = zip(*map(self._merge, np.array_split(words, 2)))
        return np.concatenate(ids), np.concatenate(counts)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Validate a ``tokenizers`` JSON file and broadcast it as a ``Vocabulary``.

    Executors do not need a copy of the file. A worker retains a broadcast while its tasks use it,
    so later tasks reuse the word cache, which is freed when the worker moves to another operator.
    """
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    definition = Path(path).read_text(encoding="utf-8")
    vocabulary = Vocabulary(definition)
    probe_ids = vocabulary.encode(pa.array([_PROBE_TEXT])).flatten().to_numpy()
    ids_match = np.array_equal(probe_ids, vocabulary.encode_text(_PROBE_TEXT))
    if json.loads(definition)["model"].get("type") != "BPE" or not ids_match:
        raise ValueError(
            f"{path} is not a byte-pair vocabulary that splits at white space"
        )
    return spark.sparkContext.broadcast(vocabulary)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the concatenated bytes, and each value's start offset plus the final end."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
