"""Distributed byte-pair encoding (BPE) using a tree merge, and decoding.

Long texts are recursively split at the midpoint, regardless of token boundaries, into short leaves
that are encoded in parallel across the cluster. The leaves are then merged bottom-up: a window
around each boundary is re-encoded and doubled until its token ids match the existing ids on both
sides of the changed range.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.llm import tasks
from railboard.llm.vocabulary import Vocabulary, broadcast_vocabulary
from railboard.llm.words import text_or_empty

LEAF_CHARS = 32_768

_INITIAL_WINDOW_CHARS = 128
_MIN_MATCHING_TOKENS = 8


class EncodedText(NamedTuple):
    """A text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    vocabulary_path: str,
    leaf_chars: int = LEAF_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each ``doc_id, text`` row into ``doc_id, ids``, preserving duplicate ids and rows.

    Token ids match the ``tokenizers`` library's output for the full text, without added special
    tokens, truncation or padding. Null text yields no tokens. Texts that fit in one leaf are never
    shuffled. With ``round_trip``, the same tasks also decode the ids into a ``decoded`` column.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def build_output_columns(doc_ids: pa.Array, ids: pa.ListArray) -> tasks.Columns:
        decoded_columns = (
            {"decoded": vocab_broadcast.value.decode(ids)} if round_trip else {}
        )
        return {"doc_id": doc_ids, "ids": ids, **decoded_columns}

    def encode_leaves(texts: pa.Array) -> pa.ListArray:
        return vocab_broadcast.value.encode(texts)

    def encode_short_docs(batch: pa.RecordBatch) -> tasks.Columns:
        return build_output_columns(batch["doc_id"], encode_leaves(batch["text"]))

    def split_texts(texts: pa.Array) -> list[list[str]]:
        return [split_into_leaves(text, leaf_chars) for text in texts.to_pylist()]

    def merge_leaves(batch: pa.RecordBatch) -> tasks.Columns:
        leaves_by_doc = (
            [
                EncodedText(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
                for leaf in leaves.values
            ]
            for leaves in batch["leaves"]
        )
        ids = [
            merge_encoded_leaves(leaves, vocab_broadcast.value).ids
            for leaves in leaves_by_doc
        ]
        columns = build_output_columns(
            batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))
        )
        return {**columns, "copies": batch["copies"]}

    input_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    is_long = F.length("text") > leaf_chars
    exploded_leaves = F.posexplode(
        tasks.map_column(F.col("text"), split_texts, "array<string>")
    )
    leaf_ids = tasks.map_column(F.col("text"), encode_leaves, "array<int>").alias("ids")
    grouped_leaves = (
        input_df.filter(is_long)
        .withColumn("digest", F.sha2("text", 256))
        .select("doc_id", "digest", exploded_leaves.alias("place", "text"))
        .groupBy("doc_id", "digest", "place", "text")
        .agg(F.count("*").cast("int").alias("copies"))
        .select(
            "doc_id",
            "digest",
            "copies",
            F.struct("place", "text", leaf_ids).alias("leaf"),
        )
        .groupBy("doc_id", "digest", "copies")
        .agg(F.sort_array(F.collect_list("leaf")).alias("leaves"))
    )
    schema = "doc_id bigint, ids array<int>" + ", decoded string" * round_trip
    short_docs = tasks.map_slices(input_df.filter(~is_long), encode_short_docs, schema)
    distinct_long_docs = tasks.map_slices(
        grouped_leaves, merge_leaves, f"{schema}, copies int"
    )
    long_docs = distinct_long_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return short_docs.union(long_docs.select(*short_docs.columns))


def decoded(ids: Column, vocabulary_path: str) -> Column:
    """Decode arrays of token ids, keeping special tokens. Null and unknown ids are skipped."""
    vocab_broadcast = broadcast_vocabulary(SparkSession.active(), vocabulary_path)

    def decode(id_lists: pa.ListArray) -> pa.Array:
        return vocab_broadcast.value.decode(id_lists)

    return tasks.map_column(
        F.coalesce(ids, F.array()).cast("array<int>"), decode, "string"
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text in half until no leaf is longer than ``leaf_chars``."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_encoded_leaves(
    leaves: Sequence[EncodedText], vocabulary: Vocabulary
) -> EncodedText:
    """Merge adjacent leaves into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encoded_leaves(leaves[:middle], vocabulary)
    right = merge_encoded_leaves(leaves[middle:], vocabulary)
    window_chars = _INITIAL_WINDOW_CHARS
    while (ids := _try_splice(left, right, window_chars, vocabulary)) is None:
        window_chars *= 2
    return EncodedText(left.text + right.text, ids)


def _try_splice(
    left: EncodedText, right: EncodedText, window_chars: int, vocabulary: Vocabulary
) -> np.ndarray | None:
    """Merge ids by re-encoding ``window_chars`` characters per side, or return None if that is too few."""
    tail = left.text[-window_chars:]
    head = right.text[:window_chars]
    tail_ids, head_ids, window_ids = map(
        vocabulary.encode_text, (tail, head, tail + head)
    )
    prefix_len = _common_prefix_length(tail_ids, window_ids)
    suffix_len = _common_prefix_length(head_ids[::-1], window_ids[prefix_len:][::-1])
    left_trim = len(tail_ids) - prefix_len
    right_trim = len(head_ids) - suffix_len
    left_matches = len(tail) == len(left.text) or (
        _common_prefix_length(left.ids[::-1], tail_ids[::-1])
        >= left_trim + _MIN_MATCHING_TOKENS
        and _has_base_character(tail[window_chars // 2 :])
    )
    right_matches = len(head) == len(right.text) or (
        _common_prefix_length(right.ids, head_ids) >= right_trim + _MIN_MATCHING_TOKENS
        and _has_base_character(head[: window_chars // 2])
    )
    if not (left_matches and right_matches):
        return None
    boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
    return np.concatenate(
        [left.ids[: len(left.ids) - left_trim], boundary_ids, right.ids[right_trim:]]
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _has_base_character(text: str) -> bool:
    """Return whether the text contains a non-combining character.

    Unicode normalisation reorders a whole run of combining marks, so the window must extend past it.
    """
    return not all(map(unicodedata.combining, unicodedata.normalize("NFD", text)))
