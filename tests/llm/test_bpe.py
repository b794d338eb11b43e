"""Tests that tree-merging BPE-encoded chunks gives the same token IDs as encoding the full text."""

import pickle
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railboard.llm import bpe, queries
from railboard.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.builders import records, collect_sorted
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    make_edge_case_rows,
    read_fixture_rows,
    sha256,
)

# Fragments whose encoding depends on the surrounding text.
FRAGMENTS = [
    *(
        "a",
        "aa",
        "the",
        "ing",
        "'",
        "s",
        "'ll",
        "!",
        "1",
        "23",
        "İ",
        "Σ",
        "漢",
        "\U0001f600",
    ),
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u2003", "\x85", "\x1c"),
    *(
        "\u0301",
        "\u0323",
        "\u1100",
        "\u1161",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "|>",
    ),
]


@pytest.fixture(
    scope="module", params=[queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY]
)
def path(request) -> str:
    return get_tokenizer_path(request.param)


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_leaf_merging_and_word_cache_preserve_token_ids(path):
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(0)
    vocabulary = Vocabulary(tokenizer.to_str())
    texts = [
        "a" * 2001,
        "x" + " " * 900 + "y",
        "e" + "\u0301" * 700 + "\u0323",
        "'s" * 500,
    ]
    for _ in range(120):
        fragments = rng.sample(FRAGMENTS, rng.choice([2, 3, 6, len(FRAGMENTS)]))
        texts.append("".join(rng.choices(fragments, k=rng.randint(1, 600))))
    expected = [round_trip(tokenizer, text)[0] for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected
    for text, ids in zip(texts, expected):
        leaves = bpe.split_into_leaves(text, rng.choice([70, 300]))
        encoded_leaves = [
            bpe.EncodedText(leaf, vocabulary.encode_text(leaf)) for leaf in leaves
        ]
        assert bpe.merge_encoded_leaves(encoded_leaves, vocabulary).ids.tolist() == ids


def test_edge_case_round_trip_matches_reference_tokenizer(spark, path):
    tokenizer = Tokenizer.from_file(path)
    rows = make_edge_case_rows(long_words=5000)
    encoded_df = bpe.encode(
        documents(spark, rows), path, leaf_chars=200, round_trip=True
    )
    assert collect_sorted(encoded_df) == sort_nulls_first(
        (doc_id, *round_trip(tokenizer, text)) for doc_id, text in rows
    )


def test_byte_level_ids_decode_to_original_text(spark):
    path = get_tokenizer_path(queries.BYTE_VOCABULARY)
    rows = make_edge_case_rows()
    padded_ids = F.concat(F.array(F.lit(None), F.lit(10**6)), "ids")
    decoded_df = bpe.encode(documents(spark, rows), path).withColumn(
        "ids", bpe.decoded(padded_ids, path)
    )
    assert collect_sorted(decoded_df) == sort_nulls_first(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, path):
    assert bpe.encode(documents(spark, []), path).isEmpty()


def test_token_digests_match_reference_tokenizer(spark, data_sets):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_VOCABULARY))
    rows = records(queries.token_digests(spark, data_sets["small"]))
    digests = {row["doc_id"]: row for row in rows}
    for doc in read_fixture_rows(data_sets["small"], "documents"):
        ids, text = round_trip(tokenizer, doc["text"])
        expected = [
            doc["doc_id"],
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(text),
        ]
        assert list(digests.pop(doc["doc_id"]).values()) == expected
    assert not digests


def test_pickled_vocabulary_excludes_word_cache(path):
    vocabulary = Vocabulary(Path(path).read_text(encoding="utf-8"))
    initial_pickle = pickle.dumps(vocabulary)
    texts = pa.array(["Some words to remember", ""])
    ids = vocabulary.encode(texts)
    assert pickle.dumps(vocabulary) == initial_pickle
    assert pickle.loads(initial_pickle).encode(texts) == ids
