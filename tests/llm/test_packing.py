"""Tests that packing preserves every token, fills sequences and balances training steps."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from railboard.llm import queries
from railboard.llm.packing import PackingConfig, assemble_sequences, pack_documents
from railboard.llm.vocabulary import get_tokenizer_path
from tests.builders import records
from tests.llm.corpus import documents, make_edge_case_rows, read_fixture_rows


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def pieces(spark, data_sets) -> list[dict]:
    return records(queries.packed_pieces(spark, data_sets["medium"]))


def encode_texts(tokenizer_path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def group_pieces(
    pieces: list[dict], group_key: str, sort_key: str
) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def contiguous_length(pieces: list[dict], offset_key: str) -> int:
    *starts, end = itertools.accumulate(
        (piece["length"] for piece in pieces), initial=0
    )
    assert [piece[offset_key] for piece in pieces] == starts
    return end


def test_every_token_is_in_exactly_one_piece(pieces, path, data_sets):
    docs = read_fixture_rows(data_sets["medium"], "documents")
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc, ids in zip(docs, encode_texts(path, [doc["text"] for doc in docs])):
        assert contiguous_length(pieces_by_doc[doc["doc_id"]], "start") == len(ids)
        for piece in pieces_by_doc[doc["doc_id"]]:
            expected_ids = np.array(ids[piece["start"] :][: piece["length"]], "<u4")
            assert (piece["ids_crc32"], piece["doc_tokens"]) == (
                zlib.crc32(expected_ids),
                len(ids),
            )


def test_all_tiers_are_used_and_filled(pieces):
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    padding_lengths = [
        sequence[0]["tier"] - contiguous_length(sequence, "offset")
        for sequence in sequences
    ]
    assert min(padding_lengths) == 0 and np.count_nonzero(padding_lengths) <= 1
    assert {piece["tier"] for piece in pieces} == {256, 512, 1024}
    assert any(piece["tier"] == 1024 and piece["doc_tokens"] <= 256 for piece in pieces)


def test_steps_balance_tokens_and_attention_cost_across_devices(pieces):
    steps = group_pieces(pieces, "step_id", "device").values()
    full_steps = [
        step for step in steps if sum(piece["length"] for piece in step) == 8 * 1024
    ]
    assert len(full_steps) >= len(steps) - 3
    idle_fractions = []
    for step in full_steps:
        devices, lengths = np.array(
            [(piece["device"], piece["length"]) for piece in step]
        ).T
        assert np.bincount(devices, lengths).tolist() == [1024] * 8
        assert len({piece["tier"] for piece in step}) == 1
        costs = np.bincount(devices, lengths**2)
        idle_fractions.append(1 - costs.mean() / costs.max())
    assert np.mean(idle_fractions) < 0.05


def test_preserves_edge_case_tokens_across_small_pools(spark, path):
    rows = make_edge_case_rows()
    config = PackingConfig(tiers=(16, 64), devices=2, pool_tokens=40)
    packed_df = pack_documents(documents(spark, rows), path, config)
    pieces = records(packed_df)
    token_counts = Counter(
        (piece["doc_id"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    encoded = zip(rows, encode_texts(path, [text for _, text in rows]))
    assert token_counts == Counter(
        (row[0], *entry) for row, ids in encoded for entry in enumerate(ids)
    )

    pieces_by_sequence = group_pieces(pieces, "sequence_id", "offset")
    for sequence in records(assemble_sequences(packed_df)):
        sequence_pieces = pieces_by_sequence.pop(sequence["sequence_id"])
        assert sequence["ids"] == b"".join(piece["ids"] for piece in sequence_pieces)
        assert (
            sum(sequence["lengths"])
            == contiguous_length(sequence_pieces, "offset")
            <= sequence["tier"]
        )
    assert not pieces_by_sequence


def test_packing_is_deterministic_when_task_retry_reorders_rows(spark, path):
    rows = make_edge_case_rows(long_words=500)
    first_df, retry_df = (
        pack_documents(documents(spark, ordering).coalesce(1), path)
        for ordering in (rows, rows[::-1])
    )
    assert records(first_df) == records(retry_df)


def test_empty_table_produces_no_pieces(spark, path):
    assert pack_documents(documents(spark, []), path).isEmpty()


@pytest.mark.parametrize("tiers", [(), (512, 256), (300, 1024), (0, 8)])
def test_rejects_invalid_tiers(tiers):
    with pytest.raises(ValueError, match="tiers"):
        PackingConfig(tiers=tiers)
