"""Tests that harmonic packing preserves every token and fills sequences efficiently."""

from collections import Counter, defaultdict

import pytest

from spendlake.llm import recipe
from spendlake.llm.packing import LEFTOVER_CLASS, pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    reference_token_ids,
    load_sample_texts,
    unpack_ids,
)


@pytest.fixture(scope="module")
def encoder(spark):
    return recipe.load_document_encoder(spark, end_id=1)


def reassemble_documents(sequences):
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids, offset = unpack_ids(sequence.ids), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces_by_doc[piece.doc_id][piece.start] = ids[piece.offset : offset]
        assert offset == len(ids) == sequence.n_tokens
    return [
        [token for _, ids in sorted(pieces.items()) for token in ids]
        for _, pieces in sorted(pieces_by_doc.items())
    ]


@pytest.mark.parametrize("capacity", [2048, 100, 7])
def test_pieces_reassemble_into_original_documents(spark, encoder, data_dir, capacity):
    texts = EDGE_CASE_TEXTS + load_sample_texts(data_dir)
    sequences = pack_documents(documents(spark, texts), encoder, capacity).collect()

    assert reassemble_documents(sequences) == reference_token_ids(texts, 1)
    assert len({seq.sequence_id for seq in sequences}) == len(sequences)
    assert max(seq.n_tokens for seq in sequences) <= capacity
    if capacity == 2048:
        assert sum(seq.n_tokens for seq in sequences) > 0.98 * capacity * len(sequences)


def test_size_class_determines_piece_count_and_length(spark, encoder, data_dir):
    docs = documents(spark, load_sample_texts(data_dir))
    sequences = pack_documents(docs, encoder, classes=8, slack=1).collect()
    regular_sequences = [
        seq for seq in sequences if seq.size_class not in (LEFTOVER_CLASS, 8)
    ]

    assert {seq.size_class for seq in regular_sequences} >= {1, 2, 3, 4}
    for sequence in regular_sequences:
        assert len(sequence.pieces) == sequence.size_class
        assert {2048 // piece.length for piece in sequence.pieces} == {
            sequence.size_class
        }
        split_pieces = [
            piece for piece in sequence.pieces if piece.length < piece.doc_tokens
        ]
        assert all(piece.doc_tokens > 2048 for piece in split_pieces)


def test_packing_is_independent_of_partitioning(spark, encoder, data_dir, configure):
    docs = documents(spark, load_sample_texts(data_dir))
    expected = sorted(
        pack_documents(docs.coalesce(1), encoder, lane_documents=30).collect()
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        sorted(pack_documents(docs, encoder, lane_documents=30).collect()) == expected
    )
    assert len({seq.sequence_id for seq in expected}) == len(expected)


def test_packs_duplicate_rows_and_null_ids(spark, encoder):
    docs = create_documents_df(spark, [(1, "hello"), (1, "hello"), (None, None)])
    (sequence,) = pack_documents(
        docs.selectExpr("*", "0 AS lane", "'' AS ids"), encoder
    ).collect()
    piece_counts = Counter((piece.doc_id, piece.length) for piece in sequence.pieces)
    assert piece_counts == {(1, 2): 2, (None, 1): 1}


def test_empty_input_returns_no_sequences(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).isEmpty()
