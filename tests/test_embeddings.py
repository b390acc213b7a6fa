"""Tests for similarity-based labelling and text encoders."""

import os
import sys
from collections import Counter
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from spendlake.classify.encoders import (
    HashingEncoder,
    OnnxSentenceEncoder,
    SentenceTransformerEncoder,
    encode,
)
from spendlake.classify.encoding import choose_classifier, embed_texts
from spendlake.classify.similarity import LabelRule, Prototypes, with_embedding_labels
from spendlake.classify.taxonomy import Taxonomy
from spendlake.plans.embeddings import MODEL_DIR_SETTING, pretrained_model_labels
from spendlake.schemas import TAXONOMY
from spendlake.sources.tables import create_small_table
from tests.support import create_bronze_df, column

AXIS_PROTOTYPES = Prototypes(["w", "x", "y", "z"], np.eye(4) * 5)

# Embedding table for a toy model with one vector per word.
WORD_VECTORS = {
    "[UNK]": [0, 0, 0],
    "coffee": [1, 0, 0],
    "latte": [0.9, 0, 0.1],
    "train": [0, 1, 0],
    "railway": [0, 0.9, 0.1],
}


def _label(spark, vectors, rule):
    df = create_small_table(
        spark, list(enumerate(vectors)), {"id": "int", "embedding": "array<float>"}
    )
    labelled_rows = (
        with_embedding_labels(df, AXIS_PROTOTYPES, rule).orderBy("id").collect()
    )
    return [(row.labels, row.is_fallback) for row in labelled_rows]


def test_assigns_top_labels_above_threshold_or_falls_back_to_nearest(spark):
    vectors = [[1.0, 1, 1, 1], [0, 3, 4, 0], [-3, -1, -2, -4], [0, 0, 0, 0]]
    assert _label(spark, vectors, LabelRule()) == [
        (["w", "x", "y"], False),
        (["y", "x"], False),
        (["x"], True),
        (["w"], True),
    ]


def test_similarity_threshold_is_exclusive(spark):
    assert _label(spark, [[0, 3.0, 4, 0]], LabelRule(threshold=0.6)) == [(["y"], False)]
    assert _label(spark, [[0, 3.0, 4, 0]], LabelRule(threshold=0.8)) == [(["y"], True)]


def test_embed_texts_loads_encoder_once_per_worker_and_batches_input(
    spark, tmp_path, many_partitions
):
    def load_encoder():
        with open(tmp_path / "loads", "a") as load_log:
            print(os.getpid(), file=load_log)
        return lambda texts: [[len(text), len(texts)] for text in texts]

    bronze_df = create_bronze_df(
        spark, *({"description": "x" * size} for size in range(1, 200))
    )
    embedded_rows = embed_texts(
        bronze_df, Taxonomy(()), load_encoder, batch_size=5
    ).collect()

    assert all(row.embedding[0] == len(row.input_text) for row in embedded_rows)
    assert max(row.embedding[1] for row in embedded_rows) == 5
    assert set(Counter((tmp_path / "loads").read_text().split()).values()) == {1}


def test_embeddings_are_independent_of_batch_size():
    texts = ["", "café 24 café", "a_b ½", "вечера"]
    assert (
        encode(HashingEncoder(), texts, 1) == encode(HashingEncoder(), texts, 32)
    ).all()


def test_encode_raises_when_encoder_returns_too_few_vectors():
    with pytest.raises(ValueError, match="one finite vector"):
        encode(lambda texts: [[1.0]], ["a", "b"], 2)


def test_falls_back_to_keywords_when_encoder_fails_to_load(spark, tmp_path, caplog):
    classifier = choose_classifier(
        spark, load_encoder=partial(OnnxSentenceEncoder, str(tmp_path))
    )

    [row] = classifier.label(create_bronze_df(spark, {})).collect()

    assert (row.method, row.labels) == ("keyword", ["restaurants"])
    assert "cannot be loaded" in caplog.text


def test_sentence_transformer_chunks_only_texts_over_token_limit(monkeypatch):
    # Stub the optional dependency. The stub truncates to its input length and counts two words.
    def encode(texts):
        return [
            [text.split()[:4].count(word) for word in ("alpha", "beta")]
            for text in texts
        ]

    tokenizer = SimpleNamespace(tokenize=str.split, num_special_tokens_to_add=lambda: 2)
    model = SimpleNamespace(max_seq_length=6, encode=encode, tokenizer=tokenizer)
    package = SimpleNamespace(SentenceTransformer=lambda name: model)
    monkeypatch.setitem(sys.modules, "sentence_transformers", package)

    texts = ["alpha beta alpha alpha", "", " ".join(["alpha"] * 12 + ["beta "] * 4)]
    short_vector, empty_vector, long_vector = SentenceTransformerEncoder()(
        texts
    ).tolist()

    assert (short_vector, empty_vector) == ([3, 1], [0, 0])
    assert long_vector == pytest.approx([3, 1])


def _encode_protobuf(*fields):
    """Serialize (field number, small integer or bytes) pairs as a protobuf message."""
    message = b""
    for field_number, value in fields:
        if isinstance(value, int):
            message += bytes([field_number << 3, value])
        else:
            length = bytes([len(value) & 127 | 128, len(value) >> 7])
            message += bytes([field_number << 3 | 2]) + length + value
    return message


@pytest.fixture
def model_dir(tmp_path):
    """Write an ONNX model with a single Gather node over WORD_VECTORS, plus its tokenizer."""

    def make_value_info(name, element_type):
        return _encode_protobuf(
            (1, name), (2, _encode_protobuf((1, _encode_protobuf((1, element_type)))))
        )

    weights = np.array(list(WORD_VECTORS.values()), dtype="<f4")
    initializer = _encode_protobuf(
        (1, len(weights)), (1, 3), (2, 1), (8, b"table"), (9, weights.tobytes())
    )
    gather_node = _encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    io_fields = [
        (11, make_value_info(b"input_ids", 7)),
        (12, make_value_info(b"tokens", 1)),
    ]
    graph = _encode_protobuf(
        (1, gather_node), (2, b"words"), (5, initializer), *io_fields
    )
    (tmp_path / "model.onnx").write_bytes(
        _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))
    )

    vocabulary = {word: token_id for token_id, word in enumerate(WORD_VECTORS)}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return str(tmp_path)


def test_onnx_encoder_mean_pools_all_tokens_of_long_text(model_dir):
    encoder = OnnxSentenceEncoder(model_dir, max_tokens=4)
    vectors = encoder(["coffee " * 9 + "train", "", "train"])
    assert vectors == pytest.approx(np.array([[0.9, 0.1, 0], [0, 0, 0], [0, 1, 0]]))


def test_pretrained_model_labels_texts_without_keyword_matches(
    spark, configure, model_dir
):
    categories = [["drinks", 0, ["coffee"]], ["journeys", 1, ["train"]]]
    create_small_table(spark, categories, TAXONOMY).write.parquet(
        f"{model_dir}/taxonomy.parquet"
    )
    records = (
        {"description": text} for text in ("RAILWAY", "latte", "railway railway latte")
    )
    create_bronze_df(spark, *records).write.parquet(
        f"{model_dir}/bronze_transactions.parquet"
    )
    configure({MODEL_DIR_SETTING: model_dir})

    labelled_df = pretrained_model_labels(spark, model_dir).filter(
        "method = 'embedding'"
    )

    expected = [["journeys"], ["drinks"], ["journeys", "drinks"]]
    assert column(labelled_df, "labels", "arrival_seq") == expected
