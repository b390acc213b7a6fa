"""Text encoders and helpers for distributed inference.

An *encoder* takes a list of texts and returns one vector per text. Jobs take a *loader*, a
zero-argument factory that returns an encoder, so that the model is built on the workers and
never serialized.
"""

import hashlib
from collections.abc import Callable
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.vectors import DIMENSIONS, from_matrix
from spendlake.shipping import ship_package

Encoder = Callable[[list[str]], ArrayLike]
EncoderLoader = Callable[[], Encoder]

BATCH_SIZE = 32
DEFAULT_MODEL = "all-MiniLM-L6-v2"


class HashingEncoder:
    """Default encoder that applies signed feature hashing to words and requires no model."""

    _WORD = regex.compile(r"[\p{L}\p{Nd}]+")

    def __init__(self, dimensions: int = DIMENSIONS):
        self._dimensions = dimensions

    def __call__(self, texts: list[str]) -> np.ndarray:
        vectors = np.zeros((len(texts), self._dimensions), dtype=np.float32)
        for vector, text in zip(vectors, texts):
            for word in self._WORD.findall(text):
                digest = hashlib.md5(word.encode(), usedforsecurity=False).digest()
                vector[digest[0] % self._dimensions] += -1 if digest[1] % 2 else 1
        return vectors


class SentenceTransformerEncoder:
    """Encoder backed by a pretrained model from the optional ``sentence-transformers`` package.

    Texts within the model's maximum sequence length are encoded whole. Longer texts are chunked
    to avoid truncation, and the chunk embeddings are averaged, weighted by token count.
    """

    def __init__(self, name: str = DEFAULT_MODEL):
        from sentence_transformers import SentenceTransformer

        self._model = SentenceTransformer(name)
        self._tokenizer = self._model.tokenizer
        self._room = (
            self._model.max_seq_length - self._tokenizer.num_special_tokens_to_add()
        )

    def __call__(self, texts: list[str]) -> np.ndarray:
        chunked = [self._fitting_pieces(text) for text in texts]
        vectors = iter(
            self._model.encode([chunk for chunks in chunked for chunk, _ in chunks])
        )
        means = []
        for chunks in chunked:
            weights = [max(token_count, 1) for _, token_count in chunks]
            means.append(
                np.average([next(vectors) for _ in chunks], axis=0, weights=weights)
            )
        return np.array(means)

    def _fitting_pieces(self, text: str) -> list[tuple[str, int]]:
        """Split text into (chunk, token count) pairs that fit the model, preferably at spaces."""
        token_count = len(self._tokenizer.tokenize(text))
        if token_count <= self._room or len(text) < 2:
            return [(text, token_count)]
        middle = len(text) // 2
        split_index = max(text.find(" ", middle, middle + middle // 2), middle)
        return self._fitting_pieces(text[:split_index]) + self._fitting_pieces(
            text[split_index:]
        )


class OnnxSentenceEncoder:
    """Encoder that mean-pools the token embeddings of a pretrained ONNX transformer.

    ``model_dir`` must exist on every worker, for example via ``--archives``, and contain
    ``model.onnx`` and ``tokenizer.json``. Texts longer than ``max_tokens`` are encoded in
    multiple windows, so no tokens are dropped.
    """

    def __init__(self, model_dir: str, max_tokens: int = 256):
        import onnxruntime
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_file(
            str(Path(model_dir, "tokenizer.json"))
        )
        self._tokenizer.enable_truncation(max_tokens)
        self._tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._model = onnxruntime.InferenceSession(
            Path(model_dir, "model.onnx"), options
        )

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows = [
            (text_index, window.ids)
            for text_index, encoding in enumerate(self._tokenizer.encode_batch(texts))
            for window in (encoding, *encoding.overflowing)
        ]
        text_indices, token_ids = zip(*windows)
        sums = np.vstack(
            [self._sum_tokens(batch) for batch in batched(token_ids, len(texts))]
        )
        totals = np.zeros((len(texts), sums.shape[1]))
        np.add.at(totals, list(text_indices), sums)
        token_counts = np.bincount(
            text_indices, weights=[len(ids) for ids in token_ids]
        )
        return totals / np.maximum(token_counts, 1)[:, None]

    def _sum_tokens(self, windows: tuple[list[int], ...]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        attention_mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.zeros(attention_mask.shape, dtype=np.int64)
        input_ids[attention_mask] = [token for ids in windows for token in ids]
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name] for spec in self._model.get_inputs()
        }
        return (self._model.run(None, inputs)[0] * attention_mask[..., None]).sum(
            axis=1
        )


@lru_cache(maxsize=4)
def load_once(pickled_loader: bytes) -> Encoder:
    """Load the encoder once per worker process and cache it for later tasks."""
    return cloudpickle.loads(pickled_loader)()


def encode(encoder: Encoder, texts: list[str], batch_size: int) -> np.ndarray:
    """Encode texts in batches of ``batch_size`` and return one vector per text."""
    parts = [
        np.asarray(encoder(list(batch)), np.float32)
        for batch in batched(texts, batch_size)
    ]
    vectors = np.vstack(parts) if parts else np.zeros((0, 0), np.float32)
    if len(vectors) != len(texts) or not np.isfinite(vectors).all():
        raise ValueError("An encoder must return one finite vector for each text")
    return vectors


def embedding(
    spark: SparkSession,
    text_col: Column | str,
    load_encoder: EncoderLoader = HashingEncoder,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Embed a non-null text column. Deduplicate the texts first, as encoding is expensive."""
    ship_package(spark)
    pickled_loader = cloudpickle.dumps(load_encoder)

    @F.arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        return from_matrix(
            encode(load_once(pickled_loader), texts.to_pylist(), batch_size)
        )

    return embed(text_col)
