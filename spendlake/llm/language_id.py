"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended presence spectrum: the number of distinct character n-grams, of every
length up to :data:`MAX_NGRAM_LENGTH`, that two texts share, normalized so self-similarity is 1.
The Nyström method represents each text by its kernel values against a few landmark texts. A
one-vs-rest regression is fitted on these features for each language.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.batches import Batches, map_batches, sum_over_tasks, apply_text_udf
from spendlake.llm.corpus import with_struct_fields
from spendlake.llm.sampling import stratified_sample
from spendlake.sources.scratch import staged
from spendlake.sources.tables import conform_to_schema

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 256

_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double"}
_LETTER = regex.compile(r"\p{L}")
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_PRODUCT = 16
_CHARACTERS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and n-gram regression weights, with one row of weights per language.

    The kernel is an inner product of presence vectors, so the landmarks and their coefficients
    are multiplied out once, and scoring a batch of texts is a single matrix product.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        texts_per_language: int = 1000,
        n_landmarks: int = 256,
        ridge: float = 0.01,
    ) -> Self:
        """Train on ``text`` and ``lang``, with up to ``texts_per_language`` distinct texts each.

        Texts and landmarks are sampled by text hash, and ``n_landmarks`` is split evenly across
        languages, with at least two each. Rows with a null language or no letters are ignored.
        Raises ``ValueError`` if there are more than :data:`MAX_LANGUAGES` languages.
        """
        valid_docs = conform_to_schema(
            labelled_docs, {"text": "string", "lang": "string"}
        ).dropna()
        valid_docs = valid_docs.filter(F.col("text").rlike(_LETTER.pattern))
        valid_docs = valid_docs.withColumn("draw", F.xxhash64("text"))
        with staged(valid_docs.select("lang", "draw").distinct(), "language-draws") as (
            keys,
            _,
        ):
            counts = dict(keys.groupBy("lang").count().take(MAX_LANGUAGES + 1))
            if len(counts) > MAX_LANGUAGES:
                raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
            if not counts:
                return cls((UNDETERMINED,), np.zeros((1, _NUM_FEATURES), np.float32))
            sampled_keys = stratified_sample(keys, "lang", counts, texts_per_language)
            sample = valid_docs.join(
                F.broadcast(sampled_keys), ["lang", "draw"]
            ).distinct()
            with staged(sample, "language-sample") as (sample, _):
                languages = tuple(sorted(counts))
                quota = max(n_landmarks // len(counts), 2)
                landmarks = _packed_presence(sample.filter(F.col("rank") <= quota))
                return cls(
                    languages, _fit_kernel_ridge(sample, languages, landmarks, ridge)
                )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and ``score``, predicted from the full ``text``.

        The score is the highest regression output, clipped to [0, 1]: near 1 for plain text in a
        known language, and low for noise or an unknown script. Ties are broken alphabetically.
        Null texts and texts with no letters get :data:`UNDETERMINED` and 0, as do all texts if
        there was no training data. Rows are scored independently, without a shuffle, so
        duplicate rows are preserved and empty input produces empty output.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        prediction = apply_text_udf(
            docs, lambda texts: model_bc.value._judge(texts), _PREDICTION_FIELDS
        )
        return with_struct_fields(docs, prediction, _PREDICTION_FIELDS)

    def _judge(self, texts: pa.Array) -> dict[str, object]:
        strings = _decode_texts(texts)
        has_letter = np.array([bool(_LETTER.search(text)) for text in strings])
        scores = _kernel_products(strings, self.weights)
        label_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            "score": np.where(has_letter, scores.max(axis=1).clip(0, 1).round(4), 0.0),
        }


def _decode_texts(texts: pa.Array) -> list[str]:
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [content.decode(errors="replace") for content in contents]


def _mark_ngrams(text: str, presence: np.ndarray) -> None:
    """Hash each lower-cased n-gram of the text and set its feature in ``presence``."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _CHARACTERS_PER_STEP):
        chunk = padded[start : start + _CHARACTERS_PER_STEP + MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            presence[(hashes >> (32 - _FEATURE_BITS)).astype(np.intp)] = True


def _build_presence_matrix(texts: list[str]) -> np.ndarray:
    presence = np.zeros((len(texts), _NUM_FEATURES), bool)
    for text, row in zip(texts, presence):
        _mark_ngrams(text, row)
    return presence


def _kernel_products(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Return the inner products of each text's L2-normalized presence vector with ``vectors``."""
    products = np.empty((len(texts), len(vectors)))
    for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        rows = slice(start, start + _TEXTS_PER_PRODUCT)
        presence = _build_presence_matrix(texts[rows])
        norms = np.sqrt([np.count_nonzero(row) for row in presence])
        products[rows] = presence.astype(np.float32) @ vectors.T / norms[:, None]
    return products


def _packed_presence(landmarks: DataFrame) -> np.ndarray:
    """Collect the landmarks' bit-packed presence vectors in a deterministic order."""

    def pack_vectors(batches: Batches) -> Batches:
        for batch in batches:
            packed = np.packbits(
                _build_presence_matrix(_decode_texts(batch["text"])), axis=1
            )
            yield pa.record_batch({"bits": pa.array(map(bytes, packed), pa.binary())})

    rows = map_batches(landmarks.select("text"), pack_vectors, "bits binary").collect()
    return np.array(
        [np.frombuffer(bits, np.uint8) for bits in sorted(row.bits for row in rows)]
    )


def _fit_kernel_ridge(
    sample: DataFrame, languages: tuple[str, ...], landmarks: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve ``(C'C + ridge K) a = C'Y``, where C and K are kernel values with the landmarks."""
    n_landmarks = len(landmarks)
    norms = np.sqrt(np.bitwise_count(landmarks).sum(axis=1))
    landmarks_bc = sample.sparkSession.sparkContext.broadcast(landmarks)

    def add_moments(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = np.unpackbits(landmarks_bc.value, axis=1).astype(np.float32)
        kernel = _kernel_products(_decode_texts(batch["text"]), vectors) / norms
        targets = np.eye(len(languages))[
            list(map(languages.index, batch["lang"].to_pylist()))
        ]
        totals += (kernel.T @ np.hstack([kernel, targets])).ravel()

    size = n_landmarks * (n_landmarks + len(languages))
    moments = sum_over_tasks(sample, add_moments, size, np.float64).reshape(
        n_landmarks, -1
    )
    overlaps = np.array(
        [np.bitwise_count(landmarks & row).sum(axis=1) for row in landmarks]
    )
    system = moments[:, :n_landmarks] + ridge * overlaps / np.outer(norms, norms)
    coefficients = np.linalg.lstsq(system, moments[:, n_landmarks:], rcond=1e-10)[0]

    weights = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    for bits, coefficient in zip(landmarks, coefficients / norms[:, None]):
        weights[:, np.flatnonzero(np.unpackbits(bits))] += coefficient[:, None]
    return weights
