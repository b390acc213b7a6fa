"""Classify texts by the cosine similarity of their embeddings to category prototypes.

The prototypes are a small matrix captured in a UDF, so scoring takes one matrix multiplication
per batch, with no join or shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.classify.keywords import KeywordClassifier
from spendlake.classify.taxonomy import Taxonomy
from spendlake.functions.text import search_text
from spendlake.functions.vectors import (
    COMPARISON_DECIMALS,
    DIMENSIONS,
    from_matrix,
    is_usable,
    to_matrix,
    normalize_rows,
)
from spendlake.operators.keyed import salted_join, with_columns_evaluated_once
from spendlake.shipping import ship_package


@dataclass(frozen=True)
class LabelRule:
    """Keep the top ``max_labels`` strictly above ``threshold``, falling back to the best label."""

    threshold: float = 0.3
    max_labels: int = 3

    def __post_init__(self):
        if self.max_labels < 1:
            raise ValueError("max_labels must be at least 1")


@dataclass(frozen=True)
class Prototypes:
    """Category names in taxonomy order, and their vectors as the rows of a matrix."""

    names: Sequence[str]
    vectors: np.ndarray

    @classmethod
    def from_taxonomy(cls, taxonomy: Taxonomy, dimensions: int = DIMENSIONS) -> Self:
        """Load the taxonomy's stored prototypes, skipping categories without a valid one."""
        stored = {
            category.name: np.array(category.prototype or (), dtype=np.float64)
            for category in taxonomy.categories
        }
        valid = {
            name: vector
            for name, vector in stored.items()
            if len(vector) == dimensions and np.isfinite(vector).all()
        }
        return cls(
            list(valid), np.reshape(list(valid.values()), (len(valid), dimensions))
        )

    @property
    def dimensions(self) -> int:
        """The number of dimensions in each vector."""
        return self.vectors.shape[1]

    def cosines(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's cosine similarity to each prototype, or 0 if either norm is zero."""
        return (
            normalize_rows(to_matrix(vectors, self.dimensions))
            @ normalize_rows(self.vectors).T
        )


def filter_valid_embeddings(texts: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Keep the rows whose ``embedding`` can be compared with the prototypes."""
    return texts.filter(is_usable("embedding", prototypes.dimensions))


def cosine_scores(texts: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Return one row per valid ``embedding`` and ``category``, with their ``similarity``."""
    ship_package(texts.sparkSession)

    @F.arrow_udf("array<double>")
    def score(vectors: pa.Array) -> pa.Array:
        return from_matrix(prototypes.cosines(vectors))

    scores = F.posexplode(score("embedding")).alias("_place", "similarity")
    names = F.lit(list(prototypes.names)).cast("array<string>")
    scored = filter_valid_embeddings(texts, prototypes).select("*", scores)
    return scored.withColumn("category", F.get(names, "_place")).drop("_place")


def with_embedding_labels(
    df: DataFrame,
    prototypes: Prototypes,
    rule: LabelRule = LabelRule(),
    vector_col: Column | str = "embedding",
) -> DataFrame:
    """Add ``labels`` in descending order of similarity, ``similarities`` and ``is_fallback``.

    The vectors must be valid. ``is_fallback`` flags rows that were assigned their nearest category
    because none exceeded the threshold. Ties are broken by taxonomy order.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf(
        "labels array<string>, similarities array<double>, is_fallback boolean"
    )
    def rank_categories(vectors: pa.Array) -> pa.Array:
        cosines = prototypes.cosines(vectors)
        rounded = cosines.round(COMPARISON_DECIMALS)
        top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, : rule.max_labels]
        above_threshold = (
            np.take_along_axis(rounded, top_indices, axis=1) > rule.threshold
        )
        is_selected = above_threshold | (np.arange(top_indices.shape[1]) == 0)
        offsets = pa.array(np.r_[0, is_selected.sum(axis=1).cumsum()], pa.int32())
        labels = pa.array(prototypes.names, pa.string()).take(top_indices[is_selected])
        similarities = np.take_along_axis(cosines, top_indices, axis=1)[is_selected]
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(offsets, labels),
                pa.ListArray.from_arrays(offsets, similarities),
                pa.array(~above_threshold.any(axis=1)),
            ],
            names=["labels", "similarities", "is_fallback"],
        )

    ranked = with_columns_evaluated_once(df, _ranked=rank_categories(vector_col))
    return ranked.select("*", "_ranked.*").drop("_ranked")


def embedding_labels(
    texts: DataFrame, prototypes: Prototypes, rule: LabelRule = LabelRule()
) -> DataFrame:
    """Return one row per ``text_id`` and assigned label, for texts with a valid ``embedding``."""
    labelled = with_embedding_labels(
        filter_valid_embeddings(texts, prototypes), prototypes, rule
    )
    return labelled.selectExpr(
        "*", "posexplode(labels) AS (place, category)"
    ).selectExpr(
        "text_id",
        "place + 1 AS label_rank",
        "category",
        "similarities[place] AS similarity",
        "is_fallback",
    )


def vector_store_gaps(
    transactions: DataFrame, text_vectors: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return texts whose stored vector is ``missing`` or ``unusable``, with affected row counts."""
    texts = transactions.groupBy(
        F.expr("coalesce(description, '') AS description"),
        F.expr("coalesce(merchant, '') AS merchant"),
    ).agg(F.expr("count(*) AS affected_rows"))
    vector_status = text_vectors.groupBy("description", "merchant").agg(
        F.bool_or(is_usable("embedding", dimensions)).alias("is_usable")
    )
    return (
        texts.join(vector_status, ["description", "merchant"], "left")
        .filter("is_usable IS NOT TRUE")
        .selectExpr(
            *texts.columns, "IF(is_usable IS NULL, 'missing', 'unusable') AS problem"
        )
    )


@dataclass(frozen=True)
class StoredVectorClassifier:
    """Classifier that uses a valid stored embedding if available and falls back to keywords.

    ``text_vectors`` has one ``embedding`` per ``description`` and ``merchant``, with nulls stored
    as empty strings. Each stored text is scored once, regardless of how many rows share it.
    """

    taxonomy: Taxonomy
    text_vectors: DataFrame
    rule: LabelRule = LabelRule()
    dimensions: int = DIMENSIONS

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``method``, ``labels`` and, for embedding labels, ``similarities``."""
        keyed = df.selectExpr(
            "*",
            "coalesce(description, '') AS _description",
            "coalesce(merchant, '') AS _merchant",
        )
        join_keys = ["_description", "_merchant"]
        joined = salted_join(
            keyed, self._stored_labels(), join_keys, "arrival_seq", "left"
        )
        fallback_text = F.when(F.isnull("_stored"), search_text()).otherwise("")
        return (
            KeywordClassifier(self.taxonomy)
            .label(joined, fallback_text)
            .selectExpr(
                *df.columns,
                "IF(_stored IS NULL, method, 'embedding') AS method",
                "coalesce(_stored.labels, labels) AS labels",
                "_stored.similarities",
            )
        )

    def _stored_labels(self) -> DataFrame:
        prototypes = Prototypes.from_taxonomy(self.taxonomy, self.dimensions)
        texts = filter_valid_embeddings(self.text_vectors, prototypes)
        # Deduplicate stored texts, keeping the lowest text_id, so the join cannot duplicate rows.
        return (
            with_embedding_labels(texts, prototypes, self.rule)
            .groupBy(
                F.expr("description AS _description"), F.expr("merchant AS _merchant")
            )
            .agg(F.expr("min_by(struct(labels, similarities), text_id) AS _stored"))
        )
