"""Cluster unlabelled embeddings to refine prototypes and discover missing categories."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.classify.similarity import LabelRule, Prototypes
from spendlake.classify.taxonomy import Taxonomy
from spendlake.functions.vectors import (
    COMPARISON_DECIMALS,
    DIMENSIONS,
    from_matrix,
    is_valid_nonzero_vector,
    to_matrix,
    normalize_rows,
)
from spendlake.schemas import TAXONOMY
from spendlake.shipping import ship_package
from spendlake.sources.scratch import materialize
from spendlake.sources.table_set import replace_table
from spendlake.sources.tables import create_small_table

_REFINED_SCHEMA = {
    **TAXONOMY,
    "members": "bigint",
    "prototype": "array<double>",
    "similarity_to_start": "double",
}


def refine_prototypes(
    texts: DataFrame,
    taxonomy: Taxonomy,
    iterations: int = 5,
    threshold: float = LabelRule.threshold,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Iteratively update each prototype to the centroid of its assigned texts.

    A text is assigned to its nearest prototype only if cosine similarity exceeds ``threshold``.
    Prototypes with no members are not updated. Load the result with :meth:`Taxonomy.from_table`.
    """
    prototypes = Prototypes.from_taxonomy(taxonomy, dimensions)
    is_nonzero = prototypes.vectors.any(axis=1)
    names = [name for name, keep in zip(prototypes.names, is_nonzero) if keep]
    initial_centroids = centroids = normalize_rows(prototypes.vectors[is_nonzero])
    counts = np.zeros(len(names), dtype=np.int64)

    vectors = texts.filter(is_valid_nonzero_vector("embedding", dimensions)).select(
        "embedding"
    )
    for _ in range(iterations if names else 0):
        sums, counts = _sum_cluster_vectors(vectors, centroids, threshold)
        centroids = np.where(counts[:, None] > 0, normalize_rows(sums), centroids)

    metadata = {
        cat.name: (index, cat.keywords) for index, cat in enumerate(taxonomy.categories)
    }
    rows = [
        [
            name,
            *metadata[name],
            int(count),
            centroid.tolist(),
            float(centroid @ initial),
        ]
        for name, count, centroid, initial in zip(
            names, counts, centroids, initial_centroids
        )
    ]
    return create_small_table(texts.sparkSession, rows, _REFINED_SCHEMA)


def _sum_cluster_vectors(
    vectors: DataFrame, centroids: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sum and count of the unit vectors assigned to each centroid in one scan.

    Each task emits one partial sum per centroid, regardless of its partition size.
    """
    ship_package(vectors.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column accumulates the member count.
        totals = np.zeros((len(centroids), centroids.shape[1] + 1))
        for batch in batches:
            unit_vectors = normalize_rows(
                to_matrix(batch["embedding"], centroids.shape[1])
            )
            similarities = (unit_vectors @ centroids.T).round(COMPARISON_DECIMALS)
            is_assigned = similarities.max(axis=1) > threshold
            augmented = np.c_[unit_vectors, np.ones(len(unit_vectors))]
            np.add.at(
                totals, similarities.argmax(axis=1)[is_assigned], augmented[is_assigned]
            )
        yield pa.record_batch({"totals": from_matrix(totals.reshape(1, -1))})

    cell_totals = (
        vectors.mapInArrow(sum_partition, "totals array<double>")
        .selectExpr("posexplode(totals) AS (cell, total)")
        .groupBy("cell")
        .agg(F.sum("total"))
        .collect()
    )
    totals = np.zeros((len(centroids), centroids.shape[1] + 1))
    for flat_index, total in cell_totals:
        totals.flat[flat_index] = total
    return totals[:, :-1], totals[:, -1].astype(np.int64)


def cluster_texts(
    texts: DataFrame,
    centroids_root: str,
    max_clusters: int = 12,
    dimensions: int = DIMENSIONS,
    seed: int = 1,
) -> DataFrame:
    """Cluster texts by running k-means on their L2-normalized ``embedding``.

    A cluster's ID is its lowest ``text_id``. Returns each text's cluster and its squared
    distance from the centroid. Centroids are written to the ``cluster_centres`` table.
    """
    vectors = texts.filter(is_valid_nonzero_vector("embedding", dimensions)).select(
        "text_id", array_to_vector(F.col("embedding")).alias("raw")
    )
    normalized = Normalizer(inputCol="raw", outputCol="features").transform(vectors)
    features = materialize(normalized.drop("raw"), "unit-vectors")
    if features.isEmpty():
        assigned = features.withColumn("prediction", F.lit(0))
    else:
        assigned = (
            KMeans(k=max_clusters, maxIter=10, seed=seed)
            .fit(features)
            .transform(features)
        )

    cluster_stats = assigned.groupBy("prediction").agg(
        F.expr("min(text_id) AS cluster_id"),
        F.expr("count(*) AS cluster_size"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
    )
    centroids = replace_table(cluster_stats, centroids_root, "cluster_centres")
    sq_diffs = F.zip_with(
        vector_to_array(F.col("features")), "centre", lambda a, b: (a - b) ** 2
    )
    squared_distance = F.aggregate(sq_diffs, F.lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there are at most max_clusters centroids.
    return assigned.join(F.broadcast(centroids), "prediction").select(
        "text_id",
        "cluster_id",
        "cluster_size",
        squared_distance.alias("squared_distance"),
    )
