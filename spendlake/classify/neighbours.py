"""Approximate nearest-neighbour search for propagating review labels to unreviewed texts.

This is an inverted file (IVF) index. Cells of roughly equal size are trained on a sample of the
reviewed vectors, so the cell count grows with the data while the cost per text does not. Each
reviewed text is assigned to its nearest cell. Each unreviewed text probes its nearest cell and any
cell whose centroid similarity is within a margin of it, so only texts near a boundary probe
several cells. The margin is calibrated on the data.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spendlake.classify.evaluation import review_categories
from spendlake.functions.vectors import (
    DIMENSIONS,
    from_matrix,
    is_valid_nonzero_vector,
    to_matrix,
    normalize_rows,
)
from spendlake.operators.keyed import first_per_key, last_per_key
from spendlake.schemas import to_ddl
from spendlake.shipping import ship_package
from spendlake.sources.scratch import materialize, release_shuffle_files, staged
from spendlake.sources.tables import create_empty_table

log = logging.getLogger(__name__)

MAX_CELLS = 2**16
"""Maximum number of cells, which limits the size of the centroid broadcast."""

MAX_TRAINING_TEXTS = 2**18
"""Maximum number of reviewed texts sampled to train the centroids."""

_TRAINING_TEXTS_PER_CELL = 200
_TRAINING_STEPS = 10
_CALIBRATION_SAMPLE_SIZE = 512
# The last margin covers every cell, since cosine similarity lies between -1 and 1.
_PROBE_MARGINS = np.array(
    [0, 0.01, 0.02, 0.04, 0.06, 0.08, 0.11, 0.15, 0.2, 0.27, 0.35, 0.5, 3]
)
_MAX_MATRIX_ELEMENTS = 2**22
_WRITE_OPTIONS = {"compression": "zstd"}
_NEIGHBOURS_SCHEMA = {
    "text_id": "bigint",
    "neighbour_id": "bigint",
    "similarity": "double",
    "categories": "array<string>",
}


@dataclass(frozen=True)
class SearchConfig:
    """Accuracy targets and partition sizes for the nearest-neighbour search.

    ``recall`` is the target fraction of texts whose match has a cosine similarity within
    ``tolerance`` of the exact best. Each cell holds about ``cell_rows`` reviewed texts, and each
    task compares about ``block_rows`` vectors per side at a time.
    """

    recall: float = 0.97
    tolerance: float = 0.05
    block_rows: int = 20_000
    cell_rows: int = 2_000


def nearest_reviewed_text(
    texts: DataFrame,
    reviews: DataFrame,
    config: SearchConfig = SearchConfig(),
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Find each unreviewed text's approximate nearest reviewed neighbour.

    The result includes their cosine similarity and the neighbour's categories.
    """
    spark = texts.sparkSession
    ship_package(spark)
    vectors = texts.filter(is_valid_nonzero_vector("embedding", dimensions))
    packed = vectors.select(
        "text_id", _pack_vector("embedding", dimensions).alias("vector")
    )
    joined = packed.join(review_categories(reviews), "text_id", "left")
    with staged(joined, "texts", **_WRITE_OPTIONS) as (staged_texts, _):
        release_shuffle_files(spark)
        unreviewed = staged_texts.filter("categories IS NULL").drop("categories")
        unreviewed_count = unreviewed.count()
        with staged(
            _deduplicate_reviewed(staged_texts), "reviewed", **_WRITE_OPTIONS
        ) as (reviewed, reviewed_count):
            if not reviewed_count or not unreviewed_count:
                return create_empty_table(spark, _NEIGHBOURS_SCHEMA)
            cell_count = min(MAX_CELLS, math.ceil(reviewed_count / config.cell_rows))
            sample_size = min(cell_count * _TRAINING_TEXTS_PER_CELL, MAX_TRAINING_TEXTS)
            centroids = _train_centroids(
                _sample_unit_vectors(reviewed, reviewed_count, sample_size, dimensions),
                cell_count,
            )
            centroids_bc = spark.sparkContext.broadcast(centroids)

            # Assign texts on a boundary to both cells so that rounding cannot leave a cell empty.
            assigned = reviewed.withColumn(
                "cells", _cells_within_margin(centroids_bc, 1e-9)
            )
            members = materialize(assigned, "members", **_WRITE_OPTIONS)
        release_shuffle_files(spark)

        query_sample = _sample_unit_vectors(
            unreviewed, unreviewed_count, _CALIBRATION_SAMPLE_SIZE, dimensions
        )
        margin = _calibrate_margin(members, query_sample, centroids_bc, config)
        with_probe_cells = unreviewed.withColumn(
            "cells", _cells_within_margin(centroids_bc, margin)
        )
        queries = materialize(with_probe_cells, "seekers", **_WRITE_OPTIONS)

    log.info(
        "Searching those of %d cells that are within %s of the nearest",
        len(centroids),
        margin,
    )
    candidates = _find_nearest_per_block(
        queries, members, config.block_rows, dimensions
    )
    return last_per_key(candidates, ["text_id"], ["similarity", "neighbour_id"])


def _row_slices(row_count: int, column_count: int) -> Iterator[slice]:
    """Split the rows into slices that bound the size of a ``column_count``-wide matrix."""
    step = max(_MAX_MATRIX_ELEMENTS // max(column_count, 1), 1)
    return (slice(start, start + step) for start in range(0, row_count, step))


def _pack_vector(vector_col: str, dimensions: int) -> Column:
    """Pack a valid vector into binary, which Spark transfers much faster than an array."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        dtype = np.float32 if vectors.type.value_type == pa.float32() else np.float64
        # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
        matrix = (to_matrix(vectors, dimensions) + 0.0).astype(dtype)
        row_type = pa.binary(dimensions * matrix.itemsize)
        rows = pa.Array.from_buffers(
            row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
        )
        return rows.cast(pa.binary())

    return pack(vector_col)


def _unpack_unit_vectors(
    packed: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Unpack into a float64 matrix of unit vectors, inferring the dtype from the byte length."""
    if not len(packed):
        return np.empty((0, dimensions))
    buffer = b"".join(packed.to_numpy(zero_copy_only=False))
    values = np.frombuffer(buffer, f"f{len(buffer) // len(packed) // dimensions}")
    return normalize_rows(values.astype(np.float64).reshape(len(packed), dimensions))


def _deduplicate_reviewed(texts: DataFrame) -> DataFrame:
    """Return the reviewed texts deduplicated by vector, keeping the lowest ``text_id``."""
    # The hash is only there to make the grouping cheaper.
    hashed = texts.filter("categories IS NOT NULL").withColumn(
        "hash", F.xxhash64("vector")
    )
    return first_per_key(hashed, ["hash", "vector"], ["text_id"]).drop("hash")


def _sample_unit_vectors(
    texts: DataFrame, row_count: int, sample_size: int, dimensions: int
) -> np.ndarray:
    """Sample unit vectors deterministically from ``row_count`` texts, by lowest ``text_id`` hash.

    A single task ranks the hashes, so they are prefiltered by a threshold that is raised if too
    few rows pass.
    """
    id_hash = F.xxhash64("text_id")
    fraction = 1.25 * sample_size / row_count
    while True:
        sampled = (
            texts.filter(id_hash / 2.0**64 + 0.5 <= fraction)
            .orderBy(id_hash, "text_id")
            .limit(sample_size)
        )
        vectors = sampled.select("vector").toArrow()["vector"]
        if len(vectors) == sample_size or fraction >= 1:
            return _unpack_unit_vectors(vectors, dimensions)
        fraction *= 4


def _nearest_indices(unit_vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the index of the most similar candidate for each unit vector."""
    indices = np.empty(len(unit_vectors), dtype=np.int64)
    for rows in _row_slices(len(unit_vectors), len(candidates)):
        indices[rows] = (unit_vectors[rows] @ candidates.T).argmax(axis=1)
    return indices


def _k_means(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    centroids = unit_vectors[:k]
    for _ in range(_TRAINING_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_indices(unit_vectors, centroids), unit_vectors)
        centroids = normalize_rows(sums)
    return centroids


def _train_centroids(sample: np.ndarray, cell_count: int) -> np.ndarray:
    """Train about ``cell_count`` centroids with two-level k-means, dropping empty clusters.

    Each coarse cluster is split into cells in proportion to its size.
    """
    coarse_ids = _nearest_indices(sample, _k_means(sample, math.isqrt(cell_count)))
    clusters = (sample[coarse_ids == coarse_id] for coarse_id in np.unique(coarse_ids))
    subcentroids = [
        _k_means(cluster, math.ceil(cell_count * len(cluster) / len(sample)))
        for cluster in clusters
    ]
    centroids = np.vstack(subcentroids)
    return centroids[np.unique(_nearest_indices(sample, centroids))]


def _cells_within_margin(centroids_bc: Broadcast, margin: float) -> Column:
    """Return the cells whose centroid similarity is within ``margin`` of the nearest cell's."""

    @F.arrow_udf("array<int>")
    def find_cells(vectors: pa.Array) -> pa.Array:
        centroids, chunks = centroids_bc.value, []
        unit_vectors = _unpack_unit_vectors(vectors, centroids.shape[1])
        for rows in _row_slices(len(unit_vectors), len(centroids)):
            cosines = unit_vectors[rows] @ centroids.T
            in_margin = cosines >= cosines.max(axis=1, keepdims=True) - margin
            offsets = np.append(0, np.cumsum(in_margin.sum(axis=1)))
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets, in_margin.nonzero()[1].astype(np.int32)
                )
            )
        return pa.concat_arrays(chunks)

    return find_cells("vector")


def _explode_cells(texts: DataFrame) -> DataFrame:
    """Explode ``cells`` into one row per text and ``cell``."""
    return texts.withColumn("cell", F.explode("cells")).drop("cells")


def _calibrate_margin(
    members: DataFrame,
    query_sample: np.ndarray,
    centroids_bc: Broadcast,
    config: SearchConfig,
) -> float:
    """Return the smallest probe margin that meets the recall target on the sampled queries.

    The sample size is fixed, so comparing it with every reviewed text takes one linear scan.
    """
    level_count = len(_PROBE_MARGINS)

    def compute_best_by_level(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_levels = np.empty(
            (len(query_sample), len(centroids_bc.value)), dtype=np.int8
        )
        for row, query in enumerate(query_sample):
            cosines = centroids_bc.value @ query
            cell_levels[row] = np.searchsorted(_PROBE_MARGINS, cosines.max() - cosines)
        best = np.full((len(query_sample), level_count), -np.inf)
        for batch in batches:
            sorted_batch = batch.sort_by("cell")
            cell_ids, offsets = np.unique(
                sorted_batch["cell"].to_numpy(), return_index=True
            )
            cosines = (
                query_sample
                @ _unpack_unit_vectors(sorted_batch["vector"], query_sample.shape[1]).T
            )
            best_in_cell = np.maximum.reduceat(cosines, offsets, axis=1)
            batch_levels = cell_levels[:, cell_ids]
            for level in range(level_count):
                best_in_batch = best_in_cell.max(
                    axis=1, where=batch_levels <= level, initial=-np.inf
                )
                best[:, level] = np.maximum(best[:, level], best_in_batch)
        yield pa.record_batch({"best": from_matrix(best.reshape(1, -1))})

    maxima = (
        _explode_cells(members)
        .select("vector", "cell")
        .mapInArrow(compute_best_by_level, "best array<double>")
        .selectExpr("posexplode(best) AS (place, cosine)")
        .groupBy("place")
        .agg(F.max("cosine"))
        .collect()
    )
    best = np.reshape(
        [cosine for _, cosine in sorted(maxima)], (len(query_sample), level_count)
    )
    recall = (best >= best[:, -1:] - config.tolerance).mean(axis=0)
    return float(_PROBE_MARGINS[np.argmax(recall >= config.recall)])


def _find_nearest_per_block(
    queries: DataFrame, members: DataFrame, block_rows: int, dimensions: int
) -> DataFrame:
    """Find each query's nearest reviewed text in every block of the cells it probes.

    To handle skew, both sides of a large cell are hash-partitioned and each pair of partitions
    forms a block, so no task holds the whole cell and no comparison is missed.
    """
    sides = {"seeker": _explode_cells(queries), "member": _explode_cells(members)}
    query_partitions, member_partitions = (
        df.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias(f"{side}_parts"))
        for side, df in sides.items()
    )
    # Safe to broadcast: one row per cell, so at most MAX_CELLS rows.
    partition_counts = F.broadcast(query_partitions.join(member_partitions, "cell"))

    def group_by_block(side: str, other_side: str) -> GroupedData:
        return (
            sides[side]
            .join(partition_counts, "cell")
            .withColumn(
                f"{side}_part", F.expr(f"pmod(xxhash64(text_id), {side}_parts)")
            )
            .withColumn(
                f"{other_side}_part",
                F.expr(f"explode(sequence(0, {other_side}_parts - 1))"),
            )
            .drop("seeker_parts", "member_parts")
            .groupBy("cell", "seeker_part", "member_part")
        )

    def find_nearest(query_block: pa.Table, member_block: pa.Table) -> pa.Table:
        query_block = query_block if len(member_block) else query_block.slice(0, 0)
        query_vectors = _unpack_unit_vectors(query_block["vector"], dimensions)
        candidates = _unpack_unit_vectors(member_block["vector"], dimensions)
        nearest = _nearest_indices(query_vectors, candidates)
        return pa.table(
            {
                "text_id": query_block["text_id"],
                "neighbour_id": member_block["text_id"].take(nearest),
                "similarity": (query_vectors * candidates[nearest]).sum(axis=1),
                "categories": member_block["categories"]
                .take(nearest)
                .cast(pa.list_(pa.string())),
            }
        )

    cogrouped = group_by_block("seeker", "member").cogroup(
        group_by_block("member", "seeker")
    )
    return cogrouped.applyInArrow(find_nearest, to_ddl(_NEIGHBOURS_SCHEMA))
