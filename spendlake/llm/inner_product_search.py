"""Exact top-k maximum inner product search over vectors sorted by descending norm.

Two upper bounds prune most candidates, as in Li et al., "FEXIPRO" (2017). First, a score cannot
exceed the product of the norms, so a query stops at the first vector whose norm is too small to
beat its k-th best score. Second, after rotating onto the singular vectors, the leading coordinates
account for most of the inner product, and Cauchy-Schwarz bounds the residual. Only pairs that pass
both bounds are scored, using the original vectors.

Vectors are range-partitioned into blocks by norm, and queries are hashed into groups. A task holds
one group and one block. Every group scans the block with the largest norms first, and then only
the blocks that cannot be pruned.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spendlake.llm.arrays import expand_spans
from spendlake.llm.batches import sum_over_tasks
from spendlake.llm.corpus import deduplicate_by_id
from spendlake.operators.keyed import (
    lookup_join,
    top_n_per_group,
    with_columns_evaluated_once,
)
from spendlake.sources.scratch import materialize
from spendlake.sources.tables import create_empty_table

_ROUNDING_MARGIN = 1e-9
_VECTORS_PER_STEP = 256
_NUMBERS_PER_CHECK = 1 << 20


def top_inner_products(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    leading_energy: float = 0.8,
    block_vectors: int = 16_384,
    group_queries: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Scores are exact longs if both hold integers,
    and doubles otherwise. Ties are broken by ascending ``vec_id``, and a query with fewer than
    ``k`` candidates returns them all. ``leading_energy`` is the fraction of the total squared norm
    captured by the leading coordinates. Like ``block_vectors`` and ``group_queries``, it affects
    only performance, never the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    ids keep the row with the greatest vector. Vectors with fewer dimensions are zero-padded.
    Other columns are ignored, and the result is empty if either input is.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries_df, vectors_df)
    )
    dtype = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    queries_df, n_queries, query_dim, max_query_norm = _prepare_vectors(
        queries_df, dtype
    )
    vectors_df, n_vectors, vector_dim, max_vector_norm = _prepare_vectors(
        vectors_df, dtype
    )
    if not n_queries or not n_vectors:
        columns = {
            "query_id": "bigint",
            "rank": "int",
            "vec_id": "bigint",
            "score": dtype,
        }
        return create_empty_table(vectors_df.sparkSession, columns)
    if dtype == "bigint" and max_query_norm * max_vector_norm >= 2**63:
        raise OverflowError(
            "These inner products may not fit a long; give the vectors as doubles"
        )

    leading_axes = _compute_principal_axes(
        vectors_df, max(query_dim, vector_dim, 1), leading_energy
    )
    scanner = _TopKScanner(k, exclude_own_id, leading_axes)
    partitioned_df = vectors_df.repartitionByRange(
        math.ceil(n_vectors / block_vectors), F.desc("length"), "vec_id"
    )
    # Range boundaries are sampled, so materialize the blocks to keep them stable across retries.
    blocks_df = materialize(
        partitioned_df.withColumn("block", F.spark_partition_id()), "vector-blocks"
    )
    n_groups = math.ceil(n_queries / group_queries)
    queries_df = queries_df.withColumn(
        "group", F.pmod(F.xxhash64("vec_id"), F.lit(n_groups))
    )

    def scan_blocks(block_queries_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Cogroup queries and candidates by group and block, and find the top k within each."""
        candidates_df = candidates_df.withColumnsRenamed(
            {"group": "to_group", "block": "of_block"}
        )
        cogrouped = block_queries_df.groupBy("group", "block").cogroup(
            candidates_df.groupBy("to_group", "of_block")
        )
        return cogrouped.applyInArrow(
            lambda left, right: scanner.scan(left, right),
            f"query_id long, vec_id long, score {dtype}",
        )

    initial_queries_df = queries_df.withColumns(
        {"block": F.lit(0), "floor": F.lit(-math.inf)}
    )
    group_ids = F.expr(f"explode(sequence(0L, {n_groups - 1}))")
    first_block_df = (
        blocks_df.filter("block = 0")
        .repartition(n_groups)
        .withColumn("group", group_ids)
    )
    initial_top_k_df = materialize(
        scan_blocks(initial_queries_df, first_block_df), "first-block"
    )
    kth_score = F.when(F.count("*") == k, F.min("score").cast("double")).otherwise(
        -math.inf
    )
    thresholds_df = initial_top_k_df.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score.alias("floor")
    )
    remaining_queries_df = queries_df.join(thresholds_df, "vec_id").withColumn(
        "block", F.explode(_within_reach(blocks_df))
    )
    remaining_blocks_df = lookup_join(
        blocks_df, remaining_queries_df.select("block", "group").distinct(), ["block"]
    )

    matches_df = initial_top_k_df.union(
        scan_blocks(remaining_queries_df, remaining_blocks_df)
    )
    ranked_df = top_n_per_group(
        matches_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(
    vectors_df: DataFrame, dtype: str
) -> tuple[DataFrame, int, int, float]:
    """Return valid vectors with a ``length`` (L2 norm), their count, max dimension and max norm."""
    df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{dtype}>")
    )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = with_columns_evaluated_once(df, length=F.sqrt(squared_norm)).filter(
        F.col("length") < math.inf
    )
    df = deduplicate_by_id(materialize(df, "vectors"), "vec_id", "embedding")
    return (
        df,
        *df.agg(F.count("*"), F.max(F.size("embedding")), F.max("length")).first(),
    )


def _compute_principal_axes(
    vectors_df: DataFrame, dim: int, energy_fraction: float
) -> np.ndarray:
    """Return the leading right singular vectors as columns, computed from the Gram matrix."""

    def accumulate_gram(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = _to_matrix(batch["embedding"], dim).astype(np.float64)
        totals += (matrix.T @ matrix).ravel()

    gram = sum_over_tasks(
        vectors_df.select("embedding"), accumulate_gram, dim * dim, np.float64
    )
    axes, energies, _ = np.linalg.svd(np.nan_to_num(gram).reshape(dim, dim))
    return axes[
        :, : np.searchsorted(np.cumsum(energies), energy_fraction * energies.sum()) + 1
    ]


def _within_reach(blocks_df: DataFrame) -> Column:
    """Return the blocks after block 0 whose max norm could meet a query's threshold (``floor``)."""
    max_norms = dict(
        blocks_df.filter("block > 0").groupBy("block").max("length").collect()
    )
    block_ids = F.lit(np.array(list(max_norms), np.int32))
    norm_bounds = F.lit(
        np.array(list(max_norms.values()), np.float64) * (1 + _ROUNDING_MARGIN)
    )
    return F.filter(
        block_ids, lambda _, i: norm_bounds[i] * F.col("length") >= F.col("floor")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    sizes = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy()
    matrix = np.zeros(len(sizes) * dim, values.dtype)
    matrix[expand_spans(np.arange(len(sizes)) * dim, sizes)] = values
    return matrix.reshape(len(sizes), dim)


class _RotatedVectors(NamedTuple):
    """Vectors with a ``sketch`` of each: its leading coordinates followed by the residual norm.

    The inner product of two sketches is therefore an upper bound on that of their vectors.
    """

    ids: np.ndarray
    original: np.ndarray
    length: np.ndarray
    sketch: np.ndarray


@dataclass(frozen=True)
class _TopKScanner:
    k: int
    exclude_own_id: bool
    leading_axes: np.ndarray

    def scan(self, query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        """Return each query's top k vectors in one block that score at least its ``floor``."""
        queries = self._rotate(query_table)
        vectors = self._rotate(
            vector_table.sort_by([("length", "descending"), ("vec_id", "ascending")])
        )
        thresholds = query_table["floor"].to_numpy().copy()
        top_k = (
            np.zeros(0, np.int64),
            vectors.ids[:0],
            np.zeros(0, vectors.original.dtype),
        )

        for start in range(0, len(vector_table), _VECTORS_PER_STEP):
            norm_bounds = queries.length * vectors.length[start]
            relaxed_thresholds = thresholds - norm_bounds * _ROUNDING_MARGIN
            active_idx = np.flatnonzero(norm_bounds >= relaxed_thresholds)
            if not len(active_idx):
                break
            sketch_bounds = (
                queries.sketch[active_idx]
                @ vectors.sketch[start : start + _VECTORS_PER_STEP].T
            )
            query_idx, vector_idx = np.nonzero(
                sketch_bounds >= relaxed_thresholds[active_idx, None]
            )
            query_idx = active_idx[query_idx]
            vector_idx = start + vector_idx
            scores = _rowwise_dot_products(
                queries.original, query_idx, vectors.original, vector_idx
            )
            is_match = scores >= thresholds[query_idx]
            if self.exclude_own_id:
                is_match &= queries.ids[query_idx] != vectors.ids[vector_idx]
            matches = (
                query_idx[is_match],
                vectors.ids[vector_idx[is_match]],
                scores[is_match],
            )
            top_k = self._keep_best(
                *map(np.concatenate, zip(top_k, matches)), thresholds
            )
        return pa.table(
            {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
        )

    def _rotate(self, table: pa.Table) -> _RotatedVectors:
        original = _to_matrix(table["embedding"], len(self.leading_axes))
        projected = original @ self.leading_axes
        residual_norms = np.linalg.norm(
            original - projected @ self.leading_axes.T, axis=1
        )
        ids = table["vec_id"].to_numpy()
        norms = table["length"].to_numpy()
        return _RotatedVectors(
            ids, original, norms, np.column_stack([projected, residual_norms])
        )

    def _keep_best(
        self,
        query_idx: np.ndarray,
        vector_ids: np.ndarray,
        scores: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep each query's top k results and raise its threshold to the k-th score in place."""
        order = np.lexsort((vector_ids, -scores, query_idx))
        ranks = np.arange(len(query_idx)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == self.k - 1]
        top_k_idx = order[ranks < self.k]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        return query_idx[top_k_idx], vector_ids[top_k_idx], scores[top_k_idx]


def _rowwise_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_idx), left.dtype)
    chunk_size = max(_NUMBERS_PER_CHECK // left.shape[1], 1)
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = (left[left_idx[chunk]] * right[right_idx[chunk]]).sum(axis=1)
    return products
