"""Deduplication, join and ranking operators that tolerate key skew."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 8 * 2**20
"""Maximum on-disk size at which a dimension table is broadcast."""

_SAMPLE_FRACTION = 0.002
_MIN_SAMPLED_ROWS = 10
_HOT_KEY_FRACTION = 0.001
_MIN_ROWS_PER_SALT = 50
_TOTAL_SALT_BUCKETS = 16_384


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter that references it,
    which multiplies the cost of a parser or a UDF. Generator output is not inlined.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    deduped = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), sort_key).alias("_row")
    )
    return deduped.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("arrival_seq",)
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` value.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` value."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits skewed partitions. Splitting requires both sides to come directly from a
    shuffle, which a table just grouped by the join keys does not. The lookup table's keys are
    therefore recomputed to force one.
    """
    key_aliases = {f"_{name}": name for name in join_keys}
    rekeyed = with_columns_evaluated_once(
        lookup, **{alias: F.col(name) for alias, name in key_aliases.items()}
    )
    return rows.join(
        rekeyed.drop(*join_keys).withColumnsRenamed(key_aliases), list(join_keys), how
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the source file size, scaled to the projected columns."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def join_dimension(
    rows: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a stored dimension, falling back to :func:`lookup_join` if it is large."""
    if estimate_size_bytes(dimension) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(dimension), list(join_keys), how)
    return lookup_join(rows, dimension, join_keys, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`lookup_join`, but also salt hot keys with a hash of ``id_col``.

    AQE measures skew in bytes, so it underestimates keys whose rows compress well. This join
    samples ``rows`` to find keys with at least 0.1% of the rows. Each gets salt buckets in
    proportion to its frequency, and only those keys' lookup rows are replicated. Sampling costs
    a scan of ``rows`` and is skipped if Spark will broadcast the lookup table. It affects only
    partitioning, never the result.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    can_broadcast = estimate_size_bytes(lookup) <= sql_conf.autoBroadcastJoinThreshold()
    key_hash = F.xxhash64(*join_keys)
    salt_counts = (
        {}
        if can_broadcast
        else _get_hot_key_salt_counts(rows.select(key_hash.alias("key_hash")))
    )
    if not salt_counts:
        return lookup_join(rows, lookup, join_keys, how)
    salt_count_map = F.map_from_arrays(
        F.lit(np.array(list(salt_counts))), F.lit(np.array(list(salt_counts.values())))
    )
    num_salts = F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(
        1
    )
    salted = rows.withColumn("_salt", F.pmod(F.hash(id_col), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _get_hot_key_salt_counts(hashes: DataFrame) -> dict[int, int]:
    # The rollup's grand total row (null key) gives the sample size.
    counts_df = (
        hashes.sample(fraction=_SAMPLE_FRACTION, seed=0).rollup("key_hash").count()
    )
    counts = dict(
        counts_df.orderBy(F.desc("count")).take(round(1 / _HOT_KEY_FRACTION) + 1)
    )
    sample_size = counts.pop(None, 0)
    total_salts = min(
        sample_size / _SAMPLE_FRACTION / _MIN_ROWS_PER_SALT, _TOTAL_SALT_BUCKETS
    )
    return {
        key_hash: math.ceil(total_salts * count / sample_size)
        for key_hash, count in counts.items()
        if count >= max(_HOT_KEY_FRACTION * sample_size, _MIN_SAMPLED_ROWS)
    }


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def top_n(
    rows: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1 in ``rank_col``.

    Each task keeps only its local top rows, so the window processes at most ``n`` rows.
    """
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the group limit within each task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
