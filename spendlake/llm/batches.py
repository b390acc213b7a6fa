"""Helpers for running vectorized code in Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.arrays import lengths_to_offsets, run_bounds
from spendlake.schemas import Columns, to_ddl
from spendlake.shipping import ship_package

type Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
_NUMBERS_PER_STRIPE = 1 << 16
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_session(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless already set."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def _slice_bounds(texts: pa.Array, target_bytes: int) -> np.ndarray:
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return run_bounds(lengths_to_offsets(lengths)[:-1] // target_bytes)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices whose ``text`` exceeds ``target_bytes`` by at most one value."""
    for batch in batches:
        for start, end in pairwise(_slice_bounds(batch["text"], target_bytes)):
            yield batch[start:end]


def slice_batches_by_group(batches: Batches, key: str) -> Batches:
    """Slice batches like :func:`slice_text_batches`, without splitting a ``key`` group.

    Rows must be sorted by ``key``, and groups must be of bounded size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in slice_text_batches(batches):
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def apply_text_udf(
    docs_df: DataFrame, func: Callable[[pa.Array], dict[str, object]], fields: Columns
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF, returning a struct of ``fields``."""
    _configure_session(docs_df.sparkSession)

    @F.arrow_udf(to_ddl(fields))
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        bounds = pairwise(_slice_bounds(texts, SLICE_BYTES))
        results = [pa.record_batch(func(texts[start:end])) for start, end in bounds]
        return pa.concat_batches(results).select(list(fields)).to_struct_array()

    return apply_to_slices(F.col("text").cast("string"))


def sum_over_tasks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Aggregate all rows into ``size`` totals, updated in place by ``accumulate(totals, batch)``.

    Per-task arrays are summed in stripes on the executors, so the driver collects only the result.
    """
    schema = "start long, numbers binary"

    def compress_stripe(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"start": [start], "numbers": [zstandard.compress(values, 1)]}
        )

    def decompress_stripes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for start, payload in zip(*batch.columns):
                yield start.as_py(), np.frombuffer(
                    zstandard.decompress(payload.as_py()), dtype
                )

    def aggregate_partition(batches: Batches) -> Batches:
        totals = np.zeros(size, dtype)
        for batch in batches:
            accumulate(totals, batch)
        for start in range(0, size, _NUMBERS_PER_STRIPE):
            if (stripe := totals[start : start + _NUMBERS_PER_STRIPE]).any():
                yield compress_stripe(start, stripe)

    def merge_stripes(batches: Batches) -> Batches:
        stripes = {}
        for start, values in decompress_stripes(batches):
            stripes[start] = stripes.get(start, 0) + values
        yield from (compress_stripe(start, values) for start, values in stripes.items())

    sums_df = map_batches(
        map_batches(df, aggregate_partition, schema).repartition("start"),
        merge_stripes,
        schema,
    )
    totals = np.zeros(size, dtype)
    for start, values in decompress_stripes(sums_df.toArrow().to_batches()):
        totals[start : start + len(values)] = values
    return totals
