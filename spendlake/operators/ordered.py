"""Window functions over partitions that are too large for a single task.

A standard window shuffles all rows of a key to one task, or the whole table if there is no key.
:class:`BlockWindow` instead range-partitions the rows into evenly sized blocks, so a hot key
spans many blocks. Each block is windowed independently, and state from other blocks comes from
a summary with about two rows per block. The results are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlake.sources.scratch import materialize

BLOCK = "_block"


class BlockFunction(Protocol):
    """A window function that can be computed block by block."""

    def summarize(self, sort_key: Column) -> Column:
        """Return the partial aggregate of one key in one block, for use by other blocks."""

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a block's carry-in value from the summaries of the key's other blocks."""

    def finish(self, carry_in: Column, local_window: WindowSpec) -> Column:
        """Compute a row's result from its own block and the carry-in value, which may be null."""


@dataclass(frozen=True)
class Lag:
    """The previous row's value, or null for a key's first row."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lag(summary).over(summary_window)

    def finish(self, carry_in: Column, local_window: WindowSpec) -> Column:
        has_previous = F.lag(BLOCK).over(local_window).isNotNull()
        return F.when(has_previous, F.lag(self.value).over(local_window)).otherwise(
            carry_in
        )


@dataclass(frozen=True)
class Lead:
    """The next row's value, or null for a key's last row."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary).over(summary_window)

    def finish(self, carry_in: Column, local_window: WindowSpec) -> Column:
        has_next = F.lead(BLOCK).over(local_window).isNotNull()
        return F.when(has_next, F.lead(self.value).over(local_window)).otherwise(
            carry_in
        )


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum up to and including the current row. Values must not be null."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_cumulative_frame(summary_window, -1))

    def finish(self, carry_in: Column, local_window: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_frame(local_window, 0)) + F.coalesce(
            carry_in, F.lit(0)
        )


@dataclass(frozen=True)
class RunningMax:
    """The maximum non-null value up to and including the current row."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.max(summary).over(_cumulative_frame(summary_window, -1))

    def finish(self, carry_in: Column, local_window: WindowSpec) -> Column:
        return F.greatest(
            F.max(self.value).over(_cumulative_frame(local_window, 0)), carry_in
        )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class BlockWindow:
    """A window partitioned by an optional ``key``, in an ascending ``order`` with no ties."""

    order: Sequence[str]
    key: Sequence[str] = ()

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the :data:`BLOCK` column required by :meth:`apply`.

        Block boundaries are sampled, so the result is materialized to give downstream steps and
        task retries the same blocks. It can be filtered and reused.
        """
        sort_key = [F.xxhash64(*self.key), *self.order] if self.key else self.order
        blocks = df.repartitionByRange(*sort_key).withColumn(
            BLOCK, F.spark_partition_id()
        )
        return materialize(blocks, "blocks")

    def apply(self, blocks: DataFrame, **functions: BlockFunction) -> DataFrame:
        """Add one column per window function to the output of :meth:`split`."""
        join_key = F.struct(BLOCK, *self.key)
        # Only boundary keys have carry-in values, so the block count bounds the broadcast size.
        joined = blocks.join(
            F.broadcast(self._carried(blocks, functions)),
            join_key == F.col("_group"),
            "left",
        )
        local_window = Window.partitionBy(BLOCK, *self.key).orderBy(*self.order)
        results = {
            name: func.finish(F.col(f"_carried.{name}"), local_window)
            for name, func in functions.items()
        }
        return joined.withColumns(results).drop("_group", "_carried")

    def _carried(
        self, blocks: DataFrame, functions: dict[str, BlockFunction]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = (
            self._rows_of_edge_keys(blocks)
            .groupBy(BLOCK, *self.key)
            .agg(
                *(
                    func.summarize(sort_key).alias(name)
                    for name, func in functions.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self.key).orderBy(BLOCK)
        carry_cols = [
            func.carry(F.col(name), summary_window).alias(name)
            for name, func in functions.items()
        ]
        return summaries.select(
            F.struct(BLOCK, *self.key).alias("_group"),
            F.struct(*carry_cols).alias("_carried"),
        )

    def _rows_of_edge_keys(self, blocks: DataFrame) -> DataFrame:
        """Return rows for each block's first and last key, the only keys that can span blocks."""
        if not self.key:
            return blocks
        key_hash = F.xxhash64(*self.key)
        boundaries = blocks.groupBy(BLOCK).agg(
            F.min(key_hash).alias("_first"), F.max(key_hash).alias("_last")
        )
        is_boundary_key = key_hash.isin(F.col("_first"), F.col("_last"))
        return blocks.join(F.broadcast(boundaries), BLOCK).filter(is_boundary_key)
