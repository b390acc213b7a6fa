"""Insert-if-absent, upsert and compaction, with write cost proportional to batch size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators.keyed import last_per_key
from spendlake.sources.scratch import staged
from spendlake.sources.table_set import Load, Part, Snapshot, TableSet

MAX_BROADCAST_KEYS = 2_000_000
"""Maximum number of batch keys to broadcast, as 8-byte hashes."""

MAX_PROBED_KEYS = 512
"""Maximum number of batch keys for point lookups, each reading one page of a sorted folder."""

LARGE_TABLE_ROWS = 10_000_000
"""Below this row count, shuffling a table's keys is cheaper than the extra steps to avoid it."""

MAX_FOLDERS = 16
"""Number of small folders a table can accumulate before they are compacted."""


def insert_absent(
    load: Load,
    table: str,
    batch: DataFrame,
    key: Sequence[str],
    large_table_rows: int = LARGE_TABLE_ROWS,
) -> int:
    """Append the batch rows whose key is not in the table and return the number inserted.

    The batch must have one row per key. Existing rows are never updated. For a large table, file
    statistics are used to skip data that cannot contain the batch's keys. If the batch is small,
    a broadcast semi join filters the remaining rows, so a micro-batch never shuffles history.
    """
    existing_count = load.row_count(table)
    if not existing_count:
        return load.append(table, batch)
    existing_keys = load.before.read(table).select(*key)
    if existing_count < large_table_rows:
        return load.append(table, batch.join(existing_keys, list(key), "left_anti"))
    with staged(batch, "batch") as (staged_df, batch_count):
        existing_keys = existing_keys.filter(
            range_might_contain(staged_df.select(key[0]), key[0], key[0])
        )
        if batch_count <= MAX_BROADCAST_KEYS:
            key_hash = F.xxhash64(*key)
            batch_hashes = F.broadcast(staged_df.select(key_hash.alias("_wanted")))
            existing_keys = existing_keys.join(
                batch_hashes, key_hash == F.col("_wanted"), "left_semi"
            )
        return load.append(table, staged_df.join(existing_keys, list(key), "left_anti"))


def range_might_contain(values_df: DataFrame, low_col: str, high_col: str) -> Column:
    """Build a predicate for rows whose range ``[low_col, high_col]`` may contain any of the values.

    ``values_df`` has a single column. False positives are possible, but false negatives are not.
    The predicate can be pushed down to Parquet to skip pages in a sorted folder.
    """
    probe_values = [value for (value,) in values_df.take(MAX_PROBED_KEYS + 1)]
    if len(probe_values) > MAX_PROBED_KEYS:
        min_value, max_value = values_df.agg(
            F.min(values_df[0]), F.max(values_df[0])
        ).first()
        return (F.col(low_col) <= max_value) & (F.col(high_col) >= min_value)

    # Use a balanced OR tree: Parquet reduces a long IN list to min/max, and a chain is too deep.
    def build_predicate(values: list) -> Column:
        if len(values) == 1:
            return (F.col(low_col) <= values[0]) & (F.col(high_col) >= values[0])
        return build_predicate(values[::2]) | build_predicate(values[1::2])

    return build_predicate(probe_values) if probe_values else F.lit(False)


def compact_tables(
    tables: TableSet,
    sort_keys: Mapping[str, Sequence[str]],
    max_folders: int = MAX_FOLDERS,
    up_to_load: int | None = None,
) -> None:
    """Compact each table in ``sort_keys`` that has at least ``max_folders`` small folders.

    An older folder is included only if the newer ones combined are at least as large, so each row
    is rewritten a logarithmic number of times and most calls write nothing. A table with a
    non-empty key is sorted by it for :func:`insert_absent`; large unsorted folders are then also
    included once. Loads after ``up_to_load`` are excluded so they can still be read incrementally.
    """
    load, needs_commit = tables.begin(), False
    for table, key in sort_keys.items():
        unread_parts = (
            [] if up_to_load is None else load.before.parts(table, up_to_load)
        )
        parts = load.before.parts(table)[len(unread_parts) :]
        if len(small_parts := _select_parts_to_compact(parts)) >= max_folders:
            unsorted_parts = [part for part in parts if key and not part.is_sorted]
            load.compact(table, max(small_parts, unsorted_parts, key=len), key)
            needs_commit = True
    if needs_commit:
        load.commit()


def _select_parts_to_compact(parts_newest_first: list[Part]) -> list[Part]:
    newer_row_count, selected_count = 0, 0
    for position, part in enumerate(parts_newest_first, start=1):
        if part.rows <= newer_row_count:
            selected_count = position
        newer_row_count += part.rows
    return parts_newest_first[:selected_count]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table whose current row for each key is the latest by ``order``.

    An upsert appends only the changed rows, and reads deduplicate by key. Once the table has
    ``max_folders`` folders, the next upsert compacts them into one. The table must declare
    ``load_no``. A row that does not satisfy ``is_live`` is a tombstone that deletes its key.
    """

    name: str
    key: Sequence[str]
    order: Sequence[str] = ("load_no",)
    is_live: str = "true"
    max_folders: int = MAX_FOLDERS

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the current rows as of the snapshot."""
        df = snapshot.read(self.name)
        has_multiple_parts = len(snapshot.parts(self.name)) > 1
        return self.current(df) if has_multiple_parts else df.filter(self.is_live)

    def current(self, versions: DataFrame) -> DataFrame:
        """Return the latest row per key, given all of its versions, and drop deleted keys."""
        return last_per_key(versions, self.key, self.order).filter(self.is_live)

    def upsert(self, load: Load, changes: DataFrame) -> None:
        """Upsert ``changes``, which must have one row per key."""
        if len(load.before.parts(self.name)) < self.max_folders:
            load.append(self.name, changes)
            return
        new_versions = changes.withColumn("load_no", F.lit(load.load_no))
        load.replace(
            self.name,
            self.current(load.before.read(self.name).unionByName(new_versions)),
        )

    def fold(self, tables: TableSet) -> None:
        """Compact the table into a single folder containing only the current rows."""
        load = tables.begin()
        if len(load.before.parts(self.name)) > 1:
            load.replace(self.name, self.read(load.before))
            load.commit()
