"""An incremental suffix index built with the logarithmic method (Bentley and Saxe, 1980).

The index is a set of suffix arrays, called *levels*, that hold 1, 2, 4, ... batches. Each new
batch gets its own array, which is scanned against every level for long matches. Levels of equal
size are then merged, like carries in a binary counter. ``n`` batches therefore produce at most
``log2(n) + 1`` levels, and each entry is rewritten at most that many times.

All levels are range-partitioned on the same key boundaries, with one file per range. Each task
handles one range of the new batch and reads the matching files, so only the new batch is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.arrays import TextBytes, mix64, is_run_start, run_bounds
from spendlake.llm.batches import Batches, map_batches, slice_text_batches
from spendlake.llm.suffixes import (
    ENTRY_DTYPE,
    PREFIX_BYTES,
    KEY_BYTES,
    key_prefixes,
    isin_sorted,
    merge_runs,
    sort_and_deduplicate,
    sort_entries,
    build_suffix_array,
)
from spendlake.operators.ordered import BlockWindow, RunningSum
from spendlake.sources.filesystem import Folder, TaskFolder
from spendlake.sources.scratch import (
    materialize,
    remove_scratch_folder,
    release_shuffle_files,
    create_scratch_folder,
)

_MATCHES_SCHEMA = "doc_id long, start int, windows int, is_repeat boolean, head long"
_SHUFFLE_BLOCKS_SCHEMA = "range long, entries binary, repeats binary"
_RUN_FIELDS = ENTRY_DTYPE.names[1:]
_RANGE_FILE = "range-{:07d}.parquet"
_SLICE_BYTES = 8 << 20
_SAMPLED_BYTES_PER_RANGE = 50_000


class IndexLevel(NamedTuple):
    """A suffix array over one or more batches, stored as a folder of range files."""

    batches: int
    folder: str


class SuffixIndex:
    """An index of all ``length``-byte windows added so far, stored in the shared scratch folder.

    Use it as a context manager so that its files are deleted on exit.
    """

    def __init__(self, spark: SparkSession, length: int, boundaries: np.ndarray):
        self._spark, self._length = spark, length
        self._splitters = spark.sparkContext.broadcast(boundaries)
        self._last_id = -math.inf
        self.levels: list[IndexLevel] = []

    @classmethod
    def sized_for(cls, texts: DataFrame, length: int, range_bytes: int) -> Self:
        """Create an empty index with one key range per ``range_bytes`` of ``texts``.

        Range boundaries are estimated from a sample. They affect partitioning, never the result.
        """
        if length < PREFIX_BYTES:
            raise ValueError(f"Repeats must be at least {PREFIX_BYTES} bytes long")
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        n_ranges = math.ceil(total_bytes / range_bytes)
        sample = texts.sample(
            fraction=min(_SAMPLED_BYTES_PER_RANGE / range_bytes, 1.0), seed=0
        )
        boundaries = (
            _compute_range_boundaries(sample, length, n_ranges) if n_ranges > 1 else []
        )
        return cls(
            texts.sparkSession, length, np.array(sorted(boundaries), ENTRY_DTYPE["key"])
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self.levels:
            remove_scratch_folder(self._spark, self.levels.pop().folder)

    def add(self, texts: DataFrame) -> DataFrame:
        """Index a batch of ``doc_id`` and ``text``. Ids must be unique and exceed all indexed ids.

        Returns one row per run of ``windows`` consecutive windows at ``start`` in ``doc_id``. If
        ``is_repeat`` is true, every window in the run occurs earlier. The other rows are candidates,
        from this batch or earlier ones, that may share individual windows with runs of the same
        ``head`` (key prefix hash). No other window in the batch is a duplicate.
        """
        min_id, max_id = texts.agg(F.min("doc_id"), F.max("doc_id")).first()
        if min_id is None:
            return self._spark.createDataFrame([], _MATCHES_SCHEMA)
        if min_id <= self._last_id:
            raise ValueError(f"doc_id {min_id} does not follow those that are indexed")

        retained, n_batches = list(self.levels), 1
        while retained and retained[-1].batches == n_batches:
            n_batches += retained.pop().batches
        new_level = IndexLevel(
            n_batches, create_scratch_folder(self._spark, "suffix-level")
        )
        Folder(self._spark, new_level.folder).create()
        folders = [
            Folder(self._spark, level.folder).for_tasks()
            for level in [*self.levels, new_level]
        ]
        scan = _RangeScan(
            folders[: len(retained)], folders[len(retained) : -1], folders[-1]
        )
        matches = materialize(self._scan(texts, scan), "suffix-matches")

        merged, self.levels, self._last_id = (
            self.levels[len(retained) :],
            [*retained, new_level],
            max_id,
        )
        for level in merged:
            remove_scratch_folder(self._spark, level.folder)
        release_shuffle_files(self._spark)
        return matches

    def _scan(self, texts: DataFrame, scan: "_RangeScan") -> DataFrame:
        boundaries, length = self._splitters, self._length
        n_ranges = len(boundaries.value) + 1

        def partition_entries(batches: Batches) -> Batches:
            for entries, repeats in _build_suffix_arrays(batches, length):
                yield _build_shuffle_blocks(entries, repeats, boundaries.value)

        # Add an empty block per range, since ranges with no new entries still have levels to merge.
        empty_blocks = self._spark.range(n_ranges, numPartitions=1).selectExpr(
            "id", "X''", "X''"
        )
        # Sort the input so that a retried task produces identical shuffle blocks.
        sorted_texts = texts.sortWithinPartitions("doc_id")
        blocks = map_batches(
            sorted_texts, partition_entries, _SHUFFLE_BLOCKS_SCHEMA
        ).union(empty_blocks)
        by_range = blocks.repartition(n_ranges, "range").groupBy("range")
        return by_range.applyInArrow(
            lambda table: scan.run(table, boundaries.value), _MATCHES_SCHEMA
        )


@dataclass(frozen=True)
class _RangeScan:
    """Scan one key range of a new batch against every level.

    ``kept`` levels are left unchanged. ``merging`` levels are merged with the batch into ``target``.
    """

    kept: list[TaskFolder]
    merging: list[TaskFolder]
    target: TaskFolder

    def run(self, blocks: pa.Table, boundaries: np.ndarray) -> pa.Table:
        range_id = blocks["range"][0].as_py()
        incoming, repeats = sort_and_deduplicate(_unpack_entries(blocks["entries"]))
        repeats = [repeats, _unpack_entries(blocks["repeats"])]
        candidates = []
        # A common prefix can span adjacent ranges, so boundary prefixes are always candidates.
        boundary_prefixes = key_prefixes(
            boundaries[max(range_id - 1, 0) : range_id + 1]
        )
        is_candidate = isin_sorted(key_prefixes(incoming["key"]), boundary_prefixes)

        to_merge = []
        for level in [*self.kept, *self.merging]:
            stored = _read_range(level, range_id)
            is_stored = isin_sorted(incoming["key"], stored["key"])
            repeats.append(merge_runs(incoming[is_stored]))
            incoming = incoming[~is_stored]
            is_candidate = is_candidate[~is_stored]

            incoming_prefixes = key_prefixes(incoming["key"])
            stored_prefixes = key_prefixes(stored["key"])
            has_prefix_match = isin_sorted(incoming_prefixes, stored_prefixes)
            is_candidate |= has_prefix_match
            candidate_prefixes = np.sort(
                np.concatenate([incoming_prefixes[has_prefix_match], boundary_prefixes])
            )
            candidates.append(stored[isin_sorted(stored_prefixes, candidate_prefixes)])
            if level in self.merging:
                to_merge.append(stored)

        is_first = is_run_start(key_prefixes(incoming["key"]))
        candidates.append(incoming[is_candidate | ~(is_first & np.roll(is_first, -1))])
        _write_range(
            self.target, range_id, sort_entries(np.concatenate([*to_merge, incoming]))
        )
        return pa.concat_tables(
            [_build_match_table(repeats, True), _build_match_table(candidates, False)]
        )


def _compute_range_boundaries(
    texts: DataFrame, length: int, n_ranges: int
) -> list[bytes]:
    """Return the keys that split the suffix array of ``texts`` into ``n_ranges`` equal ranges."""

    def extract_keys(batches: Batches) -> Batches:
        for entries, _ in _build_suffix_arrays(batches, length):
            yield pa.record_batch({"key": _key_column(entries).cast(pa.binary())})

    key_window = BlockWindow(order=["key"])
    keys = key_window.split(map_batches(texts, extract_keys, "key binary").distinct())
    numbered = key_window.apply(keys, place=RunningSum(F.lit(1)))
    boundaries = numbered.filter(F.col("place") % (keys.count() // n_ranges + 1) == 0)
    return boundaries.select("key").toArrow()["key"].to_pylist()


def _build_suffix_arrays(
    batches: Batches, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        yield build_suffix_array(
            TextBytes.of(batch["text"]), batch["doc_id"].to_numpy(), length
        )


def _build_shuffle_blocks(
    entries: np.ndarray, repeats: np.ndarray, boundaries: np.ndarray
) -> pa.RecordBatch:
    """Serialize entries into one row per non-empty range, distributing ``repeats`` round-robin."""
    range_ids = np.searchsorted(boundaries, entries["key"])
    offsets = run_bounds(range_ids)
    entry_blocks = [entries[start:end].tobytes() for start, end in pairwise(offsets)]
    repeat_blocks = [
        repeats[i :: len(entry_blocks)].tobytes() for i in range(len(entry_blocks))
    ]
    columns = [
        range_ids[offsets[:-1]],
        pa.array(entry_blocks, pa.binary()),
        pa.array(repeat_blocks, pa.binary()),
    ]
    return pa.record_batch(columns, names=["range", "entries", "repeats"])


def _unpack_entries(blocks: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_numpy()), ENTRY_DTYPE)


def _key_column(entries: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(entries["key"].tobytes())]
    return pa.Array.from_buffers(pa.binary(KEY_BYTES), len(entries), buffers)


def _build_match_table(parts: list[np.ndarray], is_repeat: bool) -> pa.Table:
    entries = np.concatenate(parts)
    prefix_hashes = np.zeros(len(entries), np.uint64)
    for words in (
        key_prefixes(entries["key"]).view("<u8").reshape(-1, PREFIX_BYTES // 8).T
    ):
        prefix_hashes = mix64(prefix_hashes + words)
    runs = {name: entries[name] for name in _RUN_FIELDS}
    return pa.table(
        {
            **runs,
            "is_repeat": np.full(len(prefix_hashes), is_repeat),
            "head": prefix_hashes.view("<i8"),
        }
    )


def _write_range(level: TaskFolder, range_id: int, entries: np.ndarray) -> None:
    table = pa.table(
        {"key": _key_column(entries), **{name: entries[name] for name in _RUN_FIELDS}}
    )
    with level.writing(_RANGE_FILE.format(range_id)) as stream:
        pq.write_table(table, stream, compression="zstd", use_dictionary=["windows"])


def _read_range(level: TaskFolder, range_id: int) -> np.ndarray:
    with level.open(_RANGE_FILE.format(range_id)) as file:
        table = pq.ParquetFile(file).read(use_threads=False)
    entries = np.empty(len(table), ENTRY_DTYPE)
    entries["key"] = TextBytes.of(table["key"].combine_chunks()).data.view(
        ENTRY_DTYPE["key"]
    )
    for name in _RUN_FIELDS:
        entries[name] = table[name].to_numpy()
    return entries
