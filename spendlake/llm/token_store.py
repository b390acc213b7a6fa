"""A tokenized corpus stored as raw binary shards, with constant-time document lookup by key.

A store is a directory containing:

- ``shard-N.ids``: raw little-endian token ids, with documents in ascending ``doc_id`` order.
  Training jobs can memory-map these files directly.
- ``index-N.npz``: a minimal perfect hash and its slot table for the keys in hash partition N.
  Each slot holds the key's fingerprint and the document's shard, offset and length.
- ``manifest.json``: the token id dtype and the size of every file. It is written last as a
  commit marker, so a store without one is incomplete.
"""

import io
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    is_run_start,
    run_bounds,
)
from spendlake.llm.batches import Batches, map_batches, slice_text_batches
from spendlake.llm.corpus import deduplicate_by_id, select_texts
from spendlake.llm.perfect_hash import PerfectHash
from spendlake.llm.tokens import PACKED_ID_DTYPE, DocumentEncoder
from spendlake.sources.filesystem import Folder, TaskFolder
from spendlake.sources.scratch import staged

_MANIFEST_FILE = "manifest.json"
_SHARD_FILE = "shard-{:06d}.ids"
_INDEX_PART_FILE = "index-{:06d}.npz"
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)
_LOCATION_FIELDS = _SLOT_DTYPE.names[1:]
_LOCATIONS_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_IDS_PER_READ = 1 << 21
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class Manifest:
    """Store metadata: the token id dtype and the size of each shard and index partition."""

    id_type: str
    end_id: int
    shard_tokens: list[int]
    index_keys: list[int]


class TokenStore:
    """A committed token store that can be serialized to Spark tasks or data loader workers."""

    def __init__(self, folder: TaskFolder, manifest: Manifest):
        self._folder = folder
        self.manifest = manifest

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open a store created by :meth:`write` under ``root``."""
        folder = Folder(spark, root)
        return cls(
            folder.for_tasks(), Manifest(**json.loads(folder.read_text(_MANIFEST_FILE)))
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: DocumentEncoder,
        root: str,
        keys_per_part: int = 32_768,
    ) -> Self:
        """Tokenize the full ``text`` of every document into a new store, keyed by ``doc_id``.

        Token ids use two bytes if the vocabulary fits, otherwise four. Each task streams its key
        range into one shard and commits it atomically, so task retries are safe.

        Null or empty text is stored as just the end-of-document id. Rows with a null ``doc_id``
        are dropped, and duplicate ids keep the maximum text. Other columns are ignored. Empty
        input produces an empty store. An existing store is never overwritten.
        """
        folder = Folder(docs.sparkSession, root)
        if folder.exists(_MANIFEST_FILE):
            raise FileExistsError(f"{folder.uri} already holds a token store")
        folder.create()
        task_folder = folder.for_tasks()
        id_type = "<u2" if encoder.highest_id < 1 << 16 else "<u4"
        locations = _write_shards(
            deduplicate_by_id(select_texts(docs)), encoder, task_folder, id_type
        )
        with staged(locations, "token-places") as (locations, num_docs):
            shard_tokens = _collect_file_sizes(
                locations.groupBy("shard").sum("n_tokens")
            )
            num_parts = max(math.ceil(num_docs / keys_per_part), 1)
            index_keys = _collect_file_sizes(
                _write_index(locations, task_folder, num_parts), num_parts
            )
        manifest = Manifest(id_type, encoder.end_id, shard_tokens, index_keys)
        folder.write_new(_MANIFEST_FILE, json.dumps(asdict(manifest)).encode())
        return cls(task_folder, manifest)

    def get(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids using one index partition and one shard read."""
        key = np.array([doc_id], "<i8")
        spark_hash = int.from_bytes(
            xxhash.xxh64_digest(key, _SPARK_HASH_SEED), signed=True
        )
        matches = self._locate(
            spark_hash % len(self.manifest.index_keys), key
        ).to_pylist()
        if not matches:
            raise KeyError(doc_id)
        return self._read_ids(*(matches[0][name] for name in _LOCATION_FIELDS))

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return one row for each distinct ``doc_id`` in ``keys`` that exists in the store.

        The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``
        and ``ids``, packed as little-endian unsigned 32-bit integers.
        """

        def locate_documents(batches: Batches) -> Batches:
            for batch in batches:
                parts = batch["part"].to_numpy()
                doc_ids = batch["doc_id"].to_numpy()
                for start, end in pairwise(run_bounds(parts)):
                    yield self._locate(parts[start], doc_ids[start:end])

        def read_documents(batches: Batches) -> Batches:
            shard_starts = lengths_to_offsets(np.array(self.manifest.shard_tokens))
            for locations in chain.from_iterable(
                map(_group_adjacent_locations, batches)
            ):
                yield self._read_adjacent(locations, shard_starts)

        requested_keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        by_part = requested_keys.withColumn(
            "part", _index_partition_id(len(self.manifest.index_keys))
        )
        by_part = by_part.repartition("part").sortWithinPartitions("part")
        locations = map_batches(by_part, locate_documents, _LOCATIONS_SCHEMA)
        # Set the partition count explicitly: each small location row expands to a full document.
        by_shard = locations.repartition(
            max(len(self.manifest.shard_tokens), 1), "shard"
        )
        sorted_locations = by_shard.sortWithinPartitions("shard", "offset")
        return map_batches(
            sorted_locations,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _locate(self, part: int, keys: np.ndarray) -> pa.RecordBatch:
        """Look up document locations in one index partition, skipping missing keys."""
        if not self.manifest.index_keys[part]:
            return _build_location_batch(keys[:0], np.zeros(0, _SLOT_DTYPE))
        with self._folder.open(_INDEX_PART_FILE.format(part)) as file:
            index = np.load(io.BytesIO(file.read()))
        slots = index["slots"][
            PerfectHash(index["bits"], index["level_offsets"]).slots(keys)
        ]
        is_stored = slots["fingerprint"] == _fingerprints(keys)
        return _build_location_batch(keys[is_stored], slots[is_stored])

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        id_type = np.dtype(self.manifest.id_type)
        with self._folder.open(_SHARD_FILE.format(shard)) as file:
            content = file.read_at(count * id_type.itemsize, offset * id_type.itemsize)
        return np.frombuffer(content, id_type, count)

    def _read_adjacent(
        self, places: pa.RecordBatch, shard_starts: np.ndarray
    ) -> pa.RecordBatch:
        shards, offsets, lengths = (
            places[name].to_numpy() for name in _LOCATION_FIELDS
        )
        ids = self._read_ids(shards[0], offsets[0], lengths.sum()).astype(
            PACKED_ID_DTYPE
        )
        byte_offsets = (lengths_to_offsets(lengths) * PACKED_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.record_batch(
            {
                "doc_id": places["doc_id"],
                "start": shard_starts[shards] + offsets,
                "n_tokens": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(places), buffers),
            }
        )


def _write_shards(
    texts: DataFrame, encoder: DocumentEncoder, task_folder: TaskFolder, id_type: str
) -> DataFrame:
    def write_shard(batches: Batches) -> Batches:
        slices = slice_text_batches(batches)
        if (first_batch := next(slices, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with task_folder.writing(_SHARD_FILE.format(shard)) as stream:
            for batch in chain([first_batch], slices):
                ids, offsets = encoder.encode(batch["text"])
                stream.write(ids.astype(id_type))
                location_columns = [
                    np.full(len(batch), shard),
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    [batch["doc_id"], *location_columns],
                    names=["doc_id", *_LOCATION_FIELDS],
                )
                tokens_written += len(ids)

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return map_batches(sorted_texts, write_shard, _LOCATIONS_SCHEMA)


def _write_index(
    places: DataFrame, task_folder: TaskFolder, num_parts: int
) -> DataFrame:
    def write_part(locations: pa.Table) -> pa.Table:
        part = locations["part"][0].as_py()
        keys = locations["doc_id"].to_numpy()
        perfect_hash = PerfectHash.of(keys)
        slots = np.zeros(len(keys), _SLOT_DTYPE)
        slot_indices = perfect_hash.slots(keys)
        slots["fingerprint"][slot_indices] = _fingerprints(keys)
        for name in _LOCATION_FIELDS:
            slots[name][slot_indices] = locations[name].to_numpy()
        buffer = io.BytesIO()
        np.savez(buffer, slots=slots, **asdict(perfect_hash))
        with task_folder.writing(_INDEX_PART_FILE.format(part)) as stream:
            stream.write(buffer.getvalue())
        return pa.table({"part": [part], "keys": [len(keys)]})

    by_part = places.withColumn("part", _index_partition_id(num_parts)).groupBy("part")
    return by_part.applyInArrow(write_part, "part long, keys long")


def _index_partition_id(num_parts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_parts))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Compute collision-free key fingerprints, so lookups have no false positives."""
    return mix64(keys.astype(np.uint64) + GOLDEN_RATIO_64)


def _build_location_batch(keys: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
    location_columns = {name: slots[name].astype(np.int64) for name in _LOCATION_FIELDS}
    return pa.record_batch({"doc_id": keys, **location_columns})


def _group_adjacent_locations(places: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group contiguous documents so each group can be fetched in one read of bounded size."""
    shards, offsets, lengths = (places[name].to_numpy() for name in _LOCATION_FIELDS)
    skipped_tokens = offsets - lengths_to_offsets(lengths)[:-1]
    is_group_start = (
        is_run_start(shards)
        | is_run_start(skipped_tokens)
        | is_run_start(offsets // _IDS_PER_READ)
    )
    return (
        places[start:end]
        for start, end in pairwise(run_bounds(np.cumsum(is_group_start)))
    )


def _collect_file_sizes(file_sizes: DataFrame, min_files: int = 0) -> list[int]:
    """Collect ``(file index, size)`` rows into a list of sizes, using 0 for missing files."""
    sizes = dict(file_sizes.collect())
    return [
        sizes.get(index, 0)
        for index in range(max(min_files, max(sizes, default=-1) + 1))
    ]
