"""Packing documents into training sequences by Harmonic bin packing (Lee and Lee, 1985).

A piece longer than ``capacity / (j + 1)`` and at most ``capacity / j`` belongs to size class ``j``,
and a sequence of that class is closed once it holds ``j`` pieces. This needs no search and only one
open sequence per class, so workers stream their lanes (hash buckets of documents) independently.
"""

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.batches import Batches, map_batches, slice_text_batches
from spendlake.llm.corpus import select_texts
from spendlake.llm.tokens import DocumentEncoder

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_SEQUENCES_SCHEMA = (
    "sequence_id long, size_class long, n_tokens long, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)

LEFTOVER_CLASS = 0


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 2048,
    classes: int = 16,
    slack: float = 0.02,
    lane_documents: int = 2000,
) -> DataFrame:
    """Pack every token into exactly one sequence of at most ``capacity`` tokens.

    Returns one row per sequence: ``sequence_id``, ``size_class``, ``n_tokens``, ``ids`` (unpadded
    little-endian unsigned 32-bit integers) and ``pieces``. Each piece records its ``doc_id``, its
    ``start`` and ``length`` in that document's ``doc_tokens``, and its ``offset`` in the sequence.

    A document is split if it is too long, or if its slot would be padded by more than ``slack``
    times its length; with a ``slack`` of 1, documents that fit stay whole. The last of the
    ``classes`` takes all small pieces, as many as fit. At the end of each lane of about
    ``lane_documents``, open sequences are repacked into full sequences of :data:`LEFTOVER_CLASS`.

    The result does not depend on the partitioning. A null or empty text encodes to just the end
    token. Every row is packed, even if its ``doc_id`` is null or duplicated, so intentional
    upsampling is preserved. Other columns are ignored. Empty input produces empty output.
    """
    texts = select_texts(docs)
    n_lanes = max(math.ceil(texts.count() / lane_documents), 1)
    hashed = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    by_lane = hashed.withColumn("lane", F.pmod("draw", F.lit(n_lanes))).repartition(
        "lane"
    )

    def pack_partition(batches: Batches) -> Batches:
        packer = _Packer(capacity, classes, slack)
        for batch in slice_text_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            encoded_docs = np.split(token_ids, offsets[1:-1])
            for row in zip(
                batch["lane"].to_pylist(), batch["doc_id"].to_pylist(), encoded_docs
            ):
                packer.add(*row)
            yield packer.take_finished()
        packer.end_lane()
        yield packer.take_finished()

    return map_batches(
        by_lane.sortWithinPartitions("lane", "draw"), pack_partition, _SEQUENCES_SCHEMA
    )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, length: int) -> "_Piece":
        """Return a copied slice, so an open sequence does not keep the whole batch in memory."""
        return self._replace(
            start=self.start + start, ids=self.ids[start : start + length].copy()
        )


class _Packer:
    """Streaming bin packer that tracks a lane's open sequences and buffers finished ones."""

    def __init__(self, capacity: int, classes: int, slack: float):
        self._capacity = capacity
        self._classes = classes
        self._slack = slack
        self._lane = self._next_id = 0
        self._open: dict[int, list[_Piece]] = defaultdict(list)
        self._used: dict[int, int] = defaultdict(int)
        self._finished: list[tuple] = []

    def add(self, lane: int, doc_id: int | None, token_ids: np.ndarray) -> None:
        if lane != self._lane:
            self.end_lane()
            self._lane, self._next_id = lane, lane << 32
        document = _Piece(doc_id, len(token_ids), 0, token_ids)
        start = 0
        max_padding = self._slack * min(len(token_ids), self._capacity)
        while start < len(token_ids):
            length = self._next_length(len(token_ids) - start, max_padding)
            self._place(document.part(start, length))
            start += length

    def _next_length(self, remaining: int, max_padding: float) -> int:
        """Return ``remaining`` if it fits without excess padding, or the next smaller slot size."""
        size_class = self._capacity // remaining
        if size_class >= self._classes:
            return remaining
        if size_class and self._capacity // size_class - remaining <= max_padding:
            return remaining
        return self._capacity // (size_class + 1)

    def _place(self, piece: _Piece) -> None:
        size_class = min(self._capacity // len(piece.ids), self._classes)
        if self._used[size_class] + len(piece.ids) > self._capacity:
            self._close(size_class)
        self._put(size_class, piece)
        if len(self._open[size_class]) == size_class < self._classes:
            self._close(size_class)

    def _put(self, size_class: int, piece: _Piece) -> None:
        self._open[size_class].append(piece)
        self._used[size_class] += len(piece.ids)

    def _close(self, size_class: int) -> None:
        pieces = self._open.pop(size_class)
        offset = 0
        metadata = []
        for piece in pieces:
            metadata.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        token_bytes = b"".join(piece.ids for piece in pieces)
        n_tokens = self._used.pop(size_class)
        self._finished.append(
            (self._next_id, size_class, n_tokens, token_bytes, metadata)
        )
        self._next_id += 1

    def end_lane(self) -> None:
        leftovers = [
            piece for _, pieces in sorted(self._open.items()) for piece in pieces
        ]
        self._open.clear()
        self._used.clear()
        for piece in leftovers:
            while len(piece.ids):
                free_capacity = self._capacity - self._used[LEFTOVER_CLASS]
                self._put(LEFTOVER_CLASS, piece.part(0, free_capacity))
                piece = piece.part(free_capacity, len(piece.ids))
                if self._used[LEFTOVER_CLASS] == self._capacity:
                    self._close(LEFTOVER_CLASS)
        if self._open:
            self._close(LEFTOVER_CLASS)

    def take_finished(self) -> pa.RecordBatch:
        int_fields = [
            (name, pa.int64()) for name in ("sequence_id", "size_class", "n_tokens")
        ]
        row_type = pa.struct(
            [*int_fields, ("ids", pa.binary()), ("pieces", _PIECES_TYPE)]
        )
        finished, self._finished = self._finished, []
        return pa.RecordBatch.from_struct_array(pa.array(finished, row_type))
