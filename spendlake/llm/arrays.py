"""Vectorized helpers for processing a batch of texts as one contiguous byte buffer."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SPACE, NEWLINE = b" \n"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values. Distinct inputs never collide."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of consecutive spans to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


@dataclass(frozen=True)
class TextBytes:
    """A contiguous buffer of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.

    Nulls are stored as empty texts. ``octets[p]`` views the eight bytes starting at position ``p``
    as a uint64.
    """

    data: np.ndarray
    offsets: np.ndarray
    octets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, terminator: bytes = b"") -> Self:
        """Copy string or binary values into a new buffer, appending ``terminator`` to each."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if terminator:
            empty, separator = (
                pa.scalar(value, texts.type) for value in (b"", terminator)
            )
            texts = pc.binary_join_element_wise(texts, empty, separator)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        size = offsets[-1] - offsets[0]
        padded = np.zeros(size + 8, np.uint8)
        padded[:size] = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(
            padded[:size],
            offsets - offsets[0],
            np.ndarray(size, "<u8", padded, strides=1),
        )

    def cut_at(self, offsets: np.ndarray) -> pa.Array:
        """Return a zero-copy Arrow array of the byte ranges between consecutive ``offsets``."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize on ASCII whitespace and return each word's start offset and byte length."""
        in_word = (self.data != SPACE) & (self.data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        return boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span. Spans must be non-empty."""
        chunk_counts = (lengths + 7) // 8
        bounds = lengths_to_offsets(chunk_counts)
        chunk_indices = np.arange(bounds[-1]) - np.repeat(bounds[:-1], chunk_counts)
        chunks = self.octets[np.repeat(starts, chunk_counts) + 8 * chunk_indices]
        # Shift each span's last 8-byte chunk to discard bytes past the end of the span.
        chunks[bounds[1:] - 1] <<= (-lengths % 8 * 8).astype(np.uint64)
        chunks += (chunk_indices + 1).view(np.uint64) * GOLDEN_RATIO_64
        return mix64(
            np.add.reduceat(mix64(chunks), bounds[:-1]) + lengths.astype(np.uint64)
        )
