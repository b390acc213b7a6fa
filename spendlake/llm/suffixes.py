"""Sparse suffix arrays that find every repeated substring of a given length.

A *window* is a substring of that length. Its *minimizer* is the position whose next eight bytes
have the lowest hash, so equal windows have their minimizers at the same offset. Consecutive
windows usually share a minimizer, and only suffixes that start at minimizers are sorted: about
one in forty for 100-byte windows. This is the sampling scheme of Grabowski and Raniszewski,
"Sampled Suffix Array with Minimizers" (2017).

An entry represents a run of ``windows`` consecutive windows that begins at ``start`` and shares a
minimizer. Its key is a *prefix* (the first :data:`PREFIX_BYTES` bytes of the suffix) followed by
a 64-bit fingerprint of the *context* (all bytes covered by those windows). Entries with equal keys
have identical windows. Entries with equal prefixes may share some, and all others share none.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spendlake.llm.arrays import GOLDEN_RATIO_64, TextBytes, mix64, is_run_start

PREFIX_BYTES = 24
KEY_BYTES = PREFIX_BYTES + 8
ENTRY_DTYPE = np.dtype(
    [("key", f"S{KEY_BYTES}"), ("doc_id", "<i8"), ("start", "<i4"), ("windows", "<i4")]
)

_WINDOWS_PER_STEP = 1 << 16


def build_suffix_array(
    text: TextBytes, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' entries, sorted and deduplicated by key, and the duplicate runs."""
    chunk_starts = range(0, len(text.data) - length + 1, _WINDOWS_PER_STEP)
    parts = [
        sort_and_deduplicate(_sample_entries(text, doc_ids, length, start))
        for start in chunk_starts
    ]
    empty = np.zeros(0, ENTRY_DTYPE)
    unique_entries, repeats = sort_and_deduplicate(
        np.concatenate([empty, *(part[0] for part in parts)])
    )
    return unique_entries, np.concatenate([repeats, *(part[1] for part in parts)])


def sort_and_deduplicate(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest entry per key, sorted by key, and the merged runs of the duplicates."""
    entries = sort_entries(entries[np.lexsort((entries["start"], entries["doc_id"]))])
    is_first = is_run_start(entries["key"])
    return entries[is_first], merge_runs(entries[~is_first])


def sort_entries(entries: np.ndarray) -> np.ndarray:
    """Sort entries by key with a stable sort, which merges presorted parts in linear time."""
    return entries[np.argsort(entries["key"], kind="stable")]


def merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge adjacent runs of windows within each document. The resulting keys are not meaningful."""
    entries = entries[np.lexsort((entries["start"], entries["doc_id"]))]
    cumulative_gaps = (
        entries["start"] + entries["windows"] - np.cumsum(entries["windows"])
    )
    run_starts = np.flatnonzero(
        is_run_start(entries["doc_id"]) | is_run_start(cumulative_gaps)
    )
    merged = entries[run_starts]
    merged["windows"] = np.add.reduceat(entries["windows"], run_starts)
    return merged


def key_prefixes(keys: np.ndarray) -> np.ndarray:
    """Return the text prefix of each key, without the context fingerprint."""
    return keys.astype(f"S{PREFIX_BYTES}")


def isin_sorted(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted ``values`` found in ``sorted_lookup``, in one forward pass."""
    if not len(sorted_lookup):
        return np.zeros(len(values), bool)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def window_fingerprints(text: TextBytes, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length``-byte window starting at each position."""
    hashes, width = mix64(text.octets), 8
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        width = width + step
    return hashes


def _sample_entries(
    text: TextBytes, doc_ids: np.ndarray, length: int, offset: int
) -> np.ndarray:
    """Build the entries for the chunk of windows that starts at ``offset``."""
    n_windows = min(_WINDOWS_PER_STEP, len(text.data) - length + 1 - offset)
    n_candidates = length - PREFIX_BYTES + 1
    minimizers = _minimizer_positions(
        text.octets[offset : offset + n_windows + n_candidates - 1], n_candidates
    )

    is_entry_start = is_run_start(minimizers)
    for doc_bounds in (text.offsets - offset, text.offsets - length + 1 - offset):
        is_entry_start[doc_bounds[(doc_bounds >= 0) & (doc_bounds < n_windows)]] = True
    bounds = np.append(np.flatnonzero(is_entry_start), n_windows)
    starts = offset + bounds[:-1]
    window_counts = np.diff(bounds)
    doc_indices = np.searchsorted(text.offsets, starts, side="right") - 1
    fits_in_doc = starts + length <= text.offsets[doc_indices + 1]
    starts = starts[fits_in_doc]
    window_counts = window_counts[fits_in_doc]
    doc_indices = doc_indices[fits_in_doc]

    prefixes = sliding_window_view(text.data[offset:], PREFIX_BYTES)[
        minimizers[starts - offset]
    ]
    context_hashes = (
        text.hashes(starts, window_counts + length - 1).view(np.uint8).reshape(-1, 8)
    )
    entries = np.empty(len(starts), ENTRY_DTYPE)
    entries["key"] = (
        np.hstack([prefixes, context_hashes]).view(ENTRY_DTYPE["key"]).ravel()
    )
    entries["doc_id"], entries["windows"] = doc_ids[doc_indices], window_counts
    entries["start"] = starts - text.offsets[doc_indices]
    return entries


def _minimizer_positions(ngrams: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each window of ``width`` 8-byte n-grams."""
    sort_keys = (ngrams * GOLDEN_RATIO_64) >> 32 << 32 | np.arange(
        len(ngrams), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        current_width = current_width + step
    return sort_keys.astype(np.uint32)
