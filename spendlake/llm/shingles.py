"""Word shingle sets and prefix-filter signatures that any two similar sets must share.

Uses the partitioned k-wise signatures of Wang et al., "Local Similarity Search for Unstructured
Text" (2016). Shingles are grouped into frequency classes and ordered rarest first. A rare shingle
is a signature by itself. Frequent shingles would match too many documents individually, so they
are combined into pairs or triples, and the prefix is extended to compensate.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendlake.llm.arrays import (
    TextBytes,
    mix64,
    is_run_start,
    expand_spans,
    run_bounds,
    window_hashes,
)

# Number of shingles per signature in each frequency class, rarest class first.
COMBINATION_SIZES = np.array([1, 2, 2, 3, 3, 3])

# A signature shared by more documents than this is not selective enough to indicate similarity.
MAX_RARE_DOCUMENTS = 256


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``size``-word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``size`` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    text = TextBytes.of(pc.ascii_lower(texts), b"\n")
    starts, lengths = text.words()
    word_hashes = text.hashes(starts, lengths)
    shingles = window_hashes(word_hashes, size)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < size:
            return window_hashes(word_hashes[start:end], max(end - start, 1))
        sorted_shingles = np.sort(shingles[start : end - size + 1])
        return sorted_shingles[is_run_start(sorted_shingles)]

    return [
        get_distinct_shingles(*span)
        for span in pairwise(np.searchsorted(starts, text.offsets).tolist())
    ]


def counter_indices(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    """Map each shingle hash to a counter index. ``n_counters`` must be a power of two."""
    return (shingles & np.uint64(n_counters - 1)).view(np.int64)


def frequency_classes(counts: np.ndarray) -> np.ndarray:
    """Assign a frequency class to each counter.

    Counts within hash collision noise are rare (class 0), and each factor of 4 adds one class.
    If the noise is high enough to hide a frequent shingle, no counter is classified as rare.
    """
    expected = float(counts.mean(dtype=np.float64))
    noise = 6 * math.sqrt(expected) + 8
    classes = np.zeros(len(counts), np.uint8)
    for step in range(len(COMBINATION_SIZES) - 1):
        classes += counts > expected + noise * 4**step
    return np.maximum(classes, noise > MAX_RARE_DOCUMENTS)


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a Jaccard threshold. ``classes`` affects selectivity, not correctness."""

    threshold: Fraction
    classes: np.ndarray

    def signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a set's signatures and a lower bound on its signature overlap with similar sets.

        Two similar sets share at least as many signatures as the smaller of their bounds.

        ``n`` shingles combined ``k`` at a time still form a signature after ``n - k`` are removed,
        so their *coverage* is ``n - k + 1``. A similar set lacks at most ``max_missing`` of this
        set's shingles, so any prefix coverage beyond that is guaranteed overlap.
        """
        min_match_size = math.ceil(self.threshold * len(shingles))
        max_missing = len(shingles) - min_match_size
        target_coverage = max_missing + max_missing // 10 + 3
        classes = self.classes[counter_indices(shingles, len(self.classes))]
        rare = shingles[classes == 0]
        if len(rare) >= min(target_coverage, len(shingles)):
            return rare[:target_coverage], min(target_coverage, len(rare)) - max_missing

        order = np.argsort(classes, kind="stable")
        shingles, classes = shingles[order], classes[order]
        # Two sets match at the smaller set's scale, so include every scale a match could use.
        scales = range(min_match_size.bit_length(), len(shingles).bit_length() + 1)
        parts, coverages = zip(
            *(
                _prefix_combinations(shingles, classes, target_coverage, scale)
                for scale in scales
            )
        )
        min_overlap = min(coverages) - max_missing
        if min_overlap < 1:
            # Fall back to the standard single-shingle prefix filter when coverage is too low.
            parts += (shingles[: max_missing + 1],)
        return np.unique(np.concatenate(parts)), max(min_overlap, 1)


def _prefix_combinations(
    shingles: np.ndarray, classes: np.ndarray, target_coverage: int, scale: int
) -> tuple[np.ndarray, int]:
    """Return the signatures and coverage of the shortest prefix that reaches ``target_coverage``.

    Shingles are combined only within a bucket: a frequency class and a hash range that holds about
    three shingles of a set at this scale. Combinations per word therefore don't grow with length.
    """
    bits = max(scale - 2, 0)
    buckets = classes.astype(np.uint64) << bits | shingles >> 1 >> (63 - bits)
    bounds = run_bounds(buckets)
    index_in_bucket = np.arange(len(buckets)) - np.repeat(bounds[:-1], np.diff(bounds))
    sizes = COMBINATION_SIZES[classes]
    coverage = np.cumsum(index_in_bucket >= sizes - 1)
    prefix_length = min(np.searchsorted(coverage, target_coverage) + 1, len(buckets))
    bucket_ends = np.minimum(np.repeat(bounds[1:], np.diff(bounds)), prefix_length)

    signatures = []
    last_indices = np.arange(prefix_length)
    hashes = shingles[:prefix_length]
    for size in range(1, COMBINATION_SIZES[-1] + 1):
        is_complete = sizes[last_indices] == size
        signatures.append(hashes[is_complete])
        last_indices = last_indices[~is_complete]
        hashes = hashes[~is_complete]
        n_following = bucket_ends[last_indices] - last_indices - 1
        last_indices = expand_spans(last_indices + 1, n_following)
        hashes = np.repeat(mix64(hashes), n_following) + shingles[last_indices]
    return np.concatenate(signatures), int(coverage[prefix_length - 1])
