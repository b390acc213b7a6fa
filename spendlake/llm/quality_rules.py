"""Line-level quality filtering: drop lines that fail a rule, then documents that lose too much.

A word is a run of characters other than ASCII whitespace, and a line ends at ``\\n``. Word and
line metrics are vectorized over each batch of texts. No shuffle is required.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spendlake.llm.arrays import (
    NEWLINE,
    TextBytes,
    lengths_to_offsets,
    is_run_start,
    window_hashes,
)
from spendlake.llm.batches import apply_text_udf
from spendlake.llm.corpus import with_struct_fields

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"

# Tokens that separate the entries of a menu or a breadcrumb trail.
MENU_SEPARATORS = ("|", "||", ">", ">>", "/", "::", "»", "›", "·", "•")

# Lower-case phrases from legal notices, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Terminal punctuation, plus any closing quotes or brackets. Some scripts need no trailing space.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*\s|[。！？।؟۔።]"""

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_punctuation_lines",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "removed_chars",
)
_RESULT_COLUMNS = {
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "base_failed": "boolean",
    "kept": "boolean",
    "clean_text": "string",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`clean_lines`."""

    max_symbol_share: float = 0.15
    min_symbols: int = 4
    min_separator_share: float = 0.2
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    max_removed_share: float = 0.4
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics.

    A non-blank line is removed for

    - punctuation, if it has no terminal punctuation, or if it has ``min_symbols`` or more
      :data:`SYMBOLS` and exclamation marks and they exceed ``max_symbol_share`` of its characters;
    - navigation, if at least ``min_separator_share`` of its words are :data:`MENU_SEPARATORS`;
    - boilerplate, if it is short and contains a boilerplate phrase, or duplicates an earlier line.

    ``n_punctuation_lines``, ``n_navigation_lines`` and ``n_boilerplate_lines`` count these lines,
    and ``removed_chars`` the characters in their words. Metrics on the full input text are
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, the words
    covered by duplicate n-grams of length ``repeat_window``. ``base_failed`` flags a text with
    under ``min_words`` words or over ``max_repeat_percent`` repeated words. A document is ``kept``
    if it passes those checks and loses at most ``max_removed_share`` of its ``word_chars``.

    A null text is treated as empty, and so fails. Rows are evaluated independently: duplicate rows
    are preserved and empty input produces empty output. Columns with the same names are replaced.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(docs, partial(_judge, rules), _RESULT_COLUMNS),
        _RESULT_COLUMNS,
    )


class _Lines:
    """A vectorized view of the lines (including line breaks) and words in a batch of texts."""

    def __init__(self, texts: pa.Array):
        text = TextBytes.of(texts, b"\n")
        self._data = text.data
        self._offsets = np.append(0, np.flatnonzero(text.data == NEWLINE) + 1)
        self._first_of_text = np.searchsorted(self._offsets, text.offsets)
        self._text_number = np.repeat(
            np.arange(len(texts)), np.diff(self._first_of_text)
        )
        self._strings = text.cut_at(self._offsets).view(pa.large_string())

        starts, lengths = text.words()
        self._first_word = np.searchsorted(starts, self._offsets)
        self.word_hashes = text.hashes(starts, lengths)
        self.words = np.diff(self._first_word)
        continuation_bytes = self._count_places(
            np.flatnonzero(text.data & 0xC0 == 0x80)
        )
        self.characters = self._sum_over_words(lengths) - continuation_bytes

    def _count_places(self, positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, self._offsets))

    def _sum_over_words(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[self._first_word])

    def count_bytes(self, target_bytes: bytes) -> np.ndarray:
        is_match = np.zeros(len(self._data), bool)
        for byte in target_bytes:
            is_match |= self._data == byte
        return self._count_places(np.flatnonzero(is_match))

    def count_words(self, target_words: tuple[str, ...]) -> np.ndarray:
        text = TextBytes.of(pa.array(target_words), b"\n")
        return self._sum_over_words(
            np.isin(self.word_hashes, text.hashes(*text.words()))
        )

    def match(self, pattern: str, among: np.ndarray) -> np.ndarray:
        """Return a mask of the lines selected by ``among`` that match, ignoring case."""
        is_match = pc.match_substring_regex(
            self._strings.filter(among), pattern, ignore_case=True
        )
        mask = np.zeros(len(among), bool)
        mask[among] = is_match.to_numpy(zero_copy_only=False)
        return mask

    def repeats_earlier(self) -> np.ndarray:
        codes = self._strings.dictionary_encode().indices.to_numpy()
        is_dup = self.words > 0
        is_dup[
            np.unique(self._text_number * len(codes) + codes, return_index=True)[1]
        ] = False
        return is_dup

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[self._first_of_text])

    def join(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the lines selected by ``mask``."""
        lines = pc.binary_slice(self._strings.filter(mask).cast(pa.binary()), 0, -1)
        grouped = pa.ListArray.from_arrays(
            lengths_to_offsets(self.per_text(mask)), lines
        )
        return pc.binary_join(grouped, b"\n").view(pa.string())


def _judge(rules: QualityRules, texts: pa.Array) -> dict[str, object]:
    lines = _Lines(texts)
    n_symbols = lines.count_bytes(SYMBOLS)
    is_dup = lines.repeats_earlier()
    failures = {
        "n_punctuation_lines": _fails_punctuation(lines, n_symbols, rules),
        "n_navigation_lines": _is_navigation(lines, rules),
        "n_boilerplate_lines": _has_boilerplate_phrase(lines, rules) | is_dup,
    }
    is_removed = np.logical_or.reduce(list(failures.values()))

    n_words = lines.per_text(lines.words)
    word_chars = lines.per_text(lines.characters)
    removed_chars = lines.per_text(lines.characters * is_removed)
    n_repeat_words = _count_repeated_words(
        lines.word_hashes, n_words, rules.repeat_window
    )
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": lines.per_text(n_symbols),
        "n_dup_lines": lines.per_text(is_dup),
        "n_repeat_words": n_repeat_words,
        **{name: lines.per_text(failed) for name, failed in failures.items()},
        "removed_chars": removed_chars,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_chars <= rules.max_removed_share * word_chars),
        "clean_text": lines.join(~is_removed),
    }


def _fails_punctuation(
    lines: _Lines, n_symbols: np.ndarray, rules: QualityRules
) -> np.ndarray:
    n_marks = n_symbols + lines.count_bytes(b"!")
    is_noisy = (n_marks >= rules.min_symbols) & (
        n_marks > rules.max_symbol_share * lines.characters
    )
    has_words = lines.words > 0
    return has_words & ~lines.match(_SENTENCE_END, among=has_words & ~is_noisy)


def _is_navigation(lines: _Lines, rules: QualityRules) -> np.ndarray:
    n_separators = lines.count_words(MENU_SEPARATORS)
    return (n_separators > 0) & (
        n_separators >= rules.min_separator_share * lines.words
    )


def _has_boilerplate_phrase(lines: _Lines, rules: QualityRules) -> np.ndarray:
    is_short = (lines.words <= rules.max_boilerplate_words) & bool(
        rules.boilerplate_phrases
    )
    return lines.match(
        "|".join(map(re.escape, rules.boilerplate_phrases)), among=is_short
    )


def _count_repeated_words(
    word_hashes: np.ndarray, n_words: np.ndarray, window_size: int
) -> np.ndarray:
    """Count the words in each text covered by an n-gram that is duplicated within that text."""
    text_indices = np.repeat(np.arange(len(n_words)), n_words)
    hashes = window_hashes(word_hashes, window_size)
    starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[window_size - 1 :]
    )
    keys = hashes[starts] + text_indices[starts].view(np.uint64)
    order = np.argsort(keys)
    is_first = is_run_start(keys[order])
    dup_starts = starts[order[~(is_first & np.roll(is_first, -1))]]

    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(window_size):
        is_covered[dup_starts + offset] = True
    return np.bincount(text_indices[is_covered], minlength=len(n_words))
