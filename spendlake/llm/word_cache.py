"""Word-level caching that speeds up the ``tokenizers`` library while producing identical ids.

Byte-level tokens never span a boundary from a letter to a non-letter, or from a visible character
to whitespace. Texts are split into *words* at these boundaries, so frequent words are tokenized
only once. For other tokenizer types, each full text is treated as a single word.
"""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spendlake.llm.arrays import (
    NEWLINE,
    SPACE,
    TextBytes,
    lengths_to_offsets,
    expand_spans,
)

_MAX_CACHED_WORDS = 200_000
_MAX_CACHED_WORD_BYTES = 40
_WORDS_PER_CALL = 200
_USES_DECAY = 0.95

# An optional space followed by UTF-8 Latin or Cyrillic letters, which forms a single pre-token.
_LETTERS_ONLY = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC9\xD0\xD1][\x80-\xBF])+$"
# This byte never occurs in valid UTF-8. Byte-level vocabularies map it to the same code point.
_SEPARATOR = 0xFF


class WordCachingTokenizer:
    """A tokenizer that caches token ids per word, using LFU eviction with frequency decay."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        config = json.loads(definition)
        self._cuts_words = _is_plain_byte_level(config)
        self._joins_words = self._cuts_words and _merges_stop_at_separator(config)
        added_tokens = map(str, self._tokenizer.get_added_tokens_decoder().values())
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)).encode())

        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0)

    def encode(self, text: TextBytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        boundaries = self._cuts(text)
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, text.cut_at(boundaries)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._ask_library(words.dictionary[num_cached:])]
        )
        word_indices = words.indices[num_cached:].to_numpy()
        self._remember(words.dictionary, ids, word_indices)

        offsets = ids.offsets.to_numpy()
        starts = offsets[word_indices]
        lengths = offsets[word_indices + 1] - starts
        ordered_ids = ids.values.to_numpy()[expand_spans(starts, lengths)]
        return (
            ordered_ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text.offsets)],
        )

    def _cuts(self, text: TextBytes) -> np.ndarray:
        is_boundary = np.zeros(len(text.data) + 1, bool)
        if self._cuts_words:
            is_boundary[2:-1] = _is_token_boundary(text.data)
            for added_token in (
                self._added.finditer(text.data) if self._added.pattern else ()
            ):
                is_boundary[added_token.start() + 1 : added_token.end()] = False
        is_boundary[text.offsets] = True
        return np.flatnonzero(is_boundary)

    def _remember(
        self, words: pa.Array, ids: pa.Array, word_indices: np.ndarray
    ) -> None:
        frequencies = np.bincount(word_indices, minlength=len(words)).astype(np.float64)
        frequencies[: len(self._uses)] += _USES_DECAY * self._uses
        should_cache = pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        if (num_to_evict := len(words) - _MAX_CACHED_WORDS) > 0:
            should_cache &= frequencies > np.sort(frequencies)[num_to_evict - 1]
        self._words, self._ids = words.filter(should_cache), ids.filter(should_cache)
        self._uses = frequencies[should_cache]

    def _ask_library(self, words: pa.Array) -> pa.Array:
        if not self._joins_words:
            return self._split_and_merge(words)
        is_pretoken = pc.match_substring_regex(words, _LETTERS_ONLY).to_numpy(
            zero_copy_only=False
        )
        pretokens = words.filter(is_pretoken)
        other_words = words.filter(~is_pretoken)
        indices = (
            np.where(
                is_pretoken,
                np.cumsum(is_pretoken),
                len(pretokens) + np.cumsum(~is_pretoken),
            )
            - 1
        )
        return pa.concat_arrays(
            [self._merge(pretokens), self._split_and_merge(other_words)]
        ).take(indices)

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        """Apply BPE merges directly, skipping the pre-tokenization that dominates per-word cost.

        Pre-tokens are batched into one string, delimited by a separator that never merges.
        """
        joined = TextBytes.of(pretokens, bytes([_SEPARATOR]))
        byte_level_text = _bytes_to_unicode()[joined.data].tobytes().decode("utf-16-le")
        encoded_ids = []
        for start, end in pairwise(
            [*joined.offsets[:-1:_WORDS_PER_CALL], len(byte_level_text)]
        ):
            encoded_ids += self._merges_only.encode_batch_fast(
                [byte_level_text[start:end]]
            )[0].ids
        ids = np.array(encoded_ids, np.uint32)
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(chr(_SEPARATOR))
        )
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        return pa.LargeListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        """Encode arbitrary words with the full tokenizer pipeline."""
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids, counts = [], []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            counts += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(batch)
            ).tolist()
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), np.array(ids, np.uint32)
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = ("lstrip", "rstrip", "single_word")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    )


def _merges_stop_at_separator(config: dict) -> bool:
    """Check whether alphabetic words encode identically between separators and in isolation."""
    model = config["model"]
    separator = chr(_SEPARATOR)
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, options))
        and [token for token in model["vocab"] if separator in token] == [separator]
        and all(
            re.search(r"[^\w ]", token["content"]) for token in config["added_tokens"]
        )
    )


def _bytes_to_unicode() -> np.ndarray:
    """Map bytes to byte-level vocabulary code points, remapping invisible bytes to 256 and up."""
    codes = np.arange(256, dtype="<u2")
    is_invisible = (
        (codes <= SPACE) | ((codes >= 0x7F) & (codes <= 0xA0)) | (codes == 0xAD)
    )
    codes[is_invisible] = 256 + np.arange(is_invisible.sum())
    return codes


def _is_token_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` of the bytes that are guaranteed to start a token."""
    lead = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_accented = (lead == 0xC3) & (previous | 0x20 != 0xB7)
    is_boundary = (is_letter[1:-1] | is_accented) & ~is_letter[2:] & (current < 0x80)
    # Visible characters include printable ASCII and two-byte characters from U+00C0 upward.
    is_visible = ((previous > SPACE) & (previous < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF)
    )
    is_line_end = is_visible & (current == NEWLINE)
    is_boundary |= is_line_end | (is_visible & (current == SPACE))
    # A single newline between visible characters is a separate pre-token.
    is_boundary[1:] |= is_line_end[:-1] & (is_letter[3:] | (current[1:] == 0xC3))
    return is_boundary
