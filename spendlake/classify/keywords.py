"""Keyword classification: each category is scored by the number of its keywords in the text.

Keywords match as substrings and count once regardless of how often they occur. All keywords
are matched in a single pass with an Aho-Corasick automaton, so the per-row cost does not grow
with the taxonomy, as it would with one ``contains`` expression per keyword.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spendlake.classify.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from spendlake.functions.text import search_text
from spendlake.operators.keyed import with_columns_evaluated_once
from spendlake.shipping import ship_package

_Terms = tuple[tuple[str, tuple[str, ...]], ...]

_STRINGS = pa.list_(pa.string())
_CLASSIFICATION_TYPE = pa.struct({"labels": _STRINGS, "top_score": pa.int32()})
_KEYWORD_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "category": pa.string(),
            "matched": _STRINGS,
            "whole_words": _STRINGS,
            "is_label": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class KeywordClassifier:
    """Labels each row with all categories tied for the top score, without a shuffle."""

    taxonomy: Taxonomy = DEFAULT_TAXONOMY

    def label(self, df: DataFrame, text: Column | None = None) -> DataFrame:
        """Add ``labels`` in taxonomy order, ``top_score`` and ``method``.

        Rows with no match get an empty list and a score of 0. ``text`` overrides the
        default search text built from description and merchant.
        """
        result_df = self._search(df, text, _Matcher.verdict, _CLASSIFICATION_TYPE)
        return result_df.selectExpr("*", "_found.*", "'keyword' AS method").drop(
            "_found"
        )

    def explain(self, df: DataFrame, text: Column | None = None) -> DataFrame:
        """Return one row per input row and matching ``category``, with match details.

        ``matched`` lists the keywords found, ``whole_words`` lists those that occur at least once
        with no adjacent letter or digit, and ``is_label`` flags the top-scoring categories.
        """
        result_df = self._search(df, text, _Matcher.evidence, _KEYWORD_MATCHES_TYPE)
        return result_df.selectExpr("*", "inline(_found)").drop("_found")

    def _search(
        self,
        df: DataFrame,
        text: Column | None,
        match_fn: Callable[["_Matcher", str], object],
        result_type: pa.DataType,
    ) -> DataFrame:
        ship_package(df.sparkSession)
        terms = tuple(
            (cat.name, tuple(cat.search_terms)) for cat in self.taxonomy.categories
        )

        @F.arrow_udf(from_arrow_type(result_type))
        def find_keywords(texts: pa.Array) -> pa.Array:
            matcher = _get_matcher(terms)
            encoded = texts.dictionary_encode()
            distinct_texts = encoded.dictionary.to_numpy(zero_copy_only=False)
            results = [match_fn(matcher, value) for value in distinct_texts]
            return pa.array(results, result_type).take(encoded.indices)

        return with_columns_evaluated_once(
            df, _found=find_keywords(search_text() if text is None else text)
        )


class _Matcher:
    """Aho-Corasick keyword matcher. Expects categories in taxonomy order."""

    def __init__(self, terms: _Terms):
        self._names = [name for name, _ in terms]
        self._positions = defaultdict(list)
        self._automaton = ahocorasick.Automaton()
        for position, (_, keywords) in enumerate(terms):
            for keyword in keywords:
                self._positions[keyword].append(position)
                self._automaton.add_word(keyword, keyword)
        self._automaton.make_automaton()
        self._best = lru_cache(maxsize=100_000)(self._best)

    def verdict(self, text: str) -> tuple[list[str], int]:
        return self._best(
            frozenset([keyword for _, keyword in self._occurrences(text)])
        )

    def evidence(self, text: str) -> list[tuple]:
        keywords, whole_words = set(), set()
        padded = f" {text} "
        for end, keyword in self._occurrences(text):
            keywords.add(keyword)
            adjacent_chars = padded[end + 1 - len(keyword)], padded[end + 2]
            if not any(char.isalpha() or char.isdecimal() for char in adjacent_chars):
                whole_words.add(keyword)
        labels, _ = self._best(frozenset(keywords))
        return [
            (
                name,
                matched,
                [term for term in matched if term in whole_words],
                name in labels,
            )
            for name, matched in self._by_category(keywords)
        ]

    def _occurrences(self, text: str) -> Iterator[tuple[int, str]]:
        return self._automaton.iter(text) if self._positions else iter(())

    def _by_category(
        self, keywords: set[str] | frozenset[str]
    ) -> list[tuple[str, list[str]]]:
        matched = defaultdict(list)
        for keyword in sorted(keywords):
            for position in self._positions[keyword]:
                matched[position].append(keyword)
        return [
            (self._names[position], matched[position]) for position in sorted(matched)
        ]

    def _best(self, keywords: frozenset[str]) -> tuple[list[str], int]:
        category_matches = self._by_category(keywords)
        top_score = max((len(matched) for _, matched in category_matches), default=0)
        return [
            name for name, matched in category_matches if len(matched) == top_score
        ], top_score


@lru_cache(maxsize=4)
def _get_matcher(terms: _Terms) -> _Matcher:
    """Return the matcher for a taxonomy, built once and cached per worker process."""
    return _Matcher(terms)
