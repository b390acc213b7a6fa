"""Corpus-wide deduplication of repeated runs of lines.

Uses only DataFrame functions. An aggregation finds the first occurrence of each window of lines,
and only those positions are joined back to their documents. This avoids skew: even a window shared
by a third of all documents costs one row per task, and is never used as a join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.binding import bind_once
from spendlake.llm.corpus import WORD_CHARACTER, deduplicate_by_id, other_columns
from spendlake.operators.keyed import with_columns_evaluated_once

_RESULT_COLUMNS = ("text", "n_lines", "n_removed_lines")


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from ``text`` every window of ``window_size`` consecutive lines that occurs earlier.

    Occurrences are ordered by ``doc_id``, then by position in the document. Windows overlap and
    are computed on the original text, before any removal. Lines end at ``\\n`` and must match
    exactly, as determined by a 64-bit hash of each. Blank lines are skipped when windows are
    formed, and are never removed.

    Returns all documents and columns, adding or replacing ``n_lines`` (non-blank lines before
    removal) and ``n_removed_lines``. Null texts and texts shorter than a window are unchanged.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    doc_lines = _with_lines(docs.select("doc_id", "text"))
    first_occurrences = _first_occurrences(doc_lines, window_size)

    packed = docs.select(
        "doc_id",
        "text",
        F.struct(*other_columns(docs, _RESULT_COLUMNS)).alias("others"),
    )
    joined = _with_lines(packed.join(first_occurrences, "doc_id", "left"))
    dup_starts = F.array_except(
        _window_starts(window_size), F.coalesce("first_starts", F.array())
    )
    dup_indices = F.flatten(
        F.transform(dup_starts, lambda start: F.slice("filled", start + 1, window_size))
    )
    joined = with_columns_evaluated_once(joined, covered=F.array_distinct(dup_indices))

    retained_indices = F.array_except(_index_range(F.size("lines")), "covered")
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    results = joined.select(
        "others",
        F.when(F.size("covered") > 0, deduped_text)
        .otherwise(F.col("text"))
        .alias("text"),
        F.size("filled").cast("long").alias("n_lines"),
        F.size("covered").cast("long").alias("n_removed_lines"),
    )
    return results.select("others.*", *_RESULT_COLUMNS)


def _with_lines(docs: DataFrame) -> DataFrame:
    """Add ``lines`` and ``filled``, the indices of the non-blank lines."""
    doc_lines = with_columns_evaluated_once(
        docs, lines=F.split(F.coalesce("text", F.lit("")), "\n")
    )
    indices = _index_range(F.size("lines"))
    return with_columns_evaluated_once(
        doc_lines,
        filled=F.filter(indices, lambda i: F.col("lines")[i].rlike(WORD_CHARACTER)),
    )


def _first_occurrences(doc_lines: DataFrame, window_size: int) -> DataFrame:
    """Return the start index of each window's first occurrence, grouped by document."""

    def build_windows(hashes: Column) -> Column:
        return F.transform(
            _window_starts(window_size),
            lambda start: F.slice(hashes, start + 1, window_size),
        )

    hashes = F.transform("filled", lambda i: F.xxhash64(F.col("lines")[i]))
    return (
        doc_lines.select(
            "doc_id",
            F.posexplode(bind_once(hashes, build_windows)).alias("start", "hashes"),
        )
        .groupBy("hashes")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .groupBy("first.doc_id")
        .agg(F.collect_list("first.start").alias("first_starts"))
    )


def _window_starts(window_size: int) -> Column:
    return _index_range(F.size("filled") - (window_size - 1))


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
