"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import TextBytes, merge_spans, is_run_start, expand_spans
from spendlake.llm.batches import (
    Batches,
    map_batches,
    slice_text_batches,
    slice_batches_by_group,
)
from spendlake.llm.corpus import filter_by_ids, deduplicate_by_id, select_texts
from spendlake.llm.suffix_index import SuffixIndex
from spendlake.llm.suffixes import window_fingerprints
from spendlake.operators.keyed import lookup_join, union_all
from spendlake.sources.scratch import materialize, release_shuffle_files, staged

_RUNS_SCHEMA = "doc_id long, start int, windows int"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 100,
    batches: int = 4,
    range_bytes: int = 16 << 20,
    max_group: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also starts earlier.

    Occurrences are ordered by ``doc_id``, then by offset. Texts are compared as UTF-8, substrings
    never cross documents, and duplicates are detected on the original input, before any removal.
    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``) and the ``kept``
    bytes. A span can split a multibyte character, so decode ``kept`` with ``make_valid_utf8``.

    ``batches`` is the number of batches used to build the :class:`SuffixIndex`. Each task holds
    the suffixes of about ``range_bytes`` of text, or ``max_group`` contexts. These three tuning
    parameters do not affect the result.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids resolve to
    the row with the lexicographically greatest text. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = deduplicate_by_id(select_texts(docs))
    with SuffixIndex.sized_for(texts, length, range_bytes) as index:
        matches = union_all(
            [index.add(batch) for batch in _split_by_id_range(texts, batches)]
        )
    runs = repeated_runs(matches, texts, length, max_group)
    release_shuffle_files(docs.sparkSession)
    return remove_runs(texts, runs, length)


def repeated_runs(
    matches: DataFrame, texts: DataFrame, length: int, max_group: int
) -> DataFrame:
    """Resolve the matches from :meth:`SuffixIndex.add` into runs of duplicate windows.

    At the edges of a duplicate the index only reports candidates, which are verified against the
    indexed ``texts``. Contexts with the same ``head`` (key prefix hash) are compared in one task.
    Groups larger than ``max_group`` have their windows distributed across tasks to avoid skew.
    """
    candidates = matches.filter("NOT is_repeat")
    runs_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "windows", "head")).alias("runs")
    )
    text_bytes = F.col("text").cast("binary")
    with_context = F.transform(
        "runs",
        lambda run: run.withField(
            "text", text_bytes.substr(run.start + 1, run.windows + length - 1)
        ),
    )
    contexts = filter_by_ids(texts, candidates).join(runs_by_doc, "doc_id")
    with staged(contexts.select("doc_id", F.inline(with_context)), "contexts") as (
        contexts,
        _,
    ):
        release_shuffle_files(texts.sparkSession)
        hot_keys = contexts.groupBy("head").count().filter(F.col("count") > max_group)
        hot_keys = materialize(hot_keys.select("head"), "crowded-heads")
        runs = [
            matches.filter("is_repeat").select("doc_id", "start", "windows"),
            _compare_in_groups(
                lookup_join(contexts, hot_keys, ["head"], "anti"), length
            ),
            _compare_by_window(
                lookup_join(contexts, hot_keys, ["head"], "semi"), length
            ),
        ]
        return materialize(union_all(runs), "repeated-runs")


def remove_runs(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Remove runs of duplicate windows. See :func:`remove_repeated_substrings` for the output."""

    def remove_batch_spans(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            spans, remaining = zip(
                *map(_remove_spans, batch["text"].to_pylist(), batch["spans"])
            )
            columns = [
                batch["doc_id"],
                batch["n_bytes"],
                pa.array(spans, _SPANS_TYPE),
                pa.array(remaining),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    span = F.struct(
        "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end")
    )
    spans_by_doc = runs.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    texts_with_spans = texts.join(spans_by_doc, "doc_id", "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.col("text").cast("binary"),
        "spans",
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(texts_with_spans, remove_batch_spans, schema)


def _split_by_id_range(texts: DataFrame, batches: int) -> list[DataFrame]:
    """Split ``texts`` into ascending ``doc_id`` ranges with roughly equal row counts."""
    quantiles = [i / batches for i in range(batches)]
    lower_bounds = sorted(
        set(texts.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or [])
    )
    is_below = [
        F.lit(False),
        *(F.col("doc_id") < bound for bound in lower_bounds[1:]),
        F.lit(True),
    ]
    return [
        texts.filter(~below_lower & below_upper)
        for below_lower, below_upper in pairwise(is_below)
    ]


def _compare_in_groups(contexts: DataFrame, length: int) -> DataFrame:
    def find_duplicate_runs(batches: Batches) -> Batches:
        for batch in slice_batches_by_group(batches, "head"):
            text = TextBytes.of(batch["text"])
            window_counts = batch["windows"].to_numpy()
            positions = expand_spans(text.offsets[:-1], window_counts)
            fingerprints = window_fingerprints(text, length)[positions]
            order = np.argsort(fingerprints, kind="stable")
            groups = np.repeat(batch["head"].to_numpy(), window_counts)
            duplicates = positions[
                order[
                    ~(is_run_start(fingerprints[order]) | is_run_start(groups[order]))
                ]
            ]

            starts, ends = merge_spans(duplicates, duplicates + 1)
            row_indices = np.searchsorted(text.offsets, starts, side="right") - 1
            starts_in_doc = (
                batch["start"].to_numpy()[row_indices]
                + starts
                - text.offsets[row_indices]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts_in_doc.astype(np.int32),
                    "windows": (ends - starts).astype(np.int32),
                }
            )

    sorted_contexts = contexts.repartition("head").sortWithinPartitions(
        "head", "doc_id", "start"
    )
    return map_batches(sorted_contexts, find_duplicate_runs, _RUNS_SCHEMA)


def _compare_by_window(contexts: DataFrame, length: int) -> DataFrame:
    exploded = contexts.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    windows = exploded.select(
        "doc_id",
        (F.col("start") + F.col("shift")).alias("start"),
        F.col("text").substr(F.col("shift") + 1, F.lit(length)).alias("text"),
    )
    first_occurrences = windows.groupBy("text").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    duplicates = windows.join(
        first_occurrences.select("first.*"), ["doc_id", "start"], "anti"
    )
    return duplicates.select("doc_id", "start", F.lit(1).alias("windows"))


def _remove_spans(
    text: bytes, covered: pa.ListScalar
) -> tuple[list[tuple[int, int]], bytes]:
    if not covered.is_valid:
        return [], text
    merged = merge_spans(*(field.to_numpy() for field in covered.values.flatten()))
    starts, ends = (offsets.tolist() for offsets in merged)
    remaining = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return list(zip(starts, ends)), remaining
