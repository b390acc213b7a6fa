"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
import re

import pytest

from spendlake.llm.corpus import select_texts
from spendlake.llm.substring_dedup import (
    remove_runs,
    remove_repeated_substrings,
    repeated_runs,
)
from spendlake.llm.suffix_index import SuffixIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    documents,
    mutate_text,
    generate_text,
    load_sample_texts,
)


def brute_force_substring_dedup(texts, length):
    seen, rows = set(), {}
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            window = content[start : start + length]
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        rows[doc_id] = (doc_id, len(content), spans, retained_bytes)
    return rows


def make_edge_case_corpus():
    """Build near-duplicates, texts embedding varied slices of one passage, and periodic texts."""
    rng = random.Random(4)
    base_text = generate_text(1, 200)
    passage = generate_text(2, 40)
    texts = [mutate_text(base_text, seed, rng.randrange(8)) for seed in range(40)]
    for seed in range(100, 220):
        start = rng.randrange(100)
        excerpt = passage[start : start + rng.randrange(95, 140)]
        texts.append(
            f"{generate_text(seed, 5)}é{excerpt}{generate_text(-seed, rng.randrange(3))}"
        )
    periodic_fragments = ["a" * 30, "ab" * 20, "\0" * 26, "ü"]
    texts += ["".join(rng.choices(periodic_fragments, k=20)) for _ in range(40)]
    texts += [
        generate_text(5, 30_000),
        mutate_text(generate_text(5, 30_000), 6, 50),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "options",
    [
        {"length": 100},
        {"length": 100, "batches": 3, "range_bytes": 30_000, "max_group": 4},
        {"length": 31, "batches": 1, "range_bytes": 200_000},
    ],
)
def test_matches_brute_force_reference(spark, data_dir, options):
    texts = make_edge_case_corpus() + load_sample_texts(data_dir)
    result = remove_repeated_substrings(documents(spark, texts), **options)
    assert collect_by_id(result) == brute_force_substring_dedup(
        texts, options["length"]
    )


def test_match_requires_100_bytes_and_cannot_span_document_boundaries(spark):
    text = generate_text(1, 40)[:200]
    texts = [text[:60], text[60:120], text, f"({text[:99]})", f"<{text[:100]}>"]
    rows = collect_by_id(remove_repeated_substrings(documents(spark, texts), batches=2))
    assert [rows[doc_id].spans for doc_id in range(5)] == [[], [], [], [], [(1, 101)]]
    assert rows[4].kept == b"<>"


def test_deduplicates_incrementally_and_merges_equal_size_levels(spark):
    texts = [text for text in make_edge_case_corpus() if len(text or "") < 2000]
    corpus = select_texts(documents(spark, texts))
    rows = {}
    level_sizes = []
    with SuffixIndex.sized_for(corpus, length=100, range_bytes=10_000) as index:
        for start_id in range(0, 250, 50):
            batch = corpus.filter(corpus.doc_id.between(start_id, start_id + 49))
            rows |= collect_by_id(
                remove_runs(
                    batch, repeated_runs(index.add(batch), corpus, 100, 50), 100
                )
            )
            level_sizes.append([level.batches for level in index.levels])
        with pytest.raises(ValueError, match="does not follow"):
            index.add(corpus)

    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert rows == brute_force_substring_dedup(texts, 100)


def test_handles_edge_case_ids_and_column_collisions(spark):
    text = generate_text(1, 30)
    docs = create_documents_df(
        spark, [(-5, text), (-5, text), (None, text), (2**62 + 1, text)]
    )
    result = remove_repeated_substrings(
        docs.selectExpr("*", "1 AS spans", "2 AS start")
    )
    rows = sorted(result.select("doc_id", "kept").collect())
    assert rows == [(-5, text.encode()), (2**62 + 1, b"")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
