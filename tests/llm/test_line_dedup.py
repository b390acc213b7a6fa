"""Tests for line deduplication against hand-computed cases and a brute-force reference."""

import random

import pytest

from spendlake.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    documents,
    load_sample_texts,
)
from tests.support import column


def brute_force_line_dedup(texts, window):
    seen, results = set(), []
    for text in texts:
        lines, duplicate_indices = (text or "").split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\x0b\x0c\r")
        ]
        for start in range(len(non_blank_indices) - window + 1):
            window_indices = non_blank_indices[start : start + window]
            window_lines = tuple(lines[i] for i in window_indices)
            if window_lines in seen:
                duplicate_indices.update(window_indices)
            seen.add(window_lines)
        results.append(
            text
            and "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
        )
    return results


def run_line_dedup(spark, texts, window=3):
    return column(
        remove_repeated_lines(documents(spark, texts), window), "text", "doc_id"
    )


def test_keeps_only_first_occurrence_of_three_line_window(spark, no_python_tasks):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb\nz", "b\n\nc\nd\nq", "r\nr\nr\nr"]
    assert run_line_dedup(spark, texts) == ["a\nb\nc\nd", "x\ny", "a\nb\nz", "\nq", "r"]


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force_reference(spark, data_dir, many_partitions, window):
    rng = random.Random(1)
    lines = ["a", "b", "c", "d", "", " ", "a "]
    repetitive_texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)
    ]
    long_text = "\n".join(str(number % 30_000) for number in range(50_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        long_text,
        *load_sample_texts(data_dir),
    ]
    assert run_line_dedup(spark, texts, window) == brute_force_line_dedup(texts, window)


def test_handles_duplicate_ids_null_ids_and_column_collisions(spark):
    docs = create_documents_df(
        spark, [(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "z"), (2, "a\nb\nc\nd")]
    )
    result = remove_repeated_lines(
        docs.selectExpr("*", "7 AS lines", "8 AS N_LINES", "9 AS `a.b`")
    )
    assert result.columns == [
        "doc_id",
        "lines",
        "a.b",
        "text",
        "n_lines",
        "n_removed_lines",
    ]
    assert collect_by_id(result) == {
        1: (1, 7, 9, "a\nb\nc", 3, 0),
        2: (2, 7, 9, "d", 4, 3),
    }


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
