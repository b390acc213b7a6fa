"""Tests for quality counts against a Python reference and line rules on handcrafted input."""

import random
import re
from collections import Counter

from spendlake.llm import queries
from spendlake.llm.quality_rules import clean_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    documents,
    generate_text,
    run_sql,
    load_sample_texts,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_indices = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words),
    }


def test_counts_match_python_reference(spark, data_dir):
    rng = random.Random(2)
    repetitive_texts = [
        "".join(rng.choices("aé# \n", k=rng.randrange(400))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_text(0, 300_000),
        *load_sample_texts(data_dir),
    ]
    expected = [compute_base_counts(text or "") for text in texts]
    result = clean_lines(documents(spark, texts)).orderBy("doc_id").select(*expected[0])
    assert [row.asDict() for row in result.collect()] == expected


def test_each_rule_removes_matching_lines(spark):
    first = f"{generate_text(1, 60)}."
    second = f'{generate_text(2, 60)}!" and more'
    low_quality_lines = [
        "A heading without a full stop",
        "WIN!! $$$ NOW!!",
        "Home | News | About us.",
        "We use cookies to improve this site.",
        "Yes.",
    ]
    text = "\n".join(["Yes.", first, *low_quality_lines, "", second])
    row = clean_lines(documents(spark, [text])).first()
    assert row.clean_text == f"Yes.\n{first}\n\n{second}"
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == (2, 1, 2)
    assert row.removed_chars == len("".join(low_quality_lines).replace(" ", ""))
    assert row.kept


def test_rejects_document_when_too_much_text_is_removed(spark):
    row = clean_lines(
        documents(spark, [f"{generate_text(1, 30)}.\n{generate_text(2, 30)}"])
    ).first()
    assert (row.base_failed, row.kept, row.clean_text) == (
        False,
        False,
        f"{generate_text(1, 30)}.",
    )


def test_kept_flag_agrees_with_quality_labels(spark, data_dir):
    folder = data_dir / "sf0.01"
    rows = collect_by_id(queries.quality_rules(spark, str(folder)))
    confusion_matrix = Counter(
        (quality, rows[doc_id].kept)
        for doc_id, quality in run_sql(folder, "SELECT doc_id, quality FROM labels")
        if not rows[doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs = create_documents_df(spark, [(None, None)] * 2).selectExpr(
        "*", "'yes' AS kept", "1 AS extra"
    )
    result = clean_lines(docs).select("doc_id", "extra", "kept", "clean_text")
    assert result.collect() == [(None, 1, False, "")] * 2


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).isEmpty()
