"""Test language identification on held-out documents and edge-case input."""

import zlib

import numpy as np
import pytest

from spendlake.llm import queries, recipe
from spendlake.llm.corpus import read_corpus_table
from spendlake.llm.language_id import MAX_NGRAM_LENGTH, UNDETERMINED, LanguageModel
from spendlake.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    documents,
    run_sql,
)
from tests.support import column

LABELLED_TEXT_SCHEMA = {"text": "string", "lang": "string"}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return LanguageModel.fit(
        read_corpus_table(spark, str(data_dir / "sf0.001"), "documents")
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    tables_dir = data_dir / "sf0.01"
    labels = dict(run_sql(tables_dir, "SELECT doc_id, lang FROM documents"))
    rows = collect_by_id(queries.language_id(spark, str(tables_dir)))
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]

    assert rows.keys() == labels.keys()
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == set(held_out)
    assert (
        np.mean([rows[doc_id].lang_pred == labels[doc_id] for doc_id in held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows.values())


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_rows = [
        ("the cat sat", "en"),
        ("the dog", "en"),
        ("der hund", "de"),
        ("die katze", "de"),
    ]
    test_texts = ["the hat", "der katzen"]

    def kernel(left, right):
        ngrams = [
            {
                text[i : i + n]
                for n in range(1, MAX_NGRAM_LENGTH + 1)
                for i in range(len(text))
            }
            for text in (f" {left} ", f" {right} ")
        ]
        return len(ngrams[0] & ngrams[1]) / (len(ngrams[0]) * len(ngrams[1])) ** 0.5

    gram = np.array([[kernel(a, b) for a, _ in train_rows] for b, _ in train_rows])
    targets = [[lang == label for label in ("de", "en")] for _, lang in train_rows]
    coefficients = np.linalg.solve(gram + 0.5 * np.eye(4), targets)
    expected = (
        np.array([[kernel(a, b) for a, _ in train_rows] for b in test_texts])
        @ coefficients
    )

    model = LanguageModel.fit(
        create_small_table(spark, train_rows * 2, LABELLED_TEXT_SCHEMA), ridge=0.5
    )
    result = model.predict(documents(spark, test_texts))
    assert column(result, "lang_pred", "doc_id") == ["en", "de"]
    assert column(result, "score", "doc_id") == pytest.approx(
        expected.max(axis=1), abs=1e-3
    )


def test_texts_without_letters_are_undetermined(spark, model):
    for row in model.predict(
        documents(spark, [*EDGE_CASE_TEXTS, "é" * 600_000])
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else [UNDETERMINED])


def test_unknown_script_scores_below_threshold(spark, model):
    row = model.predict(
        documents(spark, ["Это предложение написано по-русски"])
    ).first()
    assert row.score < recipe.MIN_LANGUAGE_SCORE


def test_long_text_is_not_truncated(spark, model, data_dir):
    statement = "SELECT max_by(text, n_chars) FROM documents WHERE lang = 'de'"
    ((german_text,),) = run_sql(data_dir / "sf0.001", statement)
    assert (
        model.predict(documents(spark, ["0 " * 400_000 + german_text]))
        .first()
        .lang_pred
        == "de"
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, model):
    docs = create_documents_df(spark, [(None, None)] * 2).selectExpr(
        "*", "'high' AS score"
    )
    assert model.predict(docs).collect() == [(None, None, UNDETERMINED, 0.0)] * 2


def test_predicts_undetermined_without_valid_training_data(spark):
    invalid_rows = [(None, "en"), ("a", None), ("1", "en")]
    model = LanguageModel.fit(
        create_small_table(spark, invalid_rows, LABELLED_TEXT_SCHEMA)
    )
    assert model.predict(documents(spark, ["text"])).first()[2:] == (UNDETERMINED, 0.0)
    assert model.predict(documents(spark, [])).isEmpty()
