"""Test the domain classifier on held-out labels and the sampling rates against their targets."""

import numpy as np
import pytest

from spendlake.llm import queries, recipe
from spendlake.llm.corpus import read_corpus_table
from spendlake.llm.domain_classifier import DomainClassifier
from spendlake.llm.domain_mixing import fit_rates, resample
from spendlake.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    documents,
)
from tests.support import column

LABELLED_SCHEMA = {"doc_id": "bigint", "domain": "string"}


def memberships(spark, tokens_and_posteriors):
    """Create documents from (token count, domain a posterior) pairs; b gets the complement."""
    rows = [(doc_id, *row) for doc_id, row in enumerate(tokens_and_posteriors)]
    df = create_small_table(
        spark, rows, {"doc_id": "bigint", "n_tokens": "bigint", "rate": "double"}
    )
    return df.selectExpr("*", "map('a', rate, 'b', 1 - rate) AS posteriors")


def test_hard_membership_rate_is_target_over_available_tokens(spark):
    docs = memberships(spark, [(100, 1.0), (300, 1.0), (100, 0.0), (None, None)])
    rates = fit_rates(docs, {"a": 1, "b": 1, "absent": 2}, token_budget=800)
    assert column(rates, "rate", "doc_id") == [0.5, 0.5, 2.0, 1.0]


def test_soft_memberships_meet_targets_with_non_negative_rates(spark):
    rng = np.random.default_rng(6)
    tokens = rng.integers(1, 500, 3000)
    posteriors = rng.beta(0.5, 0.5, 3000)
    docs = memberships(spark, zip(tokens.tolist(), posteriors.tolist()))
    fitted = fit_rates(docs, {"a": 0.9, "b": 0.1}, 500_000, tolerance=1e-5).orderBy(
        "doc_id"
    )
    rates, copies = np.array(fitted.select("rate", "copies").collect()).T

    assert rates.min() == 0
    assert (rates * tokens) @ posteriors == pytest.approx(450_000, rel=0.01)
    assert (rates * tokens) @ (1 - posteriors) == pytest.approx(50_000, rel=0.1)
    assert (abs(copies - rates) < 1).all()
    assert copies @ tokens == pytest.approx(rates @ tokens, rel=0.03)


def test_unreachable_target_is_capped_at_max_rate(spark):
    docs = memberships(spark, [(10, 1.0), (1000, 0.0)])
    rates = fit_rates(docs, {"a": 1, "b": 1}, token_budget=1000, max_rate=3)
    assert column(rates, "rate", "doc_id") == [3.0, 0.5]


def test_predicts_held_out_labels(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    labelled = read_corpus_table(spark, tables_dir, "labels").selectExpr(
        "doc_id", "IF(quality = 0, 'junk', IF(toxic = 1, 'toxic', 'clean')) AS domain"
    )
    docs = read_corpus_table(spark, tables_dir, "documents")
    weights = {"clean": 1, "junk": 1, "toxic": 1}
    classifier = DomainClassifier.fit(docs, labelled.where("doc_id % 4 > 0"), weights)
    rows = (
        classifier.predict(docs)
        .join(labelled.where("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    is_correct = [
        max(row.posteriors, key=row.posteriors.get) == row.domain for row in rows
    ]
    assert np.mean(is_correct) > 0.9 > np.mean([row.domain == "clean" for row in rows])


def test_mixed_corpus_matches_target_weights(spark, data_dir, no_python_tasks):
    mixed = queries.domain_mixing(spark, str(data_dir / "sf0.01")).toPandas()
    sampled_tokens = mixed.rate * mixed.n_tokens
    assert len(mixed) == 1000
    for domain, weight in recipe.DOMAIN_WEIGHTS.items():
        assert sampled_tokens @ mixed[
            f"p_{domain}"
        ] / sampled_tokens.sum() == pytest.approx(weight, abs=0.01)


def test_keeps_each_edge_case_text_once_without_valid_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "1 AS words", "2 AS copies", "3 AS row"
    )
    docs = docs.union(docs)
    weights = {"a": 0.75, "b": 0.25, "c": 0}
    labelled = create_small_table(
        spark, [(0, None), (None, "a"), (1, "other")], LABELLED_SCHEMA
    )
    rates = fit_rates(
        DomainClassifier.fit(docs, labelled, weights).predict(docs), weights
    )

    word_counts = [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]
    assert column(rates, "n_tokens", "doc_id") == word_counts
    assert collect_by_id(resample(docs, rates)) == collect_by_id(docs.distinct())


def test_resample_replicates_and_drops_documents(spark):
    docs = create_documents_df(spark, [(1, "a"), (2, "b"), (None, "c")])
    rates = create_small_table(
        spark, [(1, 0), (2, 3)], {"doc_id": "bigint", "copies": "bigint"}
    )
    assert resample(docs, rates).collect() == [(2, "b")] * 3


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    classifier = DomainClassifier.fit(
        docs, create_small_table(spark, [], LABELLED_SCHEMA), {"a": 1}
    )
    assert fit_rates(classifier.predict(docs), {"a": 1}).isEmpty()
