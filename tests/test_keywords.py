"""Tests for keyword classification and taxonomies."""

import random

import pytest

from spendlake.classify import taxonomy as taxonomies
from spendlake.classify.keywords import KeywordClassifier
from spendlake.classify.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from tests.support import create_bronze_df, column, get_physical_plan


def _texts(spark, pairs):
    return create_bronze_df(
        spark,
        *(
            {"description": description, "merchant": merchant}
            for description, merchant in pairs
        ),
    )


def test_default_taxonomy_assigns_expected_labels(spark):
    expected = {
        ("Pizza and coffee", "Blue Cafe"): ["restaurants"],
        ("Gas", None): ["utilities", "gas_station"],
        ("Gas", "Shell"): ["gas_station"],
        ("tv pub gym atm", ""): ["electronics", "restaurants", "sports", "banking"],
        ("Gift card", "Acme Ltd"): ["automotive"],
        ("Car rental", ""): ["travel", "automotive"],
        ("pizza pizza pizza", "Hotel Taxi"): ["travel"],
        ("Home", "Depot"): ["home_improvement"],
        ("groceries", ""): [],
        (None, None): [],
    }
    labelled_df = KeywordClassifier().label(_texts(spark, expected))

    assert column(labelled_df, "labels", "arrival_seq") == list(expected.values())
    assert len(DEFAULT_TAXONOMY.names) == 17
    assert (
        sum(len(category.keywords) for category in DEFAULT_TAXONOMY.categories) == 112
    )


def test_many_overlapping_keywords_match_brute_force_search(spark):
    rng = random.Random(4)

    def make_random_text(min_length, max_length):
        return "".join(rng.choices("abcé🙂.* ", k=rng.randint(min_length, max_length)))

    keywords_by_category = {
        f"c{i}": [make_random_text(0, 5) for _ in range(150)] for i in range(20)
    }
    pairs = [
        (make_random_text(0, 30).upper(), make_random_text(0, 8)) for _ in range(200)
    ]
    expected = {}
    for arrival_seq, pair in enumerate(pairs, start=1):
        text = " ".join(pair).strip().lower()
        matches_by_category = {
            category: sorted(
                {keyword for keyword in keywords if keyword and keyword in text}
            )
            for category, keywords in keywords_by_category.items()
        }
        top_score = max(map(len, matches_by_category.values()))
        for category, matches in matches_by_category.items():
            if matches:
                expected[arrival_seq, category] = (matches, len(matches) == top_score)

    matches_df = KeywordClassifier(
        Taxonomy.from_keywords(keywords_by_category)
    ).explain(_texts(spark, pairs))

    rows = matches_df.select("arrival_seq", "category", "matched", "is_label").collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_whole_word_match_requires_one_occurrence_at_word_boundaries(spark):
    classifier = KeywordClassifier(Taxonomy.from_keywords({"leisure": ["art"]}))
    texts_df = _texts(
        spark, [(text, None) for text in ("art", "mart, _art_", "mart art5 éart")]
    )
    assert column(classifier.explain(texts_df), "whole_words", "arrival_seq") == [
        ["art"],
        ["art"],
        [],
    ]


def test_empty_taxonomy_assigns_no_labels(spark):
    [row] = (
        KeywordClassifier(Taxonomy(()))
        .label(_texts(spark, [("Coffee", None)]))
        .collect()
    )
    assert (row.labels, row.top_score) == ([], 0)


def test_labelling_evaluates_udf_once_without_shuffle(spark):
    plan = get_physical_plan(
        KeywordClassifier().label(create_bronze_df(spark, {})).filter("top_score > 0")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_rejects_oversized_taxonomy(spark):
    taxonomy_df = spark.range(taxonomies.MAX_CATEGORIES + 1).selectExpr(
        "string(id) AS category", "id AS category_pos", "array('word') AS keywords"
    )
    with pytest.raises(ValueError, match="at most"):
        Taxonomy.from_table(taxonomy_df)
    long_keyword_expr = (
        f"array(repeat('x', {taxonomies.MAX_KEYWORD_BYTES // 2})) AS keywords"
    )
    with pytest.raises(ValueError, match="at most"):
        Taxonomy.from_table(
            taxonomy_df.limit(3).selectExpr(
                "category", "category_pos", long_keyword_expr
            )
        )
