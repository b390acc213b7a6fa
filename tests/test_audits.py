"""Tests for audits and keyword reports, using synthetic rows and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from spendlake.classify import keyword_reports
from spendlake.classify.keywords import KeywordClassifier
from spendlake.classify.taxonomy import Taxonomy
from spendlake.operators import audits
from spendlake.operators.star import derive_star
from tests.support import (
    BASE_TIMESTAMP,
    to_multiset,
    create_bronze_df,
    create_silver_df,
)

TAXONOMY = Taxonomy.from_keywords(
    {"drinks": ["coffee", "tea"], "culture": ["art"], "travel": ["hotel"]}
)
CLASSIFIER = KeywordClassifier(TAXONOMY)
NEXT_DAY = datetime(2024, 5, 2, 9)

TEXT_OVERRIDES = [
    {"description": "coffee"},
    {"description": "coffee"},
    # Two keyword hits for drinks outrank the one for culture ("art" in "Minimart").
    {"description": "coffee and tea", "merchant": "Minimart"},
    {"description": "tea art", "source_file": "b.parquet"},
    {"description": "nails", "source_file": "b.parquet"},
]


def test_key_violations_distinguish_duplicate_from_conflicting_keys(spark):
    silver = create_silver_df(
        spark,
        {},
        {"transaction_id": "T1"},
        {"user_id": "U2"},
        {"transaction_id": "T3", "user_id": "U2", "amount": "7", "city": "Newtown"},
        {"user_id": None},
    )
    report = audits.key_violations(audits.staged_candidates(CLASSIFIER.label(silver)))
    actual = {name: counts for name, *counts in report.collect()}
    assert actual["dim_user"] == actual["transaction_fact"] == [5, 1, 2, 2, 1]
    assert (
        actual["dim_payment"]
        == actual["dim_date"]
        == actual["dim_category"]
        == [5, 0, 1, 1, 0]
    )


def test_orphan_keys_reports_foreign_keys_missing_from_older_tables(spark):
    new_user = {"user_id": "U2"}
    old_star = derive_star(CLASSIFIER.label(create_silver_df(spark, {})))
    new_star = derive_star(
        CLASSIFIER.label(create_silver_df(spark, {}, new_user, new_user))
    )
    assert to_multiset(audits.orphan_keys(new_star, old_star)) == to_multiset(
        [("fact_user", "U2", 2), ("bridge_fact", "T2", 1), ("bridge_fact", "T3", 1)]
    )


def test_surrogate_key_collisions_are_attributed_to_first_value(spark):
    colliding = {"currency": "US", "payment_method": "Dcard"}
    collisions = audits.key_collisions(
        create_silver_df(spark, {}, colliding, colliding), CLASSIFIER
    )
    assert to_multiset(collisions.drop("surrogate_key")) == to_multiset(
        [("dim_payment", 2, 3, 1, 2)]
    )


def test_resent_transactions_are_compared_with_first_arrival(spark):
    resend = {"transaction_id": "T1"}
    modified_resend = {**resend, "amount": "12.5", "user_id": "U2", "merchant": None}
    report = audits.resent_transactions(
        create_silver_df(spark, {}, resend, modified_resend, {})
    )
    assert to_multiset(report) == to_multiset(
        [("T1", 3, 1, 10, Decimal("12.50"), 2, 2, 1)]
    )


def test_reconciliation_counts_each_bronze_row_exactly_once(spark):
    bronze = create_bronze_df(
        spark,
        {},
        {"email": "nobody"},
        {"user_id": None},
        {"transaction_id": "T1", "received_at": NEXT_DAY},
        # The first T2 was rejected, so this row does not count as a resend.
        {"transaction_id": "T2", "received_at": NEXT_DAY},
    )
    assert to_multiset(audits.reconcile_layers(bronze)) == to_multiset(
        [(BASE_TIMESTAMP.date(), 3, 1, 1, 0, 1), (NEXT_DAY.date(), 2, 0, 0, 1, 1)]
    )


def test_column_profile_counts_null_empty_and_padded_values_separately(spark):
    cities = [None, None, None, "", " Ayr\t", "Rye", "Rye", "Ely", "Ely"]
    bronze = create_bronze_df(
        spark, *({"city": city, "phone": None} for city in cities)
    )
    assert to_multiset(audits.column_profile(bronze, ["city", "phone"])) == to_multiset(
        [("city", 3, 1, 1, 4, 5, "Ely", 2), ("phone", 9, 0, 0, 0, None, None, 0)]
    )


def test_late_arrival_buckets_include_upper_bound(spark):
    # All rows are received at 2024-05-01 12:00.
    dates = [
        "2024-05-01T12:00:01",
        "2024-05-01T12:00:00",
        "2024-05-01T11:00:00",
        "2024-05-01T10:59:59",
        "2024-04-30T12:00:00",
        "2024-04-30T11:59:59",
        "2024-03-01T00:00:00",
    ]
    silver = create_silver_df(
        spark, *({"transaction_date": timestamp} for timestamp in dates)
    )
    assert to_multiset(audits.late_arrivals(silver)) == to_multiset(
        [(date(2024, 5, 1), 1, 2, 2, 2, datetime(2024, 3, 1), 2)]
    )


def test_category_counts_include_categories_without_matches(spark):
    counts = keyword_reports.category_counts(
        create_silver_df(spark, *TEXT_OVERRIDES), TAXONOMY
    )
    assert to_multiset(counts) == to_multiset(
        [("drinks", 3, 2, 4, 3), ("culture", 1, 1, 1, 0), ("travel", 0, 0, 0, 0)]
    )


def test_top_categories_per_file_ranks_by_distinct_texts_then_name(spark):
    ranked = keyword_reports.top_categories_per_file(
        create_silver_df(spark, *TEXT_OVERRIDES), TAXONOMY, size=1
    )
    assert to_multiset(ranked) == to_multiset(
        [("a.parquet", 1, "drinks", 2), ("b.parquet", 1, "culture", 1)]
    )


def test_keyword_hit_audit_reports_unused_keywords_and_substring_matches(spark):
    hits = keyword_reports.keyword_hit_audit(
        create_bronze_df(spark, *TEXT_OVERRIDES), TAXONOMY
    )
    assert to_multiset(hits) == to_multiset(
        [
            ("drinks", "coffee", 3, 3, 3, 2),
            ("drinks", "tea", 2, 2, 2, 1),
            ("culture", "art", 2, 1, 1, 2),
            ("travel", "hotel", 0, 0, 0, 0),
        ]
    )


def test_transaction_with_labelled_resend_is_not_counted_as_uncategorized(spark):
    silver = create_silver_df(
        spark,
        {"merchant": "Depot", "description": "nails"},
        {"merchant": "Depot", "description": "glue"},
        {"merchant": "Depot", "description": "rope"},
        {"merchant": "Kiosk", "description": "coffee", "transaction_id": "T1"},
        {"merchant": "Barber", "description": "trim"},
        {"merchant": None, "description": "trim"},
    )
    assert to_multiset(
        keyword_reports.uncategorized_merchants(silver, TAXONOMY)
    ) == to_multiset([(1, "Depot", 3, 2, "glue"), (2, "Barber", 1, 1, "trim")])
