"""Tests that run jobs on a small synthetic dataset and check hand-computed results."""

import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from spendlake.plans.catalog import JOBS
from spendlake.schemas import TAXONOMY
from spendlake.sources.tables import INPUT_TABLES, create_small_table, table_path
from tests.support import (
    VALID_RECORD,
    to_multiset,
    create_bronze_df,
    create_messages_df,
    get_physical_plan,
)

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
FOREIGN_TRANSACTION_OVERRIDES = {
    "user_id": "U2",
    "country": "Farland",
    "merchant": "Inn",
    "currency": "EUR",
}

BRONZE_ROWS = [
    # T1 is classified as drinks. Its duplicate adds the travel category but does not change the amount.
    {"amount": "10.01"},
    {"transaction_id": "T1", "amount": "99", "description": "hotel", "merchant": "Inn"},
    # T3 is a double charge of T1, one minute later.
    {"amount": "10.01", "transaction_date": "2024-05-01T12:00:00"},
    {
        "amount": "4",
        "description": "nails",
        "transaction_date": "2024-06-02",
        "city": "Newtown",
    },
    {**FOREIGN_TRANSACTION_OVERRIDES, "amount": "50", "description": "hotel"},
    # Rejected during cleaning because the amount is negative.
    {"amount": "-1"},
]
MESSAGES = [
    {"transaction_id": "key", "transaction_date": "2024-06-01", "city": "Too Early"},
    {"transaction_id": "", **FOREIGN_TRANSACTION_OVERRIDES, "phone": None},
    {"transaction_id": "T9", "user_id": "U3"},
]


def _make_basis_vector(index):
    return [float(i == index) for i in range(64)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("examples"))
    categories = [
        ["travel", 0, ["hotel"], _make_basis_vector(0)],
        ["drinks", 1, ["coffee"], _make_basis_vector(1)],
    ]
    vectors = [
        [1, "nails", "Blue Cafe", _make_basis_vector(1)],
        [2, "hotel", "Inn", [1.0]],
    ]
    tables = {
        "bronze_transactions": create_bronze_df(spark, *BRONZE_ROWS),
        "topic_messages": create_messages_df(
            spark, [json.dumps(VALID_RECORD | overrides) for overrides in MESSAGES]
        ),
        "taxonomy": create_small_table(
            spark, categories, TAXONOMY | {"prototype": "array<float>"}
        ),
        "taxonomy_next": create_small_table(
            spark, [["out", 0, ["coffee", "nails"]]], TAXONOMY
        ),
        "text_vectors": create_small_table(
            spark, vectors, INPUT_TABLES["text_vectors"]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))
    return lambda name: JOBS[name](spark, folder)


EXPECTED_RESULTS = {
    "spend_by_category": (
        "category_type currency transactions users spend",
        ("drinks", "USD", 2, 1, Decimal("20.02")),
        ("travel", "USD", 1, 1, Decimal("10.01")),
        ("travel", "EUR", 1, 1, 50),
    ),
    "allocated_category_spend": (
        "month_start currency category_type transactions allocated_spend",
        (MAY, "USD", "drinks", 2, Decimal("15.02")),
        (MAY, "USD", "travel", 1, 5),
        (MAY, "EUR", "travel", 1, 50),
        (JUNE, "USD", "other", 1, 4),
    ),
    "top_merchants_per_category": (
        "category_type currency merchant_rank merchant transactions",
        ("drinks", "USD", 1, "Blue Cafe", 2),
        ("travel", "USD", 1, "Inn", 1),
        ("travel", "EUR", 1, "Inn", 1),
    ),
    "user_monthly_statement": (
        "user_id month_start spend spend_change spend_to_date",
        ("U1", MAY, *[Decimal("20.02")] * 3),
        ("U1", JUNE, 4, Decimal("-16.02"), Decimal("24.02")),
        ("U2", MAY, 50, 50, 50),
    ),
    "category_affinity": (
        "category_a category_b baskets_both baskets_a baskets_b lift",
        # There are only two baskets because June's single fact row has no category.
        ("drinks", "travel", 1, 1, 2, 1.0),
    ),
    "cohort_retention": (
        "cohort_month months_since retention",
        (MAY, 0, 1.0),
        (MAY, 1, 0.5),
    ),
    "double_charges": ("transaction_id previous_id", ("T3", "T1")),
    "classify_with_fallback": (
        "arrival_seq method labels",
        *((arrival_seq, "keyword", ["drinks"]) for arrival_seq in (1, 3, 6)),
        *((arrival_seq, "keyword", ["travel"]) for arrival_seq in (2, 5)),
        (4, "embedding", ["drinks"]),
    ),
    "vector_store_gaps": (
        "description merchant affected_rows problem",
        ("Coffee", "Blue Cafe", 3, "missing"),
        ("hotel", "Inn", 2, "unusable"),
    ),
    "taxonomy_change_impact": (
        "old_category new_category currency transactions spend",
        ("drinks", "out", "USD", 2, Decimal("20.02")),
        ("other", "out", "USD", 1, 4),
        ("travel", "other", "EUR", 1, 50),
    ),
    "miskeyed_messages": ("msg_offset transaction_id problem", (2, "T9", "wrong_key")),
    "upsert_user_latest": (
        "user_id city phone_number as_of action",
        ("U1", "Newtown", VALID_RECORD["phone"], datetime(2024, 6, 2), "unchanged"),
        ("U2", "Testville", None, datetime(2024, 5, 1, 11, 59), "updated"),
        (
            "U3",
            "Testville",
            VALID_RECORD["phone"],
            datetime(2024, 5, 1, 11, 59),
            "inserted",
        ),
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(run, name):
    columns, *expected_rows = EXPECTED_RESULTS[name]
    assert to_multiset(run(name).select(*columns.split())) == to_multiset(expected_rows)


@pytest.mark.parametrize(
    "name",
    [
        "spend_by_category",
        "allocated_category_spend",
        "top_merchants_per_category",
        "rolling_category_spend",
        "payment_mix_cube",
        "user_monthly_statement",
    ],
)
def test_report_parses_bronze_once_and_avoids_dimension_key_shuffle(
    run, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    report_df = run(name)
    assert not re.search(
        r"hashpartitioning\((payment|category)_id", get_physical_plan(report_df)
    )
    assert not [
        path for path in report_df.inputFiles() if "bronze_transactions" in path
    ]
