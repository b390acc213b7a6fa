"""Tests that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from spendlake.classify.keywords import KeywordClassifier
from spendlake.operators.sketches import active_users, build_monthly_user_sketches
from spendlake.plans import reports
from spendlake.plans.reports_sql import EXACT_ACTIVE_USERS, SORTED_AMOUNTS
from tests.support import column, run_sql


def test_approx_active_users_is_close_to_exact_counts(spark, data_dir):
    folder = data_dir / "sf0.01"
    exact = sorted(run_sql(folder, EXACT_ACTIVE_USERS).fetchall())
    estimated = sorted(reports.approx_active_users(spark, str(folder)).collect())

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_high_cardinality_sketches_stay_accurate_and_ignore_duplicates(spark):
    df = spark.range(120_000).selectExpr(
        "string(id % 100000) AS user_id",
        "make_timestamp_ntz(2024, 1 + int(id >= 60000), 1, 0, 0, 0) AS transaction_date",
        "'' AS description",
        "'' AS merchant",
    )

    def estimate_users(loadable_df):
        sketches_df = build_monthly_user_sketches(loadable_df, KeywordClassifier())
        return column(active_users(sketches_df), "approx_users", "period")

    baseline = estimate_users(df)
    assert baseline == pytest.approx([60_000, 60_000, 100_000], rel=0.05)
    assert (
        estimate_users(df.union(df.sample(fraction=0.5, seed=1)).repartition(3))
        == baseline
    )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    folder = data_dir / "sf0.1"
    amounts_by_group = {
        row[:2]: row[2] for row in run_sql(folder, SORTED_AMOUNTS).fetchall()
    }
    groups = reports.approx_amount_quantiles(spark, str(folder)).collect()

    assert {row[:2] for row in groups} == amounts_by_group.keys()
    for row in groups:
        amounts = amounts_by_group[row[:2]]
        size = len(amounts)
        tolerance = 0.005 * len(amounts) + 1
        assert (row.transactions, row.smallest, row.largest) == (
            size,
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * size <= max_rank + tolerance
