"""Approximate aggregates from bounded-size sketches, where exact results need a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.text import labels_or_other
from spendlake.operators.star import Classifier, deduplicate_transactions

SKETCH_SIZE_LOG2 = 14
"""Log2 of the user hashes a sketch retains: exact up to that size, about 0.8% error above it."""

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_user_sketches(
    loadable: DataFrame, classifier: Classifier
) -> DataFrame:
    """Return the ``row_count`` and a mergeable theta sketch of users per category and month."""
    labeled = classifier.label(loadable).select(
        F.explode(labels_or_other()).alias("category"),
        F.expr("left(string(to_date(transaction_date)), 7) AS period"),
        # Hash first because sketches ignore the empty string, which is a valid ID here.
        F.xxhash64("user_id").alias("user"),
    )
    return labeled.groupBy("category", "period").agg(
        F.expr("count(*) AS row_count"),
        F.theta_sketch_agg("user", SKETCH_SIZE_LOG2).alias("users"),
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per category, by month and overall (period ``all``).

    Reads only the sketches, which may come from multiple loads.
    """
    periods = sketches.withColumn("period", F.expr("explode(array(period, 'all'))"))
    approx_users = F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_SIZE_LOG2))
    return periods.groupBy("category", "period").agg(
        F.expr("sum(row_count) AS row_count"), approx_users.alias("approx_users")
    )


def compute_amount_quantiles(loadable: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute the min, max and approximate quantiles of amounts per currency and payment method.

    Each quantile is an observed amount, with a relative rank error of about ``1 / accuracy``.
    """
    group_cols = ["currency", "payment_method"]
    estimates = F.percentile_approx(
        "transaction_amount", list(QUANTILES.values()), accuracy
    )
    return (
        deduplicate_transactions(loadable, *group_cols, "transaction_amount")
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("min(transaction_amount) AS smallest"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.expr("max(transaction_amount) AS largest"),
        )
    )
