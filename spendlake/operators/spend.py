"""Spend reports on the star schema.

Amounts are summed as decimals and never across currencies. Windows run on aggregates rather
than fact rows, so their partition sizes are bounded by the calendar or the taxonomy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.dates import (
    WEEKDAYS,
    date_parts,
    date_from_key,
    month_from_key,
)
from spendlake.functions.parsing import money_sum
from spendlake.functions.text import labels_or_other
from spendlake.operators.keyed import join_dimension, lookup_join, top_n_per_group
from spendlake.operators.star import Star, join_bridge_categories
from spendlake.schemas import FACT, MONEY_TOTAL
from spendlake.sources.scratch import materialize
from spendlake.sources.tables import create_small_table


def _with_payment(df: DataFrame, star: Star) -> DataFrame:
    """Join the payment dimension, renaming ``payment_currency`` to ``currency``.

    Call this after any join on transaction ID, so that join can reuse the facts' partitioning.
    """
    payments = star["dim_payment"].withColumnRenamed("payment_currency", "currency")
    return join_dimension(df, payments, ["payment_id"])


def _with_categories(facts: DataFrame, star: Star, how: str = "inner") -> DataFrame:
    """Add each fact's sorted, distinct ``categories``. The taxonomy keeps this array small."""
    categories = (
        join_bridge_categories(star)
        .groupBy("transaction_id")
        .agg(F.expr("sort_array(collect_set(category_type)) AS categories"))
    )
    return facts.join(categories, "transaction_id", how)


def _facts_by_category(star: Star) -> DataFrame:
    """Return one row per fact and ``category_type``, even if multiple merchants link the two."""
    facts = _with_payment(_with_categories(star[FACT], star), star)
    return facts.withColumn("category_type", F.explode("categories"))


def spend_by_category(star: Star) -> DataFrame:
    """Aggregate transactions, distinct users and spend by category and currency.

    A fact with multiple categories is counted in full in each, so the totals are not additive.
    """
    return (
        _facts_by_category(star)
        .groupBy("category_type", "currency")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("count(DISTINCT user_id) AS users"),
            money_sum("transaction_amount").alias("spend"),
        )
    )


def allocated_category_spend(star: Star) -> DataFrame:
    """Allocate monthly spend by category and currency, reconciling with the facts to the cent.

    Each amount is split evenly across its categories, with remainder cents assigned in category
    name order. Uncategorized facts are allocated to ``other``.
    """
    facts = _with_payment(_with_categories(star[FACT], star, "left"), star).select(
        month_from_key(F.col("date_id")).alias("month_start"),
        "currency",
        labels_or_other("categories").alias("categories"),
        F.expr("bigint(transaction_amount * 100) AS cents"),
    )
    allocated_cents = (
        "cents DIV size(categories) + int(place < cents % size(categories))"
    )
    allocation = F.expr(f"CAST({allocated_cents} AS decimal(18,0)) * 0.01")
    return (
        facts.selectExpr("*", "posexplode(categories) AS (place, category_type)")
        .groupBy("month_start", "currency", "category_type")
        .agg(
            F.expr("count(*) AS transactions"),
            money_sum(allocation).alias("allocated_spend"),
        )
    )


def calendar_spend_rollup(star: Star) -> DataFrame:
    """Roll up totals per currency by day, month, quarter, year and all time."""
    daily_user_totals = (
        _with_payment(star[FACT], star)
        .groupBy("currency", "user_id", date_from_key(F.col("date_id")).alias("date"))
        .agg(F.expr("count(*) AS facts"), F.expr("sum(transaction_amount) AS amount"))
        .selectExpr(
            "*",
            "year(date) year",
            "quarter(date) quarter",
            "month(date) month",
            "day(date) day",
        )
    )
    levels = ["year", "quarter", "month", "day"]
    grouping_sets = [["currency", *levels[:depth]] for depth in range(len(levels) + 1)]
    totals = daily_user_totals.groupingSets(grouping_sets, "currency", *levels).agg(
        F.expr("sum(facts) AS transactions"),
        F.expr("count(DISTINCT user_id) AS users"),
        money_sum("amount").alias("spend"),
    )
    grain_cases = " ".join(
        f"WHEN {level} IS NOT NULL THEN '{level}'" for level in reversed(levels)
    )
    return totals.selectExpr(
        "currency",
        f"CASE {grain_cases} ELSE 'all' END AS grain",
        *levels,
        "transactions",
        "users",
        "spend",
    )


def payment_mix_cube(star: Star) -> DataFrame:
    """Build a spend cube per currency over user country, payment type and payment method.

    ``totalled`` is the grouping ID: a bitmask with 4, 2 and 1 set when the respective dimension
    is rolled up. It distinguishes subtotals from nulls in the data.
    """
    dimensions = ["country", "payment_type", "payment_method"]
    countries = star["dim_user"].select("user_id", "country")
    agg_exprs = [
        F.expr("sum(transactions) AS transactions"),
        money_sum("spend").alias("spend"),
        F.expr("max(largest) AS largest"),
    ]
    user_totals = _aggregate_spend(star[FACT], "user_id", "payment_id")
    base_totals = (
        _with_payment(lookup_join(user_totals, countries, ["user_id"]), star)
        .groupBy("currency", *dimensions)
        .agg(*agg_exprs)
    )
    grouping_sets = [
        [
            "currency",
            *(dim for bit, dim in zip((4, 2, 1), dimensions) if not grouping_id & bit),
        ]
        for grouping_id in range(8)
    ]
    cube = base_totals.groupingSets(grouping_sets, "currency", *dimensions).agg(
        F.grouping_id().cast("int").alias("totalled"), *agg_exprs
    )
    return cube.select(
        "currency", "totalled", *dimensions, "transactions", "spend", "largest"
    )


def weekday_hour_activity(star: Star) -> DataFrame:
    """Return transactions, distinct users and the peak minute for each of the week's 168 hours."""
    parts = date_parts(F.col("date_id"))
    group_cols = ["weekday", "hour"]
    facts = star[FACT].select(
        "date_id", "user_id", *(parts[name].alias(name) for name in group_cols)
    )
    # Grouping sets count each hour's facts by user and by minute in a single pass.
    counts = facts.groupingSets(
        [[*group_cols, "user_id"], [*group_cols, "date_id"]],
        *group_cols,
        "user_id",
        "date_id",
    ).agg(F.expr("count(*) AS facts"))
    minute_counts = counts.withColumn("facts", F.expr("IF(date_id IS NULL, 0, facts)"))
    hourly_stats = minute_counts.groupBy(*group_cols).agg(
        F.expr("sum(facts) AS transactions"),
        F.expr("count(user_id) AS users"),
        F.expr("min(struct(-facts, date_id)).date_id AS peak_date_id"),
        F.expr("max(facts) AS peak_transactions"),
    )
    hour_spine = create_small_table(
        facts.sparkSession,
        [[weekday, hour] for weekday in WEEKDAYS for hour in range(24)],
        {"weekday": "string", "hour": "int"},
    )
    return hour_spine.join(hourly_stats, group_cols, "left").fillna(
        0, ["transactions", "users", "peak_transactions"]
    )


def top_merchants_per_category(star: Star, size: int = 10) -> DataFrame:
    """Return the top ``size`` merchants by spend for each category and currency."""
    bridge = join_bridge_categories(star).filter("merchant IS NOT NULL")
    merchant_facts = _with_payment(
        lookup_join(bridge, star[FACT], ["transaction_id"]), star
    )
    group_cols = ["category_type", "currency"]
    merchant_totals = _aggregate_spend(merchant_facts, *group_cols, "merchant")
    order_by = [F.desc("spend"), "merchant"]
    ranked = top_n_per_group(
        merchant_totals, group_cols, order_by, size, "merchant_rank"
    )
    return ranked.select(
        *group_cols, "merchant_rank", "merchant", "transactions", "spend"
    )


def rolling_category_spend(star: Star, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Return daily spend by category and currency, with a rolling total for each span of days."""
    daily = (
        _facts_by_category(star)
        .groupBy(
            "category_type",
            "currency",
            date_from_key(F.col("date_id")).alias("spend_day"),
        )
        .agg(money_sum("transaction_amount").alias("spend"))
    )
    window = Window.partitionBy("category_type", "currency").orderBy(
        F.unix_date("spend_day")
    )
    rolling_totals = {
        f"spend_{span}d": F.sum("spend")
        .over(window.rangeBetween(1 - span, 0))
        .cast(MONEY_TOTAL)
        for span in spans
    }
    return daily.withColumns(rolling_totals)


def category_affinity(star: Star) -> DataFrame:
    """Compute co-occurrence and lift for category pairs, treating each user-month as a basket.

    ``lift`` exceeds 1 for pairs that co-occur more often than chance. To avoid exploding baskets
    into pairs, identical baskets are grouped and each category keeps one counter for every other.
    """
    facts = _with_categories(star[FACT], star)
    baskets = (
        facts.select("user_id", "date_id", F.explode("categories").alias("category"))
        .groupBy("user_id", month_from_key(F.col("date_id")))
        .agg(F.expr("sort_array(collect_set(category)) AS basket"))
    )
    basket_counts = materialize(
        baskets.groupBy("basket").agg(F.expr("count(*) AS copies")), "baskets"
    )
    items = basket_counts.selectExpr("*", "posexplode(basket) AS (place, category_a)")
    # Safe to collect: category names come from a taxonomy whose size is validated.
    total_baskets, categories = items.selectExpr(
        "coalesce(sum(IF(place = 0, copies, 0)), 0)",
        "sort_array(collect_set(category_a))",
    ).first()

    def count_cooccurrences(name: str) -> Column:
        pair_count = F.sum(F.when(F.array_contains("basket", name), F.col("copies")))
        return F.struct(
            F.lit(name).alias("category_b"), pair_count.alias("baskets_both")
        )

    cooccurrence_matrix = (
        items.groupBy("category_a")
        .agg(
            F.expr("sum(copies) AS baskets_a"),
            F.array(*(count_cooccurrences(name) for name in categories or [""])).alias(
                "shared"
            ),
        )
        .selectExpr("category_a", "baskets_a", "inline(shared)")
    )
    # Each matrix column's maximum is its diagonal entry, the category's own basket count.
    baskets_b = F.max("baskets_both").over(Window.partitionBy("category_b"))
    return (
        cooccurrence_matrix.withColumn("baskets_b", baskets_b)
        .filter("category_a < category_b AND baskets_both > 0")
        .selectExpr(
            "category_a",
            "category_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            f"baskets_both * {total_baskets}D / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def user_monthly_statement(star: Star) -> DataFrame:
    """Return totals by user, currency and month, with month-over-month change and spend to date."""
    facts = star[FACT].withColumn("month_start", month_from_key(F.col("date_id")))
    monthly = _aggregate_spend(
        _with_payment(facts, star), "user_id", "currency", "month_start"
    )
    with_user_name = monthly.join(star["dim_user"].select("user_id", "name"), "user_id")
    window = Window.partitionBy("user_id", "currency").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(window), 1) == F.col(
        "month_start"
    )
    previous_spend = F.when(is_consecutive, F.lag("spend").over(window)).otherwise(0)
    running_total = F.sum("spend").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_user_name.select(
        "user_id",
        "currency",
        "month_start",
        "name",
        "transactions",
        "spend",
        "largest",
        (F.col("spend") - previous_spend).cast(MONEY_TOTAL).alias("spend_change"),
        running_total.cast(MONEY_TOTAL).alias("spend_to_date"),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first transaction month."""
    user_months = (
        star[FACT]
        .select("user_id", month_from_key(F.col("date_id")).alias("month"))
        .distinct()
    )
    months_since = F.expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    return (
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.expr("count(*) AS active_users"))
        # Every user is active in their first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.expr("active_users / cohort_users"))
    )


def _aggregate_spend(facts: DataFrame, *group_cols: str) -> DataFrame:
    return facts.groupBy(*group_cols).agg(
        F.expr("count(*) AS transactions"),
        money_sum("transaction_amount").alias("spend"),
        F.expr("max(transaction_amount) AS largest"),
    )
