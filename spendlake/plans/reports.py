"""Jobs that report on spend and user activity.

These derive the gold tables they need from bronze. If a warehouse is already persisted, pass its
star schema to the same operators instead, as the ``report`` command does.
"""

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import charges, sketches, spend, users
from spendlake.plans.inputs import Inputs, write_result


def spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report transactions, users and spend for each category and currency."""
    return spend.spend_by_category(Inputs(spark, tables_dir).category_star)


def allocated_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocate each transaction across its categories so monthly totals reconcile to the cent."""
    return spend.allocated_category_spend(Inputs(spark, tables_dir).category_star)


def calendar_spend_rollup(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up spend by day, month, quarter and year, and write it as a gold table."""
    rollup_df = spend.calendar_spend_rollup(Inputs(spark, tables_dir).payment_star)
    return write_result(rollup_df, "calendar_spend", output)


def payment_mix_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate spend by every combination of country, payment type and payment method."""
    return spend.payment_mix_cube(Inputs(spark, tables_dir).payment_star)


def weekday_hour_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report transaction volume and the peak minute for each weekday and hour."""
    return spend.weekday_hour_activity(Inputs(spark, tables_dir).star)


def top_merchants_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the ten merchants with the highest spend in each category and currency."""
    return spend.top_merchants_per_category(Inputs(spark, tables_dir).category_star)


def rolling_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily spend per category with rolling 7-day and 30-day totals."""
    return spend.rolling_category_spend(Inputs(spark, tables_dir).category_star)


def category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for category pairs across user-month baskets."""
    return spend.category_affinity(Inputs(spark, tables_dir).category_star)


def user_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a monthly statement for each user and currency."""
    return spend.user_monthly_statement(Inputs(spark, tables_dir).payment_star)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly user retention, with cohorts defined by first transaction month."""
    return spend.cohort_retention(Inputs(spark, tables_dir).star)


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect monthly subscriptions and bills from the intervals between charges."""
    return charges.recurring_payments(Inputs(spark, tables_dir).loadable)


def double_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find likely double charges, which deduplication misses because their ids differ."""
    return charges.double_charges(Inputs(spark, tables_dir).loadable)


def user_history(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's address and contact history as an SCD Type 2 table."""
    return write_result(
        users.user_history(Inputs(spark, tables_dir).loadable), "user_history", output
    )


def linked_user_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group user ids into households or duplicate accounts through shared emails and phones."""
    return users.link_user_accounts(Inputs(spark, tables_dir).loadable)


def approx_active_users(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct active users per category, monthly and overall, from stored sketches."""
    inputs = Inputs(spark, tables_dir)
    monthly_sketches_df = sketches.build_monthly_user_sketches(
        inputs.loadable, inputs.classifier
    )
    return sketches.active_users(
        write_result(monthly_sketches_df, "user_sketches", output)
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts by currency and payment method."""
    return sketches.compute_amount_quantiles(Inputs(spark, tables_dir).loadable)
