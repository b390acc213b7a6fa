"""Detect recurring and duplicate charges with the same user, merchant, currency and amount."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.ordered import BlockWindow, Lag
from spendlake.operators.star import deduplicate_transactions

CHARGE_KEY = ("user_id", "merchant", "currency", "transaction_amount")


def _deduplicate_charges(loadable: DataFrame) -> DataFrame:
    """Keep the first row per transaction id, then drop rows missing a merchant or currency."""
    deduplicated = deduplicate_transactions(loadable, *CHARGE_KEY, "transaction_date")
    return deduplicated.filter("merchant != '' AND currency != ''")


def recurring_payments(
    loadable: DataFrame, min_payments: int = 3, gap_days: tuple[int, int] = (27, 33)
) -> DataFrame:
    """Find identical charges that consistently recur monthly, regardless of their description.

    Charges are pre-aggregated by day, so each window partition has at most one row per calendar
    day. Two charges on the same day disqualify the series.
    """
    daily_counts = (
        _deduplicate_charges(loadable)
        .groupBy(*CHARGE_KEY, F.to_date("transaction_date").alias("day"))
        .agg(F.expr("count(*) AS charges"))
    )
    gap = F.datediff(
        "day", F.lag("day").over(Window.partitionBy(*CHARGE_KEY).orderBy("day"))
    )
    is_on_time = (F.col("charges") == 1) & (gap.isNull() | gap.between(*gap_days))
    return (
        daily_counts.withColumn("is_on_time", is_on_time)
        .groupBy(*CHARGE_KEY)
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("every(is_on_time) AS is_regular"),
        )
        .filter(F.col("is_regular") & (F.col("payments") >= min_payments))
        .drop("is_regular")
    )


def double_charges(
    loadable: DataFrame, max_gap: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Find charges that follow an identical charge with a different id within ``max_gap``.

    Each row includes the previous charge's id and date.
    """
    charge_window = BlockWindow(
        key=CHARGE_KEY, order=["transaction_date", "arrival_seq"]
    )
    charges = charge_window.apply(
        charge_window.split(_deduplicate_charges(loadable)),
        previous_id=Lag(F.col("transaction_id")),
        previous_date=Lag(F.col("transaction_date")),
    )
    return charges.filter(
        F.expr("transaction_date - previous_date") <= F.lit(max_gap)
    ).select(
        "transaction_id",
        *CHARGE_KEY,
        "transaction_date",
        "previous_id",
        "previous_date"
    )
