"""Validation rules for promoting rows from bronze to silver, and from silver to the warehouse.

Every bronze row is *rejected*, *quarantined* or *loadable*; the last two make up the silver layer.
These transformations require no shuffle and also support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.parsing import parse_amount, parse_timestamp
from spendlake.operators.keyed import with_columns_evaluated_once
from spendlake.schemas import TRANSACTION_FIELDS, require_columns

# Maps rejection reasons to predicates on with_parsed_values output. They never evaluate to null.
REJECT_RULES = {
    "bad_email": "email IS NULL OR NOT contains(email, '@')",
    "bad_amount": "parsed_amount IS NULL",
    "amount_not_positive": "parsed_amount IS NOT NULL AND parsed_amount <= 0",
    "bad_date": "parsed_date IS NULL",
}
IS_REJECTED = " OR ".join(f"({condition})" for condition in REJECT_RULES.values())

# The smallest amount that overflows the fact table's decimal(18,2).
AMOUNT_LIMIT = 1e16


def with_parsed_values(bronze: DataFrame) -> DataFrame:
    """Add ``parsed_amount`` and ``parsed_date``, each null where parsing fails."""
    require_columns(bronze.columns, TRANSACTION_FIELDS, "bronze")
    return with_columns_evaluated_once(
        bronze,
        parsed_amount=parse_amount(F.col("amount")),
        parsed_date=parse_timestamp(F.col("transaction_date")),
    )


def clean_transactions(bronze: DataFrame) -> DataFrame:
    """Return silver rows: those with an email containing ``@``, a positive amount and a valid date.

    Amount and date are converted to their target types. Nothing is trimmed or deduplicated, and
    extra columns pass through unchanged.
    """
    parsed_columns = {"amount": "parsed_amount", "transaction_date": "parsed_date"}
    accepted = with_parsed_values(bronze).filter(f"NOT ({IS_REJECTED})")
    return accepted.selectExpr(
        *(f"`{parsed_columns.get(c, c)}` AS `{c}`" for c in bronze.columns)
    )


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the original bronze rows that fail validation, with all rejection ``reasons``."""
    reason_exprs = ", ".join(
        f"IF({rule}, '{reason}', NULL)" for reason, rule in REJECT_RULES.items()
    )
    rejected = with_parsed_values(bronze).filter(IS_REJECTED)
    return rejected.select(
        *bronze.columns, F.expr(f"array_compact(array({reason_exprs})) AS reasons")
    )


def quarantine_reason(amount_column: str = "amount") -> Column:
    """Return the first fact table constraint that a silver row violates, or null if none."""
    return F.expr(f"""
        CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
             WHEN user_id IS NULL THEN 'null_user_id'
             WHEN isnan({amount_column}) OR {amount_column} = double('inf') THEN 'amount_not_finite'
             WHEN {amount_column} >= {AMOUNT_LIMIT} THEN 'amount_too_large'
        END""")


def quarantined_rows(silver: DataFrame) -> DataFrame:
    """Return the full silver rows that violate fact table constraints, with their ``reason``."""
    return silver.withColumn("reason", quarantine_reason()).filter("reason IS NOT NULL")


def get_loadable_rows(silver: DataFrame) -> DataFrame:
    """Return silver rows that can be loaded into the warehouse, including resent transactions."""
    return silver.filter(quarantine_reason().isNull())
