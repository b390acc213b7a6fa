"""Deterministic surrogate keys for dimensions, computed without a lookup or sequence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.schemas import PAYMENT_ATTRIBUTES

# Existing warehouses depend on this key format: the null placeholder and the MD5 prefix length.
NULL_PLACEHOLDER = "None"
KEY_HEX_DIGITS = 12


def surrogate_key(*columns: Column | str) -> Column:
    """Return the first 48 bits of the MD5 of the columns, concatenated without a separator.

    Different values can collide, such as ``("ab", "c")`` and ``("a", "bc")``.
    Use :func:`spendlake.operators.audits.key_collisions` to detect this.
    """
    placeholder = F.lit(NULL_PLACEHOLDER)
    digest = F.md5(F.concat(*(F.coalesce(column, placeholder) for column in columns)))
    key = F.conv(F.substring(digest, 1, KEY_HEX_DIGITS), 16, 10).cast("bigint")
    # The key is never null. Marking it non-nullable stops joins from rehashing for a null check.
    return F.coalesce(key, F.lit(0))


def payment_key() -> Column:
    """Compute the ``dim_payment`` surrogate key for a transaction row."""
    return surrogate_key(*PAYMENT_ATTRIBUTES.values())


def category_key() -> Column:
    """Compute the ``dim_category`` surrogate key from ``category_type`` and ``merchant``."""
    return surrogate_key("category_type", "merchant")
