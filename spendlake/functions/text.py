"""Column helpers for classifier input text and output labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "other"
"""Fallback category for unlabeled rows, for consumers that require a category."""

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def search_text(
    description: Column | str = "description", merchant: Column | str = "merchant"
) -> Column:
    """Join description and merchant with a space, then trim and lowercase. Never returns null."""
    return F.lower(F.btrim(F.concat_ws(" ", description, merchant), F.lit(WHITE_SPACE)))


def primary_category(labels: Column | str = "labels") -> Column:
    """Return the first label, or ``other`` if there is none."""
    return F.coalesce(F.get(labels, 0), F.lit(OTHER))


def labels_or_other(labels: str = "labels") -> Column:
    """Return the labels, or ``[other]`` if the array is empty or null."""
    return F.when(F.size(labels) > 0, F.col(labels)).otherwise(F.lit([OTHER]))
