"""Strict parsing of amount and date strings from source systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.schemas import MONEY, MONEY_TOTAL

_NUMBER = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_AMOUNT = rf"\A *+[+-]?(?:{_NUMBER}|(?i:nan|inf|infinity)) *+\z"

_DATE = r"(?!0000)\d{4}(?:-\d\d-|/\d\d/)\d\d"
_MINUTES = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_LOCAL_TIMESTAMP = (
    rf"\A *+({_DATE}(?:{_MINUTES}{_SECONDS}(?={_ZONE}? *+\z)|(?:{_MINUTES})?(?= *+\z)))"
)
_PLAIN_ISO = r"\A[12]\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"


def parse_amount(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity as a double. Return null for other input.

    The regex rejects formats that a plain cast would accept, such as ``5d`` or hex floats.
    """
    # A signed NaN is the only input that matches the regex but fails the cast.
    return F.when(
        text.rlike(_AMOUNT), F.coalesce(text.try_cast("double"), F.lit(float("nan")))
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a full date with an optional time as ``timestamp_ntz``. Return null for other input.

    Dates must be ``yyyy-MM-dd`` or ``yyyy/MM/dd``. A ``Z`` or an offset after the seconds is
    ignored, so the source's local time is preserved regardless of the session time zone.
    """
    local_time = F.replace(
        F.regexp_extract(text, _LOCAL_TIMESTAMP, 1), F.lit("/"), F.lit("-")
    )
    # Nearly all sources send plain ISO, which needs no normalization, and failed casts are slow.
    normalized = F.when(text.rlike(_PLAIN_ISO), text).when(
        text.rlike(_LOCAL_TIMESTAMP), local_time
    )
    return normalized.try_cast("timestamp_ntz")


def to_money(amount: Column) -> Column:
    """Round the amount's shortest decimal form half up to cents. Return null on overflow."""
    return amount.try_cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly and cast the result to the shared ``MONEY_TOTAL`` type."""
    return F.sum(amount).cast(MONEY_TOTAL)
