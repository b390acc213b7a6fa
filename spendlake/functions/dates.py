"""Date and time expressions for timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone and
shift times that fall in a daylight-saving gap, so this module avoids them.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(timestamp: Column | str) -> Column:
    """Encode a timestamp as a ``yyyyMMddHHmm`` integer key, dropping the seconds."""
    day_key = (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )
    return (
        day_key.cast("bigint") * 10_000 + F.hour(timestamp) * 100 + F.minute(timestamp)
    )


def _extract_digits(number: Column, divisor: int, modulus: int) -> Column:
    return (F.floor(number / divisor) % modulus).cast("int")


def date_from_key(date_id: Column) -> Column:
    """Convert a date key to a calendar date."""
    return F.make_date(
        _extract_digits(date_id, 10**8, 10_000),
        _extract_digits(date_id, 10**6, 100),
        _extract_digits(date_id, 10**4, 100),
    )


def month_from_key(date_id: Column) -> Column:
    """Return the first day of the month for a date key."""
    return F.trunc(date_from_key(date_id), "month")


def weekday_name(date: Column | str) -> Column:
    """Return the full English weekday name, regardless of locale."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date))


def date_parts(date_id: Column) -> dict[str, Column]:
    """Return the calendar attributes of a date key, keyed by column name."""
    date = date_from_key(date_id)
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "weekday": weekday_name(date),
        "day": F.dayofmonth(date),
        "hour": _extract_digits(date_id, 100, 100),
        "minute": _extract_digits(date_id, 1, 100),
    }


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = F.to_date(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz`` literal, stable across task retries."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
