"""A ``let`` binding for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, which may reuse it or loop on it."""
    return F.transform(F.array(value), func)[0]
