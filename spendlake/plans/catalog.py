"""Registry of built-in jobs and stored-warehouse reports, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spendlake.operators import audits, spend
from spendlake.operators.star import Star
from spendlake.plans import (
    cleaning,
    embeddings,
    ingest,
    keywords,
    learning,
    migration,
    quality,
    reports,
    streams,
    warehouse,
)

_MODULES = (
    ingest,
    cleaning,
    warehouse,
    migration,
    keywords,
    embeddings,
    learning,
    quality,
    reports,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

STAR_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    report.__name__: report
    for report in (
        spend.spend_by_category,
        spend.allocated_category_spend,
        spend.calendar_spend_rollup,
        spend.payment_mix_cube,
        spend.weekday_hour_activity,
        spend.top_merchants_per_category,
        spend.rolling_category_spend,
        spend.category_affinity,
        spend.user_monthly_statement,
        spend.cohort_retention,
        audits.key_violations,
        audits.orphan_keys,
    )
}
