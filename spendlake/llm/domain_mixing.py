"""Resample a corpus to target domain weights, given soft domain assignments.

A document of ``n`` tokens sampled at rate ``r`` contributes an expected ``r n p`` tokens to a
domain in which it has posterior ``p``. Projected gradient descent finds the rates that minimize
the squared error between the domains' token totals and their targets. Errors are normalized by
each domain's available tokens and rates are weighted by document length, so a step size of 1 is
stable.

Only built-in DataFrame functions are used. Each step runs one aggregation over all documents and
collects only one total per domain to the driver.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.corpus import deduplicate_by_id, other_columns
from spendlake.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 10
_RANDOM_BITS = 53


def fit_rates(
    memberships_df: DataFrame,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 5e-4,
    max_steps: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Add a sampling ``rate`` and ``copies`` to rows of ``doc_id``, ``n_tokens`` and ``posteriors``.

    A domain's target is its share of ``weights`` times ``token_budget``. The default budget uses
    the highest-weighted domain exactly once. Rates start at 1 and are clipped to between 0 and
    ``max_rate``, so infeasible targets are only approximated. Iteration stops when no total changes
    by more than ``tolerance`` times the total available tokens. ``copies`` is the rate
    stochastically rounded with a hash of the id and ``seed``, so task retries are deterministic.

    Null token counts and posteriors are treated as 0, and domains with no documents are ignored.
    Rows are not deduplicated, other columns are dropped, and empty input returns no rows.
    """
    if min(weights.values(), default=0) < 0 or sum(weights.values()) <= 0:
        raise ValueError("weights must not be negative, nor all zero")
    df = memberships_df.select("doc_id", "n_tokens", "posteriors")
    df = materialize(df.withColumn("rate", F.lit(1.0)), "memberships")
    available_tokens = totals = _expected_tokens(df, weights)
    nonempty_domains = [domain for domain in weights if available_tokens[domain] > 0]
    tokens_per_weight = _tokens_per_weight(weights, available_tokens, token_budget)

    for step in range(1, max_steps + 1):
        rate = F.col("rate")
        for domain in nonempty_domains:
            residual = weights[domain] * tokens_per_weight - totals[domain]
            rate += _posterior(domain) * (residual / available_tokens[domain])
        df = df.withColumn(
            "rate", F.least(F.greatest(rate, F.lit(0.0)), F.lit(max_rate))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            df = materialize(df, "rates")
        previous_totals, totals = totals, _expected_tokens(df, weights)
        max_delta = max(
            abs(totals[domain] - previous_totals[domain]) for domain in weights
        )
        if max_delta <= tolerance * sum(available_tokens.values()):
            break

    random_bits = F.shiftrightunsigned(
        F.xxhash64("doc_id", F.lit(seed)), 64 - _RANDOM_BITS
    )
    df = df.withColumn("rate", F.round("rate", 6))
    return df.withColumn(
        "copies", F.floor(F.col("rate") + random_bits / 2.0**_RANDOM_BITS)
    )


def resample(docs_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times, as set by :func:`fit_rates`, keeping all columns."""
    packed_df = deduplicate_by_id(docs_df).select(
        "doc_id", F.struct(*other_columns(docs_df, ())).alias("row")
    )
    joined_df = packed_df.join(rates_df.select("doc_id", "copies"), "doc_id")
    return joined_df.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def _posterior(domain: str) -> Column:
    return F.coalesce(F.try_element_at("posteriors", F.lit(domain)), F.lit(0.0))


def _expected_tokens(df: DataFrame, weights: Mapping[str, float]) -> dict[str, float]:
    sampled_tokens = F.col("rate") * F.col("n_tokens")
    totals = df.agg(
        *(F.sum(sampled_tokens * _posterior(domain)) for domain in weights)
    ).first()
    return {domain: total or 0.0 for domain, total in zip(weights, totals)}


def _tokens_per_weight(
    weights: Mapping[str, float],
    available_tokens: Mapping[str, float],
    token_budget: float | None,
) -> float:
    if token_budget is not None:
        return token_budget / sum(weights.values())
    top_domain = max(weights, key=weights.get)
    return available_tokens[top_domain] / weights[top_domain]
