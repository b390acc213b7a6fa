"""A naive Bayes domain classifier for documents, using only built-in DataFrame functions.

A text's *terms* are its distinct words plus a synthetic term encoding its lexical diversity. The
vocabulary is limited to discriminative terms, each far more common in one domain than in any other.
Scores account for both the terms present and, through the text's length, those absent.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.corpus import deduplicate_by_id, select_texts
from spendlake.llm.sampling import stratified_sample
from spendlake.operators.keyed import with_columns_evaluated_once
from spendlake.sources.scratch import materialize, staged

_SMOOTHING = 0.05
_MIN_G_STATISTIC = 12
_MIN_RATE_RATIO = 4
_DIVERSITY_STEPS = 8


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model: each domain's prior, total term rate and per-term ``log_rates``."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    total_rates: tuple[float, ...]
    telling_terms: DataFrame

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        expected_shares: Mapping[str, float],
        documents_per_domain: int = 1000,
        max_terms: int = 2000,
    ) -> Self:
        """Train on a sample of at most ``documents_per_domain`` labelled documents per domain.

        ``labels_df`` has ``doc_id`` and ``domain``; rows with a null or a domain not in
        ``expected_shares`` are ignored. The shares act as pseudocounts worth one labelled document,
        so the posteriors fall back to them when there is no training data.
        """
        domains = tuple(expected_shares)
        texts_df = deduplicate_by_id(select_texts(docs_df))
        valid_labels_df = labels_df.select("doc_id", "domain").filter(
            F.col("domain").isin(*domains)
        )
        valid_labels_df = valid_labels_df.distinct().join(
            texts_df.select("doc_id"), "doc_id"
        )
        doc_counts = dict(valid_labels_df.groupBy("domain").count().collect())
        priors = tuple(
            doc_counts.get(name, 0) + share for name, share in expected_shares.items()
        )

        hashed_df = valid_labels_df.withColumn("draw", F.xxhash64("doc_id"))
        sampled_df = stratified_sample(
            hashed_df, "domain", doc_counts, documents_per_domain
        )
        train_df = (
            texts_df.join(F.broadcast(sampled_df), "doc_id")
            .select("domain", "text")
            .distinct()
        )
        with staged(_with_terms(train_df).select("domain", "terms"), "sample") as (
            features_df,
            _,
        ):
            terms_df = materialize(
                _select_discriminative_terms(features_df, domains, max_terms),
                "domain-terms",
            )
        rate_sums = (F.sum(F.exp(F.col("log_rates")[i])) for i in range(len(domains)))
        return cls(
            domains,
            priors,
            tuple(rate or 0.0 for rate in terms_df.agg(*rate_sums).first()),
            terms_df,
        )

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` (word count) and ``posteriors`` (domain to probability).

        Null or empty texts get zero tokens and the prior probabilities. Rows with a null id are
        dropped, and duplicate ids keep the row with the greatest text.
        """
        domain_indices = range(len(self.domains))
        log_rate_sums = F.array(*(F.sum(F.col("log_rates")[i]) for i in domain_indices))
        scored_df = (
            _with_terms(deduplicate_by_id(select_texts(docs_df)))
            .select(
                "doc_id", "n_tokens", "n_terms", F.explode_outer("terms").alias("term")
            )
            .join(F.broadcast(self.telling_terms), "term", "left")
            .groupBy("doc_id", "n_tokens", "n_terms")
            .agg(log_rate_sums.alias("log_rates"))
        )
        scored_df = with_columns_evaluated_once(
            scored_df, logits=F.array(*map(self._logit, domain_indices))
        )
        exp_logits = [
            F.exp(F.col("logits")[i] - F.array_max("logits")) for i in domain_indices
        ]
        probabilities = F.array(
            *(exp_logit / sum(exp_logits) for exp_logit in exp_logits)
        )
        posteriors = F.map_from_arrays(F.lit(list(self.domains)), probabilities)
        return scored_df.select("doc_id", "n_tokens", posteriors.alias("posteriors"))

    def _logit(self, domain_index: int) -> Column:
        log_rate_sum = F.coalesce(F.col("log_rates")[domain_index], F.lit(0.0))
        log_likelihood = (
            log_rate_sum - F.col("n_terms") * self.total_rates[domain_index]
        )
        log_prior = (
            math.log(self.priors[domain_index])
            if self.priors[domain_index]
            else -math.inf
        )
        return log_prior + log_likelihood


def _with_terms(texts_df: DataFrame) -> DataFrame:
    normalized_text = F.regexp_replace("text", r"[\x09-\x0D]", " ")
    df = with_columns_evaluated_once(
        texts_df, words=F.array_remove(F.split(normalized_text, " "), "")
    )
    df = with_columns_evaluated_once(
        df, n_tokens=F.expr("bigint(size(words))"), once=F.array_distinct("words")
    )
    # The embedded space prevents this synthetic term from colliding with a real word.
    diversity_term = F.expr(
        f"'variety ' || ({_DIVERSITY_STEPS} * size(once) DIV greatest(n_tokens, 1))"
    )
    terms = F.when(
        F.col("n_tokens") > 0, F.array_append("once", diversity_term)
    ).otherwise(F.array())
    return with_columns_evaluated_once(
        df, terms=terms, n_terms=F.expr("size(once) + int(n_tokens > 0)")
    )


def _select_discriminative_terms(
    features_df: DataFrame, domains: tuple[str, ...], max_terms: int
) -> DataFrame:
    """Return the top discriminative terms by G-test statistic, with their ``log_rates``."""
    term_totals = dict(
        features_df.groupBy("domain").agg(F.sum(F.size("terms"))).collect()
    )
    exposures = [term_totals.get(domain, 0) + 1 for domain in domains]
    exploded_df = features_df.select("domain", F.explode("terms").alias("term"))
    domain_counts = F.array(
        *(F.count_if(F.col("domain") == domain) for domain in domains)
    )
    counts_df = exploded_df.groupBy("term").agg(
        domain_counts.alias("counts"), F.count("*").alias("total")
    )

    g_components, log_rates = [], []
    for i, exposure in enumerate(exposures):
        count = F.col("counts")[i]
        share = exposure / sum(exposures)
        g_component = 2 * count * F.log(count / (F.col("total") * share))
        g_components.append(F.when(count > 0, g_component).otherwise(0.0))
        # Fall back to the average rate for domains with no training examples.
        smoothed_count = (
            count + _SMOOTHING * share if exposure > 1 else F.col("total") * share
        )
        log_rates.append(F.log(smoothed_count / exposure))
    scored_df = counts_df.withColumns(
        {"g": sum(g_components), "log_rates": F.array(*log_rates)}
    )
    observed_log_rates = [
        F.col("log_rates")[i]
        for i, domain in enumerate(domains)
        if term_totals.get(domain)
    ]
    sorted_log_rates = F.sort_array(
        F.array(*observed_log_rates).cast("array<double>"), asc=False
    )
    meets_rate_ratio = F.get(sorted_log_rates, 0) - F.get(
        sorted_log_rates, 1
    ) >= math.log(_MIN_RATE_RATIO)
    discriminative_df = scored_df.filter(
        meets_rate_ratio & (F.col("g") >= _MIN_G_STATISTIC)
    )
    return (
        discriminative_df.orderBy(F.desc("g"), "term")
        .limit(max_terms)
        .select("term", "log_rates")
    )
