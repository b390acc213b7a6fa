"""Evaluate the keyword and embedding classifiers against each other and against human labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.classify.keywords import KeywordClassifier
from spendlake.classify.similarity import (
    LabelRule,
    Prototypes,
    filter_valid_embeddings,
    with_embedding_labels,
)
from spendlake.classify.taxonomy import Taxonomy
from spendlake.functions.text import primary_category
from spendlake.functions.vectors import COMPARISON_DECIMALS, DIMENSIONS
from spendlake.operators.keyed import top_n

_METHODS = ("keyword", "embedding")


def review_categories(reviews: DataFrame) -> DataFrame:
    """Collect sorted, distinct ``categories`` for each ``text_id`` that reviewers labelled."""
    labels = (
        reviews.filter("category IS NOT NULL").select("text_id", "category").distinct()
    )
    return labels.groupBy("text_id").agg(
        F.expr("sort_array(collect_list(category)) AS categories")
    )


def _with_keyword_and_embedding_labels(
    texts: DataFrame, taxonomy: Taxonomy, dimensions: int
) -> DataFrame:
    """Label texts with valid embeddings, storing the labels in ``keyword`` and ``embedding``."""
    prototypes = Prototypes.from_taxonomy(taxonomy, dimensions)
    by_keyword = KeywordClassifier(taxonomy).label(
        filter_valid_embeddings(texts, prototypes)
    )
    labelled = with_embedding_labels(
        by_keyword.withColumnRenamed("labels", "keyword"), prototypes
    )
    return labelled.withColumn("embedding", F.col("labels"))


def classifier_agreement(
    texts: DataFrame, taxonomy: Taxonomy, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Count texts, label overlaps and exact matches by primary keyword and embedding category."""
    same_labels = "sort_array(keyword) = sort_array(embedding)"
    return (
        _with_keyword_and_embedding_labels(texts, taxonomy, dimensions)
        .groupBy(
            primary_category("keyword").alias("keyword_category"),
            primary_category("embedding").alias("embedding_category"),
        )
        .agg(
            F.expr("count(*) AS texts"),
            F.expr("count_if(arrays_overlap(keyword, embedding)) AS overlapping"),
            F.expr(f"count_if({same_labels}) AS identical"),
        )
    )


def evaluate_classifiers(
    texts: DataFrame,
    reviews: DataFrame,
    taxonomy: Taxonomy,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Compute per-category precision, recall and F1 for both methods on the reviewed texts."""
    reviewed = texts.join(review_categories(reviews), "text_id")
    confusion_counts = (
        _with_keyword_and_embedding_labels(reviewed, taxonomy, dimensions)
        .unpivot("categories", list(_METHODS), "method", "predicted")
        .selectExpr("*", "explode(array_union(predicted, categories)) AS category")
        .selectExpr(
            "method",
            "category",
            "array_contains(predicted, category) AS is_predicted",
            "array_contains(categories, category) AS is_true",
        )
        .groupBy("method", "category")
        .agg(
            F.expr("count_if(is_predicted AND is_true) AS hits"),
            F.expr("count_if(NOT is_true) AS false_alarms"),
            F.expr("count_if(NOT is_predicted) AS misses"),
        )
    )
    method_category_pairs = taxonomy.category_table(texts.sparkSession).select(
        F.explode(F.lit(list(_METHODS))).alias("method"), "category"
    )
    return (
        method_category_pairs.join(confusion_counts, ["method", "category"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(hits, hits + false_alarms) AS precision_score",
            "try_divide(hits, hits + misses) AS recall_score",
            "try_divide(2 * hits, 2 * hits + false_alarms + misses) AS f1_score",
        )
    )


def threshold_sweep(
    texts: DataFrame,
    reviews: DataFrame,
    prototypes: Prototypes,
    threshold_pcts: Sequence[int] = range(10, 61, 5),
    label_limits: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Compute F1 on the reviewed texts for each pair of threshold (in percent) and label limit.

    Labels are ranked once per text, then counted by rank and by the highest threshold they
    exceed. Every parameter combination is evaluated from this small aggregate.
    """
    reviewed = filter_valid_embeddings(texts, prototypes).join(
        review_categories(reviews), "text_id"
    )
    loosest_rule = LabelRule(min(threshold_pcts) / 100, max(label_limits))
    thresholds = F.lit(list(threshold_pcts))
    exceeded_thresholds = F.filter(
        thresholds, lambda pct: F.col("compared") > pct / 100
    )
    label_counts = (
        with_embedding_labels(reviewed, prototypes, loosest_rule)
        .selectExpr("*", "posexplode(labels) AS (place, label)")
        .withColumn(
            "compared", F.round(F.get("similarities", "place"), COMPARISON_DECIMALS)
        )
        .groupBy("place", F.array_max(exceeded_thresholds).alias("cleared_pct"))
        .agg(
            F.expr("count(*) AS labels"),
            F.expr("count_if(array_contains(categories, label)) AS right"),
            F.expr("sum(IF(place = 0, size(categories), 0)) AS truths"),
        )
    )
    # A zero-count row keeps every parameter combination in the result when the input is empty.
    zero_row = texts.sparkSession.sql(
        "SELECT 0 AS place, 0L AS labels, 0L AS right, 0L AS truths"
    )
    grid_metrics = (
        label_counts.unionByName(zero_row, allowMissingColumns=True)
        .withColumn("threshold_pct", F.explode(thresholds))
        .withColumn("max_labels", F.explode(F.lit(list(label_limits))))
        .withColumn("is_above", F.expr("coalesce(cleared_pct >= threshold_pct, false)"))
        .withColumn(
            "is_given", F.expr("place = 0 OR (is_above AND place < max_labels)")
        )
        .groupBy("threshold_pct", "max_labels")
        .agg(
            F.expr("sum(IF(is_given, labels, 0)) AS predicted"),
            F.expr("sum(IF(is_given, right, 0)) AS hits"),
            F.expr("sum(IF(place = 0 AND NOT is_above, labels, 0)) AS fallback_texts"),
            F.expr("sum(truths) AS truths"),
        )
        .withColumn(
            "f1_score", F.expr("coalesce(try_divide(2 * hits, predicted + truths), 0D)")
        )
        .drop("truths")
    )
    order = [F.desc("f1_score"), "threshold_pct", "max_labels"]
    ranked = top_n(grid_metrics, order, len(threshold_pcts) * len(label_limits), "rank")
    return ranked.selectExpr(*grid_metrics.columns, "rank = 1 AS is_best")
