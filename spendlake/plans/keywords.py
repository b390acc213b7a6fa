"""Jobs that label transactions by keyword and evaluate keyword quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.classify import keyword_reports
from spendlake.classify.keywords import KeywordClassifier
from spendlake.classify.taxonomy import Taxonomy
from spendlake.functions import text
from spendlake.plans.inputs import Inputs


def keyword_labels(
    spark: SparkSession, tables_dir: str, taxonomy: Taxonomy | None = None
) -> DataFrame:
    """Label each bronze row with all of its top-scoring categories."""
    inputs = Inputs(spark, tables_dir)
    labelled_df = KeywordClassifier(taxonomy or inputs.taxonomy).label(inputs.bronze)
    return labelled_df.select("arrival_seq", "labels", "top_score")


def keyword_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each row's matching categories with their scores and matched keywords."""
    inputs = Inputs(spark, tables_dir)
    return inputs.classifier.explain(inputs.bronze).selectExpr(
        "arrival_seq", "category", "size(matched) AS score", "matched", "is_label"
    )


def primary_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign exactly one category to each silver row, for single-label consumers."""
    inputs = Inputs(spark, tables_dir)
    return inputs.classifier.label(inputs.silver).select(
        "arrival_seq",
        "transaction_id",
        text.primary_category().alias("category"),
        F.expr("size(labels) > 1 AS is_tie"),
    )


def default_vocabulary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the bronze rows with the built-in vocabulary, for callers without a taxonomy."""
    return (
        KeywordClassifier()
        .label(Inputs(spark, tables_dir).bronze)
        .selectExpr("*", "posexplode(labels) AS (place, category)")
        .selectExpr(
            "arrival_seq", "category", "place + 1 AS label_rank", "top_score AS score"
        )
    )


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct texts, distinct merchants and silver rows per category."""
    inputs = Inputs(spark, tables_dir)
    return keyword_reports.category_counts(inputs.silver, inputs.taxonomy)


def top_categories_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the five most frequent categories per source file."""
    inputs = Inputs(spark, tables_dir)
    return keyword_reports.top_categories_per_file(inputs.silver, inputs.taxonomy)


def keyword_hit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count hits per keyword to find those that never match or mostly match as substrings."""
    inputs = Inputs(spark, tables_dir)
    return keyword_reports.keyword_hit_audit(inputs.bronze, inputs.taxonomy)


def uncategorized_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the top 100 merchants by number of uncategorized transactions."""
    inputs = Inputs(spark, tables_dir)
    return keyword_reports.uncategorized_merchants(inputs.loadable, inputs.taxonomy)


def taxonomy_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview how much spend would be reclassified under ``taxonomy_next``."""
    inputs = Inputs(spark, tables_dir)
    return keyword_reports.category_transitions(
        inputs.loadable, inputs.classifier, inputs.next_classifier
    )


def suggest_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest new keywords from words associated with each category in the reviewed texts."""
    inputs = Inputs(spark, tables_dir)
    return keyword_reports.suggest_keywords(
        inputs.table("text_vectors"), inputs.table("text_reviews"), inputs.taxonomy
    )
