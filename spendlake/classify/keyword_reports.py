"""Keyword coverage reports and keyword suggestions for a taxonomy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.classify.evaluation import review_categories
from spendlake.classify.keywords import KeywordClassifier
from spendlake.classify.taxonomy import Taxonomy
from spendlake.functions.parsing import money_sum
from spendlake.functions.text import primary_category, search_text
from spendlake.operators.keyed import top_n, top_n_per_group
from spendlake.operators.star import Classifier, deduplicate_transactions


def category_counts(silver: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count the distinct texts, distinct merchants and rows labelled with each category."""
    texts = silver.groupBy("description", "merchant").agg(F.expr("count(*) AS rows"))
    counts = (
        KeywordClassifier(taxonomy)
        .label(texts)
        .withColumn("category", F.explode("labels"))
        .groupBy("category")
        .agg(
            F.expr("count(*) AS texts"),
            F.expr("count(DISTINCT merchant) AS merchants"),
            F.expr("sum(rows) AS silver_rows"),
            F.expr("sum(IF(size(labels) = 1, rows, 0)) AS sole_label_rows"),
        )
    )
    return (
        taxonomy.category_table(silver.sparkSession)
        .join(counts, "category", "left")
        .fillna(0)
    )


def top_categories_per_file(
    silver: DataFrame, taxonomy: Taxonomy, size: int = 5
) -> DataFrame:
    """Return the top categories for each ``source_file``, ranked by distinct text count."""
    texts = silver.select("source_file", "description", "merchant").distinct()
    counts = (
        KeywordClassifier(taxonomy)
        .label(texts)
        .select("source_file", F.explode("labels").alias("category"))
        .groupBy("source_file", "category")
        .agg(F.expr("count(*) AS texts"))
    )
    order = [F.desc("texts"), "category"]
    ranked = top_n_per_group(counts, ["source_file"], order, size, "category_rank")
    return ranked.select("source_file", "category_rank", "category", "texts")


def keyword_hit_audit(transactions: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count matching rows per keyword: total, whole-word, labelled, and sole match in category.

    A keyword with no matches is unused. One that rarely matches as a whole word, like ``art`` in
    ``minimart``, produces false positives.
    """
    match_counts = (
        KeywordClassifier(taxonomy)
        .explain(transactions.select("description", "merchant"))
        .withColumn("keyword", F.explode("matched"))
        .groupBy("category", "keyword")
        .agg(
            F.expr("count(*) AS hit_rows"),
            F.expr("count_if(array_contains(whole_words, keyword)) AS whole_word_rows"),
            F.expr("count_if(is_label) AS labelled_rows"),
            F.expr("count_if(size(matched) = 1) AS sole_hit_rows"),
        )
    )
    keywords = taxonomy.keyword_table(transactions.sparkSession)
    return keywords.join(match_counts, ["category", "keyword"], "left").fillna(0)


def uncategorized_merchants(
    loadable: DataFrame, taxonomy: Taxonomy, size: int = 100
) -> DataFrame:
    """Return the top merchants by transactions with no label on any row, including duplicates."""
    transactions = (
        KeywordClassifier(taxonomy)
        .label(loadable)
        .groupBy("transaction_id")
        .agg(
            F.expr(
                "min_by(struct(arrival_seq, merchant, description), arrival_seq) AS winner"
            ),
            F.expr("max(top_score) = 0 AS is_bare"),
        )
        .select("winner.*", "is_bare")
    )
    merchants = (
        transactions.filter("merchant IS NOT NULL")
        .groupBy("merchant")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("count_if(is_bare) AS uncategorized"),
            F.expr(
                "min_by(description, IF(is_bare, arrival_seq, NULL)) AS example_description"
            ),
        )
        .filter("uncategorized > 0")
    )
    ranked = top_n(
        merchants, [F.desc("uncategorized"), "merchant"], size, "merchant_rank"
    )
    return ranked.select("merchant_rank", *merchants.columns)


def category_transitions(
    loadable: DataFrame, old: Classifier, new: Classifier
) -> DataFrame:
    """Aggregate the transactions and spend whose primary category differs between classifiers."""
    df = deduplicate_transactions(
        loadable, "description", "merchant", "currency", "transaction_amount"
    )
    for col_name, classifier in [("old_category", old), ("new_category", new)]:
        df = classifier.label(df).select(
            *df.columns, primary_category().alias(col_name)
        )
    return (
        df.filter("old_category != new_category")
        .groupBy("old_category", "new_category", "currency")
        .agg(
            F.expr("count(*) AS transactions"),
            money_sum("transaction_amount").alias("spend"),
        )
    )


def suggest_keywords(
    texts: DataFrame,
    reviews: DataFrame,
    taxonomy: Taxonomy,
    min_support: int = 3,
    min_confidence: float = 0.8,
    size: int = 10,
) -> DataFrame:
    """Suggest new keywords for each category from the words that predict it in reviewed texts.

    ``support`` is the number of texts with both the word and the category. ``confidence`` is
    support divided by the number of reviewed texts containing the word.
    """
    words = F.array_distinct(
        F.regexp_extract_all(search_text(), F.lit(r"\p{L}{3,}+"), 0)
    )
    # Also count each word under a null category to get its total in the same pass.
    counts = (
        texts.join(review_categories(reviews), "text_id")
        .select(F.explode(words).alias("word"), "categories")
        .selectExpr("word", "explode(array_append(categories, NULL)) AS category")
        .groupBy("word", "category")
        .agg(F.expr("count(*) AS support"))
        .filter(F.col("support") >= min_support)
    )
    confidence = F.col("support") / F.max("support").over(Window.partitionBy("word"))
    spark = texts.sparkSession
    candidates = (
        counts.withColumn("confidence", confidence)
        .filter(F.col("confidence") >= min_confidence)
        .join(taxonomy.category_table(spark), "category", "left_semi")
        .join(
            taxonomy.keyword_table(spark).toDF("category", "word"),
            ["category", "word"],
            "anti",
        )
    )
    order = [F.desc("support"), F.desc("confidence"), "word"]
    ranked = top_n_per_group(candidates, ["category"], order, size, "word_rank")
    return ranked.select("category", "word_rank", "word", "support", "confidence")
