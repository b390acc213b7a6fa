"""Jobs that learn categories from the stored vectors and from human reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlake.classify import clustering, neighbours
from spendlake.classify.training import CategoryModel, TextModel, VectorModel
from spendlake.plans.inputs import (
    Inputs,
    next_version_path,
    resolve_output_root,
    write_result,
)

TEST_FROM = date(2024, 4, 1)
"""Default train/test split date. Reviews on or after it are held out for testing."""


def approx_nearest_reviewed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest categories for each unreviewed text from its nearest reviewed neighbour."""
    inputs = Inputs(spark, tables_dir)
    return neighbours.nearest_reviewed_text(
        inputs.table("text_vectors"), inputs.table("text_reviews")
    )


def refine_prototypes(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the prototypes to the text vectors and write them as a taxonomy table."""
    inputs = Inputs(spark, tables_dir)
    refined_df = clustering.refine_prototypes(
        inputs.table("text_vectors"), inputs.taxonomy
    )
    return write_result(refined_df, "refined_taxonomy", output).drop(
        "category_pos", "keywords"
    )


def cluster_unlabelled_texts(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster texts with no keyword match to find gaps in the taxonomy."""
    inputs = Inputs(spark, tables_dir)
    unlabelled_df = inputs.classifier.label(inputs.table("text_vectors")).filter(
        "top_score = 0"
    )
    return clustering.cluster_texts(unlabelled_df, resolve_output_root(spark, output))


def train_text_classifier(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a classifier on the tokens of reviewed texts and predict a category per text."""
    model = TextModel(next_version_path(spark, output, "text_model"))
    return _train(Inputs(spark, tables_dir), model, test_from).drop("confidence")


def train_vector_classifier(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a classifier on the vectors of reviewed texts and predict a category per vector."""
    model = VectorModel(next_version_path(spark, output, "vector_model"))
    return _train(Inputs(spark, tables_dir), model, test_from)


def _train(inputs: Inputs, model: CategoryModel, test_from: date) -> DataFrame:
    texts_df = inputs.table("text_vectors")
    reviews_df = inputs.table("text_reviews")
    return model.train_and_score(texts_df, reviews_df, test_from).predictions
