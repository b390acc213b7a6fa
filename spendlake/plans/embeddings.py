"""Jobs that classify by embedding similarity and evaluate against keyword and human labels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendlake.classify import encoding, evaluation, similarity
from spendlake.classify.encoders import (
    BATCH_SIZE,
    EncoderLoader,
    HashingEncoder,
    OnnxSentenceEncoder,
    SentenceTransformerEncoder,
)
from spendlake.classify.similarity import LabelRule, StoredVectorClassifier
from spendlake.classify.taxonomy import Taxonomy
from spendlake.functions.text import primary_category
from spendlake.plans.inputs import Inputs, write_result

MODEL_DIR_SETTING = "spark.spendlake.model.dir"


def embed_texts(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    load_encoder: EncoderLoader = HashingEncoder,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute and write embeddings for every distinct transaction text and category text."""
    inputs = Inputs(spark, tables_dir)
    vectors = encoding.embed_texts(
        inputs.bronze, inputs.taxonomy, load_encoder, batch_size
    )
    return write_result(vectors, "text_embeddings", output)


def encoder_labels(
    spark: SparkSession,
    tables_dir: str,
    load_encoder: EncoderLoader = HashingEncoder,
    taxonomy: Taxonomy | None = None,
    rule: LabelRule = LabelRule(),
) -> DataFrame:
    """Embed the text of every bronze row and label it by similarity to the categories."""
    return _label_by_encoder(spark, tables_dir, load_encoder, taxonomy, rule).drop(
        "method"
    )


def pretrained_model_labels(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Label every bronze row with a pretrained sentence model that runs on the executors.

    Uses the ONNX model at ``model_dir`` or ``spark.spendlake.model.dir``, or the default
    ``sentence-transformers`` model if neither is set. Falls back to keyword labels if the model
    fails to load, and records this in the ``method`` column.
    """
    model_dir = model_dir or spark.conf.get(MODEL_DIR_SETTING, None)
    loader = (
        partial(OnnxSentenceEncoder, model_dir)
        if model_dir
        else SentenceTransformerEncoder
    )
    return _label_by_encoder(spark, tables_dir, loader, None, LabelRule())


def cosine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the cosine similarity between every stored text and every category prototype."""
    inputs = Inputs(spark, tables_dir)
    scores = similarity.cosine_scores(inputs.table("text_vectors"), inputs.prototypes)
    return scores.select("text_id", "category", "similarity")


def embedding_labels(
    spark: SparkSession, tables_dir: str, rule: LabelRule = LabelRule()
) -> DataFrame:
    """Assign each stored text up to three categories above the threshold, or else the nearest."""
    inputs = Inputs(spark, tables_dir)
    return similarity.embedding_labels(
        inputs.table("text_vectors"), inputs.prototypes, rule
    )


def classify_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every bronze row by its stored vector, falling back to keywords if it has none."""
    inputs = Inputs(spark, tables_dir)
    classifier = StoredVectorClassifier(inputs.taxonomy, inputs.table("text_vectors"))
    return classifier.label(inputs.bronze).select(
        "arrival_seq", "method", "labels", primary_category().alias("primary_category")
    )


def vector_store_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List texts with no usable vector, which fall back to keywords until they are encoded."""
    inputs = Inputs(spark, tables_dir)
    return similarity.vector_store_gaps(inputs.bronze, inputs.table("text_vectors"))


def classifier_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare keyword and embedding labels to assess the impact of switching classifiers."""
    inputs = Inputs(spark, tables_dir)
    return evaluation.classifier_agreement(
        inputs.table("text_vectors"), inputs.taxonomy
    )


def evaluate_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure per-category precision and recall of both classifiers against reviewed labels."""
    inputs = Inputs(spark, tables_dir)
    return evaluation.evaluate_classifiers(
        inputs.table("text_vectors"), inputs.table("text_reviews"), inputs.taxonomy
    )


def similarity_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune the embedding classifier's threshold and label limit against reviewed labels."""
    inputs = Inputs(spark, tables_dir)
    return evaluation.threshold_sweep(
        inputs.table("text_vectors"), inputs.table("text_reviews"), inputs.prototypes
    )


def _label_by_encoder(
    spark: SparkSession,
    tables_dir: str,
    load_encoder: EncoderLoader,
    taxonomy: Taxonomy | None,
    rule: LabelRule,
) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    classifier = encoding.choose_classifier(
        spark, taxonomy or inputs.taxonomy, load_encoder, rule
    )
    labelled = classifier.label(inputs.bronze)
    if "similarities" in labelled.columns:
        score_exprs = ["get(similarities, 0) AS top_similarity", "is_fallback"]
    else:
        score_exprs = ["double(NULL) AS top_similarity", "boolean(NULL) AS is_fallback"]
    return labelled.selectExpr("arrival_seq", "labels", *score_exprs, "method")
