"""End-to-end classification of raw transactions with a pluggable encoder."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.classify import encoders
from spendlake.classify.encoders import BATCH_SIZE, EncoderLoader, HashingEncoder
from spendlake.classify.keywords import KeywordClassifier
from spendlake.classify.similarity import LabelRule, Prototypes, with_embedding_labels
from spendlake.classify.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from spendlake.functions.text import search_text
from spendlake.operators.keyed import salted_join
from spendlake.shipping import ship_package
from spendlake.sources.tables import create_small_table

log = logging.getLogger(__name__)


class EncoderUnavailableError(RuntimeError):
    """The encoder could not be loaded on a worker."""


def embed_texts(
    transactions: DataFrame,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    load_encoder: EncoderLoader = HashingEncoder,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute an ``embedding`` per distinct ``input_text`` and ``kind`` (transaction/category)."""
    spark = transactions.sparkSession
    category_texts = create_small_table(
        spark,
        [["category", category.prototype_text] for category in taxonomy.categories],
        {"kind": "string", "input_text": "string"},
    )
    texts = transactions.select(
        F.lit("transaction").alias("kind"), search_text().alias("input_text")
    )
    vector = encoders.embedding(spark, "input_text", load_encoder, batch_size)
    return texts.unionByName(category_texts).distinct().withColumn("embedding", vector)


def encode_prototypes(
    spark: SparkSession,
    taxonomy: Taxonomy,
    load_encoder: EncoderLoader,
    batch_size: int,
) -> Prototypes:
    """Embed each category's prototype text on a worker, verifying that the encoder loads."""
    ship_package(spark)
    pickled_loader = cloudpickle.dumps(load_encoder)
    # Append a dummy text so the embedding dimension is known even for an empty taxonomy.
    texts = [category.prototype_text for category in taxonomy.categories] + ["payment"]
    result_schema = pa.schema(
        {"vectors": pa.list_(pa.list_(pa.float32())), "error": pa.string()}
    )

    def encode_on_worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            try:
                encoder = encoders.load_once(pickled_loader)
            except Exception as error:
                result = {"error": repr(error)}
            else:
                result = {
                    "vectors": encoders.encode(encoder, texts, batch_size).tolist()
                }
            yield pa.RecordBatch.from_pylist([result], result_schema)

    single_row_df = spark.range(1, numPartitions=1)
    [(vectors, error)] = single_row_df.mapInArrow(
        encode_on_worker, "vectors array<array<float>>, error string"
    ).collect()
    if error:
        raise EncoderUnavailableError(error)
    return Prototypes(taxonomy.names, np.array(vectors, dtype=np.float64)[:-1])


@dataclass(frozen=True)
class EncoderClassifier:
    """Embeds each distinct search text once, ranks the prototypes, and joins the labels back."""

    prototypes: Prototypes
    load_encoder: EncoderLoader
    rule: LabelRule = LabelRule()
    batch_size: int = BATCH_SIZE

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``labels``, ``similarities``, ``is_fallback`` and ``method``."""
        with_text = df.withColumn("_text", search_text())
        vector = encoders.embedding(
            df.sparkSession, "_text", self.load_encoder, self.batch_size
        )
        texts = with_text.select("_text").distinct()
        labelled_texts = with_embedding_labels(
            texts, self.prototypes, self.rule, vector
        )
        labelled = salted_join(with_text, labelled_texts, ["_text"], "arrival_seq")
        return labelled.drop("_text").withColumn("method", F.lit("embedding"))


def choose_classifier(
    spark: SparkSession,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    load_encoder: EncoderLoader = HashingEncoder,
    rule: LabelRule = LabelRule(),
    batch_size: int = BATCH_SIZE,
    *,
    strict: bool = False,
) -> EncoderClassifier | KeywordClassifier:
    """Use the encoder if it loads; otherwise fall back to keywords, or raise if ``strict``.

    The classifier is chosen once, before any row is labelled, so a run never mixes methods. The
    choice is logged and recorded in each labelled row's ``method`` column.
    """
    try:
        prototypes = encode_prototypes(spark, taxonomy, load_encoder, batch_size)
    except EncoderUnavailableError as error:
        if strict:
            raise
        log.warning(
            "Labelling by keywords, because the encoder cannot be loaded: %s", error
        )
        return KeywordClassifier(taxonomy)
    log.info("Labelling by embeddings of %d dimensions", prototypes.dimensions)
    return EncoderClassifier(prototypes, load_encoder, rule, batch_size)
