"""Production settings shared by the predefined queries and the pipeline stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.corpus import read_corpus_table
from spendlake.llm.domain_classifier import DomainClassifier
from spendlake.llm.domain_mixing import fit_rates
from spendlake.llm.tokens import DocumentEncoder, tokenizer_file
from spendlake.llm.url_filter import ALLOW, BLOCK

VOCABULARY_FILE = "byte_bpe_50k.json"
PACKING_END_ID = 1
STORE_END_ID = 2

MIN_LANGUAGE_SCORE = 0.3

# Target fraction of tokens for each domain in the mixed corpus.
DOMAIN_WEIGHTS = {"clean": 0.96, "low_quality": 0.03, "toxic": 0.01}

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def load_document_encoder(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None = None
) -> DocumentEncoder:
    """Load the recipe's encoder from ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``."""
    return DocumentEncoder.from_file(
        spark, tokenizer_file(VOCABULARY_FILE, tokenizer_dir), end_id
    )


def fit_domain_rates(
    spark: SparkSession, docs: DataFrame, tables_dir: str, **options
) -> DataFrame:
    """Train a classifier on the ``labels`` table and fit sampling rates to :data:`DOMAIN_WEIGHTS`.

    ``options`` are passed to :func:`fit_rates`.
    """
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "low_quality")
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    )
    labels = read_corpus_table(spark, tables_dir, "labels").withColumn("domain", domain)
    classifier = DomainClassifier.fit(docs, labels, DOMAIN_WEIGHTS)
    return fit_rates(classifier.predict(docs), DOMAIN_WEIGHTS, **options)
