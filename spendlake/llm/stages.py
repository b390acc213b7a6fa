"""Pipeline stages that wrap the corpus operators. Each takes ``(spark, docs, tables_dir)``.

Every stage except packing returns the retained documents with their input columns. From line
deduplication onward, rows with a null id are dropped and duplicate ids resolve to the row with
the lexicographically greatest text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import recipe
from spendlake.llm.corpus import filter_by_ids, deduplicate_by_id, other_columns
from spendlake.llm.domain_mixing import resample
from spendlake.llm.jaccard_join import JaccardJoin
from spendlake.llm.language_id import UNDETERMINED, LanguageModel
from spendlake.llm.line_dedup import remove_repeated_lines
from spendlake.llm.packing import pack_documents


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents that match no known language.

    Texts that are null or contain no letters are also dropped.
    """
    predictions = LanguageModel.fit(docs).predict(_nest_document(docs))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= recipe.MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).select("document.*")


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Remove previously seen three-line windows and drop documents left with no words."""
    cleaned = remove_repeated_lines(_nest_document(docs, "text"))
    non_empty = cleaned.filter("n_removed_lines < n_lines").select("document.*", "text")
    with_n_chars = non_empty.withColumn("n_chars", F.length("text").cast("long"))
    return with_n_chars.select(*other_columns(docs, ()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    docs = deduplicate_by_id(docs)
    components = JaccardJoin(docs, shingle_words=5, threshold=0.8).components()
    return filter_by_ids(docs, components.filter("doc_id != component_id"), "anti")


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Downsample without replacement to the recipe's weights for the domains in ``labels``."""
    return resample(
        docs, recipe.fit_domain_rates(spark, docs, tables_dir, max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Return the training sequences from :func:`pack_documents`, each with its ``doc_ids``."""
    sequences = pack_documents(
        docs, recipe.load_document_encoder(spark, recipe.PACKING_END_ID)
    )
    return sequences.withColumn("doc_ids", F.array_distinct("pieces.doc_id"))


def _nest_document(docs: DataFrame, *exclude: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``document`` struct of the columns not in ``exclude``.

    Nesting prevents an operator's output columns from overwriting the input columns.
    """
    return docs.select(
        "doc_id", "text", F.struct(*other_columns(docs, exclude)).alias("document")
    )
