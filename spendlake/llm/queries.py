"""Queries that run each corpus operator with production settings on a table in ``tables_dir``.

The queries return compact summaries that are easy to audit and compare between runs. Call the
operators directly to get the cleaned texts, token ids and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import recipe
from spendlake.llm.corpus import read_corpus_table
from spendlake.llm.inner_product_search import top_inner_products
from spendlake.llm.jaccard_join import JaccardJoin
from spendlake.llm.language_id import LanguageModel
from spendlake.llm.line_dedup import remove_repeated_lines
from spendlake.llm.packing import pack_documents
from spendlake.llm.quality_rules import clean_lines
from spendlake.llm.substring_dedup import remove_repeated_substrings
from spendlake.llm.token_store import TokenStore
from spendlake.llm.tokens import PACKED_ID_DTYPE
from spendlake.llm.url_filter import apply_url_rules, create_rule_table
from spendlake.sources.scratch import create_scratch_folder


def _read_documents(
    spark: SparkSession, tables_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(
        spark, tables_dir, "documents", "doc_id", "text", *extra_columns
    )


def exact_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each ``vec_id`` divisible by 50.

    Components are scaled by 256 and rounded down first, so the scores are exact integers.
    """

    def quantize(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(256 * x))

    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    vectors = vectors.withColumn("embedding", F.transform("embedding", quantize))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def domain_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's domain posteriors, with ``rate`` and ``copies`` for the target mix."""
    rates = recipe.fit_domain_rates(
        spark, _read_documents(spark, tables_dir), tables_dir
    )
    posteriors = (
        F.round(F.col("posteriors")[domain], 6).alias(f"p_{domain}")
        for domain in recipe.DOMAIN_WEIGHTS
    )
    return rates.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def token_store(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read each one back by key.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, using only the stored files.
    """
    docs = _read_documents(spark, tables_dir)
    root = output or create_scratch_folder(spark, "tokens")
    TokenStore.write(
        docs,
        recipe.load_document_encoder(spark, recipe.STORE_END_ID, tokenizer_dir),
        root,
    )
    stored = TokenStore.open(spark, root).fetch(docs)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and output hash."""
    return remove_repeated_substrings(
        _read_documents(spark, tables_dir), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document with previously seen three-line windows removed."""
    return remove_repeated_lines(_read_documents(spark, tables_dir))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and line cleaning statistics."""
    return clean_lines(_read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "removed_chars",
    )


def harmonic_packing(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    encoder = recipe.load_document_encoder(spark, recipe.PACKING_END_ID, tokenizer_dir)

    def add_checksum(piece: Column) -> Column:
        bytes_per_id = PACKED_ID_DTYPE.itemsize
        ids = F.col("ids").substr(
            piece["offset"] * bytes_per_id + 1, piece["length"] * bytes_per_id
        )
        return piece.withField("ids_crc32", F.crc32(ids))

    sequences = pack_documents(_read_documents(spark, tables_dir), encoder)
    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", add_checksum))
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of them ``held_out`` from training."""
    docs = _read_documents(spark, tables_dir, "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (four-word shingles, Jaccard >= 0.85)."""
    return JaccardJoin(
        _read_documents(spark, tables_dir), shingle_words=4, threshold=0.85
    ).components()


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on its URL or an alias."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    return apply_url_rules(pages, create_rule_table(spark, recipe.URL_RULES))
