"""Corpus table schemas and shared helpers for handling ids and pass-through columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.schemas import Columns
from spendlake.sources.scratch import materialize
from spendlake.sources.tables import conform_to_schema, table_path

CORPUS_TABLES: dict[str, Columns] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

# Matches any character except ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

MAX_BROADCAST_IDS = 1_000_000


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str, *column_names: str
) -> DataFrame:
    """Read a :data:`CORPUS_TABLES` table, selecting ``column_names`` or all declared columns."""
    path = table_path(tables_dir, name)
    schema = CORPUS_TABLES[name]
    columns = {column: schema[column] for column in column_names or schema}
    return conform_to_schema(spark.read.parquet(path), columns, path)


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return conform_to_schema(docs_df, {"doc_id": "bigint", "text": "string"}).fillna(
        {"text": ""}
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null ids and keep the row with the greatest ``content_col`` value for each id.

    Ids are normally unique, so the id column is checked first to avoid shuffling the content.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct(*other_columns(df, ()))
    sort_key = F.struct(F.col(content_col), F.md5(F.to_json(row_struct)))
    return (
        df.groupBy(id_col)
        .agg(F.max_by(row_struct, sort_key).alias("_row"))
        .select("_row.*")
    )


def filter_by_ids(df: DataFrame, ids_df: DataFrame, how: str = "semi") -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids_df``, or exclude them with ``how="anti"``.

    Up to :data:`MAX_BROADCAST_IDS` ids are broadcast to avoid shuffling ``df``.
    """
    ids_df = materialize(ids_df.select("doc_id").distinct(), "ids")
    lookup_df = F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df
    return df.join(lookup_df, "doc_id", how).select(*other_columns(df, ()))


def other_columns(df: DataFrame, exclude: Iterable[str]) -> list[Column]:
    """Return all columns except those named in ``exclude``, ignoring case."""
    excluded_names = {name.lower() for name in exclude}
    escaped_names = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_names
    )
    return [F.col(f"`{name}`") for name in escaped_names]


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Iterable[str]
) -> DataFrame:
    """Flatten a struct, evaluated once per row, replacing existing columns named in ``fields``."""
    return df.select(*other_columns(df, fields), F.inline(F.array(struct_col)))
