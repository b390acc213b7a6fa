"""The lake's raw inputs: one Parquet dataset per table, read with an explicit schema."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendlake import schemas
from spendlake.schemas import Columns, to_ddl, require_columns

INPUT_TABLES: dict[str, Columns] = {
    "bronze_transactions": schemas.BRONZE,
    "topic_messages": schemas.MESSAGE,
    "partitioned_messages": schemas.PARTITIONED_MESSAGE,
    "foreign_bronze": {"file_name": "string", "file_bytes": "binary"},
    "csv_uploads": {"file_id": "bigint", "csv_text": "string"},
    "lake_objects": {
        "object_key": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
    },
    "file_ledger": schemas.LEDGER,
    "taxonomy": schemas.TAXONOMY,
    "taxonomy_next": schemas.TAXONOMY,
    "text_vectors": {
        "text_id": "bigint",
        "description": "string",
        "merchant": "string",
        "embedding": "array<float>",
    },
    "text_reviews": {
        "text_id": "bigint",
        "category": "string",
        "reviewed_at": "timestamp_ntz",
    },
}


def conform_to_schema(
    df: DataFrame, columns: Columns, source: str = "input"
) -> DataFrame:
    """Select and cast the declared columns, raising an error that lists any missing ones."""
    require_columns(df.columns, columns, source)
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items())
    )


def read_parquet(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a file, folder or glob with the declared schema, dropping any other columns.

    The stored schema is validated first, because Spark would read a missing column as nulls and
    cleaning would then silently reject every row.
    """
    require_columns(spark.read.parquet(path).columns, columns, path)
    return spark.read.schema(to_ddl(columns)).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of :data:`INPUT_TABLES`."""
    return read_parquet(spark, table_path(tables_dir, name), INPUT_TABLES[name])


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a small list of rows, with size statistics for the optimizer."""
    if not rows:
        return create_empty_table(spark, columns)
    table = pa.table([list(values) for values in zip(*rows)], names=list(columns))
    return spark.createDataFrame(table, to_ddl(columns))


def create_empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty, typed DataFrame that the optimizer can prune from joins and unions."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")
