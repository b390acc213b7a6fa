"""Jobs that clean bronze data into the silver layer and track files in the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.layers.silver import SilverLayer
from spendlake.operators import cleaning, files
from spendlake.plans.inputs import (
    Inputs,
    next_version_path,
    resolve_output_root,
    write_result,
)
from spendlake.schemas import SILVER
from spendlake.sources.tables import read_table

BUCKET = "s3://lake.example/"
"""Default URI prefix that maps ``lake_objects`` keys to ledger file paths."""


def bronze_to_silver(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and cast the bronze transactions, and write them to the silver layer."""
    silver = Inputs(spark, tables_dir).silver.select(*SILVER)
    return write_result(silver, "silver", output).drop("source_file")


def silver_rejects(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected rows with all their failed validation checks, for producers to fix."""
    rejects = write_result(
        cleaning.rejected_rows(Inputs(spark, tables_dir).bronze), "rejects", output
    )
    return rejects.select(
        "arrival_seq", "source_file", "email", "amount", "transaction_date", "reasons"
    )


def gold_quarantine(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine silver rows that the fact table cannot store, so they do not block the load."""
    bronze = Inputs(spark, tables_dir).bronze.withColumn("raw_amount", F.col("amount"))
    quarantined = cleaning.quarantined_rows(cleaning.clean_transactions(bronze))
    return write_result(quarantined, "quarantine", output).select(
        "arrival_seq", "transaction_id", "user_id", "raw_amount", "reason"
    )


def incremental_silver(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the bronze files that are not in the ledger, and return their new ledger entries.

    The load repeats until no files are pending.
    """
    inputs = Inputs(spark, tables_dir)
    silver = SilverLayer(spark, f"{resolve_output_root(spark, output)}/silver")
    silver.adopt_ledger(inputs.table("file_ledger"))
    while silver.load_new_files(inputs.bronze).new_files:
        continue
    new_entries = silver.ledger().filter("rows_read IS NOT NULL")
    return new_entries.selectExpr(
        "file_path AS source_file", "rows_read", "rows_written", "processed_at"
    )


def pending_files(
    spark: SparkSession, tables_dir: str, bucket: str = BUCKET
) -> DataFrame:
    """List the unprocessed bronze and silver files."""
    objects = read_table(spark, tables_dir, "lake_objects")
    return files.find_pending_files(
        objects, read_table(spark, tables_dir, "file_ledger"), bucket
    )


def file_counts(
    spark: SparkSession, tables_dir: str, bucket: str = BUCKET
) -> DataFrame:
    """Count each layer's files by status, including mismatches between the ledger and the lake."""
    objects = read_table(spark, tables_dir, "lake_objects")
    return files.file_counts(
        objects, read_table(spark, tables_dir, "file_ledger"), bucket
    )


def compact_small_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Compact bronze files with fewer than 10 rows into a new directory, preserving all rows."""
    output_dir = next_version_path(spark, output, "compacted")
    return files.compact_small_files(Inputs(spark, tables_dir).bronze, output_dir)
