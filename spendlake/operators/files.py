"""Track the lake's files: pending files, ingestion metrics and small-file compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.keyed import lookup_join, salted_join
from spendlake.operators.ordered import BLOCK, BlockWindow, RunningSum
from spendlake.sources.tables import create_small_table

LAYERS = ("bronze", "silver", "gold")


def _with_file_path(objects: DataFrame, bucket: str) -> DataFrame:
    return objects.withColumn("file_path", F.concat(F.lit(bucket), "object_key"))


def _filter_by_layers(
    files: DataFrame, bucket: str, layers: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``file_path`` is under one of the given layers and add a ``layer`` column."""
    object_key = F.substr("file_path", F.lit(len(bucket) + 1))
    with_layer = files.withColumn(
        "layer", F.regexp_extract(object_key, r"\A([^/]*)/", 1)
    )
    return with_layer.filter(
        F.col("file_path").startswith(bucket) & F.col("layer").isin(*layers)
    )


def find_pending_files(objects: DataFrame, ledger: DataFrame, bucket: str) -> DataFrame:
    """Return the bronze and silver Parquet files in a bucket listing that are not in the ledger.

    ``bucket`` is the path prefix before the object key, including the trailing slash.
    """
    files = _filter_by_layers(
        _with_file_path(objects, bucket), bucket, ["bronze", "silver"]
    )
    return (
        files.filter(F.col("object_key").endswith(".parquet"))
        .join(ledger, "file_path", "left_anti")
        .select("file_path", "layer", "size_bytes", "modified_at")
    )


def file_counts(objects: DataFrame, ledger: DataFrame, bucket: str) -> DataFrame:
    """Count files per layer: total, processed, new, and rewritten or deleted after processing."""
    joined = _filter_by_layers(
        _with_file_path(objects, bucket).join(ledger, "file_path", "full"),
        bucket,
        LAYERS,
    )
    files = joined.filter("object_key IS NULL OR endswith(object_key, '.parquet')")
    layers = create_small_table(
        objects.sparkSession, [[layer] for layer in LAYERS], {"layer": "string"}
    )
    return (
        files.unionByName(layers, allowMissingColumns=True)
        .groupBy("layer")
        .agg(
            F.expr("count(object_key) AS total_files"),
            F.expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
            F.expr("count(object_key, processed_at) AS processed_files"),
            F.expr(
                "count_if(object_key IS NOT NULL AND processed_at IS NULL) AS new_files"
            ),
            F.expr("min(IF(processed_at IS NULL, modified_at, NULL)) AS oldest_new_at"),
            F.expr("count_if(modified_at > processed_at) AS rewritten_files"),
            F.expr(
                "count_if(object_key IS NULL AND processed_at IS NOT NULL) AS vanished_files"
            ),
        )
    )


def filter_by_ledger(df: DataFrame, ledger: DataFrame, *, ledgered: bool) -> DataFrame:
    """Keep rows whose ``source_file`` is in the ledger if ``ledgered``, otherwise the rest."""
    processed_files = ledger.selectExpr("file_path AS source_file")
    how = "left_semi" if ledgered else "left_anti"
    return salted_join(df, processed_files, ["source_file"], "arrival_seq", how)


def compute_ingest_totals(bronze: DataFrame) -> DataFrame:
    """Return each bronze file's record count and time range, with running totals by close time."""
    file_stats = bronze.groupBy("source_file").agg(
        F.expr("count(*) AS records"),
        F.expr("min(received_at) AS opened_at"),
        F.expr("max(received_at) AS closed_at"),
    )
    window = BlockWindow(order=["closed_at", "source_file"])
    totals = window.apply(
        window.split(file_stats),
        files_so_far=RunningSum(F.lit(1)),
        records_so_far=RunningSum(F.col("records")),
    )
    return totals.drop(BLOCK)


def compact_small_files(
    bronze: DataFrame, output_dir: str, min_rows: int = 10, target_rows: int = 1_000_000
) -> DataFrame:
    """Compact files with fewer than ``min_rows`` rows into files of about ``target_rows`` rows.

    A source file is never split, and no output file is undersized unless it is the only one.
    ``output_dir`` must not exist yet and should not be watched by any load. Source files are
    left in place. Returns the source-to-output file mapping, read back from the new files.
    """
    if target_rows < 2 * min_rows:
        raise ValueError("target_rows must be at least twice min_rows")
    row_counts = bronze.groupBy("source_file").agg(F.expr("count(*) AS rows"))
    window = BlockWindow(order=["source_file"])
    small_files = window.split(row_counts.filter(F.col("rows") < min_rows))
    rows_read = small_files.agg(F.sum("rows")).first()[0] or 0

    # Merge the remainder into the last full group to avoid writing another small file.
    last_group = max(rows_read // target_rows - 1, 0)
    file_groups = window.apply(
        small_files, so_far=RunningSum(F.col("rows"))
    ).selectExpr(
        "source_file",
        f"least((so_far - rows) DIV {target_rows:d}, {last_group}) AS merged",
    )
    grouped = salted_join(bronze, file_groups, ["source_file"], "arrival_seq")
    grouped = grouped.select(*bronze.columns, "merged")
    writer = grouped.repartition("merged").write.option("maxRecordsPerFile", 0)
    writer.partitionBy("merged").parquet(output_dir)

    compacted = bronze.sparkSession.read.schema(grouped.schema).parquet(output_dir)
    rows_written = compacted.count()
    if rows_written != rows_read:
        raise RuntimeError(f"Compaction read {rows_read} rows but wrote {rows_written}")
    file_mapping = compacted.groupBy(
        "source_file", F.col("_metadata.file_path").alias("new_file")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(arrival_seq) AS first_seq"),
        F.expr("max(arrival_seq) AS last_seq"),
    )
    new_row_counts = file_mapping.groupBy("new_file").agg(
        F.expr("sum(row_count) AS new_file_rows")
    )
    return lookup_join(file_mapping, new_row_counts, ["new_file"]).select(
        "source_file", "row_count", "first_seq", "last_seq", "new_file", "new_file_rows"
    )
