"""Jobs that ingest CSV uploads and topic messages into the data lake."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.layers.bronze import RECORDS_PER_FILE, BronzeLayer
from spendlake.layers.publisher import Publisher
from spendlake.operators import files, messages, overview
from spendlake.operators.keyed import lookup_join
from spendlake.plans.inputs import Inputs, resolve_output_root, write_result
from spendlake.schemas import MESSAGE, TRANSACTION_FIELDS
from spendlake.sources import csv_files, parquet_files
from spendlake.sources.scratch import create_scratch_folder
from spendlake.sources.tables import read_table
from spendlake.sources.topics import FolderTopic
from spendlake.streaming.replay import replay


def read_csv_uploads(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the uploads as CSV files and read them back as one table of raw transactions."""
    csv_dir = f"{resolve_output_root(spark, output)}/csv"
    csv_files.write_csv_files(read_table(spark, tables_dir, "csv_uploads"), csv_dir)
    return csv_files.to_raw_transactions(
        csv_files.read_csv_folder(spark, csv_dir)
    ).selectExpr(
        "bigint(regexp_extract(file_id, '([^/]+)[.]csv$')) AS file_id",
        "record_no",
        *TRANSACTION_FIELDS,
    )


def publish_csv_messages(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every uploaded record as a JSON message keyed by its transaction id.

    Returns the messages read back from the topic, with their JSON field counts and null counts.
    """
    root = resolve_output_root(spark, output)
    topic = FolderTopic(spark, f"{root}/topic")
    records = csv_files.parse_uploads(read_table(spark, tables_dir, "csv_uploads"))
    Publisher(spark, f"{root}/published", topic).publish(records)
    published = topic.read(
        {**MESSAGE, "file_id": "bigint", "record_no": "bigint"}
    ).selectExpr(
        "file_id",
        "record_no",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
    )
    values_expr = "map_values(from_json(msg_value, 'map<string,string>')) AS members"
    return published.selectExpr("*", values_expr).selectExpr(
        *published.columns,
        "size(members) AS member_count",
        "size(members) - size(array_compact(members)) AS null_count",
    )


def schema_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate that each upload has the columns required by the user dimension and fact table."""
    return csv_files.validate_upload_schemas(
        read_table(spark, tables_dir, "csv_uploads")
    )


def union_drifting_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the uploads as Parquet with their source schemas, and profile column completeness."""
    root = create_scratch_folder(spark, "drifting")
    records = csv_files.parse_uploads(read_table(spark, tables_dir, "csv_uploads"))
    if not parquet_files.write_with_source_schemas(records, f"{root}/layer"):
        return overview.profile_completeness(records.select())
    # The layer is read in a separate Spark session, so pass the result back through storage.
    completeness = overview.profile_completeness(
        parquet_files.read_with_merged_schema(spark, f"{root}/layer")
    )
    completeness.write.parquet(f"{root}/fill")
    return spark.read.schema(completeness.schema).parquet(f"{root}/fill")


def ingest_bronze_stream(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Ingest the message stream into bronze, restarting halfway, and return the bronze records."""
    root = resolve_output_root(spark, output)
    bronze = BronzeLayer(spark, f"{root}/bronze", records_per_file)
    topic = FolderTopic(spark, f"{root}/topic")
    replay(read_table(spark, tables_dir, "topic_messages"), topic, bronze.land)
    return bronze.tables.read("records").select(
        "msg_offset", "sent_at", *TRANSACTION_FIELDS
    )


def drain_message_backlog(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    max_messages: int | None = None,
) -> DataFrame:
    """Drain a backlog in bounded batches, restarting after two, and return the stored messages.

    ``max_messages`` caps the batch size. It defaults to an eighth of the backlog or 100,
    whichever is larger.
    """
    root = resolve_output_root(spark, output)
    backlog = read_table(spark, tables_dir, "topic_messages")
    max_batch_size = max_messages or max(math.ceil(backlog.count() / 8), 100)

    def drain_with_restart(stream: DataFrame) -> None:
        BronzeLayer(spark, f"{root}/bronze").drain(stream, max_batches=2)
        BronzeLayer(spark, f"{root}/bronze").drain(stream)

    replay(
        backlog,
        FolderTopic(spark, f"{root}/topic", max_batch_size),
        drain_with_restart,
        segments=1,
    )
    bronze = BronzeLayer(spark, f"{root}/bronze").tables
    landed_exprs = ["msg_offset", "'landed' AS outcome", "transaction_id", "batch_no"]
    quarantined_exprs = ["msg_offset", "'quarantined'", "NULL", "batch_no"]
    outcomes = bronze.read("records").selectExpr(*landed_exprs)
    outcomes = outcomes.union(
        bronze.read("dead_letters").selectExpr(*quarantined_exprs)
    )
    batch_sizes = outcomes.groupBy("batch_no").agg(F.count("*").alias("batch_messages"))
    return lookup_join(outcomes, batch_sizes, ["batch_no"]).select(
        *outcomes.columns, "batch_messages"
    )


def malformed_messages(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write malformed messages to a dead-letter table, with the failure reason and raw payload."""
    decoded = messages.decode_messages(read_table(spark, tables_dir, "topic_messages"))
    return write_result(
        messages.dead_letters(decoded), "dead_letters", output
    ).selectExpr(
        "msg_offset",
        "sent_at",
        "reason",
        "hex(msg_value) AS payload_hex",
        "bigint(length(msg_value)) AS payload_bytes",
    )


def miskeyed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the messages whose key is not their transaction id, before partitioning the topic."""
    return messages.miskeyed_messages(read_table(spark, tables_dir, "topic_messages"))


def message_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the message schema, and report when each field and type appeared."""
    return messages.profile_schema(read_table(spark, tables_dir, "topic_messages"))


def bronze_flush_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the message log into batches of 100 records, flushing early after 30 idle seconds."""
    return messages.compute_flush_batches(
        read_table(spark, tables_dir, "topic_messages")
    )


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute running totals of the files and records written to bronze."""
    return files.compute_ingest_totals(Inputs(spark, tables_dir).bronze)
