"""Jobs that migrate external bronze files and a multi-partition topic into the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.layers.lake import Lake
from spendlake.layers.silver import SilverLayer
from spendlake.operators import star
from spendlake.operators.arrival import POSITION_COLUMNS, arrival_order
from spendlake.operators.cleaning import get_loadable_rows
from spendlake.operators.keyed import salted_join
from spendlake.plans.inputs import Inputs, resolve_output_root
from spendlake.schemas import (
    BRIDGE,
    FACT,
    GOLD_TABLES,
    PARTITIONED_MESSAGE,
    TRANSACTION_FIELDS,
)
from spendlake.sources.filesystem import Folder
from spendlake.sources.scratch import staged
from spendlake.sources.topics import FolderTopic
from spendlake.sources.unpacking import unpack_files
from spendlake.streaming.replay import replay


def adopt_bronze_folder(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Import and clean an external bronze folder whose column types vary by file.

    Returns the silver rows with their ``file_name`` and ``row_no``, plus one row per invalid
    file with ``row_no`` 0 and its ``file_error``.
    """
    root = resolve_output_root(spark, output)
    folder = _unpack_external_bronze(Inputs(spark, tables_dir), root)
    silver = SilverLayer(spark, f"{root}/silver")
    bad_files_df = silver.adopt_folder(folder)

    first_seq_df = silver.ledger().selectExpr("file_path AS source_file", "first_seq")
    imported_df = salted_join(
        silver.transactions(), first_seq_df, ["source_file"], "arrival_seq"
    )
    result_df = imported_df.withColumn(
        "row_no", F.expr("arrival_seq - first_seq + 1")
    ).unionByName(
        bad_files_df.selectExpr(
            "file_path AS source_file", "0L AS row_no", "error AS file_error"
        ),
        allowMissingColumns=True,
    )
    file_name = F.substr("source_file", F.lit(len(folder) + 2)).alias("file_name")
    return result_df.select(file_name, "row_no", *TRANSACTION_FIELDS, "file_error")


def stream_partitioned_topic(
    spark: SparkSession, tables_dir: str, output: str | None = None, segments: int = 3
) -> DataFrame:
    """Load the warehouse from a multi-partition topic, restarting the stream between batches.

    Returns each fact with its source partition and offset, and the arrival count for its id.
    """
    inputs = Inputs(spark, tables_dir)
    lake = _create_partitioned_lake(spark, inputs, resolve_output_root(spark, output))
    _replay_messages(lake, inputs, segments)

    gold = lake.warehouse.star()
    # No other source was loaded first, so arrival_seq is the same in silver and bronze.
    offsets_df = lake.bronze.tables.read("records").select(
        "arrival_seq", *POSITION_COLUMNS[:2]
    )
    first_arrivals_df = (
        get_loadable_rows(lake.silver.transactions())
        .groupBy("transaction_id")
        .agg(F.expr("min(arrival_seq) AS arrival_seq"), F.expr("count(*) AS arrivals"))
        .join(offsets_df, "arrival_seq")
    )
    bridge_counts_df = (
        gold[BRIDGE].groupBy("transaction_id").agg(F.expr("count(*) AS bridge_rows"))
    )
    return (
        star.with_user_address(gold[FACT], gold["dim_user"])
        .join(first_arrivals_df, "transaction_id")
        .join(bridge_counts_df, "transaction_id", "left")
        .fillna(0, "bridge_rows")
        .select(
            *GOLD_TABLES[FACT].columns,
            *POSITION_COLUMNS[:2],
            "arrivals",
            "address",
            "bridge_rows",
        )
    )


def migrate_lake(
    spark: SparkSession, tables_dir: str, output: str | None = None, segments: int = 2
) -> DataFrame:
    """Backfill from external bronze files, then consume the topic and rebuild the warehouse.

    Returns the denormalized star schema with the ``origin`` of each fact: folder or topic.
    """
    inputs = Inputs(spark, tables_dir)
    root = resolve_output_root(spark, output)
    lake = _create_partitioned_lake(spark, inputs, root)
    folder = _unpack_external_bronze(inputs, root)
    lake.adopt(folder)
    lake.load()
    _replay_messages(lake, inputs, segments)
    lake.full_refresh()

    origin = F.when(F.col("source_file").startswith(f"{folder}/"), "folder").otherwise(
        "topic"
    )
    loadable_df = get_loadable_rows(lake.silver.transactions()).withColumn(
        "origin", origin
    )
    origins_df = star.deduplicate_transactions(loadable_df, "origin").drop(
        "arrival_seq"
    )
    return star.flatten_star(lake.export()).join(origins_df, "transaction_id")


def _unpack_external_bronze(inputs: Inputs, root: str) -> str:
    files_df = inputs.table("foreign_bronze")
    folder = Folder(files_df.sparkSession, f"{root}/foreign_bronze").uri
    unpack_files(files_df, folder)
    return folder


def _create_partitioned_lake(spark: SparkSession, inputs: Inputs, root: str) -> Lake:
    topic = FolderTopic(
        spark, f"{root}/topic", columns=PARTITIONED_MESSAGE, position="arrival_seq"
    )
    return Lake(spark, root, inputs.classifier, topic)


def _replay_messages(lake: Lake, inputs: Inputs, segments: int) -> None:
    """Replay the archived messages into the lake in broker arrival order."""
    messages_df = inputs.table("partitioned_messages")
    with staged(
        messages_df.join(arrival_order(messages_df), POSITION_COLUMNS), "log"
    ) as (log_df, _):
        replay(log_df, lake.topic, lambda _: lake.follow().awaitTermination(), segments)
