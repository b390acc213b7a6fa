"""Jobs that build, incrementally load, recover and report on the star schema."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.classify.similarity import StoredVectorClassifier
from spendlake.layers.daily_spend import DailySpend
from spendlake.layers.export import GoldExport
from spendlake.layers.lake import Lake
from spendlake.layers.warehouse import Warehouse
from spendlake.operators import overview, star
from spendlake.operators.cleaning import clean_transactions, get_loadable_rows
from spendlake.operators.files import filter_by_ledger
from spendlake.operators.keyed import union_all
from spendlake.plans.inputs import Inputs, resolve_output_root, write_result
from spendlake.schemas import BRIDGE, FACT, GOLD_TABLES, SILVER
from spendlake.sources.csv_files import parse_uploads
from spendlake.sources.merging import insert_absent
from spendlake.sources.table_set import LOAD_NO, TableSet
from spendlake.streaming.replay import replay


def dim_user(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Build the user dimension, keeping each user's attributes as first seen."""
    return write_result(Inputs(spark, tables_dir).star["dim_user"], "dim_user", output)


def dim_date(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Build the date dimension, with one row per distinct transaction minute."""
    return write_result(Inputs(spark, tables_dir).star["dim_date"], "dim_date", output)


def dim_payment(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Build the payment dimension of type, currency and method."""
    return write_result(
        Inputs(spark, tables_dir).star["dim_payment"], "dim_payment", output
    )


def dim_category(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Build the category dimension, with one row per category and merchant."""
    return write_result(
        Inputs(spark, tables_dir).star["dim_category"], "dim_category", output
    )


def transaction_fact(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Build the fact table, deduplicating by transaction id and keeping the first arrival."""
    return write_result(Inputs(spark, tables_dir).star[FACT], FACT, output)


def transaction_category_bridge(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Build the many-to-many bridge between transactions and categories."""
    return write_result(Inputs(spark, tables_dir).star[BRIDGE], BRIDGE, output)


def silver_to_gold(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Label the silver rows, load and export the star schema, and return it flattened."""
    inputs = Inputs(spark, tables_dir)
    root = resolve_output_root(spark, output)
    warehouse = Warehouse(spark, f"{root}/warehouse", inputs.classifier)
    warehouse.load_new_files(inputs.stored_silver)
    return star.flatten_star(warehouse.export(f"{root}/gold"))


def silver_to_gold_by_embedding(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load the star schema, classifying by embedding, or by keyword for rows without one.

    Returns the bridge table with each row's category and similarity.
    """
    inputs = Inputs(spark, tables_dir)
    root = resolve_output_root(spark, output)
    classifier = StoredVectorClassifier(inputs.taxonomy, inputs.table("text_vectors"))
    warehouse = Warehouse(spark, f"{root}/warehouse", classifier)
    warehouse.load_new_files(inputs.stored_silver)
    return star.join_bridge_categories(warehouse.export(f"{root}/gold")).select(
        "transaction_id", "category_id", "category_type", "merchant", "similarity"
    )


def incremental_gold(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load the files listed in the ledger, then add newer files with an insert-only merge.

    Returns each fact with the load that inserted it, its user's address and its bridge row counts.
    """
    inputs = Inputs(spark, tables_dir)
    root = resolve_output_root(spark, output)
    warehouse = Warehouse(spark, f"{root}/warehouse", inputs.classifier)
    warehouse.load_new_files(inputs.ledgered(inputs.stored_silver))
    warehouse.load_new_files(inputs.stored_silver)
    warehouse.export(f"{root}/gold")

    snapshot = warehouse.tables.snapshot()
    bridge_counts = (
        snapshot.read(BRIDGE)
        .groupBy("transaction_id")
        .agg(
            F.expr("count(*) AS bridge_rows"),
            F.expr("count_if(load_no > 1) AS new_bridge_rows"),
        )
    )
    return (
        star.with_user_address(snapshot.read(FACT), snapshot.read("dim_user"))
        .join(bridge_counts, "transaction_id", "left")
        .fillna(0, ["bridge_rows", "new_bridge_rows"])
        .select(
            *GOLD_TABLES[FACT].columns,
            "load_no",
            "address",
            "bridge_rows",
            "new_bridge_rows",
        )
    )


def warehouse_full_refresh(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Drop and reload an existing warehouse using ``taxonomy_next`` and return its catalog."""
    inputs = Inputs(spark, tables_dir)
    root = resolve_output_root(spark, output)
    original = Warehouse(spark, f"{root}/warehouse", inputs.classifier)
    original.load_new_files(inputs.stored_silver)
    original.export(f"{root}/gold")

    refreshed = Warehouse(spark, f"{root}/warehouse", inputs.next_classifier)
    refreshed.full_refresh(inputs.stored_silver)
    refreshed.export(f"{root}/gold")
    return overview.build_column_catalog(
        {name: spark.table(name) for name in refreshed.register_views()}
    )


def export_gold_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export a snapshot after each of two loads and a full refresh, then compare them.

    Returns each table's path, columns and row count per export, as an external reader sees them,
    and the keys added and removed.
    """
    inputs = Inputs(spark, tables_dir)
    root = resolve_output_root(spark, None)
    silver = inputs.stored_silver
    warehouse = Warehouse(spark, f"{root}/warehouse", inputs.classifier)
    next_warehouse = Warehouse(spark, f"{root}/warehouse", inputs.next_classifier)
    load_steps = [
        partial(warehouse.load_new_files, inputs.ledgered(silver)),
        partial(warehouse.load_new_files, silver),
        partial(next_warehouse.full_refresh, silver),
    ]
    snapshot_dirs = []
    for load_step in load_steps:
        load_step()
        warehouse.export(f"{root}/gold")
        snapshot_dirs.append(GoldExport(spark, f"{root}/gold").current_folder())
    return union_all(
        overview.compare_snapshots(spark, snapshot_dirs, name) for name in GOLD_TABLES
    )


def relabel_after_taxonomy_change(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Relabel an existing warehouse using ``taxonomy_next`` and return the changed bridge rows."""
    inputs = Inputs(spark, tables_dir)
    root = f"{resolve_output_root(spark, output)}/warehouse"
    Warehouse(spark, root, inputs.classifier).load_new_files(inputs.stored_silver)
    return Warehouse(spark, root, inputs.next_classifier).relabel(inputs.stored_silver)


class _InjectedFailure(Exception):
    """Raised deliberately during a load to test recovery."""


def recover_gold_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inject a failure between the fact and bridge writes, then recover from the stored state.

    Returns each table's row count as seen by readers before the failure, while stopped and after
    recovery, along with its final distinct key count.
    """
    inputs = Inputs(spark, tables_dir)
    root = resolve_output_root(spark, None)

    def fail_at_bridge(table: str) -> None:
        if table == BRIDGE:
            raise _InjectedFailure

    silver = inputs.stored_silver
    reader = Warehouse(spark, root)
    Warehouse(spark, root, inputs.classifier).load_new_files(inputs.ledgered(silver))
    snapshots = {"before": reader.star()}
    with suppress(_InjectedFailure):
        Warehouse(spark, root, inputs.classifier, fail_at_bridge).load_new_files(silver)
    snapshots["stopped"] = reader.star()
    Warehouse(spark, root, inputs.classifier).load_new_files(silver)
    snapshots["after"] = reader.star()

    def count_rows(name: str) -> DataFrame:
        key = f"struct({', '.join(GOLD_TABLES[name].key)}) AS key"
        df = union_all(
            gold[name].selectExpr(f"'{phase}' AS at", key)
            for phase, gold in snapshots.items()
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count_if(at = 'before') AS rows_before",
            "count_if(at = 'stopped') AS rows_while_stopped",
            "count_if(at = 'after') AS rows_after",
            "count(DISTINCT IF(at = 'after', key, NULL)) AS distinct_keys_after",
        )

    return union_all(count_rows(name) for name in GOLD_TABLES)


def merge_daily_spend(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate spend by day and payment for files in the ledger, then merge in newer files.

    ``action`` indicates whether that merge inserted a row, updated it or left it unchanged.
    """
    inputs = Inputs(spark, tables_dir)
    root = resolve_output_root(spark, output)
    facts = TableSet(
        spark, f"{root}/facts", {FACT: {**GOLD_TABLES[FACT].columns, **LOAD_NO}}
    )
    daily_spend = DailySpend(spark, f"{root}/daily_spend")
    ledger = inputs.table("file_ledger")
    for in_ledger in (True, False):
        bronze = filter_by_ledger(inputs.bronze, ledger, ledgered=in_ledger)
        loadable_rows = get_loadable_rows(clean_transactions(bronze))
        load = facts.begin()
        insert_absent(
            load, FACT, star.transaction_fact(loadable_rows), GOLD_TABLES[FACT].key
        )
        daily_spend.merge(load.commit())
    action = "IF(first_load > 1, 'inserted', IF(last_load > 1, 'updated', 'unchanged'))"
    return (
        daily_spend.summary()
        .withColumn("action", F.expr(action))
        .drop("first_load", "last_load")
    )


def layer_report(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write silver and gold, then report row counts for bronze, silver and each gold table."""
    inputs = Inputs(spark, tables_dir)
    root = resolve_output_root(spark, output)
    silver = write_result(inputs.silver.select(*SILVER), "silver", root)
    warehouse = Warehouse(spark, f"{root}/warehouse", inputs.classifier)
    warehouse.load_new_files(silver)
    gold = warehouse.export(f"{root}/gold")
    table_loaders = overview.get_table_loaders(
        lambda: inputs.bronze, lambda: silver, gold
    )
    return overview.get_table_sizes(spark, table_loaders).drop("problem")


def layer_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five rows of bronze, silver and each gold table, ordered by key."""
    inputs = Inputs(spark, tables_dir)
    silver = inputs.labelled_silver.drop("source_file", "labels")
    gold = star.derive_star(get_loadable_rows(inputs.labelled_silver))
    return overview.previews(
        overview.get_table_loaders(lambda: inputs.bronze, lambda: silver, gold)
    )


def csv_to_gold(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline from CSV uploads to the report and return the flattened star schema."""
    inputs = Inputs(spark, tables_dir)
    lake = Lake(spark, resolve_output_root(spark, output), inputs.classifier)
    return star.flatten_star(
        lake.run(parse_uploads(inputs.table("csv_uploads")))["export"]
    )


def stream_to_gold(
    spark: SparkSession, tables_dir: str, output: str | None = None, segments: int = 3
) -> DataFrame:
    """Load the message stream into the star schema, restarting between batches."""
    inputs = Inputs(spark, tables_dir)
    lake = Lake(spark, resolve_output_root(spark, output), inputs.classifier)
    messages = inputs.table("topic_messages")
    replay(messages, lake.topic, lambda _: lake.follow().awaitTermination(), segments)
    return star.flatten_star(lake.export())
