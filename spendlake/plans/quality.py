"""Data quality jobs that audit the raw data and warehouse keys."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.layers.export import GoldExport
from spendlake.operators import audits
from spendlake.operators.cleaning import get_loadable_rows
from spendlake.operators.star import derive_star
from spendlake.plans.inputs import Inputs, resolve_output_root
from spendlake.schemas import FOREIGN_KEYS
from spendlake.session import run_concurrently


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check staged rows for duplicate and null keys before the warehouse load drops them."""
    candidates = audits.staged_candidates(Inputs(spark, tables_dir).labelled_silver)
    return audits.key_violations(candidates)


def check_foreign_keys(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """List the foreign keys orphaned by an export that replaces only the child tables.

    Child tables are built from all rows, and parent tables only from files in the ledger.
    """
    inputs = Inputs(spark, tables_dir)
    root = resolve_output_root(spark, output)
    loadable_df = get_loadable_rows(inputs.labelled_silver)
    old_star = derive_star(inputs.ledgered(loadable_df))
    new_star = derive_star(loadable_df)
    parent_tables = {key.parent for key in FOREIGN_KEYS.values()}
    child_tables = {key.child for key in FOREIGN_KEYS.values()}
    old_export = GoldExport(spark, f"{root}/old")
    new_export = GoldExport(spark, f"{root}/new")
    export_tasks = {
        "old": lambda: old_export.publish(old_star, parent_tables),
        "new": lambda: new_export.publish(new_star, child_tables),
    }
    run_concurrently(spark, export_tasks)
    return audits.orphan_keys(new_export.star(), old_export.star())


def surrogate_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find surrogate key collisions that would silently merge payment or category values."""
    inputs = Inputs(spark, tables_dir)
    return audits.key_collisions(inputs.loadable, inputs.classifier)


def resent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report duplicate transaction ids and how the dropped rows differ from the loaded row."""
    return audits.resent_transactions(Inputs(spark, tables_dir).loadable)


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile daily bronze row counts by outcome: rejected, quarantined, resent or loaded."""
    return audits.reconcile_layers(Inputs(spark, tables_dir).bronze)


def bronze_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each raw field for missing values, padding, length and skew."""
    return audits.column_profile(Inputs(spark, tables_dir).bronze)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report arrival lag and the number of past dates affected by late data, per ingestion day."""
    return audits.late_arrivals(Inputs(spark, tables_dir).silver)
