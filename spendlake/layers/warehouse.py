"""The gold layer: an incrementally loaded star schema."""

import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.classify.keywords import KeywordClassifier
from spendlake.functions.dates import utc_now
from spendlake.layers.export import GoldExport
from spendlake.operators import star
from spendlake.operators.cleaning import get_loadable_rows, quarantined_rows
from spendlake.operators.files import filter_by_ledger
from spendlake.operators.keyed import lookup_join
from spendlake.operators.star import Classifier, Star
from spendlake.schemas import (
    BRIDGE,
    FACT,
    GOLD_TABLES,
    LEDGER,
    SILVER,
    Columns,
    require_columns,
)
from spendlake.session import run_concurrently
from spendlake.sources.merging import compact_tables, insert_absent
from spendlake.sources.parquet_files import scan_new_files
from spendlake.sources.scratch import staged
from spendlake.sources.table_set import LOAD_NO, Load, Snapshot, TableSet

log = logging.getLogger(__name__)


def gold_columns(*, scored: bool) -> dict[str, Columns]:
    """Return the columns of the six gold tables. ``scored`` adds ``similarity`` to the bridge."""
    columns = {name: table.columns for name, table in GOLD_TABLES.items()}
    if scored:
        columns[BRIDGE] = {**columns[BRIDGE], "similarity": "double"}
    return columns


_SCHEMAS = {
    **{
        name: {**columns, **LOAD_NO}
        for name, columns in gold_columns(scored=True).items()
    },
    "quarantine": {**SILVER, "reason": "string", **LOAD_NO},
    "ledger": {**LEDGER, **LOAD_NO},
    "bridge_changes": {
        **GOLD_TABLES[BRIDGE].columns,
        "category_type": "string",
        "action": "string",
    },
}
_KEYS = {
    **{name: table.key for name, table in GOLD_TABLES.items()},
    "quarantine": ("source_file", "arrival_seq"),
    "ledger": ("file_path",),
}
_LABELLED_FIELDS = ("arrival_seq", "transaction_id", "description", "merchant")


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load: inserted per table and labelled per classification method."""

    inserted: Mapping[str, int] = field(default_factory=dict)
    labelled: Mapping[str, int] = field(default_factory=dict)


class Warehouse:
    """The six gold tables, the ``quarantine`` and the ``ledger`` of loaded files.

    Loads are idempotent: they insert only new keys and never update existing rows. Each load
    commits atomically across all tables and records the row count per classification method in
    its ``labelled`` note.
    ``before_write`` is called with the name of each table that a load is about to write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        classifier: Classifier | None = None,
        before_write: Callable[[str], object] = partial(log.debug, "Writing %s"),
    ):
        self.spark = spark
        self.tables = TableSet(spark, root, _SCHEMAS)
        self.classifier = classifier or KeywordClassifier()
        self._before_write = before_write

    def star(self) -> Star:
        """Return the gold tables as of the latest committed load."""
        return _star_from_snapshot(self.tables.snapshot())

    def load(self, silver_df: DataFrame, **notes: object) -> LoadReport:
        """Load silver rows, recording ``notes`` as metadata in the same commit."""
        load = self.tables.begin()
        load.notes.update(notes)
        return self._fill(load, silver_df)

    def load_new_files(self, silver_df: DataFrame) -> LoadReport:
        """Load rows whose ``source_file`` is not in the ledger, skipping the write if none are new."""
        require_columns(silver_df.columns, SILVER, "silver")
        snapshot = self.tables.snapshot()
        if snapshot.load_no == 0:
            return self.load(silver_df)
        new_df = filter_by_ledger(
            silver_df.select(*SILVER), snapshot.read("ledger"), ledgered=False
        )
        with staged(new_df, "new-files") as (staged_df, row_count):
            return self.load(staged_df) if row_count else LoadReport()

    def load_folder(self, folder: str) -> DataFrame:
        """Load a folder's silver files that are not in the ledger, skipping invalid files.

        Returns the ``file_path`` and ``error`` of each invalid file. These add no rows and are
        not recorded in the ledger, so the next run retries them.
        """
        load = self.tables.begin()
        columns = {
            name: dtype for name, dtype in SILVER.items() if name != "source_file"
        }
        with scan_new_files(load.before.read("ledger"), folder, columns) as scan:
            if not (valid_files_df := scan.sound_files().select("file_path")).isEmpty():
                self._fill(load, scan.rows_of(valid_files_df), valid_files_df)
        return scan.bad_files()

    def full_refresh(self, silver_df: DataFrame, **notes: object) -> LoadReport:
        """Truncate all tables, including the ledger, and reload them from ``silver_df``.

        Readers see the previous snapshot until the refresh commits.
        """
        load = self.tables.begin()
        load.notes = {"refreshed_in": load.load_no, **notes}
        for table in _SCHEMAS:
            load.clear(table)
        return self._fill(load, silver_df)

    def relabel(self, silver_df: DataFrame) -> DataFrame:
        """Reclassify rows from loaded files with the current classifier and merge the changes.

        ``silver_df`` must contain all rows loaded so far. Only the bridge and ``dim_category``
        change. Returns the inserted and deleted bridge rows; a repeated call returns none.
        """
        load = self.tables.begin()
        snapshot = load.before
        history_df = get_loadable_rows(
            filter_by_ledger(silver_df, snapshot.read("ledger"), ledgered=True)
        )
        with staged(
            star.explode_categories(self._label(history_df, load)), "links"
        ) as (links_df, _):
            bridge_df = star.category_bridge(links_df)
            categories_df = star.dim_category(links_df)
            category_lookup_df = categories_df.withColumn(
                "action", F.lit("insert")
            ).unionByName(
                _star_from_snapshot(snapshot)["dim_category"].withColumn(
                    "action", F.lit("delete")
                )
            )
            changes_df = star.bridge_changes(snapshot.read(BRIDGE), bridge_df)
            enriched_df = lookup_join(
                changes_df, category_lookup_df, ["category_id", "action"]
            )
            if load.replace("bridge_changes", enriched_df):
                self._merge_changes(load, bridge_df, categories_df)
        return load.written("bridge_changes")

    def export(self, root: str) -> Star:
        """Publish a :class:`GoldExport` unless it is up to date, and return the exported tables."""
        snapshot = self.tables.snapshot()
        export = GoldExport(self.spark, root)
        export.publish(
            _star_from_snapshot(snapshot),
            source=f"{self.tables.root}@{snapshot.load_no}",
        )
        return export.star()

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the gold tables as temp views and return their sorted names from the catalog."""
        tables = self.star()
        for name in GOLD_TABLES:
            tables[name].createOrReplaceTempView(prefix + name)
        pattern = "|".join(prefix + name for name in GOLD_TABLES)
        catalog_tables = self.spark.sql(f"SHOW TABLES LIKE '{pattern}'").collect()
        return sorted(table.tableName for table in catalog_tables if table.isTemporary)

    def _label(self, loadable_df: DataFrame, load: Load) -> DataFrame:
        labelled_df = self.classifier.label(loadable_df.select(*_LABELLED_FIELDS)).drop(
            "description"
        )
        if "similarities" in labelled_df.columns:
            load.notes["scored"] = True
            return labelled_df
        return labelled_df.withColumn("similarities", F.lit(None).cast("array<double>"))

    def _fill(
        self, load: Load, silver_df: DataFrame, files: DataFrame | None = None
    ) -> LoadReport:
        require_columns(silver_df.columns, SILVER, "silver")
        loadable_df = get_loadable_rows(silver_df)
        if files is None:
            files = silver_df.selectExpr("source_file AS file_path").distinct()

        def make_insert_task(
            table: str, transform: Callable, df: DataFrame
        ) -> Callable:
            self._before_write(table)
            return lambda: insert_absent(load, table, transform(df), _KEYS[table])

        # Materialize the labels once, while concurrently loading the tables that do not need them.
        with ExitStack() as stack:
            staged_labels = staged(self._label(loadable_df, load), "labels")
            initial_tasks = {
                "labels": partial(stack.enter_context, staged_labels),
                FACT: make_insert_task(FACT, star.transaction_fact, loadable_df),
                "dim_user": make_insert_task("dim_user", star.dim_user, loadable_df),
                "dim_date": make_insert_task("dim_date", star.dim_date, loadable_df),
                "dim_payment": make_insert_task(
                    "dim_payment", star.dim_payment, loadable_df
                ),
                "quarantine": make_insert_task(
                    "quarantine", quarantined_rows, silver_df
                ),
            }
            results = run_concurrently(self.spark, initial_tasks)
            labelled_df, _ = results.pop("labels")
            links_df = star.explode_categories(labelled_df)
            final_tasks = {
                "methods": lambda: dict(
                    labelled_df.groupBy("method").count().collect()
                ),
                "dim_category": make_insert_task(
                    "dim_category", star.dim_category, links_df
                ),
                BRIDGE: make_insert_task(BRIDGE, star.category_bridge, links_df),
                "ledger": make_insert_task("ledger", _ledger_entries, files),
            }
            results |= run_concurrently(self.spark, final_tasks)
            counts_by_method = results.pop("methods")
        load.notes["labelled"] = counts_by_method
        # The ledger entries take effect only at this commit, after all six tables are written.
        load.commit()
        compact_tables(self.tables, _KEYS)
        report = LoadReport(results, counts_by_method)
        log.info("Warehouse load %d: %s", load.load_no, report)
        return report

    def _merge_changes(
        self, load: Load, new_bridge_df: DataFrame, new_categories_df: DataFrame
    ) -> None:
        join_keys = list(_KEYS[BRIDGE])
        changes_df = load.written("bridge_changes")
        retained_df = load.before.read(BRIDGE).join(
            changes_df.filter("action = 'delete'"), join_keys, "left_anti"
        )
        inserts_df = new_bridge_df.join(
            changes_df.filter("action = 'insert'"), join_keys, "left_semi"
        )
        merged_df = retained_df.unionByName(
            inserts_df.withColumn("load_no", F.lit(load.load_no))
        )
        write_tasks = {
            BRIDGE: partial(load.replace, BRIDGE, merged_df),
            "dim_category": partial(
                insert_absent,
                load,
                "dim_category",
                new_categories_df,
                _KEYS["dim_category"],
            ),
        }
        run_concurrently(self.spark, write_tasks)
        load.commit()


def _star_from_snapshot(snapshot: Snapshot) -> Star:
    columns = gold_columns(scored=snapshot.notes.get("scored", False))
    return Star(lambda name: snapshot.read(name).select(*columns[name]))


def _ledger_entries(files: DataFrame) -> DataFrame:
    return files.withColumn("processed_at", utc_now())
