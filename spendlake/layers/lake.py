"""End-to-end pipeline under one root: CSV records, messages, bronze, silver, gold and report."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlake.layers.bronze import (
    RECORDS_PER_FILE,
    BronzeLayer,
    BronzeTotals,
    landed_transactions,
)
from spendlake.layers.export import GoldExport
from spendlake.layers.publisher import Publisher
from spendlake.layers.silver import SilverLayer
from spendlake.layers.warehouse import LoadReport, Warehouse
from spendlake.operators import overview
from spendlake.operators.star import Classifier, Star
from spendlake.sources.merging import compact_tables
from spendlake.sources.table_set import Snapshot
from spendlake.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)

STAGES = ("publish", "bronze", "silver", "gold", "export", "report")


@dataclass(frozen=True)
class LakeReport:
    """Row counts for all tables and previews of the readable ones."""

    sizes: list[Row]
    previews: list[Row]


class Lake:
    """A data lake rooted at any storage URI accessible to the Spark session.

    Each stage reads the previous stage's output, starting from a checkpoint committed with its
    own last write. Stages can therefore be run individually, rerun or resumed after a crash, in
    any order, without losing or duplicating rows. If no ``topic`` is given, messages are stored
    in a folder under the lake root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        classifier: Classifier | None = None,
        topic: Topic | None = None,
        records_per_file: int = RECORDS_PER_FILE,
    ):
        root = root.rstrip("/")
        self.spark = spark
        self.topic = topic or FolderTopic(spark, f"{root}/topic")
        self.publisher = Publisher(spark, f"{root}/published", self.topic)
        self.bronze = BronzeLayer(spark, f"{root}/bronze", records_per_file)
        self.silver = SilverLayer(spark, f"{root}/silver", keep_rejects=True)
        self.warehouse = Warehouse(spark, f"{root}/warehouse", classifier)
        self.export_root = f"{root}/gold"

    def run(
        self, records_df: DataFrame | None = None, stages: Collection[str] = STAGES
    ) -> dict[str, object]:
        """Run the selected :data:`STAGES` in order and return each stage's result.

        Publishing is skipped if no CSV ``records_df`` is given. If a stage fails, its exception
        propagates and later stages do not run.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}")
        steps = {
            "publish": lambda: (
                0 if records_df is None else self.publisher.publish(records_df)
            ),
            "bronze": self.land,
            "silver": self.clean,
            "gold": self.load,
            "export": self.export,
            "report": self.report,
        }
        results = {}
        for stage in (stage for stage in STAGES if stage in stages):
            try:
                results[stage] = steps[stage]()
            except Exception as error:
                error.add_note(f"The {stage} stage failed, and no later stage has run.")
                raise
        return results

    def follow(self, max_wait_seconds: float | None = None) -> StreamingQuery:
        """Stream the topic through bronze and silver into the warehouse in micro-batches.

        With ``max_wait_seconds``, the query runs until stopped. Otherwise it terminates once all
        available messages are processed.
        """

        def update_downstream() -> None:
            self.clean()
            self.load()

        update_downstream()
        return self.bronze.start(
            self.topic.stream(), max_wait_seconds, after_batch=update_downstream
        )

    def land(self) -> BronzeTotals:
        """Ingest new messages from the topic into bronze."""
        return self.bronze.land(self.topic.stream())

    def clean(self) -> int:
        """Clean new bronze records into silver and return the number of rows written."""
        bronze = self.bronze.tables.snapshot()
        last_processed_load = self.silver.tables.snapshot().notes.get("bronze_load", 0)
        if not bronze.row_count("records", last_processed_load):
            return 0
        rows_written = self.silver.load(
            landed_transactions(bronze, last_processed_load), bronze_load=bronze.load_no
        )
        _compact_consumed(bronze)
        return rows_written

    def adopt(self, folder: str) -> DataFrame:
        """Import externally written bronze files into silver and return the bad files."""
        bad_files_df = self.silver.adopt_folder(folder)
        if count := bad_files_df.count():
            log.warning("%d files in %s cannot be used and stay pending", count, folder)
        return bad_files_df

    def load(self) -> LoadReport:
        """Load the new silver rows into the warehouse."""
        silver = self.silver.tables.snapshot()
        last_processed_load = self.warehouse.tables.snapshot().notes.get(
            "silver_load", 0
        )
        if not silver.row_count("transactions", last_processed_load):
            return LoadReport()
        report = self.warehouse.load(
            silver.read("transactions", last_processed_load), silver_load=silver.load_no
        )
        _compact_consumed(silver)
        return report

    def full_refresh(self) -> LoadReport:
        """Drop the warehouse and rebuild it from all silver data."""
        silver = self.silver.tables.snapshot()
        return self.warehouse.full_refresh(
            silver.read("transactions"), silver_load=silver.load_no
        )

    def relabel(self) -> DataFrame:
        """Reclassify all loaded transactions with the current classifier and return the changes."""
        return self.warehouse.relabel(self.silver.transactions())

    def export(self) -> Star:
        """Export the six gold tables and return the exported copies."""
        return self.warehouse.export(self.export_root)

    def report(self) -> LakeReport:
        """Return row counts and previews for bronze, silver and the exported gold tables."""
        loaders = overview.get_table_loaders(
            partial(landed_transactions, self.bronze.tables.snapshot()),
            self.silver.transactions,
            GoldExport(self.spark, self.export_root).star(),
        )
        sizes = overview.get_table_sizes(self.spark, loaders).collect()
        readable = {
            row.table_name: loaders[row.table_name] for row in sizes if not row.problem
        }
        report = LakeReport(
            sizes, overview.previews(readable).collect() if readable else []
        )
        log.info("Lake: %s", {row.table_name: row.row_count for row in sizes})
        return report

    def unused_folders(self) -> list[str]:
        """List unreferenced folders across all layers. They are never deleted automatically."""
        layers = (self.publisher, self.bronze, self.silver, self.warehouse)
        table_sets = [
            *(layer.tables for layer in layers),
            GoldExport(self.spark, self.export_root),
        ]
        return [folder for tables in table_sets for folder in tables.unused_folders()]


def _compact_consumed(snapshot: Snapshot) -> None:
    """Compact a layer's small folders once the next layer no longer needs them kept separate."""
    empty_sort_keys = dict.fromkeys(snapshot.live, ())
    compact_tables(snapshot.tables, empty_sort_keys, up_to_load=snapshot.load_no)
