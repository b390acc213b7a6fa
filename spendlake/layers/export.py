"""Export gold table snapshots as plain Parquet for external tools::

    <root>/CURRENT                                    the name of the current snapshot
    <root>/export-000002-<attempt>/<table>.parquet/   exactly the rows of one table

Each export writes a full snapshot and then atomically replaces ``CURRENT``. Readers always see
a consistent set of tables from one export, and partially written exports are never visible.
"""

import json
from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators.star import Star
from spendlake.schemas import GOLD_TABLES, to_ddl
from spendlake.session import run_concurrently
from spendlake.sources.filesystem import Folder
from spendlake.sources.tables import read_parquet, table_path

POINTER_FILE = "CURRENT"
_METADATA_FILE = "_export.json"


class GoldExport:
    """Manages the exported gold snapshots under a root URI."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._uri = root.rstrip("/")
        self._root = Folder(spark, root)

    def publish(
        self,
        tables: Star,
        table_names: Iterable[str] = GOLD_TABLES,
        source: str | None = None,
    ) -> None:
        """Publish the tables as a new snapshot, unless the current one has the same ``source``."""
        current = self._current()
        if source and self._describe(current).get("source") == source:
            return
        snapshot = (
            f"export-{_parse_snapshot_number(current) + 1:06d}-{uuid4().hex[:12]}"
        )
        folder = f"{self._uri}/{snapshot}"
        selected_tables = {name: tables[name] for name in table_names}
        writes = {
            name: partial(df.write.parquet, table_path(folder, name))
            for name, df in selected_tables.items()
        }
        run_concurrently(self._spark, writes)
        schemas = {name: dict(df.dtypes) for name, df in selected_tables.items()}
        metadata_json = json.dumps({"source": source, "columns": schemas})
        self._root.write_new(f"{snapshot}/{_METADATA_FILE}", metadata_json.encode())
        self._root.replace(POINTER_FILE, snapshot.encode())

    def current_folder(self) -> str | None:
        """Return the URI of the current snapshot, which has one ``<table>.parquet`` per table."""
        current = self._current()
        return current and f"{self._uri}/{current}"

    def star(self) -> Star:
        """Return the current snapshot's tables. Reading a table that was not exported raises."""
        current = self._current()
        schemas = self._describe(current).get("columns", {})

        def read_table(name: str) -> DataFrame:
            if name not in schemas:
                raise FileNotFoundError(f"{name} has not been exported to {self._uri}")
            path = table_path(f"{self._uri}/{current}", name)
            return self._spark.read.schema(to_ddl(schemas[name])).parquet(path)

        return Star(read_table)

    def unused_folders(self) -> list[str]:
        """List superseded or incomplete snapshot folders for the caller to delete."""
        current = self._current()
        return [
            f"{self._uri}/{snapshot}"
            for snapshot in self._root.matches("export-*-*")
            if snapshot != current
            and _parse_snapshot_number(snapshot) <= _parse_snapshot_number(current)
        ]

    def _current(self) -> str | None:
        return (
            self._root.read_text(POINTER_FILE)
            if self._root.exists(POINTER_FILE)
            else None
        )

    def _describe(self, snapshot: str | None) -> dict:
        return (
            json.loads(self._root.read_text(f"{snapshot}/{_METADATA_FILE}"))
            if snapshot
            else {}
        )


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the folder's current snapshot, falling back to plain ``<table>.parquet`` tables."""
    folder = GoldExport(spark, folder).current_folder() or folder
    return Star(
        lambda name: read_parquet(
            spark, table_path(folder, name), GOLD_TABLES[name].columns
        )
    )


def _parse_snapshot_number(snapshot: str | None) -> int:
    return int(snapshot.split("-")[1]) if snapshot else 0
