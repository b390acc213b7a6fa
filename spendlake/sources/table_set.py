"""Sets of Parquet tables updated atomically through sequentially numbered loads.

A load writes plain Parquet folders under new names, then a small commit marker that lists all
live folders. Readers use only the latest marker, so a partially failed load is never visible,
retries need no cleanup, and nothing is ever overwritten or deleted::

    <root>/<table>/load-000002-<attempt>/part-*.parquet
    <root>/_loads/000002.json

Each table set supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.schemas import Columns, to_ddl
from spendlake.sources.filesystem import Folder
from spendlake.sources.scratch import write_parquet
from spendlake.sources.tables import conform_to_schema, create_empty_table

LOAD_NO = {"load_no": "int"}
"""Declare this column on a table to record the load that first wrote each row."""


@dataclass(frozen=True)
class Part:
    """One data folder of a table, containing rows from loads up to ``load_no``.

    If ``is_sorted`` is true, each file holds one sorted key range.
    """

    folder: str
    load_no: int
    rows: int
    is_sorted: bool = False


class TableSet:
    """The tables under one root URI. Before the first load, each reads as empty with its schema."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, Columns]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self._markers = Folder(spark, f"{self.root}/_loads")
        self._last_seen = 0
        self._read_marker = lru_cache(maxsize=8)(self._read_marker)

    def snapshot(self, load_no: int | None = None) -> Snapshot:
        """Return the snapshot as of ``load_no``, defaulting to the latest committed load."""
        return self._read_marker(self._last_load() if load_no is None else load_no)

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest committed load."""
        return self.snapshot().read(table)

    def read_parts(self, table: str, parts: Iterable[Part]) -> DataFrame:
        """Read the given parts of a table."""
        folders = [f"{self.root}/{part.folder}" for part in parts if part.rows]
        if not folders:
            return create_empty_table(self.spark, self.schemas[table])
        return self.spark.read.schema(to_ddl(self.schemas[table])).parquet(*folders)

    def begin(self) -> Load:
        """Start the next load."""
        return Load(self.snapshot(), self._markers)

    def seed(self, table: str, rows: DataFrame) -> None:
        """Commit the rows as the initial load. Do nothing if any load is already committed."""
        load = self.begin()
        if load.load_no == 1:
            load.append(table, rows)
            load.commit()

    def unused_folders(self) -> list[str]:
        """List folders that were replaced, or orphaned by failed loads, for the owner to delete.

        Folders of an in-progress load are excluded. Readers of an older snapshot may still
        be using a replaced folder.
        """
        snapshot = self.snapshot()
        live_folders = {
            part.folder for parts in snapshot.live.values() for part in parts
        }
        return [
            f"{self.root}/{folder}"
            for folder in Folder(self.spark, self.root).matches("*/load-*-*")
            if folder not in live_folders
            and int(folder.split("-")[-2]) <= snapshot.load_no
        ]

    def _read_marker(self, load_no: int) -> Snapshot:
        if load_no == 0:
            return Snapshot(self, load_no, live={}, notes={})
        marker = json.loads(self._markers.read_text(_marker_name(load_no)))
        live_parts = {
            table: [Part(**part) for part in parts]
            for table, parts in marker["live"].items()
        }
        return Snapshot(self, load_no, live_parts, marker["notes"])

    def _last_load(self) -> int:
        def is_uncommitted(load_no: int) -> bool:
            return not self._markers.exists(_marker_name(load_no))

        # Load numbers have no gaps, so exponential search finds the latest without a full listing.
        latest, step = self._last_seen, 1
        while not is_uncommitted(latest + step):
            latest, step = latest + step, step * 2
        latest += bisect_left(
            range(latest + 1, latest + step), True, key=is_uncommitted
        )
        self._last_seen = latest
        return latest


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a table set as of one committed load."""

    tables: TableSet
    load_no: int
    live: Mapping[str, Sequence[Part]]
    notes: Mapping[str, Any]

    def parts(self, table: str, after_load: int = 0) -> list[Part]:
        """Return the table's parts that contain rows loaded after ``after_load``, newest first."""
        return [part for part in self.live.get(table, ()) if part.load_no > after_load]

    def read(self, table: str, after_load: int = 0) -> DataFrame:
        """Read the parts selected by :meth:`parts`."""
        return self.tables.read_parts(table, self.parts(table, after_load))

    def row_count(self, table: str, after_load: int = 0) -> int:
        """Return the row count of :meth:`read`, using only the commit marker."""
        return sum(part.rows for part in self.parts(table, after_load))

    def folders(self, table: str) -> list[str]:
        """Return the URIs of the table's Parquet folders, for use by external tools."""
        return [f"{self.tables.root}/{part.folder}" for part in self.parts(table)]


class Load:
    """A transaction on a table set. Its changes become visible atomically on :meth:`commit`.

    A load writes each table at most once, and may write different tables from different
    threads. ``notes`` holds small JSON metadata values, such as the input offset; they are
    committed with the data and inherited by later loads.
    """

    def __init__(self, before: Snapshot, markers: Folder):
        self.before = before
        self.load_no = before.load_no + 1
        self.notes = dict(before.notes)
        self._tables = before.tables
        self._markers = markers
        self._attempt = uuid4().hex[:12]
        self._live = dict(before.live)

    def append(self, table: str, rows: DataFrame, **writer_options: object) -> int:
        """Append rows to a table and return the number written."""
        part = self._write(table, rows, writer_options)
        self._live[table] = [part, *self._live.get(table, ())]
        return part.rows

    def _write(
        self, table: str, rows: DataFrame, options: Mapping[str, object]
    ) -> Part:
        columns = self._tables.schemas[table]
        if "load_no" in columns and "load_no" not in rows.columns:
            rows = rows.withColumn("load_no", F.lit(self.load_no))
        folder = f"{table}/load-{self.load_no:06d}-{self._attempt}"
        target = f"{self._tables.root}/{folder}"
        row_count = write_parquet(
            conform_to_schema(rows, columns, table), target, **options
        )
        return Part(folder, self.load_no, row_count)

    def clear(self, table: str) -> None:
        """Truncate a table without deleting its files."""
        self._live.pop(table, None)

    def replace(self, table: str, rows: DataFrame) -> int:
        """Overwrite a table with ``rows``, which may be derived from its previous contents."""
        self.clear(table)
        return self.append(table, rows)

    def compact(
        self, table: str, parts: Sequence[Part], key: Sequence[str] = ()
    ) -> None:
        """Merge adjacent parts (newest first) into one with large files, sorted by ``key`` if set."""
        df = self._tables.read_parts(table, parts)
        new_part = self._write(
            table, df.orderBy(*key) if key else df.hint("rebalance"), {}
        )
        merged_part = Part(
            new_part.folder, parts[0].load_no, new_part.rows, is_sorted=bool(key)
        )
        remaining_parts = [part for part in self._live[table] if part not in parts]
        self._live[table] = sorted(
            [merged_part, *remaining_parts], key=lambda part: -part.load_no
        )

    def row_count(self, table: str) -> int:
        """Return the table's row count, including this load's uncommitted changes."""
        return sum(part.rows for part in self._live.get(table, ()))

    def written(self, table: str) -> DataFrame:
        """Read back the rows this load just wrote to a table."""
        return self._tables.read_parts(table, self._live[table][:1])

    def commit(self) -> Snapshot:
        """Make the load visible to readers. Fails if another writer committed since it began."""
        live_parts = {
            table: list(map(asdict, parts)) for table, parts in self._live.items()
        }
        marker = json.dumps({"live": live_parts, "notes": self.notes})
        self._markers.write_new(_marker_name(self.load_no), marker.encode())
        return self._tables.snapshot(self.load_no)


def replace_table(rows: DataFrame, root: str, table: str) -> DataFrame:
    """Create or overwrite a table under ``root`` and read it back."""
    load = TableSet(rows.sparkSession, root, {table: dict(rows.dtypes)}).begin()
    load.replace(table, rows)
    return load.commit().read(table)


def _marker_name(load_no: int) -> str:
    return f"{load_no:06d}.json"
