"""Silver layer: validated, typed transactions and a ledger of processed bronze files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.dates import utc_now
from spendlake.operators.cleaning import clean_transactions, rejected_rows
from spendlake.operators.files import filter_by_ledger
from spendlake.operators.ordered import BlockWindow, RunningSum
from spendlake.schemas import LEDGER, RAW_TRANSACTION, SILVER
from spendlake.session import run_concurrently
from spendlake.sources.parquet_files import ROWS_PER_TASK, scan_new_files
from spendlake.sources.scratch import materialize, staged
from spendlake.sources.table_set import LOAD_NO, Load, TableSet

log = logging.getLogger(__name__)

_FILE_STATS_COLUMNS = {
    "first_seq": "bigint",
    "rows_read": "bigint",
    "rows_written": "bigint",
}
_SCHEMAS = {
    "transactions": SILVER,
    "rejects": {**SILVER, **RAW_TRANSACTION, "reasons": "array<string>"},
    "ledger": {**LEDGER, **_FILE_STATS_COLUMNS, **LOAD_NO},
}


@dataclass(frozen=True)
class FileProgress:
    """Bronze file counts for a run: total, previously processed and newly processed."""

    total_files: int
    processed_files: int
    new_files: int


class SilverLayer:
    """Cleans each bronze file exactly once.

    A file's rows and its ledger entry are committed atomically in one load. If a run fails
    between the two writes, neither is visible and a retry creates no duplicates. With
    ``keep_rejects``, rows rejected during cleaning are also stored.

    :meth:`load` and :meth:`adopt_folder` sequence new rows after all existing rows, regardless
    of source. ``arrival_seq`` therefore fully determines arrival order, so rebuilding the
    warehouse from silver retains the same rows.
    """

    def __init__(self, spark: SparkSession, root: str, *, keep_rejects: bool = False):
        self.spark = spark
        self.tables = TableSet(spark, root, _SCHEMAS)
        self.keep_rejects = keep_rejects

    def transactions(self) -> DataFrame:
        """Read all silver transactions."""
        return self.tables.read("transactions")

    def ledger(self) -> DataFrame:
        """Read the ledger, which has one row per processed bronze file."""
        return self.tables.read("ledger")

    def adopt_ledger(self, ledger_df: DataFrame) -> None:
        """Seed a new layer from an external ledger. Imported entries have no row counts."""
        self.tables.seed(
            "ledger",
            ledger_df.withColumns(dict.fromkeys(_FILE_STATS_COLUMNS, F.lit(None))),
        )

    def load(self, bronze_df: DataFrame, **metadata: object) -> int:
        """Clean and load rows from files known to be new. Return the number of rows written."""
        load = self.tables.begin()
        load.notes.update(metadata)
        if (last_seq := load.notes.get("last_seq")) is not None:
            min_seq = bronze_df.agg(F.min("arrival_seq")).first()[0] or 0
            seq_offset = max(last_seq + 1 - min_seq, 0)
            bronze_df = bronze_df.withColumn(
                "arrival_seq", F.col("arrival_seq") + seq_offset
            )
        return self._clean(load, bronze_df, _compute_file_stats(bronze_df))

    def load_new_files(self, bronze_df: DataFrame) -> FileProgress:
        """Clean and load rows whose ``source_file`` is not in the ledger. No-op if none exist."""
        load = self.tables.begin()
        with staged(_compute_file_stats(bronze_df), "files") as (files_df, total_count):
            pending_df = files_df.join(
                load.before.read("ledger"), "file_path", "left_anti"
            )
            new_count = pending_df.count()
            if new_count:
                self._clean(
                    load,
                    filter_by_ledger(bronze_df, pending_df, ledgered=True),
                    pending_df,
                )
        progress = FileProgress(
            total_files=total_count,
            processed_files=total_count - new_count,
            new_files=new_count,
        )
        log.info("Silver: %s", progress)
        return progress

    def load_folder(self, folder: str) -> DataFrame:
        """Clean and load a folder's bronze files that are not in the ledger, skipping bad files.

        Return the ``file_path`` and ``error`` of each bad file. Bad files add no rows or ledger
        entries, so the next run retries them. Existing ``arrival_seq`` values are preserved.
        """
        load = self.tables.begin()
        schema = {"arrival_seq": "bigint", **RAW_TRANSACTION}
        with scan_new_files(load.before.read("ledger"), folder, schema) as scan:
            if not (valid_files_df := scan.sound_files()).isEmpty():
                first_seq_df = _compute_file_stats(scan.rows).drop("rows_read")
                self._clean(
                    load,
                    scan.rows_of(valid_files_df),
                    valid_files_df.join(first_seq_df, "file_path", "left"),
                )
        return scan.bad_files()

    def adopt_folder(
        self, folder: str, rows_per_task: int = ROWS_PER_TASK
    ) -> DataFrame:
        """Like :meth:`load_folder`, but for externally written files whose column types may differ.

        ``arrival_seq`` is assigned by file path, then by row position within each file.
        """
        load = self.tables.begin()
        ledger_df = load.before.read("ledger")
        last_seq = load.notes.get("last_seq", -1)
        with scan_new_files(ledger_df, folder, RAW_TRANSACTION, rows_per_task) as scan:
            if not (valid_files_df := scan.sound_files()).isEmpty():
                window = BlockWindow(order=["file_path"])
                cumulative_df = window.apply(
                    window.split(valid_files_df), so_far=RunningSum(F.col("rows_read"))
                )
                first_seq = F.col("so_far") - F.col("rows_read") + (last_seq + 1)
                files_df = materialize(
                    cumulative_df.withColumn("first_seq", first_seq), "files"
                )
                bronze_df = scan.rows_of(files_df.select("file_path", "first_seq"))
                self._clean(
                    load,
                    bronze_df.selectExpr("*", "first_seq + row_no - 1 arrival_seq"),
                    files_df,
                )
        return scan.bad_files()

    def _clean(self, load: Load, bronze_df: DataFrame, files_df: DataFrame) -> int:
        steps = {
            "transactions": lambda: load.append(
                "transactions", clean_transactions(bronze_df)
            ),
            "last_seq": lambda: bronze_df.agg(F.max("arrival_seq")).first()[0],
        }
        if self.keep_rejects:
            steps["rejects"] = lambda: load.append("rejects", rejected_rows(bronze_df))
        results = run_concurrently(self.spark, steps)
        if (max_seq := results["last_seq"]) is not None:
            load.notes["last_seq"] = max(max_seq, load.notes.get("last_seq", max_seq))

        written_counts_df = _group_by_file(load.written("transactions")).agg(
            F.count("*").alias("rows_written")
        )
        entries_df = files_df.join(written_counts_df, "file_path", "left").fillna(
            0, "rows_written"
        )
        load.append("ledger", entries_df.withColumn("processed_at", utc_now()))
        load.commit()
        return results["transactions"]


def _group_by_file(df: DataFrame) -> GroupedData:
    return df.groupBy(F.col("source_file").alias("file_path"))


def _compute_file_stats(bronze_df: DataFrame) -> DataFrame:
    return _group_by_file(bronze_df).agg(
        F.expr("min(arrival_seq) first_seq"), F.expr("count(*) rows_read")
    )
