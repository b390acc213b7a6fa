"""I/O for folders of external Parquet files, which may be corrupt or have different schemas.

Spark's built-in reader skips empty files, expects a single schema, and either fails on corrupt
files or silently ignores them. These folders are therefore listed and read in tasks with PyArrow.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlake.operators.keyed import salted_join, union_all
from spendlake.schemas import Columns, to_ddl
from spendlake.shipping import ship_package
from spendlake.sources.filesystem import Folder, TaskFolder
from spendlake.sources.scratch import materialize, staged
from spendlake.sources.tables import create_small_table

UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"

ROWS_PER_TASK = 500_000
"""Files with more rows than this are split across tasks by row group."""

_FILES_PER_TASK = 2_000
_ENTRIES_PER_BATCH = 10_000
_READ_ERRORS = (OSError, ValueError, pa.ArrowException)
_ENTRY_SCHEMA = {"file_name": "string", "size_bytes": "bigint", "is_folder": "boolean"}
_SPLIT_SCHEMA = {
    "file_name": "string",
    "row_groups": "array<int>",
    "skipped": "bigint",
    "rows": "bigint",
}
_PLACEHOLDER = "_spendlake_record"


@dataclass(frozen=True)
class ScannedFiles:
    """A scan result. ``files`` has ``file_path``, ``rows_read`` and a nullable ``error`` per file.

    ``rows`` holds every row read, with the requested columns, the file's path as ``source_file``
    and a 1-based ``row_no``.
    """

    files: DataFrame
    rows: DataFrame

    def bad_files(self) -> DataFrame:
        """Return ``file_path`` and ``error`` for the invalid files."""
        return self.files.where("error IS NOT NULL").select("file_path", "error")

    def sound_files(self) -> DataFrame:
        """Return ``file_path`` and ``rows_read`` for the valid files."""
        return self.files.where("error IS NULL").drop("error")

    def rows_of(self, files: DataFrame) -> DataFrame:
        """Return the rows of the given valid files, joined with the other columns of ``files``."""
        selected_files = files.withColumnRenamed("file_path", "source_file")
        return salted_join(self.rows, selected_files, ["source_file"], "row_no")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's ``*.parquet`` files, including empty ones, without opening them.

    ``file_path`` is the URI recorded in ledgers, and ``file_name`` is relative to the folder.
    """
    ship_package(spark)
    root, levels = Folder(spark, folder), []
    list_entries = partial(
        _list_entries, root.for_tasks(), _arrow_schema(_ENTRY_SCHEMA)
    )
    folders = create_small_table(spark, [[""]], {"file_name": "string"})
    while not folders.isEmpty():
        levels.append(
            materialize(
                folders.mapInArrow(list_entries, to_ddl(_ENTRY_SCHEMA)), "listing"
            )
        )
        folders = (
            levels[-1]
            .where("is_folder")
            .repartition(spark.sparkContext.defaultParallelism)
        )
    files = union_all(levels).where("NOT is_folder AND endswith(file_name, '.parquet')")
    file_path = F.concat(F.lit(f"{root.uri}/"), "file_name")
    return files.select(file_path.alias("file_path"), "file_name", "size_bytes")


@contextmanager
def scan_new_files(
    ledger: DataFrame, folder: str, columns: Columns, rows_per_task: int = ROWS_PER_TASK
) -> Iterator[ScannedFiles]:
    """Scan the files not yet in the ledger. Their rows are available only in the ``with`` block.

    A file is marked :data:`UNREADABLE` if it cannot be read in full. Otherwise it is marked
    :data:`MISSING_COLUMN` if any of ``columns`` has no exact name match. A column requested as a
    string may be stored as any type.
    """
    spark = ledger.sparkSession
    root = Folder(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    scan_schema = {
        "file_name": "string",
        "row_no": "bigint",
        "error": "string",
        **columns,
    }
    plan_splits = partial(
        _plan_splits, root.for_tasks(), _arrow_schema(_SPLIT_SCHEMA), rows_per_task
    )
    read_splits = partial(
        _read_splits, root.for_tasks(), _arrow_schema(scan_schema), list(columns)
    )

    all_files = list_files(spark, folder)
    num_tasks = max(all_files.count() // _FILES_PER_TASK, parallelism)
    new_files = all_files.join(ledger, "file_path", "left_anti").repartition(num_tasks)
    splits = materialize(
        new_files.mapInArrow(plan_splits, to_ddl(_SPLIT_SCHEMA)), "pieces"
    )
    num_tasks += (splits.agg(F.sum("rows")).first()[0] or 0) // rows_per_task

    with staged(
        splits.repartition(num_tasks).mapInArrow(read_splits, to_ddl(scan_schema)),
        "scanned",
    ) as (df, _):
        df = df.withColumn("source_file", F.concat(F.lit(f"{root.uri}/"), "file_name"))
        files = df.groupBy(F.col("source_file").alias("file_path")).agg(
            F.count("row_no").alias("rows_read"), F.max("error").alias("error")
        )
        records = df.where("row_no IS NOT NULL").drop("file_name", "error")
        yield ScannedFiles(materialize(files, "files"), records)


def _arrow_schema(columns: Columns) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(columns)))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _list_entries(
    storage: TaskFolder, schema: pa.Schema, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for folder in _iter_rows(folders):
        entries = [
            dict(zip(schema.names, entry))
            for entry in storage.entries(folder["file_name"])
        ]
        yield from pa.Table.from_pylist(entries, schema).to_batches(_ENTRIES_PER_BATCH)


def _plan_splits(
    storage: TaskFolder,
    schema: pa.Schema,
    rows_per_task: int,
    files: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def split_file(name: str) -> Iterator[tuple]:
        try:
            with storage.open(name) as stream:
                footer = pq.read_metadata(stream)
            group_sizes = [
                footer.row_group(i).num_rows for i in range(footer.num_row_groups)
            ]
        except _READ_ERRORS:
            # Still emit one split, so that the reader hits the same error and reports it.
            group_sizes = []
        first_group = row_offset = row_count = 0
        for i, group_size in enumerate(group_sizes):
            if row_count >= rows_per_task:
                yield name, list(range(first_group, i)), row_offset, row_count
                first_group = i
                row_offset = row_offset + row_count
                row_count = 0
            row_count += group_size
        yield name, list(range(first_group, len(group_sizes))), row_offset, row_count

    for batch in files:
        splits = [
            split
            for name in batch["file_name"].to_pylist()
            for split in split_file(name)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(splits, pa.struct(schema)))


def _read_splits(
    storage: TaskFolder,
    schema: pa.Schema,
    wanted: list[str],
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each split's rows, then a status row with a null ``row_no`` and the error, if any."""

    def read_split(
        file: pq.ParquetFile, split: dict, has_all_columns: bool
    ) -> Iterator[pa.RecordBatch]:
        row_no = split["skipped"] + 1
        for batch in file.iter_batches(
            _ENTRIES_PER_BATCH, split["row_groups"], use_threads=False
        ):
            if has_all_columns:
                arrays = dict(zip(batch.schema.names, batch.columns))
                values = {
                    name: _cast_array(arrays[name], schema.field(name).type)
                    for name in wanted
                }
                values["file_name"] = pa.repeat(split["file_name"], len(batch))
                values["row_no"] = np.arange(row_no, row_no + len(batch))
                yield pa.record_batch({**values, "error": pa.nulls(len(batch))}, schema)
            row_no += len(batch)
        if row_no != split["skipped"] + split["rows"] + 1:
            raise OSError("The file has fewer rows than its footer says")

    for split in _iter_rows(pieces):
        try:
            with storage.open(split["file_name"]) as stream:
                file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
                has_all_columns = set(wanted) <= set(file.schema_arrow.names)
                yield from (
                    read_split(file, split, has_all_columns) if split["rows"] else ()
                )
            error = None if has_all_columns else MISSING_COLUMN
        except _READ_ERRORS:
            error = UNREADABLE
        status_row = {"file_name": split["file_name"], "error": error}
        yield pa.RecordBatch.from_pylist([status_row], schema)


def _cast_array(values: pa.Array, dtype: pa.DataType) -> pa.Array:
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    return _cast_to_string(values) if pa.types.is_string(dtype) else values.cast(dtype)


def _cast_to_string(values: pa.Array) -> pa.Array:
    """Cast to strings, avoiding scientific notation for numbers.

    Timestamps are truncated to microseconds, and timezone-aware ones are formatted in UTC.
    """
    if pa.types.is_timestamp(values.type):
        naive_ts = values.cast(pa.timestamp(values.type.unit))
        if naive_ts.type.unit == "ns":
            naive_ts = pc.floor_temporal(naive_ts, unit="microsecond").cast(
                pa.timestamp("us")
            )
        return naive_ts.cast(pa.string())
    if pa.types.is_floating(values.type):
        formatter = partial(np.format_float_positional, trim="0")
    elif pa.types.is_decimal(values.type):
        formatter = "{:f}".format
    elif pa.types.is_nested(values.type):
        formatter = str
    else:
        return values.cast(pa.string())
    return pa.array(
        [None if x is None else formatter(x) for x in values.to_pylist()], pa.string()
    )


def write_with_source_schemas(records: DataFrame, folder: str) -> int:
    """Write CSV records to Parquet files with only their header's columns. Return the row count.

    A Spark write supports only one schema, so tasks write the files directly, in a single pass
    regardless of the number of headers. File names are deterministic across task retries.
    """
    ship_package(records.sparkSession)
    target = Folder(records.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{target.uri} exists already")
    target.create()
    storage = target.for_tasks()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for schema, tables in groupby(_group_by_schema(batches), key=itemgetter(0)):
            schema_hash = hashlib.sha256(repr(schema.names).encode()).hexdigest()[:24]
            name = f"part-{TaskContext.get().partitionId():05d}-{schema_hash}.parquet"
            with storage.writing(name) as stream, pq.ParquetWriter(
                stream, schema
            ) as writer:
                for _, table in tables:
                    writer.write_table(table)
                    yield pa.record_batch({"rows": [len(table)]})

    entries_df = records.select(F.sort_array(F.map_entries("fields")).alias("entries"))
    fields_df = entries_df.selectExpr("entries.key AS names", "entries.value AS texts")
    sorted_df = fields_df.withColumn("layout", F.to_json("names")).sortWithinPartitions(
        "layout"
    )
    return (
        sorted_df.mapInArrow(write_partition, "rows bigint")
        .agg(F.sum("rows"))
        .first()[0]
        or 0
    )


def _group_by_schema(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Schema, pa.Table]]:
    """Yield ``(schema, table)`` for each run of consecutive records with the same columns."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["layout"]).run_ends.to_pylist()
        for start, end in pairwise([0, *run_ends]):
            names, values = batch["names"][start].as_py(), batch["texts"][start:end]
            # Add a placeholder column to every file so records with no fields are still counted.
            schema = pa.schema(dict.fromkeys([*names, _PLACEHOLDER], pa.string()))
            columns = [pc.list_element(values, i) for i in range(len(names))]
            yield schema, pa.table(
                [*columns, pa.nulls(end - start, pa.string())], schema=schema
            )


def read_with_merged_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of Parquet files into one DataFrame with the union of their columns.

    ``Email`` and ``email`` are distinct columns, so the DataFrame belongs to a separate,
    case-sensitive session.
    """
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    return (
        case_sensitive_spark.read.option("mergeSchema", True)
        .parquet(folder)
        .drop(_PLACEHOLDER)
    )
