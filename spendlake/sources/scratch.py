"""Working folders and intermediate tables, under the cluster's ``spark.checkpoint.dir``."""

import gc
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_process_scratch_folders: set[str] = set()
_scoped_scratch_folders: ContextVar[set[str]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return the URI of a new folder that all executors share and that survives executor loss."""
    folder = f"{get_shared_folder(spark)}/spendlake-{purpose}-{uuid4().hex}"
    _process_scratch_folders.add(folder)
    _scoped_scratch_folders.get(set()).add(folder)
    return folder


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder returned by :func:`create_scratch_folder` in this process.

    Raises ``KeyError`` for any other folder.
    """
    _process_scratch_folders.remove(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
        path, True
    )


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of finished jobs' shuffle files before the next large job starts.

    Spark frees them once their plans are garbage collected, which may otherwise take half an hour.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit.

    DataFrames are lazy and may read from these folders, so write results inside the block.
    """
    created_folders: set[str] = set()
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders & _process_scratch_folders:
            remove_scratch_folder(spark, folder)


def write_parquet(rows: DataFrame, folder: str, **options: object) -> int:
    """Write to a folder that must not exist yet and return the row count observed while writing."""
    observation = Observation()
    rows.observe(observation, F.expr("count(*) AS rows")).write.options(
        **options
    ).parquet(folder)
    return observation.get["rows"]


def materialize(rows: DataFrame, purpose: str, **options: object) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back to truncate its lineage."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, purpose)
    rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged(
    rows: DataFrame, purpose: str, **options: object
) -> Iterator[tuple[DataFrame, int]]:
    """Materialize a DataFrame, yield it with its row count, and delete the files on exit."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, purpose)
    try:
        row_count = write_parquet(rows, folder, **options)
        yield spark.read.schema(rows.schema).parquet(folder), row_count
    finally:
        remove_scratch_folder(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Partitions are recomputed on executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
