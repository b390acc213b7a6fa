"""Base class for streaming jobs that commit each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlake.schemas import Columns
from spendlake.session import default_settings
from spendlake.sources.filesystem import Folder
from spendlake.sources.merging import compact_tables
from spendlake.sources.scratch import scratch_scope
from spendlake.sources.table_set import Load, TableSet

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under one root.

    Spark replays a batch if the query stopped before checkpointing its progress. To keep writes
    idempotent, each batch is one load that records the batch ID, and committed batches are skipped.
    No job sets a watermark, so late messages are never dropped.
    """

    schemas: ClassVar[Mapping[str, Columns]]
    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}
    """Default Spark settings for this job's query. Values set on the session take precedence."""
    compacted: ClassVar[Mapping[str, Sequence[str]]] = {}
    """Tables to compact, mapped to their lookup keys. Every batch reads and appends to them."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = TableSet(spark, root, self.schemas)
        self._checkpoint = Folder(spark, f"{self.tables.root}/_checkpoint")

    @abstractmethod
    def transform(self, messages: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write(self, batch_df: DataFrame, load: Load) -> None:
        """Write a transformed batch to the job's tables. Scratch tables are deleted afterwards."""

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write and commit a transformed batch, unless it was already committed."""
        load = self.tables.begin()
        if batch_id <= load.notes.get("batch_id", -1):
            # Stateful operators commit their state only after their output has been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            self.write(batch_df, load)
        load.notes["batch_id"] = batch_id
        load.commit()
        compact_tables(self.tables, self.compacted)

    def start(
        self,
        messages: DataFrame,
        trigger_seconds: float | None = None,
        after_batch: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        With ``trigger_seconds``, the query runs indefinitely and triggers at that interval.
        Otherwise it processes all currently available messages and stops.
        """
        if "batch_id" in self.tables.snapshot().notes and not self._checkpoint.exists(
            "offsets"
        ):
            raise RuntimeError(
                f"{self._checkpoint.uri} is gone, so batches would be numbered anew and skipped"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply_batch(batch_df, batch_id)
            if after_batch:
                after_batch()

        writer = self.transform(messages).writeStream.outputMode(self.output_mode)
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
            )
        with default_settings(messages.sparkSession, self.settings):
            return writer.foreachBatch(process_batch).start(
                checkpointLocation=self._checkpoint.uri
            )

    def drain(self, messages: DataFrame, max_batches: int | None = None) -> None:
        """Process all currently available messages, stopping early after ``max_batches`` if set."""
        first_batch_id = self.tables.snapshot().notes.get("batch_id", -1) + 1

        def reached_batch_limit() -> bool:
            return (
                self.tables.snapshot().notes.get("batch_id", -1) + 1 - first_batch_id
                == max_batches
            )

        def stop_at_batch_limit() -> None:
            # Only the query's own thread can stop it exactly at a batch boundary.
            if reached_batch_limit():
                raise InterruptedError(
                    f"Stopping after {max_batches} batches, as asked"
                )

        try:
            self.start(messages, after_batch=stop_at_batch_limit).awaitTermination()
        except StreamingQueryException:
            if not reached_batch_limit():
                raise
