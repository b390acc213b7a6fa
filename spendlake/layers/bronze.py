"""Bronze layer: ingests every message exactly once, without validation."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.dates import utc_now
from spendlake.operators.arrival import (
    POSITION_COLUMNS,
    arrival_order,
    partition_max_timestamps,
)
from spendlake.operators.messages import (
    dead_letters,
    decode_messages,
    get_valid_messages,
)
from spendlake.schemas import BRONZE, MESSAGE, RAW_TRANSACTION
from spendlake.session import run_concurrently
from spendlake.sources.scratch import cached
from spendlake.sources.table_set import Load, Snapshot
from spendlake.sources.tables import create_empty_table
from spendlake.streaming.job import StreamJob

log = logging.getLogger(__name__)

RECORDS_PER_FILE = 1_000_000

_ARRIVAL_COLUMNS = {
    "arrival_seq": "bigint",
    "batch_no": "bigint",
    "msg_partition": "bigint",
}


@dataclass(frozen=True)
class BronzeTotals:
    """Cumulative ingestion counts across all runs."""

    records: int
    files: int
    dead_letters: int


class BronzeLayer(StreamJob):
    """Writes valid messages to ``records`` and the rest, as raw bytes, to ``dead_letters``.

    Both tables include a 1-based ``batch_no`` and an ``arrival_seq``. For an unpartitioned topic,
    ``arrival_seq`` is the offset. Partitioned messages are numbered consecutively across batches,
    by :func:`arrival_order` within each batch, and use the broker timestamp as ``sent_at``.
    """

    schemas = {
        "records": {
            **_ARRIVAL_COLUMNS,
            "msg_offset": "bigint",
            "sent_at": "timestamp_ntz",
            **RAW_TRANSACTION,
            "raw_payload": "binary",
            "ingested_at": "timestamp_ntz",
        },
        "dead_letters": {**_ARRIVAL_COLUMNS, **MESSAGE, "reason": "string"},
        "clocks": {"msg_partition": "bigint", "appended_at": "timestamp_ntz"},
    }

    def __init__(
        self, spark: SparkSession, root: str, records_per_file: int = RECORDS_PER_FILE
    ):
        super().__init__(spark, root)
        self.records_per_file = records_per_file

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return decode_messages(messages_df)

    def write(self, batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df) as decoded_df:
            if "msg_partition" in decoded_df.columns:
                self._store(_assign_arrival_seq(decoded_df, load), load)
            else:
                sequenced_df = decoded_df.selectExpr(
                    "*", "msg_offset arrival_seq", "0 msg_partition"
                )
                self._store(sequenced_df, load)

    def _store(self, decoded_df: DataFrame, load: Load) -> None:
        batch_no = load.notes.get("batches", 0) + 1
        decoded_df = decoded_df.withColumn("batch_no", F.lit(batch_no))
        valid_df = get_valid_messages(decoded_df).withColumnRenamed(
            "msg_value", "raw_payload"
        )
        records_df = valid_df.withColumn("ingested_at", utc_now())
        writes = {
            "records": lambda: load.append(
                "records", records_df, maxRecordsPerFile=self.records_per_file
            ),
            "dead_letters": lambda: load.append(
                "dead_letters", dead_letters(decoded_df)
            ),
        }
        if any(run_concurrently(decoded_df.sparkSession, writes).values()):
            load.notes["batches"] = batch_no
        load.notes["files"] = load.notes.get("files", 0) + len(
            load.written("records").inputFiles()
        )

    def totals(self) -> BronzeTotals:
        """Return cumulative record, file and dead-letter counts without scanning any data."""
        snapshot = self.tables.snapshot()
        return BronzeTotals(
            records=snapshot.row_count("records"),
            files=snapshot.notes.get("files", 0),
            dead_letters=snapshot.row_count("dead_letters"),
        )

    def land(self, messages_df: DataFrame) -> BronzeTotals:
        """Ingest all messages currently available on the stream and return cumulative totals."""
        self.drain(messages_df)
        totals = self.totals()
        log.info("Landed so far: %s", totals)
        return totals


def _assign_arrival_seq(messages_df: DataFrame, load: Load) -> DataFrame:
    """Continue ``arrival_seq`` from earlier batches and update each partition's max timestamp."""
    max_timestamps_df = load.before.read("clocks")
    ingested_count = load.row_count("records") + load.row_count("dead_letters")
    sequenced_df = messages_df.join(
        arrival_order(messages_df, max_timestamps_df), POSITION_COLUMNS
    )
    load.replace(
        "clocks",
        partition_max_timestamps(
            messages_df.select(*max_timestamps_df.columns).union(max_timestamps_df)
        ),
    )
    sequenced_df = sequenced_df.withColumn(
        "arrival_seq", F.col("arrival_seq") + ingested_count
    )
    return sequenced_df.withColumnRenamed("appended_at", "sent_at")


def landed_transactions(snapshot: Snapshot, after_load: int = 0) -> DataFrame:
    """Read a bronze snapshot's records with the :data:`spendlake.schemas.BRONZE` schema."""
    if not snapshot.row_count("records", after_load):
        return create_empty_table(snapshot.tables.spark, BRONZE)
    return snapshot.read("records", after_load).selectExpr(
        "arrival_seq",
        *RAW_TRANSACTION,
        "_metadata.file_path AS source_file",
        "ingested_at AS received_at",
    )
