"""Message topics backed by Kafka or, without a broker, by a folder of files."""

import re
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlake.schemas import MESSAGE, Columns, to_ddl
from spendlake.sources.filesystem import Folder
from spendlake.sources.scratch import write_parquet

MESSAGES_PER_FILE = 100_000
_SIZE_MARKER = "_messages-per-file-"


class Topic(Protocol):
    """A message log whose stream has the ``MESSAGE`` or ``PARTITIONED_MESSAGE`` schema."""

    def publish(self, messages: DataFrame, batch_name: str) -> int:
        """Append a named batch of messages and return the number sent."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset on a consumer's first run."""


class FolderTopic:
    """A topic stored as Parquet files, with one subfolder per published batch.

    Each batch is staged and then renamed into place, so consumers see complete batches in order
    and republishing a batch is a no-op. This requires storage with atomic renames.

    Messages have the given ``columns`` and are delivered in ``position`` order. If set,
    ``max_messages`` limits the size of a micro-batch. Micro-batches read whole files, so the same
    limit applies to each published file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_messages: int | None = None,
        columns: Columns = MESSAGE,
        position: str = "msg_offset",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._max_messages = max_messages
        self._columns = columns
        self.position = position

    def publish(self, messages: DataFrame, batch_name: str) -> int:
        """Append a named batch. Columns outside the message schema are also stored."""
        if self._folder.exists(batch_name):
            return 0
        staging_dir = f"_draft-{uuid4().hex}"
        max_per_file = min(self._max_messages or MESSAGES_PER_FILE, MESSAGES_PER_FILE)
        sorted_df = messages.orderBy(self.position)
        count = write_parquet(
            sorted_df,
            f"{self._folder.uri}/{staging_dir}",
            maxRecordsPerFile=max_per_file,
        )
        # File names follow message order, but the file stream source orders by modification time.
        for name in sorted(
            self._folder.matches(f"{staging_dir}/part-*"), key=_parse_part_numbers
        ):
            time.sleep(0.001)
            self._folder.touch(name)
        self._folder.write_new(
            f"{staging_dir}/{_SIZE_MARKER}{min(count, max_per_file)}", b""
        )
        self._folder.publish(staging_dir, batch_name)
        return count

    def stream(self) -> DataFrame:
        """Stream the messages. Without ``max_messages``, each trigger reads all new messages."""
        self._folder.create()
        reader = self._spark.readStream.schema(to_ddl(self._columns))
        if self._max_messages:
            reader = reader.option("maxFilesPerTrigger", self._files_per_trigger())
        return reader.parquet(self._folder.uri, recursiveFileLookup=True)

    def _files_per_trigger(self) -> int:
        markers = self._folder.matches(f"[^_]*/{_SIZE_MARKER}*")
        max_per_file = max(
            (int(marker.rpartition("-")[2]) for marker in markers), default=0
        )
        if max_per_file > self._max_messages:
            raise ValueError(
                f"{self._folder.uri} has files of {max_per_file} messages; allow that many"
            )
        return max(self._max_messages // MESSAGES_PER_FILE, 1)

    def read(self, columns: Columns | None = None) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        self._folder.create()
        reader = self._spark.read.schema(to_ddl(columns or self._columns))
        return reader.parquet(self._folder.uri, recursiveFileLookup=True)

    def last_position(self) -> int | None:
        """Return the highest published position, or ``None`` if the topic is empty."""
        positions = self.read({self.position: "bigint"})
        return (
            positions.agg(F.max(self.position)).first()[0]
            if positions.inputFiles()
            else None
        )


def _parse_part_numbers(name: str) -> tuple[int, ...]:
    """Parse the partition ID and per-task file counter from a Spark part file name."""
    return tuple(map(int, re.search(r"part-(\d+)-.*c(\d+)\.", name).groups()))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package.

    ``max_messages`` limits the size of a micro-batch, and ``options`` such as
    ``kafka.security.protocol`` are passed through to the connector. Delivery is at-least-once; the
    warehouse ignores duplicate transactions.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    max_messages: int | None = None
    connector: str = "kafka"

    def publish(self, messages: DataFrame, batch_name: str) -> int:
        """Send each message's key and value, preserving per-key order."""
        observation = Observation()
        # Keyless messages need no ordering, so spread them by offset to avoid skewing one task.
        partition_key = F.expr("IF(length(msg_key) > 0, xxhash64(msg_key), msg_offset)")
        records = (
            messages.repartition(partition_key)
            .sortWithinPartitions("msg_offset")
            .selectExpr("msg_key AS key", "msg_value AS value")
            .observe(observation, F.expr("count(*) AS messages"))
        )
        producer_options = {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.compression.type": "snappy",
        }
        records.write.save(
            format=self.connector, mode="append", **self._settings(producer_options)
        )
        return observation.get["messages"]

    def stream(self) -> DataFrame:
        """Read the topic's records as a stream of messages."""
        consumer_options = {"subscribe": self.name, "startingOffsets": "earliest"}
        if self.max_messages:
            consumer_options["maxOffsetsPerTrigger"] = str(self.max_messages)
        reader = self.spark.readStream.format(self.connector)
        return from_kafka_records(
            reader.options(**self._settings(consumer_options)).load()
        )

    def _settings(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to partitioned messages, which are unique by partition and offset."""
    timestamp_expr = (
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(`timestamp`) * INTERVAL 1 MICROSECOND"
    )
    return records.selectExpr(
        "0L AS message_id",
        "bigint(`partition`) AS msg_partition",
        "`offset` AS msg_offset",
        "key AS msg_key",
        "value AS msg_value",
        f"{timestamp_expr} AS appended_at",
    )
