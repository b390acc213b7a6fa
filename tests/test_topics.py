"""Tests for folder-backed topics, and for Kafka topics using a fake connector."""

import json
from datetime import UTC, datetime
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from spendlake.layers.bronze import BronzeLayer
from spendlake.plans.common_sql import FROM_MESSAGES
from spendlake.plans.ingest import drain_message_backlog
from spendlake.schemas import PARTITIONED_MESSAGE
from spendlake.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests.support import column, create_messages_df, run_sql


def test_folder_topic_publish_is_idempotent(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    messages_df = create_messages_df(spark, ["{}", "{}"])
    assert topic.last_position() is None
    assert [
        topic.publish(messages_df, "first"),
        topic.publish(messages_df, "first"),
    ] == [2, 0]
    assert (topic.read().count(), topic.last_position()) == (2, 1)


def test_backlog_is_consumed_in_order_in_bounded_batches(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.001"
    ingested_df = drain_message_backlog(
        spark, str(folder), str(tmp_path), max_messages=60
    )
    rows = ingested_df.orderBy("msg_offset").collect()

    expected_sql = f"""{FROM_MESSAGES}
        SELECT msg_offset, IF(fault IS NULL, 'landed', 'quarantined'), transaction_id
        FROM judged LEFT JOIN raw ON arrival_seq = msg_offset ORDER BY msg_offset"""
    assert [row[:3] for row in rows] == run_sql(folder, expected_sql).fetchall()
    batch_numbers = [row.batch_no for row in rows]
    assert batch_numbers == sorted(batch_numbers)
    assert set(batch_numbers) == set(range(1, batch_numbers[-1] + 1))
    assert all(
        row.batch_messages == batch_numbers.count(row.batch_no) <= 60 for row in rows
    )
    with pytest.raises(ValueError, match="files of 60 messages"):
        FolderTopic(spark, f"{tmp_path}/topic", max_messages=59).stream()


def test_drain_stops_after_max_batches_and_resumes(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic", max_messages=2)
    topic.publish(create_messages_df(spark, ["{}"] * 5), "all")
    bronze = BronzeLayer(spark, f"{tmp_path}/bronze")
    for expected_count in (2, 4, 5):
        bronze.drain(topic.stream(), max_batches=1)
        assert column(bronze.tables.read("records"), "msg_offset") == list(
            range(expected_count)
        )


def test_kafka_records_preserve_partition_offset_and_timestamp(spark):
    records_df = spark.sql("""
        SELECT X'01' AS key, X'02' AS value, 1 AS partition, 5L AS offset,
               TIMESTAMP '2024-03-10 02:30:00.000001Z' AS timestamp""")
    messages_df = from_kafka_records(records_df)

    assert messages_df.dtypes == list(PARTITIONED_MESSAGE.items())
    assert messages_df.first()[1:] == (
        1,
        5,
        b"\1",
        b"\2",
        datetime(2024, 3, 10, 2, 30, 0, 1),
    )


def _make_fake_kafka_connector(folder):
    """Return a fake data source that uses Kafka's columns and stores records in a folder."""

    class Writer(DataSourceWriter):
        def write(self, rows):
            records = [[row.key.decode(), row.value.decode()] for row in rows]
            (folder / f"{uuid4()}.json").write_text(json.dumps(records))
            return WriterCommitMessage()

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            records = [
                record
                for path in folder.glob("*.json")
                for record in json.loads(path.read_text())
            ]
            rows = [
                (key.encode(), value.encode(), 0, offset, datetime.now(UTC))
                for offset, (key, value) in enumerate(records)
            ]
            return iter(rows[start["next"] :]), {"next": len(rows)}

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "stand-in"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def writer(self, schema, overwrite):
            return {"payments": Writer()}[self.options["topic"]]

        def simpleStreamReader(self, schema):
            return {"payments": Reader()}[self.options["subscribe"]]

    return Connector


def test_kafka_topic_preserves_message_order_per_key(spark, tmp_path):
    spark.dataSource.register(_make_fake_kafka_connector(tmp_path))
    topic = KafkaTopic(spark, "broker.example:9092", "payments", connector="stand-in")
    amounts = [str(amount) for amount in range(20)]
    messages_df = create_messages_df(
        spark, [json.dumps({"amount": amount}) for amount in amounts]
    )
    bronze = BronzeLayer(spark, f"{tmp_path}/bronze")

    assert topic.publish(messages_df.repartition(3), "first") == 20
    bronze.land(topic.stream())

    assert column(bronze.tables.read("records"), "amount", "msg_offset") == amounts
