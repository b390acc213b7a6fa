"""First pipeline stage: publishes CSV records to the topic as keyed JSON messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.dates import utc_now
from spendlake.functions.json_text import encode_object
from spendlake.operators.keyed import salted_join
from spendlake.operators.ordered import BlockWindow, RunningSum
from spendlake.sources.scratch import staged
from spendlake.sources.table_set import TableSet
from spendlake.sources.topics import Topic

log = logging.getLogger(__name__)

# One row per batch of new records in a file; "earlier" is the file's previous record count.
_FILES_SCHEMA = {
    "file": "string",
    "earlier": "bigint",
    "records": "bigint",
    "checksum": "bigint",
    "first_offset": "bigint",
}


def to_messages(records_df: DataFrame) -> DataFrame:
    """Replace ``fields`` with ``msg_key`` (transaction ID, or empty) and a JSON ``msg_value``."""
    key = F.expr("coalesce(try_element_at(fields, 'transaction_id'), '')")
    return records_df.withColumns(
        {
            "msg_key": key.cast("binary"),
            "msg_value": encode_object("fields").cast("binary"),
        }
    ).drop("fields")


class ChangedFileError(ValueError):
    """Raised when a file's already published records have been modified or removed."""


class Publisher:
    """Publishes each file's records exactly once, ordered by ``file_id`` and ``record_no``.

    Offsets for new records are committed to a manifest before sending. If a run is interrupted
    between the two steps, the next run resends the same batch under the same name.
    """

    def __init__(self, spark: SparkSession, root: str, topic: Topic):
        self.tables = TableSet(spark, root, {"files": _FILES_SCHEMA})
        self.topic = topic

    def publish(self, records_df: DataFrame) -> int:
        """Publish records from new files and records appended to known files. Return the count.

        If a known file has changed in any other way, raise a :class:`ChangedFileError` naming
        it, without publishing any new records.
        """
        encoded_df = to_messages(
            records_df.withColumn("file", F.col("file_id").cast("string"))
        )
        sent_count = 0
        with staged(encoded_df, "messages") as (messages_df, _):
            if pending_offsets := self._unsent_offsets():
                if self._unsent(messages_df).count() != len(pending_offsets):
                    raise ValueError(
                        "The files of an interrupted run must be given again"
                    )
                sent_count += self._send(messages_df)
            self._list_new_records(messages_df)
            if self._unsent_offsets():
                sent_count += self._send(messages_df)
        log.info("Published %d messages", sent_count)
        return sent_count

    def _list_new_records(self, messages_df: DataFrame) -> None:
        load = self.tables.begin()
        window = BlockWindow(order=["file_id"])
        files_df = window.split(_compare_files(messages_df, load.before.read("files")))
        new_count, changed_file = files_df.selectExpr(
            "sum(records)", "min(IF(changed, file, NULL))"
        ).first()
        if changed_file:
            raise ChangedFileError(
                f"{changed_file} has changed since it was published; rename it"
            )
        if not new_count:
            return
        start_offset = load.notes.get("listed", 0)
        cumulative_df = window.apply(
            files_df.filter("records > 0"), so_far=RunningSum(F.col("records"))
        )
        load.append(
            "files",
            cumulative_df.selectExpr(
                "*", f"{start_offset} + so_far - records AS first_offset"
            ),
        )
        load.notes["listed"] = start_offset + new_count
        load.commit()

    def _unsent_offsets(self) -> range:
        metadata = self.tables.snapshot().notes
        return range(metadata.get("sent", 0), metadata.get("listed", 0))

    def _unsent(self, messages_df: DataFrame) -> DataFrame:
        snapshot = self.tables.snapshot()
        latest_manifest_df = snapshot.read("files", after_load=snapshot.load_no - 1)
        joined_df = salted_join(messages_df, latest_manifest_df, ["file"], "record_no")
        return joined_df.filter("record_no - earlier BETWEEN 1 AND records").select(
            F.expr("first_offset + record_no - earlier - 1 AS msg_offset"),
            "msg_key",
            "msg_value",
            utc_now().alias("sent_at"),
            "file_id",
            "record_no",
        )

    def _send(self, messages_df: DataFrame) -> int:
        load = self.tables.begin()
        offsets = self._unsent_offsets()
        sent_count = self.topic.publish(
            self._unsent(messages_df), f"offsets-{offsets[0]}-{offsets[-1]}"
        )
        load.notes["sent"] = offsets.stop
        load.commit()
        return sent_count


def _compare_files(messages_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Count ``earlier`` and new ``records`` per file, and flag if earlier ones have ``changed``."""
    known_files_df = manifest_df.groupBy("file").agg(
        F.expr("sum(records) AS earlier"),
        F.expr("bit_xor(checksum) AS earlier_checksum"),
    )
    hashed_df = messages_df.selectExpr(
        "file_id", "file", "record_no", "xxhash64(record_no, msg_value) h"
    )
    return (
        salted_join(hashed_df, known_files_df, ["file"], "record_no", "left")
        .fillna(0, ["earlier", "earlier_checksum"])
        .groupBy("file_id", "file", "earlier", "earlier_checksum")
        .agg(
            F.expr("count_if(record_no > earlier) AS records"),
            F.expr("bit_xor(IF(record_no > earlier, h, 0)) AS checksum"),
            F.expr(
                "bit_xor(IF(record_no > earlier, 0, h)) != earlier_checksum AS changed"
            ),
        )
    )
