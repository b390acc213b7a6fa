"""Global arrival ordering for a topic whose partitions have independent offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.ordered import BlockWindow, RunningMax, RunningSum
from spendlake.sources.scratch import materialize

POSITION_COLUMNS = ["msg_partition", "msg_offset", "message_id"]


def arrival_order(
    messages: DataFrame, prior_timestamps: DataFrame | None = None
) -> DataFrame:
    """Return each message's :data:`POSITION_COLUMNS` and a gapless, zero-based ``arrival_seq``.

    A broker's clock can move backward, so a message's *log time* is the running maximum of
    ``appended_at`` in its partition up to its offset. Messages are ordered by log time and then by
    position, which preserves the order within each partition. ``prior_timestamps`` holds the
    :func:`partition_max_timestamps` of earlier batches.
    """
    timestamps = messages.select(*POSITION_COLUMNS, "appended_at")
    if prior_timestamps is not None:
        # Prior timestamps have null offsets, so they sort before all messages in their partition.
        timestamps = timestamps.unionByName(prior_timestamps, allowMissingColumns=True)
    timestamps = timestamps.withColumn(
        "latest_first", F.expr("TIMESTAMP_NTZ '1970-01-01' - appended_at")
    )
    partition_window = BlockWindow(
        ["msg_offset", "latest_first", "message_id"], ["msg_partition"]
    )
    log_times = partition_window.apply(
        partition_window.split(timestamps), log_time=RunningMax(F.col("appended_at"))
    )
    log_times = log_times.filter("msg_offset IS NOT NULL").select(
        "log_time", *POSITION_COLUMNS
    )

    global_window = BlockWindow(["log_time", *POSITION_COLUMNS])
    blocks = global_window.split(materialize(log_times, "log-times"))
    numbered = global_window.apply(blocks, place=RunningSum(F.lit(1)))
    return numbered.selectExpr(*POSITION_COLUMNS, "place - 1 AS arrival_seq")


def partition_max_timestamps(messages: DataFrame) -> DataFrame:
    """Return the latest ``appended_at`` for each ``msg_partition``."""
    return messages.groupBy("msg_partition").agg(
        F.max("appended_at").alias("appended_at")
    )
