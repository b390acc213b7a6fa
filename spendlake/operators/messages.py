"""Decode and profile the topic's messages.

A message is *valid* if its value is well-formed UTF-8 and exactly one standard JSON object.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.json_text import decode_object, is_json, member_types
from spendlake.operators.cleaning import clean_transactions, get_loadable_rows
from spendlake.operators.keyed import with_columns_evaluated_once
from spendlake.operators.ordered import BLOCK, BlockWindow, Lag, RunningMax, RunningSum
from spendlake.schemas import TRANSACTION_FIELDS
from spendlake.sources.scratch import materialize


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add a ``record`` struct of transaction fields as strings, null for invalid messages."""
    with_text = with_columns_evaluated_once(
        messages, _text=F.try_validate_utf8(F.col("msg_value").cast("string"))
    )
    decoded = with_columns_evaluated_once(
        with_text, record=decode_object(F.col("_text"), TRANSACTION_FIELDS)
    )
    return decoded.drop("_text")


def get_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return valid decoded messages with the transaction fields flattened into columns."""
    return decoded.filter("record IS NOT NULL").select("*", "record.*").drop("record")


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their original bytes and the first matching ``reason``."""
    text = F.col("msg_value").cast("string")
    reason = (
        F.when(F.expr("coalesce(length(msg_value), 0) = 0"), "empty")
        .when(~F.is_valid_utf8(text), "bad_utf8")
        .when(~is_json(text), "bad_json")
        .otherwise("not_object")
    )
    return decoded.filter("record IS NULL").drop("record").withColumn("reason", reason)


def extract_loadable_rows(messages: DataFrame) -> DataFrame:
    """Decode and clean messages into loadable rows, using the offset as ``arrival_seq``."""
    records = get_valid_messages(decode_messages(messages))
    bronze = records.selectExpr("msg_offset AS arrival_seq", *TRANSACTION_FIELDS)
    return get_loadable_rows(clean_transactions(bronze))


def miskeyed_messages(messages: DataFrame) -> DataFrame:
    """Return valid messages that have a transaction ID but are not keyed by it.

    On a multi-partition topic, such a message may arrive out of order relative to another with
    the same ID, changing which one the warehouse keeps.
    """
    with_id = get_valid_messages(decode_messages(messages)).filter(
        "transaction_id != ''"
    )
    return with_id.filter("NOT msg_key <=> binary(transaction_id)").selectExpr(
        "msg_offset",
        "transaction_id",
        "hex(msg_key) AS key_hex",
        "IF(length(msg_key) > 0, 'wrong_key', 'no_key') AS problem",
    )


def profile_schema(messages: DataFrame) -> DataFrame:
    """Return the count, share and offset range of valid messages per field name and JSON type.

    Messages are pre-aggregated by schema, since there are usually very few distinct schemas.
    """
    valid_messages = get_valid_messages(decode_messages(messages))
    schema_counts = valid_messages.groupBy(
        member_types(F.col("msg_value").cast("string")).alias("shape")
    ).agg(
        F.expr("count(*) AS messages"),
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) AS last_offset"),
    )
    schema_counts = materialize(schema_counts, "shapes")
    total = schema_counts.agg(F.sum("messages")).first()[0] or 0
    is_last_occurrence = (
        "array_position(reverse(shape.field_name), field_name) = size(shape) - place"
    )
    return (
        schema_counts.select("*", F.posexplode("shape").alias("place", "member"))
        .select("*", "member.*")
        .filter(is_last_occurrence)
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.try_divide(F.sum("messages"), F.lit(total)).alias("share"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
    )


def compute_flush_batches(
    messages: DataFrame,
    max_records: int = 100,
    max_idle: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Group valid messages into flush batches using a size limit and an idle timeout.

    This shows the file sizes those settings would produce. A gap longer than ``max_idle``
    starts a new run, and each run is split every ``max_records`` messages. A message's batch
    is derived from its position in the run, so no sequential pass over the log is needed.
    """
    offset_window = BlockWindow(order=["msg_offset"])
    timestamps = get_valid_messages(decode_messages(messages)).select(
        "msg_offset", "sent_at"
    )
    numbered = offset_window.apply(
        offset_window.split(materialize(timestamps, "clock")),
        place=RunningSum(F.lit(1)),
        sent_before=Lag(F.col("sent_at")),
    )
    within_timeout = F.col("sent_at") - F.col("sent_before") <= F.lit(max_idle)
    run_start = F.when(within_timeout, None).otherwise(F.col("place"))
    runs = materialize(numbered.withColumn("starts_run", run_start), "runs")
    batches = (
        offset_window.apply(runs, run_start=RunningMax(F.col("starts_run")))
        .groupBy("run_start", F.expr(f"(place - run_start) DIV {max_records:d}"))
        .agg(
            F.min(BLOCK).alias(BLOCK),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
            F.expr("count(*) AS records"),
            F.expr(f"max(place) = {runs.count()} AS is_last"),
        )
        .select(BLOCK, "first_offset", "last_offset", "records", "is_last")
    )
    numbered_batches = BlockWindow(order=["first_offset"]).apply(
        materialize(batches, "batches"), batch_no=RunningSum(F.lit(1))
    )
    return numbered_batches.selectExpr(
        "batch_no",
        "first_offset",
        "last_offset",
        "records",
        f"IF(records = {max_records:d}, 'size', IF(is_last, 'final', 'idle')) AS reason",
    )
