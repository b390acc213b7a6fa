"""Streaming jobs that monitor data quality, per-user transaction velocity and top merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.dates import hour_start
from spendlake.operators.cleaning import IS_REJECTED, REJECT_RULES, with_parsed_values
from spendlake.operators.messages import (
    decode_messages,
    get_valid_messages,
    extract_loadable_rows,
)
from spendlake.sources.merging import UpsertTable
from spendlake.sources.scratch import cached
from spendlake.sources.table_set import LOAD_NO, Load
from spendlake.sources.tables import create_small_table
from spendlake.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

_BAD_AMOUNT = f"{REJECT_RULES['bad_amount']} OR {REJECT_RULES['amount_not_positive']}"
_QUALITY_COUNTS = {
    "messages": "true",
    "malformed": "NOT is_good",
    "bad_email": f"is_good AND ({REJECT_RULES['bad_email']})",
    "bad_amount": f"is_good AND ({_BAD_AMOUNT})",
    "bad_date": f"is_good AND ({REJECT_RULES['bad_date']})",
    "rejected": f"is_good AND ({IS_REJECTED})",
}


class QualityAlerts(StreamJob):
    """Counts malformed and invalid messages per hour of ``sent_at``.

    ``alert`` is set when an hour has at least ``min_messages`` messages and the fraction that is
    malformed or rejected exceeds ``max_lost_share``.
    """

    schemas = {
        "metrics": {
            "hour_start": "timestamp_ntz",
            **dict.fromkeys(_QUALITY_COUNTS, "bigint"),
            "alert": "boolean",
        }
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_messages: int = 10,
        max_lost_share: float = 0.2,
    ):
        super().__init__(spark, root)
        self.min_messages = min_messages
        self.max_lost_share = max_lost_share

    def transform(self, messages: DataFrame) -> DataFrame:
        decoded = decode_messages(messages)
        records = decoded.selectExpr(
            "sent_at", "record IS NOT NULL AS is_good", "record.*"
        )
        return with_parsed_values(records).select(
            hour_start("sent_at").alias("hour_start"),
            *(
                F.expr(f"bigint({condition}) AS {name}")
                for name, condition in _QUALITY_COUNTS.items()
            ),
        )

    def write(self, batch: DataFrame, load: Load) -> None:
        hourly_metrics = (
            batch.unionByName(load.before.read("metrics").drop("alert"))
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in _QUALITY_COUNTS))
        )
        has_min_messages = F.col("messages") >= self.min_messages
        exceeds_error_rate = (
            F.expr("(malformed + rejected) / messages") > self.max_lost_share
        )
        load.replace(
            "metrics",
            hourly_metrics.withColumn("alert", has_min_messages & exceeds_error_rate),
        )

    def metrics(self) -> DataFrame:
        """Return the data quality metrics, one row per hour."""
        return self.tables.read("metrics")


class VelocityAlerts(StreamJob):
    """Flags users with at least ``min_transactions`` distinct transaction ids in a sliding window.

    The state store holds one small entry per id or merchant in a window, rather than a set per
    user, so a hot user is spread across all tasks. There is no watermark, so state is never
    evicted and is kept on disk.
    """

    schemas = {
        "alerts": {
            "user_id": "string",
            "window_start": "timestamp_ntz",
            "transactions": "bigint",
            "merchants": "bigint",
            **LOAD_NO,
        }
    }
    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS
    table = UpsertTable("alerts", key=["user_id", "window_start"])

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_transactions: int = 5,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, root)
        self.min_transactions = min_transactions
        self.length = length
        self.slide = slide

    def transform(self, messages: DataFrame) -> DataFrame:
        window = F.window("transaction_date", self.length, self.slide)
        unpivoted = (
            extract_loadable_rows(messages)
            .withColumn("span", window)
            .selectExpr(
                "user_id",
                "span.start AS window_start",
                "stack(2, true, transaction_id, false, merchant) AS (is_id, seen)",
            )
        )
        return (
            unpivoted.filter("seen IS NOT NULL")
            .dropDuplicates()
            .groupBy("user_id", "window_start")
            .agg(
                F.expr("count_if(is_id) AS transactions"),
                F.expr("count_if(NOT is_id) AS merchants"),
            )
            .filter(F.col("transactions") >= self.min_transactions)
        )

    def write(self, batch: DataFrame, load: Load) -> None:
        self.table.upsert(load, batch)

    def alerts(self) -> DataFrame:
        """Return the latest row for each flagged user and window."""
        return self.table.read(self.tables.snapshot()).drop("load_no")


class MerchantHeavyHitters(StreamJob):
    """Tracks the most frequent merchants in valid messages using a fixed number of counters.

    This is the mergeable form of the Misra-Gries summary (Agarwal et al., "Mergeable Summaries",
    2012). Regardless of message order, counts are never overestimated, and are underestimated by
    at most the number of messages divided by ``counters + 1``.
    """

    schemas = {"counters": {"merchant": "string", "approx_messages": "bigint"}}

    def __init__(self, spark: SparkSession, root: str, counters: int = 2_000):
        super().__init__(spark, root)
        self.counters = counters

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            get_valid_messages(decode_messages(messages))
            .filter("merchant != ''")
            .select("merchant")
        )

    def write(self, batch: DataFrame, load: Load) -> None:
        with cached(
            batch.groupBy("merchant").agg(F.expr("count(*) AS approx_messages"))
        ) as batch_counts:
            message_count = batch_counts.agg(F.sum("approx_messages")).first()[0] or 0
            top_merchants = (
                batch_counts.unionByName(load.before.read("counters"))
                .groupBy("merchant")
                .agg(F.expr("sum(approx_messages) AS total"))
                .orderBy(F.desc("total"), "merchant")
                .take(self.counters + 1)
            )
        decrement = top_merchants[-1].total if len(top_merchants) > self.counters else 0
        counter_rows = [
            [merchant, total - decrement]
            for merchant, total in top_merchants
            if total > decrement
        ]
        load.replace(
            "counters",
            create_small_table(
                self.tables.spark, counter_rows, self.schemas["counters"]
            ),
        )
        load.notes["messages"] = load.notes.get("messages", 0) + message_count

    def merchants(self, min_share: float = 0.005) -> DataFrame:
        """Return every merchant whose share of all messages exceeds ``min_share``.

        The result may include false positives that are within the error bound of the threshold.
        """
        snapshot = self.tables.snapshot()
        total = snapshot.notes.get("messages", 0)
        min_count = total * (min_share - 1 / (self.counters + 1))
        heavy_hitters = snapshot.read("counters").filter(
            F.col("approx_messages") >= min_count
        )
        return heavy_hitters.withColumn("total_messages", F.lit(total).cast("bigint"))
