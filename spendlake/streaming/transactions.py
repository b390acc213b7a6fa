"""Streaming jobs that deduplicate transactions by id, keeping the first arrival.

Seen ids are stored in a table rather than in streaming state because they never expire, so they
grow with the full history, and because they can be seeded from an existing fact table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.classify.keywords import KeywordClassifier
from spendlake.functions.dates import hour_start
from spendlake.functions.parsing import money_sum
from spendlake.functions.text import labels_or_other
from spendlake.operators.messages import extract_loadable_rows
from spendlake.operators.star import (
    Classifier,
    transaction_fact,
    deduplicate_transactions,
)
from spendlake.schemas import FACT, GOLD_TABLES, MONEY, MONEY_TOTAL
from spendlake.sources.merging import MAX_FOLDERS, insert_absent
from spendlake.sources.table_set import Load
from spendlake.streaming.job import StreamJob


class NewTransactions(StreamJob):
    """Appends streamed transactions to a fact table, skipping ids that already exist."""

    schemas = {FACT: {**GOLD_TABLES[FACT].columns, "msg_offset": "bigint"}}
    compacted = {FACT: ["transaction_id"]}

    def start_from(self, facts: DataFrame) -> None:
        """Seed the fact table with existing rows. Their ``msg_offset`` is null."""
        self.tables.seed(FACT, facts.withColumn("msg_offset", F.lit(None)))

    def transform(self, messages: DataFrame) -> DataFrame:
        return extract_loadable_rows(messages)

    def write(self, batch: DataFrame, load: Load) -> None:
        facts = transaction_fact(batch).withColumnRenamed("arrival_seq", "msg_offset")
        insert_absent(load, FACT, facts, ["transaction_id"])

    def facts(self) -> DataFrame:
        """Return the full fact table."""
        return self.tables.read(FACT)


class HourlyCategorySpend(StreamJob):
    """Maintains transaction counts and spend per event-time hour, category and currency.

    A transaction counts in full toward each of its labels, or toward ``other`` if it has none.
    Each batch appends only its deltas, which are compacted periodically.
    """

    _COUNTED = {
        "transaction_date": "timestamp_ntz",
        "transaction_amount": MONEY,
        "currency": "string",
        "merchant": "string",
        "description": "string",
    }
    schemas = {
        "counted": {"transaction_id": "string", "arrival_seq": "bigint", **_COUNTED},
        "totals": {
            "hour_start": "timestamp_ntz",
            "category": "string",
            "currency": "string",
            "transactions": "bigint",
            "spend": MONEY_TOTAL,
        },
    }
    compacted = {"counted": ["transaction_id"]}

    def __init__(
        self, spark: SparkSession, root: str, classifier: Classifier | None = None
    ):
        super().__init__(spark, root)
        self.classifier = classifier or KeywordClassifier()

    def transform(self, messages: DataFrame) -> DataFrame:
        return extract_loadable_rows(messages)

    def write(self, batch: DataFrame, load: Load) -> None:
        deduplicated = deduplicate_transactions(batch, *self._COUNTED)
        if not insert_absent(load, "counted", deduplicated, ["transaction_id"]):
            return
        deltas = self.classifier.label(load.written("counted")).select(
            hour_start("transaction_date").alias("hour_start"),
            F.explode(labels_or_other()).alias("category"),
            "currency",
            F.expr("1L AS transactions"),
            F.expr("transaction_amount AS spend"),
        )
        if len(load.before.parts("totals")) < MAX_FOLDERS:
            load.append("totals", _aggregate_hourly_spend(deltas))
        else:
            load.replace(
                "totals",
                _aggregate_hourly_spend(deltas.unionByName(load.before.read("totals"))),
            )

    def totals(self) -> DataFrame:
        """Return the current totals per hour, category and currency."""
        return _aggregate_hourly_spend(self.tables.read("totals"))


def _aggregate_hourly_spend(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("hour_start", "category", "currency").agg(
        F.expr("sum(transactions) AS transactions"), money_sum("spend").alias("spend")
    )
