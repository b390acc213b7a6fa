"""Gold aggregate table, updated incrementally from newly loaded facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.dates import date_from_key
from spendlake.functions.parsing import money_sum
from spendlake.schemas import FACT, MONEY_TOTAL
from spendlake.sources.table_set import Snapshot, TableSet

_SUMMARY_SCHEMA = {
    "spend_day": "date",
    "payment_id": "bigint",
    "transactions": "bigint",
    "spend": MONEY_TOTAL,
    "first_load": "int",
    "last_load": "int",
}


class DailySpend:
    """Transaction count, total spend and first/last load number per day and ``payment_id``."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = TableSet(spark, root, {"daily_spend": _SUMMARY_SCHEMA})

    def summary(self) -> DataFrame:
        """Read the stored daily totals."""
        return self.tables.read("daily_spend")

    def merge(self, warehouse: Snapshot) -> None:
        """Merge in facts loaded since the last merge. Late-arriving facts update their event date.

        Merging the same snapshot again is a no-op. A warehouse refresh triggers a full recompute.
        """
        load = self.tables.begin()
        last_merged_load = load.notes.get("warehouse_load", 0)
        if warehouse.load_no <= last_merged_load:
            return
        if warehouse.notes.get("refreshed_in", 0) > last_merged_load:
            last_merged_load = 0
        # Compaction moves old facts into a new folder, but they keep their load_no.
        new_facts_df = warehouse.read(FACT, after_load=last_merged_load).filter(
            F.col("load_no") > last_merged_load
        )
        increment_df = new_facts_df.select(
            date_from_key(F.col("date_id")).alias("spend_day"),
            "payment_id",
            F.expr("1L AS transactions"),
            F.expr("transaction_amount AS spend"),
            F.expr("load_no AS first_load"),
            F.expr("load_no AS last_load"),
        )
        combined_df = (
            increment_df.unionByName(load.before.read("daily_spend"))
            if last_merged_load
            else increment_df
        )
        totals_df = combined_df.groupBy("spend_day", "payment_id").agg(
            F.expr("sum(transactions) AS transactions"),
            money_sum("spend").alias("spend"),
            F.expr("min(first_load) AS first_load"),
            F.expr("max(last_load) AS last_load"),
        )
        load.replace("daily_spend", totals_df)
        load.notes["warehouse_load"] = warehouse.load_no
        load.commit()
