"""Data quality audits that check the database constraints Parquet does not enforce."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.keys import surrogate_key
from spendlake.functions.parsing import to_money
from spendlake.operators import star
from spendlake.operators.cleaning import (
    IS_REJECTED,
    quarantine_reason,
    with_parsed_values,
)
from spendlake.operators.keyed import salted_join, union_all
from spendlake.operators.star import Classifier, Star
from spendlake.schemas import (
    BRIDGE,
    FACT,
    FOREIGN_KEYS,
    GOLD_TABLES,
    PAYMENT_ATTRIBUTES,
    TRANSACTION_FIELDS,
)
from spendlake.sources.tables import create_small_table


def staged_candidates(silver: DataFrame) -> Star:
    """Build each gold table's candidate rows from labelled silver rows, before any filtering."""
    facts = star.select_fact_columns(silver)
    category_links = star.explode_categories(silver)
    candidates = {
        "dim_user": star.select_user_columns(silver),
        "dim_date": star.select_date_columns(facts),
        "dim_payment": star.select_payment_columns(silver),
        "dim_category": category_links,
        FACT: facts,
        BRIDGE: category_links,
    }
    return Star(lambda name: candidates[name].select(*GOLD_TABLES[name].columns))


def key_violations(tables: Star) -> DataFrame:
    """Count not-null violations and duplicate keys for each table.

    A duplicate key *conflicts* if its rows differ, meaning a load would lose information.
    """

    def audit_table(name: str) -> DataFrame:
        table = GOLD_TABLES[name]
        required_columns = table.columns if name == FACT else table.key
        has_null = " OR ".join(f"{column} IS NULL" for column in required_columns)
        return (
            tables[name]
            .groupBy(*table.columns)
            .agg(F.expr("count(*) AS copies"))
            .groupBy(*table.key, F.expr(has_null).alias("has_null"))
            .agg(F.expr("sum(copies) AS rows"), F.expr("count(*) AS variants"))
            .selectExpr(
                f"'{name}' AS table_name",
                "coalesce(sum(rows), 0) AS candidates",
                "coalesce(sum(IF(has_null, rows, 0)), 0) AS null_violations",
                "count_if(NOT has_null) AS distinct_keys",
                "count_if(NOT has_null AND rows > 1) AS repeated_keys",
                "count_if(NOT has_null AND variants > 1) AS conflicting_keys",
            )
        )

    return union_all(audit_table(name) for name in GOLD_TABLES)


def orphan_keys(children: Star, parents: Star | None = None) -> DataFrame:
    """Return foreign key values missing from their parent table, with child row counts.

    ``parents`` defaults to the same star schema as ``children``.
    """
    parents = parents or children
    fk_columns_by_table = defaultdict(list)
    for name, key in FOREIGN_KEYS.items():
        fk_columns_by_table[key.child].append(
            F.col(key.column).cast("string").alias(name)
        )
    child_keys = union_all(
        children[child].select(*columns).unpivot([], None, "foreign_key", "missing_key")
        for child, columns in fk_columns_by_table.items()
    )
    parent_keys = union_all(
        parents[key.parent].selectExpr(
            f"'{name}' AS foreign_key", f"string({key.column}) AS missing_key"
        )
        for name, key in FOREIGN_KEYS.items()
    )
    child_counts = child_keys.groupBy("foreign_key", "missing_key").agg(
        F.expr("count(*) AS child_rows")
    )
    return child_counts.join(parent_keys, ["foreign_key", "missing_key"], "left_anti")


def key_collisions(loadable: DataFrame, classifier: Classifier) -> DataFrame:
    """Find surrogate key collisions in the payment and category dimensions.

    ``misfiled_uses`` counts the references that resolve to the wrong dimension attributes.
    """

    def count_combinations(
        table_name: str, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        return (
            df.groupBy(*columns)
            .agg(F.expr("count(*) AS uses"), F.expr("min(arrival_seq) AS first_seq"))
            .select(
                F.lit(table_name).alias("table_name"),
                surrogate_key(*columns).alias("surrogate_key"),
                "uses",
                "first_seq",
            )
        )

    category_links = star.explode_categories(classifier.label(loadable))
    return (
        count_combinations("dim_payment", loadable, list(PAYMENT_ATTRIBUTES.values()))
        .unionByName(
            count_combinations(
                "dim_category", category_links, ["category_type", "merchant"]
            )
        )
        .groupBy("table_name", "surrogate_key")
        .agg(
            F.expr("count(*) AS combinations"),
            F.expr("sum(uses) AS uses"),
            F.expr("min(first_seq) AS first_seq"),
            F.expr("sum(uses) - min_by(uses, first_seq) AS misfiled_uses"),
        )
        .filter("combinations > 1")
    )


def resent_transactions(loadable: DataFrame) -> DataFrame:
    """Summarize duplicate transaction ids and how later rows differ from the first."""
    duplicate_ids = (
        loadable.groupBy("transaction_id").count().filter("count > 1").drop("count")
    )
    variants = (
        salted_join(
            loadable, duplicate_ids, ["transaction_id"], "arrival_seq", "left_semi"
        )
        .groupBy(*TRANSACTION_FIELDS)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(arrival_seq) AS first_seq"),
            F.expr("max(arrival_seq) AS last_seq"),
        )
    )
    # Wrapping a column in a struct makes count(DISTINCT ...) include null as a value.
    return variants.groupBy("transaction_id").agg(
        F.expr("sum(copies) AS arrivals"),
        F.expr("min_by(copies, first_seq) - 1 AS exact_copies"),
        to_money(F.min_by("amount", "first_seq")).alias("kept_amount"),
        to_money(F.max_by("amount", "last_seq")).alias("last_amount"),
        F.expr("count(DISTINCT user_id) AS users"),
        F.expr("count(DISTINCT struct(merchant)) AS merchants"),
        F.expr("count(DISTINCT struct(currency)) AS currencies"),
    )


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Count rejected, quarantined, resent and loaded rows for each arrival date."""
    classified = with_parsed_values(bronze).select(
        "transaction_id",
        "arrival_seq",
        F.to_date("received_at").alias("received_day"),
        F.when(F.expr(IS_REJECTED), "rejected")
        .when(quarantine_reason("parsed_amount").isNotNull(), "quarantined")
        .otherwise("loadable")
        .alias("fate"),
    )
    status_counts = classified.groupBy("received_day").agg(
        F.expr("count(*) AS bronze_rows"),
        F.expr("count_if(fate = 'rejected') AS rejected"),
        F.expr("count_if(fate = 'quarantined') AS quarantined"),
    )
    loaded_counts = (
        classified.filter("fate = 'loadable'")
        .groupBy("transaction_id")
        .agg(F.expr("min_by(received_day, arrival_seq) AS received_day"))
        .groupBy("received_day")
        .agg(F.expr("count(*) AS loaded"))
    )
    daily_counts = status_counts.join(loaded_counts, "received_day", "left").fillna(0)
    return daily_counts.selectExpr(
        *status_counts.columns,
        "bronze_rows - rejected - quarantined - loaded AS resent",
        "loaded",
    )


def column_profile(
    df: DataFrame, columns: Sequence[str] = TRANSACTION_FIELDS
) -> DataFrame:
    """Profile string columns for missing and padded values, max length and most frequent value."""
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.expr("count(*) AS rows"))
    )
    # Zero-count placeholders keep every column in the profile even when the table is empty.
    placeholders = create_small_table(
        df.sparkSession,
        [[name, None, 0] for name in columns],
        dict(value_counts.dtypes),
    )
    mode_expr = "min(IF(value IS NULL, NULL, struct(-rows AS order, value)))"
    by_column = value_counts.unionByName(placeholders).groupBy("column_name")
    return by_column.agg(
        F.expr("sum(IF(value IS NULL, rows, 0)) AS null_rows"),
        F.expr("sum(IF(value = '', rows, 0)) AS empty_rows"),
        F.expr(r"sum(IF(value != btrim(value, ' \t\r\n'), rows, 0)) AS padded_rows"),
        F.expr("count(value) AS distinct_values"),
        F.expr("max(length(value)) AS max_length"),
        F.expr(f"{mode_expr}.value AS top_value"),
        F.expr("max(IF(value IS NULL, 0, rows)) AS top_rows"),
    )


def late_arrivals(silver: DataFrame) -> DataFrame:
    """For each arrival date, count rows by delay bucket and the earlier dates receiving late data.

    ``silver`` must include the ``received_at`` column.
    """
    hour, day = "INTERVAL 1 HOUR", "INTERVAL 24 HOURS"
    delays = silver.selectExpr(
        "to_date(received_at) AS received_day",
        "to_date(transaction_date) AS dated_day",
        "received_at - transaction_date AS delay",
        "transaction_date",
    )
    return delays.groupBy("received_day").agg(
        F.expr("count_if(delay < INTERVAL 0 SECONDS) AS early_rows"),
        F.expr(f"count_if(delay BETWEEN INTERVAL 0 SECONDS AND {hour}) AS prompt_rows"),
        F.expr(f"count_if(delay > {hour} AND delay <= {day}) AS late_rows"),
        F.expr(f"count_if(delay > {day}) AS very_late_rows"),
        F.expr("min(transaction_date) AS oldest_date"),
        F.expr(
            "count(DISTINCT IF(dated_day < received_day, dated_day, NULL)) AS reopened_days"
        ),
    )
