"""The star schema: four dimensions, the transaction fact table and the category bridge table.

Every table is derived from loadable rows and deduplicated by key, keeping the lowest
``arrival_seq``. A resent transaction is dropped from the fact table but still contributes to
the dimensions and the bridge table.
"""

from collections.abc import Callable
from functools import cache, partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.dates import date_key, date_parts
from spendlake.functions.keys import category_key, payment_key
from spendlake.functions.parsing import to_money
from spendlake.operators.keyed import join_dimension, first_per_key, salted_join
from spendlake.schemas import (
    BRIDGE,
    FACT,
    GOLD_TABLES,
    PAYMENT_ATTRIBUTES,
    USER_ATTRIBUTES,
)
from spendlake.session import run_concurrently
from spendlake.sources.scratch import materialize


class Classifier(Protocol):
    """Assigns spend categories to rows with ``arrival_seq``, ``description`` and ``merchant``."""

    def label(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``labels`` array column and a ``method`` column.

        Classifiers that score their labels also add ``similarities``, with one score per label.
        """


class Star:
    """The six gold tables, stored or derived, indexed by name and loaded lazily."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in GOLD_TABLES:
            raise KeyError(table)
        return self._open_table(table)

    def with_stored(self, *dimensions: str) -> "Star":
        """Return a copy with the given derived tables materialized, so their sizes are known."""
        write_tasks = {
            name: partial(materialize, self[name], name) for name in dimensions
        }
        materialized = run_concurrently(self[FACT].sparkSession, write_tasks)
        return Star(
            lambda table: materialized[table] if table in materialized else self[table]
        )


def derive_star(
    loadable: DataFrame, add_labels: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Star:
    """Build the star schema as views over loadable rows, for jobs that need no stored warehouse.

    Each table scans the input separately. ``add_labels`` adds the ``labels`` column to unlabelled
    input, and is called only if a category table is accessed.
    """
    builders = {
        "dim_user": dim_user,
        "dim_date": dim_date,
        "dim_payment": dim_payment,
        "dim_category": lambda df: dim_category(explode_categories(add_labels(df))),
        FACT: lambda df: transaction_fact(df).drop("arrival_seq"),
        BRIDGE: lambda df: category_bridge(explode_categories(add_labels(df))),
    }
    return Star(lambda table: builders[table](loadable))


def select_user_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``user_id``, user attributes aliased to warehouse names, and extra columns."""
    attributes = (f"{field} AS {name}" for name, field in USER_ATTRIBUTES.items())
    return df.selectExpr("user_id", *attributes, *extra_columns)


def select_payment_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``payment_id``, payment attributes aliased to warehouse names, and extra columns."""
    attributes = (f"{field} AS {name}" for name, field in PAYMENT_ATTRIBUTES.items())
    return df.withColumn("payment_id", payment_key()).selectExpr(
        "payment_id", *attributes, *extra_columns
    )


def select_date_columns(df: DataFrame) -> DataFrame:
    """Select ``date_id`` and derive its calendar attributes."""
    return df.select("date_id").withColumns(date_parts(F.col("date_id")))


def select_fact_columns(df: DataFrame) -> DataFrame:
    """Select the fact columns and ``arrival_seq``. Dimension keys are computed, not looked up."""
    return df.select(
        "transaction_id",
        date_key("transaction_date").alias("date_id"),
        "user_id",
        payment_key().alias("payment_id"),
        to_money(F.col("amount")).alias("transaction_amount"),
        "arrival_seq",
    )


def deduplicate_transactions(loadable: DataFrame, *columns: str) -> DataFrame:
    """Keep the first row per transaction id, selecting the id, ``arrival_seq`` and ``columns``.

    ``columns`` may include the derived ``transaction_amount``, the amount rounded to cents.
    """
    with_amount = loadable.withColumn("transaction_amount", to_money(F.col("amount")))
    projected = with_amount.select("transaction_id", "arrival_seq", *columns)
    return first_per_key(projected, ["transaction_id"])


def dim_user(loadable: DataFrame) -> DataFrame:
    """Build the user dimension from each user's first row. Later changes are ignored."""
    return first_per_key(
        select_user_columns(loadable, "arrival_seq"), ["user_id"]
    ).drop("arrival_seq")


def dim_date(loadable: DataFrame) -> DataFrame:
    """Build the date dimension, with calendar attributes for each distinct transaction minute."""
    return select_date_columns(
        loadable.select(date_key("transaction_date").alias("date_id")).distinct()
    )


def dim_payment(loadable: DataFrame) -> DataFrame:
    """Build the payment dimension, keeping the first-seen type, currency and method per key."""
    payments = select_payment_columns(
        _distinct_with_first_arrival(loadable, *PAYMENT_ATTRIBUTES.values()),
        "arrival_seq",
    )
    return first_per_key(payments, ["payment_id"]).drop("arrival_seq")


def transaction_fact(loadable: DataFrame) -> DataFrame:
    """Build the fact table from the first row per transaction id, retaining ``arrival_seq``."""
    return first_per_key(select_fact_columns(loadable), ["transaction_id"])


def explode_categories(labelled: DataFrame) -> DataFrame:
    """Explode ``labels`` into rows with ``category_type``, ``category_id`` and any score."""
    links = labelled.select(
        "*", F.posexplode("labels").alias("_place", "category_type")
    )
    if "similarities" in labelled.columns:
        links = links.withColumn("similarity", F.get("similarities", "_place"))
    return links.withColumn("category_id", category_key()).drop(
        "_place", "labels", "similarities"
    )


def dim_category(links: DataFrame) -> DataFrame:
    """Build the category dimension, keeping the first-seen label and merchant per key."""
    categories = _distinct_with_first_arrival(links, "category_type", "merchant")
    keyed = categories.select(category_key().alias("category_id"), "*")
    return first_per_key(keyed, ["category_id"]).drop("arrival_seq")


def category_bridge(links: DataFrame) -> DataFrame:
    """Return distinct transaction-category key pairs, with their maximum similarity if scored."""
    key_columns = GOLD_TABLES[BRIDGE].key
    if "similarity" in links.columns:
        return links.groupBy(*key_columns).agg(F.max("similarity").alias("similarity"))
    return links.select(*key_columns).distinct()


def join_bridge_categories(star: Star) -> DataFrame:
    """Join the bridge table to ``dim_category`` to add ``category_type`` and ``merchant``."""
    return join_dimension(star[BRIDGE], star["dim_category"], ["category_id"])


def with_user_address(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's ``address`` to stored facts, salting the join as ``user_id`` may be skewed."""
    addresses = users.select("user_id", "address")
    return salted_join(facts, addresses, ["user_id"], "transaction_id", "left")


def flatten_star(star: Star) -> DataFrame:
    """Denormalize to one row per fact, with one attribute per dimension and sorted categories."""
    categories = (
        join_bridge_categories(star)
        .groupBy("transaction_id")
        .agg(
            F.expr("sort_array(collect_list(category_id)) AS category_ids"),
            F.expr("sort_array(collect_set(category_type)) AS category_types"),
        )
    )
    facts = with_user_address(star[FACT], star["dim_user"])
    for table, attribute in [
        ("dim_date", "weekday"),
        ("dim_payment", "payment_currency"),
    ]:
        join_keys = GOLD_TABLES[table].key
        facts = join_dimension(
            facts, star[table].select(*join_keys, attribute), join_keys, "left"
        )
    return facts.join(categories, "transaction_id", "left").selectExpr(
        *GOLD_TABLES[FACT].columns,
        "weekday",
        "address",
        "payment_currency",
        "coalesce(category_ids, array()) AS category_ids",
        "coalesce(category_types, array()) AS category_types",
    )


def bridge_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two bridge tables, with an insert or delete ``action`` per pair to reach ``new``."""
    key_columns = GOLD_TABLES[BRIDGE].key
    combined = old.selectExpr(*key_columns, "-1 AS side").unionByName(
        new.selectExpr(*key_columns, "1 AS side")
    )
    changes = (
        combined.groupBy(*key_columns)
        .agg(F.expr("sum(side) AS side"))
        .filter("side != 0")
    )
    return changes.selectExpr(
        *key_columns, "IF(side > 0, 'insert', 'delete') AS action"
    )


def _distinct_with_first_arrival(df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct combinations with their lowest ``arrival_seq``, so each is hashed once."""
    return df.groupBy(*columns).agg(F.expr("min(arrival_seq) AS arrival_seq"))
