"""Tests that operators return exact results and keep partitions balanced under key skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlake.operators.components import connected_components
from spendlake.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup_join,
    salted_join,
    top_n_per_group,
)
from spendlake.operators.ordered import (
    BLOCK,
    BlockWindow,
    Lead,
    Lag,
    RunningMax,
    RunningSum,
)
from spendlake.sources.tables import create_small_table
from tests.support import to_multiset, column, get_physical_plan


@pytest.fixture
def skewed(spark):
    rng = random.Random(6)
    keys = ["hot"] * 60 + [None] * 15 + list("abcdefghijklmnopqrstuvwxy")
    rows = [
        [rng.choice(keys), rng.randint(0, 1), seq, rng.choice([None, *range(50)])]
        for seq in range(2_000)
    ]
    return create_small_table(
        spark, rows, {"key": "string", "time": "int", "seq": "int", "value": "int"}
    )


@pytest.mark.parametrize("key", [["key"], []])
def test_block_window_matches_native_window(skewed, many_partitions, key):
    value = F.col("value")
    window = Window.partitionBy(*key).orderBy("time", "seq")
    native_exprs = [F.lag(value), F.lead(value), F.sum("seq"), F.max(value)]
    block_window = BlockWindow(key=key, order=["time", "seq"])
    blocks_df = block_window.split(skewed)
    # Filtering leaves some blocks empty; values must still propagate across them.
    predicate = "seq < 300 OR seq > 1700"

    result_df = block_window.apply(
        blocks_df.filter(predicate),
        before=Lag(value),
        after=Lead(value),
        total=RunningSum(F.col("seq")),
        highest=RunningMax(value),
    )

    expected_df = skewed.filter(predicate).select(
        "*", *(expr.over(window) for expr in native_exprs)
    )
    assert to_multiset(result_df.drop(BLOCK)) == to_multiset(expected_df)
    assert (
        max(size for _, size in blocks_df.groupBy(BLOCK).count().collect()) < 2_000 / 4
    )


def test_deduplication_preserves_nulls_in_selected_row(spark):
    schema = {"key": "string", "arrival_seq": "int", "value": "string"}
    df = create_small_table(
        spark, [["a", 2, "late"], ["a", 1, None], [None, 3, "x"]], schema
    )

    assert set(first_per_key(df, ["key"]).collect()) == {("a", 1, None), (None, 3, "x")}
    assert ("a", 2, "late") in last_per_key(df, ["key"], ["arrival_seq"]).collect()
    assert "partial_min_by" in get_physical_plan(first_per_key(df, ["key"]))


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_group(skewed, ["key"], ["seq"], 3, "rank"))
    assert "row_number(), 3, Partial" in plan


def test_lookup_join_on_aggregated_table_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 20 = 0, id, 0) AS key"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])

    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_distributes_hot_key_without_dropping_rows(
    spark, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 10 = 0, nullif(id, 50), 0) AS key"
    )
    lookup_df = spark.range(0, 30_000, 20).selectExpr("id AS key", "-id AS value")

    joined_df = salted_join(df, lookup_df, ["key"], "id", "left")

    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", "left"))
    assert (
        max(column(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 30_000 / 4
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(45_000).selectExpr("id", "IF(id % 3 = 2, id, id % 3) AS key")
    lookup_df = spark.range(1, 45_000, 2).toDF("key")
    assert to_multiset(salted_join(df, lookup_df, ["key"], "id", how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    nodes = random.Random(7).sample(range(10_000), 330)
    chain = nodes[:200]
    star = nodes[200:300]
    cycle = nodes[300:328]
    pair = nodes[328:]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), pair, pair[::-1]]

    result_df = connected_components(
        create_small_table(spark, edges, {"left": "int", "right": "int"})
    )

    expected = [
        (node, min(component))
        for component in (chain, star, cycle, pair)
        for node in component
    ]
    assert to_multiset(result_df) == to_multiset(expected)
