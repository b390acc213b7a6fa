"""Tests that warehouse loads are incremental and atomic, and preserve existing rows."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from spendlake.classify.keywords import KeywordClassifier
from spendlake.classify.taxonomy import Taxonomy
from spendlake.layers.daily_spend import DailySpend
from spendlake.layers.export import GoldExport
from spendlake.layers.warehouse import LoadReport, Warehouse
from spendlake.operators import audits, overview
from spendlake.operators.cleaning import get_loadable_rows
from spendlake.operators.star import join_bridge_categories, derive_star
from spendlake.plans import warehouse as jobs
from spendlake.plans.warehouse_sql import PREVIEWED_KEYS
from spendlake.schemas import BRIDGE, FACT, GOLD_TABLES, MissingColumnsError
from spendlake.sources.merging import compact_tables
from tests.support import (
    to_multiset,
    column,
    failing_write,
    list_parquet_files,
    run_sql,
    create_silver_df,
    star_to_multisets,
)

DRINKS_TRAVEL_CLASSIFIER = KeywordClassifier(
    Taxonomy.from_keywords({"drinks": ["coffee"], "travel": ["hotel"]})
)


@pytest.fixture(scope="module")
def silver(spark):
    """Create rows for two files.

    The second has a duplicate of T1 from another merchant, an address change and a late row.
    """
    second_file_fields = {"source_file": "b.parquet", "street_address": "2 New Road"}
    hotel_fields = {"description": "Hotel", "merchant": "Inn"}
    return create_silver_df(
        spark,
        {},
        {"amount": "NaN"},
        {**second_file_fields, **hotel_fields, "transaction_id": "T1", "amount": "99"},
        {**second_file_fields, "transaction_id": "T2", "amount": "5"},
        {
            **second_file_fields,
            "transaction_date": "2001-01-01",
            "description": None,
            "merchant": None,
        },
    )


@pytest.fixture(scope="module")
def first_file(silver):
    return silver.filter("source_file = 'a.parquet'")


@pytest.fixture
def warehouse(spark, tmp_path, first_file):
    loaded_warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    loaded_warehouse.load_new_files(first_file)
    return loaded_warehouse


def _build_full_load_star(silver):
    return derive_star(get_loadable_rows(silver), KeywordClassifier().label)


def test_retried_incremental_load_matches_full_load(warehouse, silver, tmp_path):
    with failing_write(BRIDGE):
        warehouse.load_new_files(silver)
    assert column(warehouse.star()[FACT], "transaction_id") == ["T1"]
    assert column(warehouse.tables.read("ledger"), "file_path") == ["a.parquet"]

    report = warehouse.load_new_files(silver)
    gold = warehouse.export(f"{tmp_path}/gold")

    assert star_to_multisets(gold) == star_to_multisets(_build_full_load_star(silver))
    assert column(gold[FACT], "transaction_amount", "transaction_id") == [10, 5, 10]
    assert column(gold["dim_user"], "address") == ["1 Test Road"]
    assert audits.orphan_keys(gold).isEmpty()
    assert (report.inserted[FACT], report.labelled) == (2, {"keyword": 3})
    assert warehouse.tables.snapshot().notes["labelled"] == {"keyword": 3}
    assert column(warehouse.tables.read("quarantine"), "reason") == [
        "amount_not_finite"
    ]
    assert column(warehouse.tables.read("ledger"), "file_path") == [
        "a.parquet",
        "b.parquet",
    ]


def test_load_and_export_are_idempotent(warehouse, first_file, tmp_path):
    warehouse.export(f"{tmp_path}/gold")
    written_files = list_parquet_files(tmp_path)

    assert warehouse.load_new_files(first_file) == LoadReport()
    warehouse.export(f"{tmp_path}/gold")

    assert list_parquet_files(tmp_path) == written_files
    assert set(warehouse.load(first_file).inserted.values()) == {0}


def test_bad_silver_files_load_after_repair_without_overwriting_rows(spark, tmp_path):
    duplicate = {"transaction_id": "T1", "amount": "2"}
    table = create_silver_df(spark, {"amount": "1"}, duplicate, {}).toArrow()
    folder = tmp_path / "silver"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    folder.mkdir()
    # Simulate bad files: one with zero bytes and one with a missing column.
    (folder / "0.parquet").touch()
    pq.write_table(table.slice(1, 1), folder / "1.parquet")
    pq.write_table(table.slice(2).drop_columns("user_id"), folder / "2.parquet")

    errors = column(warehouse.load_folder(str(folder)), "error", "file_path")
    assert errors == ["unreadable", "missing_column"]
    assert warehouse.tables.read("ledger").count() == 1

    for index in (0, 2):
        pq.write_table(table.slice(index, 1), folder / f"{index}.parquet")
    assert warehouse.load_folder(str(folder)).isEmpty()
    assert column(warehouse.star()[FACT], "transaction_amount", "transaction_id") == [
        2,
        10,
    ]


def test_load_rejects_silver_with_missing_columns(spark, silver, tmp_path):
    with pytest.raises(MissingColumnsError, match="user_id"):
        Warehouse(spark, str(tmp_path)).load(silver.drop("user_id"))


def test_relabel_merges_category_changes_idempotently(spark, warehouse, silver):
    fact_folders = warehouse.tables.snapshot().folders(FACT)
    revised_warehouse = Warehouse(
        spark, warehouse.tables.root, DRINKS_TRAVEL_CLASSIFIER
    )

    changes_df = revised_warehouse.relabel(silver).select(
        "transaction_id", "category_type", "action"
    )

    assert to_multiset(changes_df) == to_multiset(
        [("T1", "drinks", "insert"), ("T1", "restaurants", "delete")]
    )
    assert column(
        join_bridge_categories(revised_warehouse.star()), "category_type"
    ) == ["drinks"]
    assert revised_warehouse.star()[BRIDGE].count() == 1
    assert revised_warehouse.tables.snapshot().folders(FACT) == fact_folders
    assert revised_warehouse.relabel(silver).isEmpty()


def test_daily_spend_stays_in_sync_after_load_compaction_and_refresh(
    spark, warehouse, silver, tmp_path
):
    daily_spend = DailySpend(spark, f"{tmp_path}/daily")

    def merge_and_get_spend():
        daily_spend.merge(warehouse.tables.snapshot())
        daily_spend.merge(warehouse.tables.snapshot())
        return column(daily_spend.summary(), "spend", "spend_day")

    assert merge_and_get_spend() == [Decimal(10)]
    warehouse.load_new_files(silver)
    compact_tables(warehouse.tables, {FACT: ["transaction_id"]}, max_folders=2)
    assert len(warehouse.tables.snapshot().folders(FACT)) == 1
    assert merge_and_get_spend() == [Decimal(10), Decimal(15)]

    warehouse.full_refresh(silver.filter("arrival_seq = 3"))
    assert merge_and_get_spend() == [Decimal(99)]
    assert column(warehouse.tables.read("ledger"), "file_path") == ["b.parquet"]
    assert warehouse.register_views("shop_") == sorted(
        f"shop_{name}" for name in GOLD_TABLES
    )
    assert column(spark.table("shop_dim_category"), "category_type") == ["travel"]


def test_size_report_flags_bad_tables_and_counts_valid_ones(spark, silver, tmp_path):
    star = _build_full_load_star(silver)
    export = GoldExport(spark, str(tmp_path))
    export.publish(star, ["dim_user", FACT])
    for path in tmp_path.glob("*/dim_user.parquet/part-*"):
        path.write_bytes(b"made-up damage")

    loaders = overview.get_table_loaders(lambda: silver, lambda: silver, export.star())
    sizes = {
        row.table_name: row
        for row in overview.get_table_sizes(spark, loaders).collect()
    }

    assert (sizes[FACT].row_count, sizes[FACT].problem) == (3, None)
    assert sizes["dim_user"].row_count is None
    assert sizes["dim_user"].problem
    assert "dim_date has not been exported" in sizes["dim_date"].problem


def test_previews_show_lowest_keys_with_all_columns(spark, data_dir):
    folder = data_dir / "sf0.001"
    previews = jobs.layer_previews(spark, str(folder)).collect()

    assert to_multiset([row[:3] for row in previews]) == to_multiset(
        run_sql(folder, PREVIEWED_KEYS).fetchall()
    )
    for row in (row for row in previews if row.table_name in GOLD_TABLES):
        assert list(json.loads(row.row_json)) == list(
            GOLD_TABLES[row.table_name].columns
        )
