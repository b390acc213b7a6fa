"""Tests for gold snapshot exports as read by external tools."""

import duckdb
import pytest
from pyspark.sql import functions as F

from spendlake.layers.export import GoldExport
from spendlake.layers.warehouse import Warehouse
from spendlake.operators.star import Star
from spendlake.plans.warehouse import export_gold_snapshots
from spendlake.plans.warehouse_sql import RECOVER_GOLD_LOAD, WAREHOUSE_FULL_REFRESH
from spendlake.schemas import FACT, GOLD_TABLES
from tests.support import to_multiset, run_sql, create_silver_df, star_to_multisets


def test_current_pointer_resolves_to_latest_snapshot(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    gold_dir = tmp_path / "gold"
    unlabelled = {"description": "", "merchant": ""}
    for load_fn, silver_df in [
        (warehouse.load, create_silver_df(spark, {})),
        (warehouse.load, create_silver_df(spark, {}, {}, {})),
        (warehouse.full_refresh, create_silver_df(spark, unlabelled, unlabelled)),
    ]:
        load_fn(silver_df)
        warehouse.export(str(gold_dir))

    snapshot_dir = gold_dir / (gold_dir / "CURRENT").read_text()
    for name, expected in star_to_multisets(warehouse.star()).items():
        assert (
            to_multiset(spark.read.parquet(f"{snapshot_dir}/{name}.parquet"))
            == expected
        )
        assert (
            to_multiset(
                duckdb.read_parquet(
                    f"{snapshot_dir}/{name}.parquet/*.parquet"
                ).fetchall()
            )
            == expected
        )


def test_failed_export_keeps_previous_snapshot_current(spark, tmp_path):
    export = GoldExport(spark, str(tmp_path))
    export.publish(Star(lambda _: spark.range(3)), [FACT])
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(1).filter(F.raise_error("made-up failure").isNull())
        export.publish(Star(lambda _: failing_df), [FACT])
    assert export.star()[FACT].count() == 3


def test_successive_exports_report_added_and_removed_keys(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    export_stats = {
        row[:2]: row for row in export_gold_snapshots(spark, str(input_dir)).collect()
    }
    refresh_counts = {
        row[0]: row[4] for row in run_sql(input_dir, WAREHOUSE_FULL_REFRESH).fetchall()
    }

    assert len(export_stats) == 18
    for name, first_count, _, second_count, _ in run_sql(
        input_dir, RECOVER_GOLD_LOAD
    ).fetchall():
        latest = export_stats[3, name]
        assert export_stats[1, name][4:] == (first_count, first_count, 0)
        assert export_stats[2, name][4:] == (
            second_count,
            second_count - first_count,
            0,
        )
        assert (
            latest.row_count
            == refresh_counts[name]
            == second_count + latest.added_keys - latest.removed_keys
        )
        assert (latest.removed_keys > 0) == ("category" in name)
        assert latest.path.endswith(f"/{name}.parquet")
        assert latest.column_names == list(GOLD_TABLES[name].columns)
