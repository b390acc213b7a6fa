"""Tests that each job expressible in SQL matches its reference query on DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pyarrow.parquet as pq
import pytest

from spendlake.plans.catalog import JOBS
from spendlake.sources.tables import INPUT_TABLES
from tests.awkward_tables import write_edge_case_tables
from tests.support import to_multiset, get_physical_plan, run_sql


def _find_sql_statement(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def tables_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir / "sf0.001", output_dir)
    return str(output_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if _find_sql_statement(name)])
def test_job_matches_reference_sql(spark, tables_dir, name):
    expected = run_sql(tables_dir, _find_sql_statement(name))
    result_df = JOBS[name](spark, tables_dir)

    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoopJoin" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name",
    [
        "bronze_column_profile",
        "category_affinity",
        "check_keys",
        "evaluate_classifiers",
        "file_counts",
        "layer_report",
        "similarity_threshold_sweep",
        "stream_to_gold",
        "union_drifting_files",
        "weekday_hour_activity",
    ],
)
def test_job_matches_reference_sql_on_empty_input(spark, data_dir, tmp_path, name):
    for table_name in INPUT_TABLES:
        sample = pq.read_table(data_dir / "sf0.001" / f"{table_name}.parquet")
        table = sample if table_name == "taxonomy" else sample.slice(0, 0)
        pq.write_table(table, tmp_path / f"{table_name}.parquet")

    expected = run_sql(tmp_path, _find_sql_statement(name)).fetchall()
    assert to_multiset(JOBS[name](spark, str(tmp_path))) == to_multiset(expected)
