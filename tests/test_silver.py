"""Tests that the silver layer processes each bronze file exactly once, even after failures."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendlake.layers.silver import FileProgress, SilverLayer
from spendlake.operators.files import compact_small_files
from spendlake.plans import cleaning
from spendlake.plans.cleaning_sql import PENDING_FILE_ROWS
from spendlake.plans.inputs import Inputs
from spendlake.schemas import MissingColumnsError
from tests.support import (
    VALID_RECORD,
    to_multiset,
    create_bronze_df,
    column,
    failing_write,
    list_parquet_files,
    get_physical_plan,
    run_sql,
)


@pytest.fixture
def silver(spark, tmp_path):
    return SilverLayer(spark, f"{tmp_path}/silver", keep_rejects=True)


def test_cleaning_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        Inputs(spark, str(data_dir / "sf0.001")).loadable.select("amount")
    )

    assert "Exchange" not in plan
    assert "description" not in plan
    assert "StringContains(email,@)" in plan
    assert plan.count("as timestamp_ntz") == 1


def test_only_pending_files_are_added_to_ledger(spark, data_dir):
    folder = data_dir / "sf0.001"
    added_df = cleaning.incremental_silver(spark, str(folder)).dropna()
    assert to_multiset(added_df.drop("processed_at")) == to_multiset(
        run_sql(folder, PENDING_FILE_ROWS).fetchall()
    )


def test_retry_after_failed_ledger_write_does_not_duplicate_rows(
    spark, silver, tmp_path
):
    bronze_df = create_bronze_df(
        spark, {}, {}, {"source_file": "b.parquet", "email": "none"}
    )
    with failing_write("ledger"):
        silver.load_new_files(bronze_df)
    assert silver.transactions().isEmpty()

    assert silver.load_new_files(bronze_df) == FileProgress(
        2, processed_files=0, new_files=2
    )
    written_files = list_parquet_files(tmp_path)
    assert silver.load_new_files(bronze_df) == FileProgress(
        2, processed_files=2, new_files=0
    )

    assert list_parquet_files(tmp_path) == written_files
    assert column(silver.transactions(), "arrival_seq") == [1, 2]
    assert column(silver.ledger(), "rows_written", "file_path") == [2, 0]
    assert column(silver.tables.read("rejects"), "reasons") == [["bad_email"]]


def test_load_rejects_bronze_with_missing_columns(spark, silver):
    with pytest.raises(MissingColumnsError, match="email, amount"):
        silver.load(create_bronze_df(spark, {}).drop("amount", "email"))


def test_bad_files_stay_pending_until_repaired(silver, tmp_path):
    folder = tmp_path / "bronze files"
    folder.mkdir()

    def write_file(name, first_seq, num_rows=4, drop_columns=(), **overrides):
        row = {**VALID_RECORD, "transaction_id": name, **overrides}
        table = pa.Table.from_pylist(
            [{**row, "arrival_seq": first_seq + n} for n in range(4)]
        )
        path = folder / f"{name}.parquet"
        pq.write_table(
            table.slice(0, num_rows).drop_columns(list(drop_columns)),
            path,
            row_group_size=2,
        )
        return path

    write_file("sound [1]", 4)
    write_file("typed", 0, amount=12.5, phone=None)
    write_file("empty", 0, num_rows=0)
    # Simulate bad files: a missing column, a truncated file, a corrupt last row group,
    # and a zero-byte file left by a failed upload.
    write_file("narrow", 8, drop_columns=["amount"])
    (folder / "zero.parquet").touch()
    truncated_path = write_file("cut", 12)
    corrupt_path = write_file("spoilt", 16)
    truncated_path.write_bytes(
        truncated_path.read_bytes()[: truncated_path.stat().st_size // 2]
    )
    with corrupt_path.open("r+b") as file:
        file.seek(
            pq.read_metadata(corrupt_path).row_group(1).column(3).dictionary_page_offset
        )
        file.write(b"\xff" * 30)

    errors = column(silver.load_folder(str(folder)), "error", "file_path")

    assert errors == ["unreadable", "missing_column", "unreadable", "unreadable"]
    assert (
        column(silver.transactions(), "amount", "arrival_seq")
        == [12.5] * 4 + [10.0] * 4
    )

    for index, name in enumerate(["narrow", "cut", "spoilt", "zero"]):
        write_file(name, 8 + 4 * index)
    assert silver.load_folder(str(folder)).isEmpty()
    assert column(silver.transactions(), "arrival_seq") == list(range(24))
    assert column(silver.ledger(), "rows_written") == [0, 4, 4, 4, 4, 4, 4]


@pytest.mark.parametrize("sizes", [[9, 1, 5, 9, 9, 2, 10, 7, 3, 8, 9, 1], [2, 3], [10]])
def test_compaction_merges_small_files_and_preserves_rows(
    spark, tmp_path, many_partitions, sizes
):
    file_sizes = {f"f{index:02}": size for index, size in enumerate(sizes)}
    rows = (
        {"source_file": name} for name, size in file_sizes.items() for _ in range(size)
    )
    bronze_df = create_bronze_df(spark, *rows)
    small_files = {name: size for name, size in file_sizes.items() if size < 10}

    report_rows = compact_small_files(
        bronze_df, f"{tmp_path}/new", target_rows=20
    ).collect()

    new_files = [pq.ParquetFile(path) for path in list_parquet_files(tmp_path)]
    compacted_rows = [
        tuple(row.values()) for file in new_files for row in file.read().to_pylist()
    ]
    assert to_multiset(compacted_rows) == to_multiset(
        bronze_df.filter(bronze_df.source_file.isin(*small_files))
    )
    assert sorted((row.source_file, row.row_count) for row in report_rows) == list(
        small_files.items()
    )
    for row in report_rows:
        assert (
            row.new_file_rows
            == pq.read_metadata(row.new_file.removeprefix("file:")).num_rows
        )
        assert row.new_file_rows >= 10 or len(new_files) == 1
