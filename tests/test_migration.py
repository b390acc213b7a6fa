"""Tests for migrating external Parquet files and a partitioned topic in a single arrival order."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from spendlake.layers.lake import Lake
from spendlake.layers.silver import SilverLayer
from spendlake.operators.arrival import arrival_order
from spendlake.plans import migration
from spendlake.plans.migration_sql import STREAM_PARTITIONED_TOPIC
from spendlake.schemas import FACT, LEDGER, PARTITIONED_MESSAGE, TRANSACTION_FIELDS
from spendlake.sources.parquet_files import scan_new_files
from spendlake.sources.tables import create_empty_table, create_small_table
from spendlake.sources.topics import FolderTopic
from tests.support import (
    BASE_TIMESTAMP,
    VALID_RECORD,
    to_multiset,
    column,
    run_sql,
    star_to_multisets,
)


def _write(path, **columns):
    num_rows = len(next(iter(columns.values())))
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.table(
        {name: [value] * num_rows for name, value in VALID_RECORD.items()} | columns
    )
    pq.write_table(table, path, row_group_size=100)


def _create_partitioned_messages(spark, *entries):
    """Create messages from (partition, offset, minutes after noon, field overrides) tuples."""
    rows = [
        [
            0,
            *position,
            None,
            json.dumps(VALID_RECORD | overrides).encode(),
            BASE_TIMESTAMP + timedelta(minutes=minutes),
        ]
        for *position, minutes, overrides in entries
    ]
    return create_small_table(spark, rows, PARTITIONED_MESSAGE)


def test_adopt_folder_casts_column_types_and_orders_by_file_name(spark, tmp_path):
    folder = tmp_path / "old"
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    _write(
        folder / "_b/zoned.parquet",
        transaction_date=pa.array(
            [dst_gap_time.replace(tzinfo=UTC)], pa.timestamp("ms", "Asia/Tokyo")
        ),
        amount=[Decimal("0.10")],
        phone=[1e21],
    )
    _write(
        folder / "B.parquet",
        transaction_date=[date(2024, 1, 2)],
        amount=[7],
        phone=[7.0],
    )
    _write(
        folder / "a.parquet",
        transaction_date=pa.array([None, -1], pa.timestamp("ns")),
        amount=pa.array([1, 0.1], pa.float32()),
        phone=[None, None],
        Email=["x", "y"],
    )
    _write(folder / "number.parquet", transaction_date=[20240102])
    _write(folder / "stray.PARQUET", amount=[1])
    silver = SilverLayer(spark, f"{tmp_path}/silver")

    for _ in range(2):
        assert silver.adopt_folder(str(folder)).isEmpty()

    transactions_df = silver.transactions().select(
        "arrival_seq", "transaction_date", "amount", "phone"
    )
    assert sorted(transactions_df.collect()) == [
        (0, datetime(2024, 1, 2), 7.0, "7.0"),
        (1, dst_gap_time, 0.1, "1000000000000000000000.0"),
        (3, datetime(1969, 12, 31, 23, 59, 59, 999_999), 0.10000000149011612, None),
    ]
    assert column(silver.ledger(), "rows_written", "first_seq") == [1, 1, 1, 0]


def test_large_file_is_split_across_tasks(spark, tmp_path):
    _write(tmp_path / "large.parquet", user_id=list(range(1, 1501)))
    ledger_df = create_empty_table(spark, LEDGER)
    with scan_new_files(
        ledger_df, str(tmp_path), {"user_id": "int"}, rows_per_task=200
    ) as scan:
        assert len(scan.rows.inputFiles()) >= 4
        assert scan.rows.filter("user_id = row_no").count() == 1500


def test_reports_sample_files_that_are_unreadable_or_missing_columns(spark, data_dir):
    expected = []
    for file in pq.read_table(data_dir / "sf0.1/foreign_bronze.parquet").to_pylist():
        if file["file_name"].endswith(".parquet"):
            try:
                table = pq.ParquetFile(pa.BufferReader(file["file_bytes"])).read()
            except (OSError, pa.ArrowException):
                expected.append((file["file_name"], "unreadable"))
            else:
                if set(TRANSACTION_FIELDS) - set(table.column_names):
                    expected.append((file["file_name"], "missing_column"))

    imported_df = migration.adopt_bronze_folder(spark, str(data_dir / "sf0.1"))
    assert to_multiset(
        imported_df.filter("row_no = 0").select("file_name", "file_error")
    ) == to_multiset(expected)
    assert len(expected) > 5


def test_arrival_order_merges_partitions_by_running_max_timestamp(
    spark, many_partitions
):
    rng = random.Random(8)
    rows = []
    for message_id in range(400):
        partition = rng.choice([0, 0, 1, 2])
        offset = rng.randrange(150)
        appended_at = BASE_TIMESTAMP + timedelta(
            minutes=offset // 3 - rng.choice([0, 0, 0, 30])
        )
        rows.append(
            [message_id, partition, offset + 1000 * partition, None, None, appended_at]
        )

    def get_sort_key(row):
        log_time = max(
            other[5] for other in rows if other[1] == row[1] and other[2] <= row[2]
        )
        return log_time, row[1], row[2], row[0]

    ordered_df = arrival_order(create_small_table(spark, rows, PARTITIONED_MESSAGE))
    expected = [row[0] for row in sorted(rows, key=get_sort_key)]
    assert column(ordered_df, "message_id", "arrival_seq") == expected


def test_duplicates_never_overwrite_rows_even_after_full_refresh(spark, tmp_path):
    _write(tmp_path / "old/a.parquet", transaction_id=["T1", "T2", "T3"])
    topic = FolderTopic(spark, f"{tmp_path}/topic", columns=PARTITIONED_MESSAGE)
    lake = Lake(spark, str(tmp_path), topic=topic)
    lake.adopt(f"{tmp_path}/old")

    new_user_fields = {"user_id": "U2", "transaction_id": "T4"}
    batches = [
        [
            (0, 0, 1, {"transaction_id": "T3", "amount": "99"}),
            (
                1,
                5_000,
                2,
                {**new_user_fields, "street_address": "Early Road", "amount": "4"},
            ),
            (
                0,
                1,
                9,
                {**new_user_fields, "street_address": "Late Road", "amount": "99"},
            ),
        ],
        # Partition 0's timestamp goes backwards, but its message still sorts after the minute 9 one.
        [
            (0, 2, 3, {"transaction_id": "T5", "amount": "99"}),
            (1, 5_001, 8, {"transaction_id": "T5", "amount": "5"}),
        ],
    ]
    for batch_id, entries in enumerate(batches):
        topic.publish(
            _create_partitioned_messages(spark, *entries), f"batch-{batch_id}"
        )
        lake.follow().awaitTermination()
    incremental_star = star_to_multisets(lake.warehouse.star())
    lake.full_refresh()

    rebuilt_star = lake.warehouse.star()
    assert star_to_multisets(rebuilt_star) == incremental_star
    assert column(rebuilt_star[FACT], "transaction_amount", "transaction_id") == [
        10,
        10,
        10,
        4,
        5,
    ]
    assert column(rebuilt_star["dim_user"], "address", "user_id") == [
        "1 Test Road",
        "Early Road",
    ]


def test_migration_prefers_folder_records_and_falls_back_to_topic(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    imported_df = migration.adopt_bronze_folder(spark, folder).filter("amount < 1e16")
    imported_df = imported_df.dropna(subset=["transaction_id", "user_id"]).orderBy(
        "file_name", "row_no"
    )
    topic_rows = run_sql(folder, STREAM_PARTITIONED_TOPIC).fetchall()
    expected = {row[0]: (row[2], "topic") for row in topic_rows}
    expected |= {
        row.transaction_id: (row.user_id, "folder")
        for row in reversed(imported_df.collect())
    }

    migrated_df = migration.migrate_lake(spark, folder).select(
        "transaction_id", "user_id", "origin"
    )
    assert to_multiset(migrated_df) == to_multiset(
        [(key, *values) for key, values in expected.items()]
    )
