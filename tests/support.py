"""Helpers to build DataFrames and compare results. All personal and payment data is synthetic."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from spendlake.operators.cleaning import clean_transactions
from spendlake.schemas import BRONZE, GOLD_TABLES, MESSAGE
from spendlake.sources.table_set import Load
from spendlake.sources.tables import INPUT_TABLES, create_small_table

BASE_TIMESTAMP = datetime(2024, 5, 1, 12)

VALID_RECORD = {
    "user_id": "U1",
    "name": "Sam Sample",
    "email": "sam@mail.example",
    "phone": "+999 100 200 300",
    "street_address": "1 Test Road",
    "city": "Testville",
    "country": "Testland",
    "transaction_id": "T1",
    "transaction_date": "2024-05-01T11:59:00",
    "amount": "10.00",
    "currency": "USD",
    "merchant": "Blue Cafe",
    "description": "Coffee",
    "transaction_type": "purchase",
    "payment_method": "card",
}


def make_bronze_records(overrides):
    """Build one bronze record per override in arrival order, valid and with a unique ID by default."""
    defaults = {"source_file": "a.parquet", "received_at": BASE_TIMESTAMP}
    return [
        {
            **VALID_RECORD,
            **defaults,
            "arrival_seq": seq,
            "transaction_id": f"T{seq}",
            **override,
        }
        for seq, override in enumerate(overrides, start=1)
    ]


def create_bronze_df(spark, *overrides):
    records = make_bronze_records(overrides)
    return create_small_table(
        spark, [[record[name] for name in BRONZE] for record in records], BRONZE
    )


def create_silver_df(spark, *overrides):
    return clean_transactions(create_bronze_df(spark, *overrides))


def create_messages_df(spark, values, first_offset=0):
    """Create a DataFrame of messages from payloads given as str, bytes or None."""
    rows = [
        [
            offset,
            b"key",
            value.encode() if isinstance(value, str) else value,
            BASE_TIMESTAMP,
        ]
        for offset, value in enumerate(values, start=first_offset)
    ]
    return create_small_table(spark, rows, MESSAGE)


def create_uploads_df(spark, texts):
    return create_small_table(
        spark, list(enumerate(texts, start=1)), INPUT_TABLES["csv_uploads"]
    )


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    table = create_small_table(
        spark, list(enumerate(values)), {"place": "int", "value": data_type}
    )
    return [
        result
        for _, result in sorted(table.select("place", function(table.value)).collect())
    ]


def column(df, name, order_by=None):
    """Collect a column's values, sorted by ``order_by`` (defaults to the column itself)."""
    return [row[name] for row in df.orderBy(order_by or name).collect()]


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset, rounding off floating-point error."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else round(value, 7)
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(normalize, rows if isinstance(rows, list) else rows.collect()))


def star_to_multisets(star):
    return {name: to_multiset(star[name]) for name in GOLD_TABLES}


def run_sql(tables_dir, statement):
    """Execute a DuckDB statement against the input tables in ``tables_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
    return connection.execute(statement)


@contextmanager
def failing_write(table):
    """Make appends to ``table`` raise ConnectionError and assert the ``with`` block raises it."""
    original_append = Load.append

    def append_or_fail(load, name, df, **options):
        if name == table:
            raise ConnectionError(name)
        return original_append(load, name, df, **options)

    with mock.patch.object(Load, "append", append_or_fail), pytest.raises(
        ConnectionError
    ) as exc_info:
        yield exc_info


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
