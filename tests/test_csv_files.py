"""Tests for CSV parsing against Python's csv reader. The randomized files are synthetic."""

import csv
import io
import json
import random
from itertools import zip_longest
from pathlib import PurePosixPath

import pytest

from spendlake.operators.overview import profile_completeness
from spendlake.plans.ingest import publish_csv_messages
from spendlake.sources import csv_files, parquet_files
from tests.support import create_uploads_df


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    column_names = [
        "transaction_id",
        "email",
        "Email",
        "a.b",
        "a b",
        "",
        'quo"te',
        "two\nlines",
        "email",
    ]
    fragments = [
        "a",
        "Ж🙂",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\n\n",
        "\\",
        "\u2028",
        "\x85",
    ]
    csv_texts = [
        "",
        "email",
        "email,name\r\n",
        "\nno,header\n",
        'size,note\n5" disk,"a\nb"\n"x"y,z',
    ]
    for _ in range(30):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(rng.sample(column_names, rng.randint(1, 5)))
        for _ in range(rng.randint(0, 25)):
            lengths = [rng.randint(0, 3) for _ in range(rng.randint(0, 6))]
            writer.writerow(
                "".join(rng.choices(fragments, k=length)) for length in lengths
            )
        csv_texts.append(buffer.getvalue())
    return csv_texts


@pytest.fixture(scope="module")
def expected(texts):
    records = {}
    for file_id, text in enumerate(texts, start=1):
        reader = csv.reader(io.StringIO(text, newline=""))
        header = next(reader, [])
        for record_no, fields in enumerate(filter(None, reader), start=1):
            records[file_id, record_no] = dict(
                zip_longest(header, fields[: len(header)])
            )
    return records


def _collect_fields_by_record(records):
    return {
        (int(PurePosixPath(str(row.file_id)).stem), row.record_no): row.fields
        for row in records.collect()
    }


def test_parses_each_upload_with_its_own_header(spark, texts, expected):
    assert (
        _collect_fields_by_record(
            csv_files.parse_uploads(create_uploads_df(spark, texts))
        )
        == expected
    )


def test_large_files_split_across_partitions_yield_same_records(
    spark, tmp_path, configure, many_partitions, texts, expected
):
    csv_files.write_csv_files(create_uploads_df(spark, texts), str(tmp_path))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    records = csv_files.read_csv_folder(spark, str(tmp_path), large_file_bytes=8)

    assert (tmp_path / "6.csv").read_bytes() == texts[5].encode()
    assert _collect_fields_by_record(records) == expected


def test_long_field_is_not_truncated(spark):
    note = 'a ""quoted"" line\n' * 20_000
    [record] = csv_files.parse_uploads(
        create_uploads_df(spark, [f'note\n"{note}"\n'])
    ).collect()
    assert record.fields == {"note": note.replace('""', '"')}


def test_malformed_quoting_does_not_affect_other_files(spark):
    uploads = create_uploads_df(spark, ['name\n"never closed\nmore', "name\nfine"])
    assert _collect_fields_by_record(csv_files.parse_uploads(uploads))[2, 1] == {
        "name": "fine"
    }


@pytest.mark.parametrize("large_file_bytes", [1, 10_000])
def test_unterminated_quote_does_not_drop_records(
    spark, tmp_path, configure, many_partitions, large_file_bytes
):
    trailing_rows = "".join(f'u{number},""\r\n' for number in range(100))
    (tmp_path / "1.csv").write_text(
        f'name,note\na,"two\nlines"\n"b\nc","open\n{trailing_rows}'
    )
    (tmp_path / "2.csv").write_text('name,note\n"open,x\nlast,y')
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    records = _collect_fields_by_record(
        csv_files.read_csv_folder(spark, str(tmp_path), large_file_bytes)
    )

    assert [
        (fields["name"], fields["note"]) for _, fields in sorted(records.items())
    ] == [
        ("a", "two\nlines"),
        ("b\nc", "open"),
        *((f"u{number}", "") for number in range(100)),
        ("open", "x"),
        ("last", "y"),
    ]


def test_published_messages_decode_to_source_records(spark, tmp_path, texts, expected):
    create_uploads_df(spark, texts).write.parquet(f"{tmp_path}/csv_uploads.parquet")

    messages = publish_csv_messages(spark, str(tmp_path)).collect()

    assert len(messages) == len(expected)
    for message in messages:
        record = expected[message.file_id, message.record_no]
        assert json.loads(message.msg_value) == record
        assert message.msg_key == (record.get("transaction_id") or "")
        assert message.member_count == len(record)
        assert message.null_count == list(record.values()).count(None)


def test_files_with_different_schemas_merge_into_one_table(
    spark, tmp_path, texts, expected
):
    records = csv_files.parse_uploads(create_uploads_df(spark, texts))

    assert parquet_files.write_with_source_schemas(records, f"{tmp_path}/layer") == len(
        expected
    )

    completeness = profile_completeness(
        parquet_files.read_with_merged_schema(spark, f"{tmp_path}/layer")
    ).collect()
    assert {row.column_name for row in completeness} == set().union(*expected.values())
    for name, populated_count, empty_count, null_count in completeness:
        values = [record.get(name) for record in expected.values()]
        assert populated_count == sum(map(bool, values))
        assert (empty_count, null_count) == (values.count(""), values.count(None))


@pytest.mark.parametrize("header", ["user_id,amount", '"user_id",amount'])
def test_strips_byte_order_mark_regardless_of_file_size(spark, tmp_path, header):
    (tmp_path / "export.csv").write_text(f"\ufeff{header}\nu1,5\n")
    for large_file_bytes in (1, 1000):
        records = csv_files.read_csv_folder(spark, str(tmp_path), large_file_bytes)
        assert records.first().fields == {"user_id": "u1", "amount": "5"}
