"""The smallest sample tables, extended with edge-case rows.

All added rows, including the malformed messages, are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendlake.sources.tables import INPUT_TABLES
from tests.support import BASE_TIMESTAMP, VALID_RECORD, make_bronze_records

_PROCESSED_FILE = "s3://lake.example/bronze/ledgered.parquet"
_DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def _transaction_at(start, **offset):
    return {"transaction_date": (start + timedelta(**offset)).isoformat()}


def _transactions():
    # The first two merchants sort in opposite orders by code point and by UTF-16 code unit.
    texts = [
        ("espresso", "\uff5e"),
        ("espresso", "🙂"),
        ("espresso", None),
        ("espresso", "None"),
    ]
    texts += [(None, None), ("", " "), ("\xa0CAFÉ\t", "")]
    texts += [("first", "Aid"), ("oil vet ski ssd", "")]
    yield from ({"description": text, "merchant": merchant} for text, merchant in texts)
    yield {"description": "filler " * 5_000 + "kennel"}

    amounts = [
        "0.004",
        "0.125",
        "1.005",
        "9999999999999998",
        "1e16",
        "NaN",
        "-inf",
        "0",
        "1e-400",
    ]
    yield from ({"amount": amount, "description": "oil vet"} for amount in amounts)
    yield from ({name: value} for name in VALID_RECORD for value in (None, ""))
    yield dict.fromkeys(VALID_RECORD)
    yield {"transaction_type": "ab", "currency": "c"}
    yield {"transaction_type": "a", "currency": "bc"}

    yield {"transaction_id": "resent", "amount": "inf"}
    yield {"transaction_id": "resent", "amount": "5"}
    yield {"transaction_id": "resent", "amount": "5.0"}
    yield {
        "transaction_id": "resent",
        "merchant": "Yoga",
        "source_file": _PROCESSED_FILE,
    }

    for seconds in (0, 0, 120, 240.000001):
        yield {
            "user_id": "doubled",
            **_transaction_at(_DST_GAP_TIMESTAMP, seconds=seconds),
        }
    day_offsets_by_user = {
        "regular": (0, 27, 60),
        "slow": (0, 30, 64),
        "twice": (0, 30, 30, 60),
    }
    for user, days in day_offsets_by_user.items():
        yield from (
            {"user_id": user, **_transaction_at(datetime(2023, 12, 31, 23), days=day)}
            for day in days
        )
    for delay in (-1e-6, 0, 3600, 3600.000001, 86_400, 86_400.000001):
        yield {
            "received_at": _DST_GAP_TIMESTAMP,
            **_transaction_at(_DST_GAP_TIMESTAMP, seconds=-delay),
        }
    for day, city in [(3, "B"), (1, "A"), (3, None), (3, ""), (2, "A"), (4, "A")]:
        yield {
            "user_id": "mover",
            "city": city,
            **_transaction_at(BASE_TIMESTAMP, days=day),
        }
    for i in range(6):
        email = (" Chain" if i % 2 else "chain") + f"{i // 2}@mail.example"
        yield {
            "user_id": f"chain{i}",
            "email": email,
            "phone": f"555-000{(i + 1) // 2}",
        }
    yield from (
        {"transaction_date": day} for day in ("0001-01-01", "1582-10-10", "9999-12-01")
    )


def _messages():
    def make_message(index, **overrides):
        return json.dumps(
            {**VALID_RECORD, "transaction_id": f"M{index}", **overrides}
        ).encode()

    early = [
        make_message(i, user_id="shopper", **_transaction_at(BASE_TIMESTAMP, hours=i))
        for i in range(3)
    ]
    early += [
        None,
        b"",
        b" ",
        b"\xff",
        b"{}",
        b"[{}]",
        b"{} {}",
        b'{"a":NaN}',
        b'{"a":1,"a":"x"}',
    ]
    # These arrive in the last batch: one merges two sessions, one falls just outside the session
    # gap, and one has a duplicate id.
    late = [
        make_message(
            3, user_id="shopper", **_transaction_at(BASE_TIMESTAMP, minutes=30)
        ),
        make_message(
            4,
            user_id="shopper",
            **_transaction_at(BASE_TIMESTAMP, minutes=150, microseconds=1),
        ),
        make_message(0, user_id="other", amount="99"),
    ]
    burst = [
        make_message(
            10 + i,
            merchant=["Inn", None][i % 2],
            **_transaction_at(_DST_GAP_TIMESTAMP, seconds=i),
        )
        for i in range(301)
    ]
    for offset, value in [*enumerate(early), *enumerate(late + burst, start=2**62)]:
        yield {"msg_offset": offset, "msg_value": value, "sent_at": _DST_GAP_TIMESTAMP}


def _uploads():
    header = ",".join(VALID_RECORD)
    record = ",".join(VALID_RECORD.values())
    texts = ["", header, f"{header}\r\n\r\n{record},surplus\r\nshort,\r\n"]
    texts += ['email,Email,email\n1,"",3']
    return [{"file_id": -i, "csv_text": text} for i, text in enumerate(texts)]


def _vectors():
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        *([value] + [1.0] * 63 for value in (None, float("nan"), -1e999)),
    ]
    return [
        {
            "text_id": i,
            "description": "espresso",
            "merchant": "x" * i,
            "embedding": vector,
        }
        for i, vector in enumerate([[1e30] * 64, *invalid_vectors])
    ]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    reviews = [(0, "unknown"), (1, "pets"), (3, "pets"), (3, None), (-1, "pets")]
    edge_case_rows = {
        "bronze_transactions": make_bronze_records(_transactions()),
        "topic_messages": list(_messages()),
        "csv_uploads": _uploads(),
        "file_ledger": [
            {"file_path": path, "processed_at": BASE_TIMESTAMP}
            for path in (
                _PROCESSED_FILE,
                "s3://other.example/bronze/x",
                "s3://lake.example/gold/x.tmp",
            )
        ],
        "lake_objects": [
            {"object_key": "gold/x.tmp", "size_bytes": 1, "modified_at": BASE_TIMESTAMP}
        ],
        "taxonomy": [
            {
                "category": "odd",
                "category_pos": -1,
                "keywords": ["", None, "e.", "oil", "oil"],
            },
            {
                "category": "bare",
                "category_pos": 99,
                "keywords": [],
                "prototype": [0.0] * 64,
            },
        ],
        "text_vectors": _vectors(),
        "text_reviews": [
            {"text_id": text_id, "category": category, "reviewed_at": BASE_TIMESTAMP}
            for text_id, category in reviews
        ],
    }
    for name in INPUT_TABLES:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        schema = pa.schema(field.with_nullable(True) for field in sample.schema)
        edge_cases = pa.Table.from_pylist(edge_case_rows.get(name, []), schema)
        pq.write_table(
            pa.concat_tables([sample.cast(schema), edge_cases]),
            output_dir / f"{name}.parquet",
        )
