"""Tests for message decoding against Python's JSON parser, using synthetic malformed payloads."""

import json
import random
from collections import Counter
from datetime import timedelta

import pytest

from spendlake.operators import messages
from spendlake.schemas import MESSAGE, TRANSACTION_FIELDS
from spendlake.sources.tables import create_small_table
from tests.support import BASE_TIMESTAMP, create_messages_df

PAYLOADS = [
    '{"amount": 12.50, "name": "A \\"1.0\\", B", "phone": -0, "city": 1E+3}',
    ' {"amount":7,"amount":1e400,"Email":"x","email":null,"na\\u006de":"\\u0416\\n"}\r\n',
    '{"terminal": {"amount": 1.50, "flags": [true, {"a": "}"}]}, "amount": 0.10, "city": false}',
    '{"merchant": [1, 2], "description": {"a": 1, "a": 2}, "user_id": 123456789012345678901}',
    '{"amount": [1.50, 1e2, 0.12345678901234567890123], "city": {"v": 1e400, "w": "1.0,"}}',
    '{"name": '
    + "[" * 50
    + "2.50"
    + "]" * 50
    + ', "amount": 12.50, "transaction_id": 1e2}',
    '{"amount": 1}, {"user_id": 0}]}',
    '{"amount": 1}], "items": [{"amount": 2}',
    '[{"amount": 1}]',
    '"text"',
    "null",
    "7",
    "{}",
]


class JsonNumber(str):
    """A JSON number that preserves its original string representation."""


def _reject_json_constant(constant):
    raise ValueError(constant)


def _parse_payload(payload):
    """Return the parsed JSON object, or the dead-letter reason if the payload is invalid."""
    if not payload:
        return "empty"
    try:
        text = payload.decode()
        value = json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_json_constant,
        )
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"
    return value if isinstance(value, dict) else "not_object"


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(1)
    fuzz_tokens = [bytes([byte]) for byte in b"{}[]\",:'\\ \t\x0c0-.e\xff"]
    fuzz_tokens += [b"", b"NaN", b"/**/", b"{}"]
    cases = [
        None,
        b"",
        b" ",
        b"\xef\xbb\xbf{}",
        b"\xed\xa0\x80",
        *map(str.encode, PAYLOADS),
    ]
    for _ in range(4_000):
        mutated = bytearray(rng.choice(PAYLOADS).encode())
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(mutated))
            mutated[position : position + rng.randint(0, 2)] = rng.choice(fuzz_tokens)
        cases.append(bytes(mutated))
    return cases


def test_each_message_is_decoded_or_dead_lettered_with_reason(spark, payloads):
    decoded_df = messages.decode_messages(create_messages_df(spark, payloads))
    expected = dict(enumerate(map(_parse_payload, payloads)))

    reasons = {
        row.msg_offset: row.reason
        for row in messages.dead_letters(decoded_df).collect()
    }
    valid_rows = messages.get_valid_messages(decoded_df).collect()

    assert reasons == {
        offset: result for offset, result in expected.items() if isinstance(result, str)
    }
    assert len(valid_rows) + len(reasons) == len(payloads)
    for row in valid_rows:
        for name in TRANSACTION_FIELDS:
            value = expected[row.msg_offset].get(name)
            if value is None or isinstance(value, str):
                assert row[name] == value, row.msg_value
            else:
                assert json.loads(row[name]) == json.loads(row.msg_value)[name]
                assert (
                    json.loads(row[name], parse_int=JsonNumber, parse_float=JsonNumber)
                    == value
                )


def test_schema_profile_uses_last_value_for_duplicate_keys(spark, payloads):
    json_types = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    objects = [
        value for value in map(_parse_payload, payloads) if isinstance(value, dict)
    ]
    expected = Counter(
        (name, json_types.get(type(value), "null"))
        for obj in objects
        for name, value in obj.items()
    )

    profile = messages.profile_schema(create_messages_df(spark, payloads)).collect()

    assert {
        (row.field_name, row.json_type): row.messages for row in profile
    } == expected
    assert all(row.share == row.messages / len(objects) for row in profile)


def test_flush_batches_match_sequential_reference(spark, many_partitions):
    rng = random.Random(2)
    rows = []
    batches = []
    timestamp = BASE_TIMESTAMP
    last_valid_timestamp = None
    for offset in range(600):
        timestamp += timedelta(seconds=rng.choice([1] * 30 + [-60, 30, 30.000001]))
        is_valid = rng.random() < 0.9
        rows.append([offset, None, b"{}" if is_valid else b"{", timestamp])
        if is_valid:
            if (
                not batches
                or len(batches[-1]) == 9
                or timestamp - last_valid_timestamp > timedelta(seconds=30)
            ):
                batches.append([])
            batches[-1].append(offset)
            last_valid_timestamp = timestamp

    def get_flush_reason(batch):
        return (
            "size" if len(batch) == 9 else "final" if batch is batches[-1] else "idle"
        )

    result_df = messages.compute_flush_batches(
        create_small_table(spark, rows, MESSAGE), max_records=9
    )
    assert sorted(result_df.collect()) == [
        (batch_id, batch[0], batch[-1], len(batch), get_flush_reason(batch))
        for batch_id, batch in enumerate(batches, start=1)
    ]
