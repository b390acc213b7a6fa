"""Tests for the parsing, surrogate key, date, text and vector column functions."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlake.functions import dates
from spendlake.functions.keys import surrogate_key
from spendlake.functions.parsing import parse_amount, parse_timestamp, to_money
from spendlake.functions.text import search_text
from spendlake.functions.vectors import is_valid_nonzero_vector, is_usable
from tests.support import evaluate_column_function


def test_parse_amount_accepts_only_plain_numeric_strings(spark):
    valid_inputs = ["12.5", " 12.5 ", "+7", "-0.5", ".5", "5.", "1e3", "1.5E-2"]
    valid_inputs += ["1e999", "-inf", "Infinity"]
    invalid_inputs = ["", " ", None, "1,000", "5d", "5f", "0x1p3", "1_000", "€5"]
    invalid_inputs += ["\t5", "5\n", "٥", "1e", "."]

    assert evaluate_column_function(spark, parse_amount, valid_inputs) == [
        float(text) for text in valid_inputs
    ]
    assert evaluate_column_function(spark, parse_amount, invalid_inputs) == [
        None
    ] * len(invalid_inputs)
    assert all(
        map(
            math.isnan,
            evaluate_column_function(spark, parse_amount, ["NaN", "nan", " -NAN "]),
        )
    )


def test_parse_timestamp_preserves_wall_clock_time(spark):
    expected = {
        "2024-03-10": datetime(2024, 3, 10),
        " 2024/03/10 02:30 ": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:15Z": datetime(2024, 3, 10, 2, 30, 15),
        "2024-03-10T02:30:15.5-05:00": datetime(2024, 3, 10, 2, 30, 15, 500_000),
        "2024-02-29T23:59:59.9999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "0001-01-01T00:00:00": datetime.min,
    }
    assert evaluate_column_function(spark, parse_timestamp, list(expected)) == list(
        expected.values()
    )


def test_parse_timestamp_returns_null_for_partial_or_invalid_input(spark):
    texts = [
        None,
        "",
        "2024",
        "2024-03",
        "2024-3-1",
        "2024-03/10",
        "2023-02-29",
        "0000-01-01",
    ]
    texts += ["12:30:00", "epoch", "2024-03-10T", "2024-03-10T02", "2024-03-10T02:30Z"]
    texts += ["2024-03-10T24:00:00", "2024-03-10T02:30:60"]
    texts += ["2024-03-10 02:30:00 UTC", "2024-03-10\n"]
    assert evaluate_column_function(spark, parse_timestamp, texts) == [None] * len(
        texts
    )


def test_to_money_rounds_shortest_decimal_representation_to_cents(spark):
    amounts = [0.125, 0.004, 1.005, 2.675, 1e16, math.nan, math.inf]
    rounded = [Decimal(text) for text in ("0.13", "0.00", "1.01", "2.68")]
    assert evaluate_column_function(spark, to_money, amounts, "double") == [
        *rounded,
        None,
        None,
        None,
    ]


def test_surrogate_keys_match_published_values(spark):
    def make_key_fn(*prefix_values):
        return lambda col: surrogate_key(*map(F.lit, prefix_values), col)

    payment_keys = evaluate_column_function(
        spark, make_key_fn("purchase", "USD"), ["card", None, "None"]
    )
    assert payment_keys == [103398959916739, 102623680593783, 102623680593783]
    assert evaluate_column_function(spark, make_key_fn("travel"), ["Скопје"]) == [
        272643202906411
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_date_functions_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})

    def build_date_struct(timestamp):
        date_key = dates.date_key(timestamp)
        parts = dates.date_parts(date_key).values()
        return F.struct(
            date_key,
            dates.month_from_key(date_key),
            dates.hour_start(timestamp),
            *parts,
        )

    [values] = evaluate_column_function(
        spark, build_date_struct, [datetime(2024, 3, 10, 2, 30, 59)], "timestamp_ntz"
    )
    assert values[:3] == (202403100230, date(2024, 3, 1), datetime(2024, 3, 10, 2))
    assert values[3:] == (2024, 1, 3, "Sunday", 10, 2, 30)


def test_search_text_trims_and_lowercases_unicode(spark):
    texts = [None, "\xa0\t CAFÉ  Bar\u3000\n", "ВЕЧЕРА", "ΟΔΟΣ İ", "\u200bkept"]
    result = evaluate_column_function(
        spark, lambda text: search_text(text, F.lit(None)), texts
    )
    assert result == [(text or "").strip().lower() for text in texts]


def test_vector_validation_requires_expected_length_and_finite_values(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([1.0, value] for value in (None, math.nan, math.inf, -math.inf)),
    ]

    def build_validity_flags(vector):
        return F.struct(is_usable(vector, 2), is_valid_nonzero_vector(vector, 2))

    result = evaluate_column_function(
        spark,
        build_validity_flags,
        [[0.0, -2.0], [0.0, -0.0], *invalid_vectors],
        "array<float>",
    )
    assert result == [(True, True), (True, False)] + [(False, False)] * len(
        invalid_vectors
    )
