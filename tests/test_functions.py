"""Tests for column expressions."""

import csv
import random
import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from voltledger.functions.dates import (
    month_number_to_date,
    to_month_number,
    month_start,
    to_utc_date,
)
from voltledger.functions.numbers import parse_decimal_comma, parse_int
from voltledger.functions.text import (
    clean_text,
    count_fields,
    percent_decode,
    split_fields,
)
from voltledger.session import session_settings


@pytest.fixture
def evaluate(spark):
    def apply(expression, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", expression(col("text"))).collect())

    return apply


def test_parse_decimal_comma_parses_numbers_and_nulls_invalid_input(evaluate):
    valid = {
        "1,5": 1.5,
        ",5": 0.5,
        "5,": 5.0,
        "1e3": 1e3,
        " -3,0 ": -3.0,
        "+1.50E+01": 15.0,
    }
    invalid = [
        "1.234,56",
        "",
        ",",
        "abc",
        "1d",
        "1f",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "1\n",
        "1 2",
    ]
    invalid += ["\N{ARABIC-INDIC DIGIT THREE}", None]
    assert evaluate(parse_decimal_comma, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parse_int_accepts_only_32_bit_integers(evaluate):
    valid = {
        "2020": 2020,
        "2020.0": 2020,
        " 07": 7,
        "2.02e3": 2020,
        "-2147483648": -(2**31),
    }
    invalid = ["x", "2020.5", "2020,0", "2147483648", "99999999999", "1e999", "", None]
    assert evaluate(parse_int, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_clean_text_trims_only_leading_and_trailing_unicode_whitespace(evaluate):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    expected = {f"{space} a{space}b{space}": f"a{space}b" for space in spaces}
    expected |= {"".join(spaces): "", "\N{ZERO WIDTH SPACE}à": "\N{ZERO WIDTH SPACE}à"}
    assert evaluate(clean_text, expected) == expected


def test_field_splitting_matches_stdlib_csv_parser(evaluate):
    rng = random.Random(1)
    lines = {
        "".join(rng.choices('ab ;;""\\ç', k=rng.randint(1, 12))) for _ in range(3000)
    }
    lines.add('"' + 'long ""name""; ' * 20_000 + '";2')
    csv.field_size_limit(2**20)
    expected = {line: next(csv.reader([line], delimiter=";")) for line in lines}
    assert evaluate(split_fields, lines) == expected
    assert evaluate(count_fields, lines) == {
        line: len(expected[line]) for line in lines
    }


def test_percent_decoding_keeps_plus_signs(evaluate):
    assert evaluate(percent_decode, ["a+b%20%2541é"]) == {"a+b%20%2541é": "a+b %41é"}


def test_month_start_is_null_only_for_invalid_months(spark):
    rows = [(2020, month) for month in (0, 1, 12, 13)]
    months_df = spark.createDataFrame(rows, "ref_year int, ref_month int")
    actual = months_df.select(
        month_start(), month_number_to_date(to_month_number())
    ).collect()
    expected = [None, date(2020, 1, 1), date(2020, 12, 1), None]
    assert [tuple(row) for row in actual] == [(start, start) for start in expected]


def test_utc_dates_ignore_the_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        df = spark.createDataFrame(
            [(timestamp,) for timestamp in timestamps], "at timestamp"
        )
        actual = [row[0] for row in df.select(to_utc_date("at")).collect()]
    assert actual == [timestamp.date() for timestamp in timestamps]
