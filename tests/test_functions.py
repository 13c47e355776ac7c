"""Unit tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfmate.functions.numbers import saturating_pair_count, ratio_or_zero, rounded
from shelfmate.functions.ratings import parse_number
from shelfmate.functions.text import (
    ascii_only,
    is_valid_isbn,
    match_key,
    normal_isbn,
    tidy,
)
from shelfmate.functions.times import utc_date
from tests.helpers import at, make_df

VALID_NUMBERS = {
    "7": 7,
    " 8 ": 8,
    "\t6": 6,
    "07": 7,
    "+7": 7,
    "-2": -2,
    ".5": 0.5,
    "5.": 5,
    "1e1": 10,
}
INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    "5d",
    "6f",
    "8,5",
    "nan",
    "inf",
    "1e999",
    "0x1p3",
    "７",
    ".",
]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (parse_number, "string", {**VALID_NUMBERS, **dict.fromkeys(INVALID_NUMBERS)}),
        (
            rounded,
            "double",
            {1 / 1024: 0.000976563, -1 / 1024: -0.000976563, 1e300: 1e300},
        ),
        (rounded, "double", {6.9999999999999: 7.0, None: None}),
        (ascii_only, "string", {"04é5X": "045X", "045X": "045X", "\U0001f4d6": ""}),
        (
            tidy,
            "string",
            {" A\t&amp;amp;  B ": "A &amp; B", " \n": None, "&AMP;": "&AMP;"},
        ),
        (match_key, "string", {" Åsa  LUND": "åsa lund", "a\tb": "a\tb", "  ": None}),
        (
            normal_isbn,
            "string",
            {"0-8044-2957-x": "080442957X", "1234567": "0001234567"},
        ),
        (
            normal_isbn,
            "string",
            {"123456": "123456", "12345678901": "12345678901", "title": ""},
        ),
        (
            is_valid_isbn,
            "string",
            {"080442957X": True, "0804429570": False, "X": False},
        ),
        (
            utc_date,
            "timestamp",
            {at(): date(2025, 3, 10), at(microseconds=-1): date(2025, 3, 9)},
        ),
    ],
)
def test_column_function_returns_expected_values(spark, function, kind, cases):
    input_df = make_df(spark, f"value {kind}", [(value,) for value in cases])
    results = input_df.select(function(col("value"))).collect()
    assert [row[0] for row in results] == list(cases.values())


def test_ratio_distinguishes_zero_from_null_denominator(spark):
    df = make_df(spark, "x double, y double", [(1.0, 2.0), (1.0, 0.0), (None, None)])
    ratios = df.select(ratio_or_zero(df.x, df.y)).collect()
    assert [row[0] for row in ratios] == [0.5, 0, None]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([(2, 3), (4, 5)], 26),
        ([(2**40, 2**40)], 2**63 - 1),
        ([(2**31, 2**31)] * 3, 2**63 - 1),
    ],
)
def test_pair_count_saturates_on_overflow(spark, counts, expected):
    df = make_df(spark, "m bigint, n bigint", counts)
    assert df.agg(saturating_pair_count(df.m, df.n)).first()[0] == expected
