"""Edge case tests for date and CSV parsing column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quayline.functions import csv_text, dates
from tests.support import make_df, collect_tuples


def evaluate(spark, dtype, values, expr_fn):
    df = make_df(spark, f"x {dtype}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(expr_fn(F.col("x"))))]


def test_uses_iso_week_numbers_at_year_boundary(spark):
    days = [date(2021, 1, 1), date(2024, 12, 30), None]
    assert evaluate(spark, "date", days, lambda x: dates.calendar_parts(x)["week"]) == [
        53,
        1,
        None,
    ]


def test_days_between_floors_elapsed_time_instead_of_counting_calendar_days(spark):
    ends = [
        datetime(2021, 1, 2, 1),
        datetime(2021, 1, 1, 21),
        datetime(2021, 1, 2, 23),
        None,
    ]
    start = dates.timestamp_ntz_literal(datetime(2021, 1, 1, 23))
    days = evaluate(
        spark, "timestamp_ntz", ends, lambda end: dates.days_between(start, end)
    )
    assert days == [0, -1, 1, None]


def test_hours_between_ignores_daylight_saving(spark):
    start = dates.timestamp_ntz_literal(datetime(2021, 3, 14, 1))
    ends = [datetime(2021, 3, 14, 4, 30)]
    assert evaluate(
        spark, "timestamp_ntz", ends, lambda x: dates.hours_between(start, x)
    ) == [3.5]


def test_split_fields_requires_valid_quoting(spark):
    long_note = 'a ""quote"", ' * 20_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a ""b"", c", d ,""': ['a "b", c', " d ", ""],
        f'"{long_note}",1': [long_note.replace('""', '"'), "1"],
        'a"b,c': None,
        '"a"b,c': None,
        '"open,c': None,
    }
    assert evaluate(spark, "string", cases, csv_text.split_fields) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            "bigint",
            ["7", "-7.0", "-9223372036854775808"],
            ["7.5", "+7", " 7", "9" * 19, "7\n"],
        ),
        (
            "double",
            ["7", "+.5", "5.", "1E-3"],
            ["1e999", "Infinity", "1d", "0x1F", "1,5"],
        ),
        (
            "date",
            ["2020-02-29", "2021-01-01T23:59:59"],
            ["2021-02-29", "2021-1-1", "2021"],
        ),
    ],
)
def test_parse_enforces_strict_formats(spark, kind, valid, invalid):
    values = evaluate(
        spark, "string", valid + invalid, lambda x: csv_text.parse(x, kind)
    )
    assert [value is not None for value in values] == [True] * len(valid) + [
        False
    ] * len(invalid)
