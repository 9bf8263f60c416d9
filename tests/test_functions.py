"""Tests for the time formatting, numeric and string parsing column functions."""

import datetime
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from laplake.functions import clocks, numbers, text
from laplake.sources.tables import literal_table


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_func, data_type, values):
        df = literal_table(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(column_func("x")).collect()]

    return apply_to_values


def test_clock_is_exact_and_does_not_wrap_at_24_hours(evaluate):
    cases = {
        0: "00:00:00.000",
        1001: "00:00:01.001",
        83_456: "00:01:23.456",
        90_000_000: "25:00:00.000",
        2**32 - 1: "1193:02:47.295",
        None: None,
    }
    assert evaluate(clocks.clock, "long", cases) == list(cases.values())


def test_session_clock_returns_null_for_invalid_times(evaluate):
    times = [0.5, -0.0, -0.001, math.nan, math.inf, 1e9]
    expected = ["00:00:00.500", "00:00:00.000", None, None, None, None]
    assert evaluate(clocks.session_clock, "float", times) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_as_percent_returns_double_regardless_of_ansi_mode(evaluate, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert evaluate(numbers.as_percent, "float", [0.1]) == [10.000000149011612]


def test_lap_progress_is_not_clamped(evaluate):
    assert evaluate(lambda x: numbers.lap_progress(x, 5793), "float", [11586.0]) == [
        200
    ]
    assert evaluate(
        lambda x: numbers.lap_progress(x, lit(4000)), "float", [1000.0]
    ) == [25]


def test_finite_checks_reject_nan_and_infinity(evaluate):
    values = [0.0, -3e38, math.nan, math.inf, -math.inf]
    expected = [True, True, False, False, False]
    assert evaluate(numbers.is_finite, "float", values) == expected
    assert evaluate(lambda x: numbers.all_finite([x]), "float", values) == expected


def test_is_missing_detects_nulls_blanks_and_null_markers(evaluate):
    assert all(evaluate(text.is_missing, "string", [None, "", "  ", "\\N", " \\N "]))
    assert not any(evaluate(text.is_missing, "string", ["\t", "\\n", "n/a", "0"]))


def test_integer_and_decimal_parsing_is_strict(evaluate):
    invalid_values = [
        "+1",
        "1e3",
        "1,5",
        "3\n",
        "\t3",
        "1234567890",
        "1.",
        ".5",
        "٣",
        None,
    ]
    values = [" 07 ", "-5", "2.50", *invalid_values]
    nulls = [None] * len(invalid_values)
    assert evaluate(text.as_integer, "string", values) == [7, -5, None, *nulls]
    assert evaluate(text.as_decimal, "string", values) == [
        7,
        -5,
        Decimal("2.5"),
        *nulls,
    ]


def test_as_date_returns_null_for_invalid_dates(evaluate):
    values = [" 2024-02-29", "2023-02-29", "1899-12-31", "2024-2-9", "29/02/2024"]
    assert (
        evaluate(text.as_date, "string", values)
        == [datetime.date(2024, 2, 29)] + [None] * 4
    )


def test_shape_of_returns_format_pattern(evaluate):
    cases = {"1:23.456": "9:9.9", "\\N": "\\A", "": "", "Zoë😀 12b": "A 9A"}
    assert evaluate(text.shape_of, "string", cases) == list(cases.values())
