"""Check column expressions against Python and NumPy reference results."""

import math
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.functions import dates, numbers, text
from tallymill.functions.columns import column, lookup, position_in, value_at

NON_WHITESPACE_CHARS = "!a~\x00\x7fé\N{ZERO WIDTH SPACE}\N{GRINNING FACE}"


@pytest.fixture(scope="module")
def apply(table):
    def evaluate(expression, data_type, values):
        rows = (
            table(f"x {data_type}", [(value,) for value in values])
            .select(expression)
            .collect()
        )
        return [value for (value,) in rows]

    return evaluate


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.text(text.WHITESPACE + NON_WHITESPACE_CHARS, max_size=5), min_size=60)
)
def test_strip_and_normalized_name_match_python(apply, values):
    assert apply(text.strip("x"), "string", values) == [
        value.strip() for value in values
    ]
    names = [f"A{value}" for value in values]
    assert apply(text.normalized_name("x"), "string", names) == [
        *map(text.normalize_name, names)
    ]


def test_round_scaled_matches_numpy_and_round_exact_matches_python(apply):
    values = [
        count / total * 100 for total in range(1, 161) for count in range(2 * total)
    ]
    values += [0.005, 0.015, 0.125, 2.675, -2.675, 1234567.125, 1e-9]
    assert apply(numbers.round_scaled("x", 1), "double", values) == list(
        np.round(values, 1)
    )
    assert apply(numbers.round_exact("x", 2), "double", values) == [
        round(v, 2) for v in values
    ]


def test_to_cents_rounds_to_nearest_and_returns_null_for_missing_or_non_finite(apply):
    values = [
        0.29,
        -0.29,
        1.004,
        1.006,
        0.125,
        -0.125,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    expected = [29, -29, 100, 101, 13, -13, None, None, None, None]
    assert apply(numbers.to_cents("x"), "double", values) == expected


def test_sum_money_is_exact_for_double_and_decimal(apply):
    assert apply(numbers.sum_money("x"), "double", [0.1, 0.2, math.nan]) == [0.3]
    assert apply(
        numbers.sum_money(F.col("x").cast("decimal(18,2)")), "double", [0.1, 0.2]
    ) == [0.3]
    assert apply(numbers.sum_money("x"), "double", [None]) == [0]


def test_sum_money_is_exact_for_large_amounts_and_raises_on_overflow(apply):
    assert apply(
        numbers.sum_money("x"), "double", [2e16, 1e25, 0.05, -1e25, -2e16]
    ) == [0.05]
    with pytest.raises(PySparkException, match="Too large for an amount"):
        apply(numbers.sum_money("x"), "double", [1e40])


def test_percent_with_zero_denominator(apply):
    assert apply(numbers.percent("x", "x"), "int", [0, 4]) == [None, 100]
    assert apply(numbers.percent_or_zero("x", "x"), "int", [0, 4]) == [0, 100]


def test_parse_time_accepts_only_valid_dates_in_supported_formats(apply):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "\xa0 2025-03-09 02:30:00\n": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        None,
        "",
        "2025-02-30",
        "2025-1-5",
        "2025",
        "0000-01-01",
        "2025-01-05T10:00:00",
    ]
    invalid += ["2025-01-05 24:00:00", "2025-01-05 10:00", "2025-01-05 10:00:00Z"]
    parsed = apply(dates.parse_time("x"), "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_elapsed_days_floors_to_24_hour_periods_not_calendar_days(apply):
    now = datetime(2025, 3, 10, 1)
    gaps = [timedelta(hours=hours) for hours in (0, 2, 23, 24, 25, -2, -24, -25)]
    gaps += [timedelta(microseconds=-1), timedelta(days=1, microseconds=-1)]
    days = apply(
        dates.elapsed_days_since("x", now), "timestamp_ntz", [now - gap for gap in gaps]
    )
    assert days == [gap.days for gap in gaps]
    now_with_offset = datetime.fromisoformat("2025-03-09T20:00-05:00")
    assert apply(
        dates.elapsed_days_since("x", now_with_offset), "timestamp_ntz", [now]
    ) == [0]
    assert apply(
        dates.calendar_days_since("x", now.date()), "date", [date(2025, 3, 9)]
    ) == [1]


def test_timezone_aware_timestamps_convert_to_utc_text_and_date(apply):
    time_parts = [
        (2025, 3, 9, 2, 30),
        (2024, 11, 3, 5, 30, 0, 120_000),
        (1969, 12, 31, 23, 59, 59, 1),
    ]
    timestamps = [datetime(*parts, tzinfo=UTC) for parts in time_parts]
    assert apply(dates.utc_text("x"), "timestamp", timestamps) == [
        *map(str, timestamps)
    ]
    assert apply(dates.utc_date("x"), "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_lookups_return_null_for_unknown_keys(apply):
    keys = ["b", "B", None]
    assert apply(lookup("x", {"a": 5, "b": 7}), "string", keys) == [7, None, None]
    assert apply(value_at(position_in("x", "ab"), "ab"), "string", keys) == [
        "b",
        None,
        None,
    ]


def test_column_escapes_dots_and_backticks(table):
    df = table("a int, b int", [(1, 2)]).toDF("a.b", "c`d")
    assert df.select(column("a.b") + column("c`d")).first()[0] == 3
