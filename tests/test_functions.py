"""Tests for column expressions against known values, and CSV splitting against ``csv.writer``."""

import csv
import io
from datetime import date
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from shelfcast.functions.numeric import (
    finite,
    to_finite_double,
    floor_at_zero,
    positive_part,
)
from shelfcast.functions.parsing import (
    first_line,
    parse_value,
    split_fields,
    text_lines,
)
from shelfcast.functions.quantiles import array_quantile, quantile_labels
from shelfcast.functions.weeks import label_start, next_period, week_label, week_start


def apply_column_function(spark, function, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_non_finite_values_become_null(spark):
    assert apply_column_function(
        spark, finite, "double", [nan, inf, -inf, None, -2.5]
    ) == [None] * 4 + [-2.5]
    texts = ["x", "inf", "NaN", "2.5"]
    assert apply_column_function(
        spark, lambda _: to_finite_double("value"), "string", texts
    ) == [None] * 3 + [2.5]


def test_floor_at_zero_preserves_nulls_and_positive_part_fills_them(spark):
    assert apply_column_function(spark, floor_at_zero, "double", [-1.0, None, 2.0]) == [
        0.0,
        None,
        2.0,
    ]
    assert apply_column_function(spark, positive_part, "bigint", [-1, None, 2]) == [
        0,
        0,
        2,
    ]


def test_weeks_follow_iso_calendar(spark):
    days = [date.fromordinal(day) for day in range(737_400, 739_300, 3)]
    mondays = [date.fromisocalendar(*day.isocalendar()[:2], 1) for day in days]
    labels = [day.strftime("%G-W%V") for day in days]
    assert apply_column_function(spark, week_start, "date", days) == mondays
    assert apply_column_function(spark, week_label, "date", [*days, None]) == [
        *labels,
        None,
    ]
    assert apply_column_function(spark, label_start, "string", labels) == mondays


@pytest.mark.parametrize(
    ("period", "following"),
    [
        ("DATE '2024-02-26'", "DATE '2024-03-04'"),
        ("TIMESTAMP_NTZ '2024-03-25'", "TIMESTAMP_NTZ '2024-04-01'"),
        ("'2020-W52'", "'2020-W53'"),
        ("'2020-W53'", "'2021-W01'"),
        ("'2024-W52'", "'2025-W01'"),
        ("13", "14"),
    ],
)
def test_next_period_increments_by_data_type(spark, period, following):
    df = spark.sql(f"SELECT {period} AS period")
    next_period_col = next_period(col("period"), df.schema["period"].dataType)
    assert df.select(next_period_col == expr(following)).first()[0]


def test_quantile_labels_are_rounded():
    assert quantile_labels([0.05, 0.29, 0.9]) == ["p05", "p29", "p90"]


@pytest.mark.parametrize("levels", [[], [0.0], [1.0], [0.9, 0.1], [0.5, 0.501]])
def test_rejects_invalid_quantile_levels(levels):
    with pytest.raises(ValueError):
        quantile_labels(levels)


@pytest.mark.parametrize("level", [0.1, 0.25, 0.5, 0.9])
def test_array_quantile_matches_numpy_interpolation(spark, level):
    arrays = [[4.0], [1.0, 2.0, 3.0, 10.0], [0.0] * 6 + [7.0, 9.0]]
    actual = apply_column_function(
        spark, lambda a: array_quantile(a, level), "array<double>", [*arrays, []]
    )
    assert actual == pytest.approx(
        [*(np.quantile(values, level) for values in arrays), None]
    )


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a,"\\ ñ\t'), min_size=1), min_size=10, max_size=30
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_quoted_csv(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    assert (
        apply_column_function(
            spark, split_fields, "string", buffer.getvalue().split("\n")[:-1]
        )
        == records
    )


def test_split_fields_handles_long_and_malformed_lines(spark):
    long_field = 'say "hi", ' * 50_000
    lines = ['"' + long_field.replace('"', '""') + '",b', '"never closed,b']
    assert apply_column_function(spark, split_fields, "string", lines) == [
        [long_field, "b"],
        ['"never closed', "b"],
    ]


def test_first_line_is_consistent_with_text_lines(spark):
    texts = ["", "\ufeff", "\ufeff\r\n\na,b\r\nc", "a\rb\r\n", "a\r"]
    texts += ["\n" * 50_000 + "x", "\ufeff\ufeffa"]
    expected = [[], [], ["a,b", "c"], ["a\rb"], ["a\r"], ["x"], ["\ufeffa"]]
    assert apply_column_function(spark, text_lines, "string", texts) == expected
    assert apply_column_function(spark, first_line, "string", texts) == [
        (lines or [""])[0] for lines in expected
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-09\n"],
        ),
        (
            "double",
            {"-1.50": -1.5, "007": 7.0},
            ["1,5", "1e3", "+1", "1.", "NaN", " 1", "9" * 400],
        ),
        ("bigint", {"12.00": 12, "-3": -3}, ["1.5", "s/d", "9" * 20]),
        ("string", {" a ": " a "}, []),
    ],
)
def test_unparseable_values_become_null(spark, data_type, readable, unreadable):
    texts = [*readable, *unreadable, "", None]
    actual = apply_column_function(
        spark, lambda text: parse_value(text, data_type), "string", texts
    )
    assert actual == [readable.get(text) for text in texts]
