"""Tests for scalar SQL expressions. All malformed inputs are synthetic."""

import csv
import itertools
import math
from datetime import date, datetime

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cohorta.functions import draws, numbers, periods, sql
from cohorta.runtime import create_small_df
from tests.support import plain

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, values, data_type="STRING"):
    df = create_small_df(
        spark, ((value,) for value in values), f"x {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.selectExpr(expression).collect()]


NUMBER_TEXTS = [
    *(
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("07.e- ", repeat=length)
    ),
    *(
        None,
        "NA",
        "NaN",
        "inf",
        "Infinity",
        "12,5",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "\t7",
        "7\n",
        "٧",
        "7\u00a0",
    ),
    *(
        "+7",
        "6.65E-05",
        "1e308",
        "1e309",
        "1e-999",
        "0e999",
        "9" * 400,
        "0" * 400 + "7",
        "7." + "0" * 400,
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "-9223372036854775809",
    ),
    *(
        "9007199254740993.0",
        "9.223372036854775807e18",
        "9223372036854775808.0",
        "7.00000000000000000000001",
    ),
]


def test_parse_double_matches_reference(spark):
    assert evaluate_expression(spark, numbers.parse_double("x"), NUMBER_TEXTS) == list(
        map(plain.number, NUMBER_TEXTS)
    )


def test_parse_whole_number_is_exact(spark):
    assert evaluate_expression(
        spark, numbers.parse_whole_number("x"), NUMBER_TEXTS
    ) == list(map(plain.whole, NUMBER_TEXTS))


def test_parse_whole_number_rejects_extreme_exponents_without_expanding_them(spark):
    assert evaluate_expression(
        spark, numbers.parse_whole_number("x"), ["1e999999999", "1e-999999999"]
    ) == [None, None]


def test_parse_integer_accepts_only_in_range_integer_literals(spark):
    texts = ["3", " -3 ", "+03", "3.0", "3e0", "2147483647", "2147483648", ""]
    assert evaluate_expression(spark, numbers.parse_integer("x", "INT"), texts) == [
        3,
        -3,
        3,
        None,
        None,
        2**31 - 1,
        None,
        None,
    ]


def test_non_finite_values_become_null(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(
        spark, numbers.finite_or_null("x"), values, "DOUBLE"
    ) == [0.0, -1e308, None, None, None, None]


def test_round_half_even_rounds_the_scaled_double_like_numpy(spark):
    expression = numbers.round_half_even("x")
    assert evaluate_expression(
        spark, expression, [0.125, 0.545, 0.575, 1.015], "DOUBLE"
    ) == [0.12, 0.55, 0.57, 1.01]
    midpoints = np.arange(-995, 1000, 10) / 1000
    assert (
        evaluate_expression(spark, expression, midpoints, "DOUBLE")
        == midpoints.round(2).tolist()
    )


def test_timestamp_truncation_ignores_session_time_zone(spark):
    new_york_dst_gap = [datetime(2025, 3, 9, 2, 59, 59, 999999)]
    expressions = (periods.hour_start("x"), periods.day("x"), periods.week_start("x"))
    actual = [
        evaluate_expression(spark, expression, new_york_dst_gap, "TIMESTAMP_NTZ")[0]
        for expression in expressions
    ]
    assert actual == [datetime(2025, 3, 9, 2), date(2025, 3, 9), date(2025, 3, 3)]


def test_random_draws_are_uniform_and_uncorrelated_across_seeds(spark):
    first, second = (
        np.array(
            evaluate_expression(spark, draws.uniform(seed, "x"), range(5000), "BIGINT")
        )
        for seed in (1, 2)
    )
    assert np.abs(np.sort(first) - np.linspace(0, 1, 5000)).max() < 0.03
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.05


@fast_hypothesis_settings
@given(
    st.lists(st.floats(allow_nan=False), min_size=20),
    st.lists(st.text("a'\\`\"%_ \nñ"), min_size=20),
)
def test_sql_literals_round_trip(spark, doubles, texts):
    literals = sql.array(map(sql.double, doubles)), sql.array(map(sql.string, texts))
    assert tuple(spark.range(1).selectExpr(*literals).first()) == (doubles, texts)
