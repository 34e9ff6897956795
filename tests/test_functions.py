"""Tests for column expressions on boundary and out-of-range values."""

import math

import pytest
from pyspark.sql import functions as F

from basketflow.functions import grading, measures, parsing, sql, text, weekdays
from basketflow.runtime import create_small_df
from tests.support.shop import day


def evaluate_column(spark, column, values, schema="value string"):
    """Evaluate ``column`` on each input value or tuple and return a mapping of input to result."""
    df = create_small_df(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in values],
        schema,
    )
    return dict(
        zip(values, (result for (result,) in df.select(column).collect()), strict=True)
    )


def test_parse_integer_accepts_any_decimal_notation(spark):
    expected = {
        "8": 8,
        "8.0": 8,
        "8.7": 8,
        "-8.7": -8,
        "+08": 8,
        " 8 ": 8,
        "17e0": 17,
        ".5": 0,
        "5.": 5,
        "1E3": 1000,
    }

    assert (
        evaluate_column(spark, F.expr(parsing.parse_integer("value", "int")), expected)
        == expected
    )


@pytest.mark.parametrize("sql_type", ["int", "bigint"])
def test_parse_integer_returns_null_for_invalid_input(spark, sql_type):
    # Synthetic malformed values.
    invalid_values = [
        None,
        "",
        "  ",
        "abc",
        "7f",
        "7d",
        "0x10",
        "1,000",
        "1 2",
        "\t7",
        "7\n",
        "NaN",
        "Infinity",
        "1e999",
        "٣",
    ]

    assert set(
        evaluate_column(
            spark, F.expr(parsing.parse_integer("value", sql_type)), invalid_values
        ).values()
    ) == {None}


def test_parse_integer_returns_null_on_overflow(spark):
    ints = {
        "2147483647": 2**31 - 1,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "-2147483648": -(2**31),
    }
    bigints = {"4000000000": 4_000_000_000, "9223372036854775808": None, "1e19": None}

    assert (
        evaluate_column(spark, F.expr(parsing.parse_integer("value", "int")), ints)
        == ints
    )
    assert (
        evaluate_column(
            spark, F.expr(parsing.parse_integer("value", "bigint")), bigints
        )
        == bigints
    )


def test_parse_double_preserves_fractions_and_non_finite_values(spark):
    parsed = evaluate_column(
        spark,
        F.expr(parsing.parse_double("value")),
        ["7.5", " 1e1 ", "-Infinity", "NaN", "inf", "7d"],
    )

    assert math.isnan(parsed.pop("NaN"))
    assert parsed == {
        "7.5": 7.5,
        " 1e1 ": 10.0,
        "-Infinity": -math.inf,
        "inf": None,
        "7d": None,
    }


def test_deviation_is_relative_to_forecast(spark):
    expected = {
        (150, 100): 50,
        (50, 100): 50,
        (0, 0): 0,
        (5, 0): 100,
        (0, 5): 100,
        (None, 0): None,
        (1, None): None,
    }

    assert (
        evaluate_column(
            spark, grading.deviation_pct(), expected, "actual double, forecast double"
        )
        == expected
    )


def test_deviation_at_threshold_gets_lower_severity(spark):
    expected = {
        0: "LOW",
        15: "LOW",
        15.01: "MEDIUM",
        25: "MEDIUM",
        25.01: "HIGH",
        None: None,
    }

    assert (
        evaluate_column(spark, grading.severity(), expected, "deviation_pct double")
        == expected
    )


def test_mape_variants_differ_on_zero_demand_days(spark):
    df = create_small_df(spark, [(0, 3), (20, 16)], "actual double, forecast double")
    metrics = [
        *measures.error_aggregates("forecast"),
        measures.mape_all_days("forecast"),
    ]

    assert tuple(df.agg(*metrics).first()) == pytest.approx(
        (3.5, math.sqrt(12.5), 20, 160)
    )
    assert df.filter("actual = 0").agg(measures.mape("forecast")).first()[0] is None


def test_percentages_round_half_up_and_are_null_for_zero_denominator(spark):
    expected = {(201, 20_000): 1.01, (1, 800): 0.13, (2, 3): 66.67, (1, 0): None}

    assert (
        evaluate_column(
            spark,
            measures.round_for_report(measures.percent("a", "b")),
            expected,
            "a bigint, b bigint",
        )
        == expected
    )


def test_render_template_rounds_half_to_even_without_thousands_separators(spark):
    expected = {
        0.5: "0 / 0.5",
        1.5: "2 / 1.5",
        0.25: "0 / 0.2",
        1e10: "10000000000 / 10000000000.0",
        None: None,
    }

    assert (
        evaluate_column(
            spark,
            text.render_template("{value:0} / {value:0.0}"),
            expected,
            "value double",
        )
        == expected
    )


def test_render_template_matches_python_float_formatting(spark):
    values = [0.35, 0.45, 2.675, 1e15 + 0.5, 2.0**53 + 2, 2.0**63, 1e26, 1.2345e37]

    assert evaluate_column(
        spark, text.render_template("{value:0.0}"), values, "value double"
    ) == {x: f"{x:.1f}" for x in values}


def test_sanitize_key_keeps_only_ascii_word_characters(spark):
    expected = {
        "Dairy & Eggs": "dairy_eggs",
        "../café/": "caf",
        "_a__b_": "a__b",
        "茶": "",
    }

    assert evaluate_column(spark, text.sanitize_key("value"), expected) == expected


def test_weekdays_start_on_sunday(spark):
    expected_names = {0: "Sunday", 6: "Saturday", 7: None, -1: None, None: None}
    expected_dows = {day(0): 1, day(5): 6, day(6): 0}

    assert (
        evaluate_column(spark, weekdays.day_name("value"), expected_names, "value int")
        == expected_names
    )
    assert (
        evaluate_column(
            spark, weekdays.date_to_dow("value"), expected_dows, "value date"
        )
        == expected_dows
    )


def test_sql_identifiers_and_literals_escape_special_characters(spark):
    special_chars = "it's `odd` \\n"

    row = spark.sql(
        f"SELECT {sql.literal(special_chars)} AS {sql.identifier(special_chars)}"
    ).first()

    assert row.asDict() == {special_chars: special_chars}
