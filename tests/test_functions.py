"""Tests for column functions on edge cases and against Python's exact arithmetic. Malformed inputs are synthetic."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql import functions as F

from tallyhouse.functions import codes, dates, measures, numbers, text
from tallyhouse.operators.frames import constant_table
from tests.comparing import get_physical_plan

NBSP = "\N{NO-BREAK SPACE}"


def assert_maps(spark, column_fn, expected, sql_type="string"):
    input_df = constant_table(
        spark, [(value,) for value in expected], f"value {sql_type}"
    )
    assert dict(input_df.select("value", column_fn("value")).collect()) == expected


def test_trim_handles_unicode_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = {
        f"\t{NBSP}a\n b\N{IDEOGRAPHIC SPACE}\r\n": "a\n b",
        "a": "a",
        zero_width: zero_width,
        None: None,
    }
    assert_maps(spark, text.trimmed, cases | {" \t": "", "": ""})
    assert_maps(spark, text.blank_to_null, cases | {" \t": None, "": None})
    assert_maps(spark, text.is_blank, {None: True, "": True, NBSP: True, " a ": False})


def test_trim_removes_exactly_unicode_whitespace_without_regex(spark):
    padded_df = constant_table(
        spark, [(f"{chr(code)}a{chr(code)}",) for code in range(0xD800)], "value string"
    )

    assert padded_df.filter(
        text.trimmed("value") != F.regexp_extract("value", r"(?sU)\S(?:.*\S)?", 0)
    ).isEmpty()
    assert "regexp" not in get_physical_plan(
        spark.range(1).select(text.blank_to_null(F.hex("id")).alias("content"))
    )


def test_null_markers_require_exact_match(spark):
    assert_maps(
        spark,
        text.marker_to_null,
        {"NA": None, "None": None, " NA": " NA", "none": "none", None: None},
    )


def test_composite_key_with_and_without_null_placeholder(spark):
    assert_maps(
        spark,
        lambda prefix: text.composite_key(prefix, F.lit(10)),
        {7: "7-10", None: None},
        "int",
    )
    assert_maps(
        spark,
        lambda prefix: text.composite_key(prefix, F.lit(10), "None"),
        {7: "7-10", None: "None-10"},
        "int",
    )


def test_parses_integers(spark):
    valid = {
        "007": 7,
        "+3": 3,
        f"{NBSP}-4\t": -4,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid = [
        "",
        " ",
        "-",
        "4,0",
        "4.0",
        "1e3",
        "1_000",
        "1 0",
        "9223372036854775808",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    assert_maps(spark, numbers.to_integer, valid | dict.fromkeys([*invalid, None]))


def test_parses_amounts(spark):
    valid = {"166,7": "166.7", "166.7": "166.7", " -,5 ": "-0.5", "5,": "5"}
    valid["9999999999999,999999"] = "9999999999999.999999"
    invalid = [
        "",
        ",",
        "1.234,56",
        "NaN",
        "5 €",
        "1e2",
        "1,2345678",
        "10000000000000",
        "102,23-",
        None,
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, numbers.to_amount, expected)


def test_strict_date_parsing_pivots_two_digit_years_at_69(spark):
    valid = {
        "01.01.68": date(2068, 1, 1),
        "01.01.69": date(1969, 1, 1),
        "4.1.07": date(2007, 1, 4),
    }
    invalid = ["31.02.07", "04.01.2007", "4.1.07 ", "4.1.07\n", "4/1/07", "", None]
    assert_maps(spark, dates.to_short_year_date, valid | dict.fromkeys(invalid))


def test_lenient_date_parsing_never_assumes_month_first(spark):
    expected_date = date(2016, 8, 2)
    valid = dict.fromkeys(
        [" 02.08.16 ", "2/8/16", "2-8-2016", "2016-08-02"], expected_date
    )
    invalid = ["01.13.07", "2.8-16", "2016-8-2", "2.8.1899", "1899-12-31", "2.8.016"]
    assert_maps(spark, dates.to_loose_date, valid | dict.fromkeys(invalid))


def test_calendar_attributes(spark):
    sunday = date(2007, 5, 6)
    assert_maps(spark, dates.date_key, {sunday: 20070506, None: None}, "date")
    assert_maps(
        spark,
        dates.date_from_key,
        {20070506: sunday, 19691231: date(1969, 12, 31)},
        "int",
    )
    assert_maps(spark, dates.day_of_week, {sunday: 0, date(2007, 5, 5): 6}, "date")
    assert_maps(spark, dates.month_name, {sunday: "May      "}, "date")
    assert_maps(spark, dates.day_name, {sunday: "Sunday   "}, "date")


def test_warehouse_and_vault_normalize_codes_differently(spark):
    corrections = {
        " GER ": "DE",
        "ger": "ger",
        "UK": "GB",
        "u.s. ": "u.s. ",
        None: None,
    }
    assert_maps(
        spark, lambda code: codes.repaired(code, codes.COUNTRY_CORRECTIONS), corrections
    )
    assert_maps(
        spark,
        codes.normalized_country,
        {" GER ": "DE", "ger": "DE", "UK": "UK", "u.s. ": "US", " ": ""},
    )
    assert_maps(
        spark,
        codes.normalized_currency,
        {f"{NBSP}€": "EUR", "Euro": "EUR", "$": "$", None: None},
    )
    assert_maps(
        spark,
        codes.country_name,
        {"DE": "Germany", "US": "United States", "FR": "FR", None: None},
    )


def test_margins_are_exact_at_rounding_and_overflow_boundaries(spark):
    rng = Random(3)
    unscaled_pairs = [
        (1, 0),
        (1, -5),
        (999_995, 100_000),
        (-999_995, 100_000),
        (999_994, 100_000),
        (10**19, 1),
    ]
    for _ in range(300):
        net = 20_000 * rng.randrange(1, 10 ** rng.randrange(1, 15))
        midpoint_profit = net // 20_000 * (2 * rng.randrange(-9_000, 9_000) + 1)
        unscaled_pairs += [(midpoint_profit + offset, net) for offset in (-1, 0, 1)]
    rows = [
        (Decimal(profit).scaleb(-6), Decimal(net).scaleb(-6))
        for profit, net in unscaled_pairs
    ]
    profit, net = F.col("profit"), F.col("net")

    result_df = constant_table(
        spark, rows, "profit decimal(21,6), net decimal(20,6)"
    ).select(
        profit,
        net,
        measures.margin_or_null(profit, net),
        measures.margin_overflows(profit, net),
    )

    for profit, net, margin, overflows in result_df.collect():
        basis_points = (
            math.floor(abs(Fraction(profit) / Fraction(net)) * 10_000 + Fraction(1, 2))
            if net > 0
            else None
        )
        assert overflows == (net > 0 and basis_points > 99_999)
        assert margin == (
            None
            if overflows or net <= 0
            else Decimal(basis_points).scaleb(-2).copy_sign(profit)
        )
