"""Test column expressions against Python's arithmetic and date handling."""

from datetime import date
from decimal import Decimal as D
from fractions import Fraction
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from settlebook import DateForm
from settlebook.functions import dates, money, rules, text
from settlebook.profiles import CANADIAN_TAX_CODES, DAY_FIRST, YEAR_FIRST
from tests.builders import make_df

MONEY_TYPE = pa.decimal128(28, 2)


def assert_expression_results(spark, expression, cases):
    assert (
        dict(
            make_df(spark, value=list(cases))
            .select("value", expression(col("value")))
            .collect()
        )
        == cases
    )


@pytest.mark.parametrize(
    ("form", "cases"),
    [
        (
            YEAR_FIRST,
            {
                "2025-01-30": date(2025, 1, 30),
                "2024-2-29": date(2024, 2, 29),
                "0001-1-1": date.min,
            },
        ),
        (
            YEAR_FIRST,
            dict.fromkeys(
                [
                    "2025-02-29",
                    "0000-01-01",
                    " 2025-01-30",
                    "2025-01-30\n",
                    "2025-01-30 UTC",
                    "2025-01",
                ]
            ),
        ),
        (
            YEAR_FIRST,
            dict.fromkeys(
                [
                    "30.01.2025",
                    "25-01-30",
                    "+2025-01-30",
                    "2025-13-01",
                    "2025-001-01",
                    "",
                    None,
                ]
            ),
        ),
        (
            DAY_FIRST,
            {
                "03.04.2025": date(2025, 4, 3),
                "3.4.2025": date(2025, 4, 3),
                "31.12.2024": date(2024, 12, 31),
            },
        ),
        (
            DAY_FIRST,
            dict.fromkeys(
                [
                    "31.04.2025",
                    "2025-04-03",
                    "03x04x2025",
                    "03.04.25",
                    "03.04.2025.",
                    "٣.4.2025",
                ]
            ),
        ),
        (DateForm("mdy", "/"), {"04/03/2025": date(2025, 4, 3), "13/01/2025": None}),
    ],
)
def test_parse_date_accepts_only_specified_format(spark, form, cases):
    assert_expression_results(spark, lambda value: dates.parse_date(value, form), cases)


def test_month_keys_have_six_digits(spark):
    assert_expression_results(
        spark,
        dates.month_key,
        {date(2025, 1, 31): "202501", date(999, 12, 1): "099912", None: None},
    )


def test_month_starts_cross_year_boundary_and_are_null_for_reversed_range(spark):
    cases = {
        date(2025, 1, 1): [date(2024, 12, 1), date(2025, 1, 1)],
        date(2024, 11, 30): None,
    }
    assert_expression_results(
        spark,
        lambda end_date: dates.month_starts(lit(date(2024, 12, 31)), end_date),
        cases,
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}x"
    cases = {
        "\t a b\N{NO-BREAK SPACE}\r\n": "a b",
        "\N{IDEOGRAPHIC SPACE}": "",
        zero_width: zero_width,
        None: None,
    }
    assert_expression_results(spark, text.strip, cases)


def test_header_normalization_is_consistent_for_rows_and_schemas(spark):
    cases = {"order-id": "order_id", " Order ID\t": "order_id", "a - b": "a___b"}
    assert_expression_results(spark, text.header_name, cases)
    assert {header: text.column_name(header) for header in cases} == cases


def test_parse_cost_accepts_decimal_and_scientific_notation(spark):
    valid = {
        "+3.5": D("3.5"),
        ".5": D("0.5"),
        "1.25E+01": D("12.5"),
        "-0.0000005": D("-0.000001"),
        "1e-400": 0,
    }
    invalid = dict.fromkeys(
        [
            "",
            "n/a",
            "1,234.5",
            "$4.10",
            "nan",
            "inf",
            "1e12",
            "999999999999.9999995",
            "1e99999999999",
            "1d",
        ]
    )
    assert_expression_results(spark, money.parse_cost, valid | invalid)


def test_parse_cost_validates_magnitude_not_exponent(spark):
    zeros = dict.fromkeys(
        ["1e-10000", "0e99999", "0e50", "-0.0e" + "9" * 400, "4e-7", "7e-" + "9" * 400],
        0,
    )
    long_literals = {
        "0." + "0" * 20_000 + "25e20001": 2.5,
        "-3" + "0" * 20_000 + "e-20000": -3,
    }
    assert_expression_results(
        spark, money.parse_cost, zeros | long_literals | {"1e10000": None}
    )


def test_tax_code_lookup_requires_exact_match_ignoring_case(spark):
    cases = {
        "ontario": "HST ON",
        "Yukon Territory": "GST",
        "Yukon": "",
        "québec": "",
        "": "",
        None: "",
    }
    assert_expression_results(
        spark,
        lambda jurisdiction: rules.tax_code(jurisdiction, CANADIAN_TAX_CODES),
        cases | CANADIAN_TAX_CODES,
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**26), 10**26), st.integers(-(10**18), 10**18).filter(bool)
        ),
        min_size=20,
    )
)
@example(list(product(range(-30, 31), [-4, -2, 1, 2, 3, 4, 10])))
@example(
    [(5 * 10**16 + offset, 10**17) for offset in (-1, 0, 1)]
    + [(15 * 10**16 + offset, 10**17) for offset in (-1, 0, 1)]
)
def test_division_is_exact_with_half_even_rounding(spark, pairs):
    cents, divisors = zip(*pairs, strict=True)
    df = make_df(
        spark,
        amount=pa.array([D(n).scaleb(-2) for n in cents], MONEY_TYPE),
        units=divisors,
    )
    actual = [
        row[0] * 100
        for row in df.select(
            money.divide_half_even(col("amount"), col("units"))
        ).collect()
    ]
    assert actual == [round(Fraction(n, d)) for n, d in pairs]


def test_format_percent(spark):
    cases = {
        ("10", "80"): "12%",
        ("13.5", "100"): "14%",
        ("-7", "100"): "-7%",
        ("-4", "-40"): "10%",
        ("-0.01", "100"): "0%",
        ("5", "0"): "0%",
        ("125000000000000.01", "1000000000000000"): "13%",
    }
    numerators, denominators = (
        pa.array(map(D, values), MONEY_TYPE) for values in zip(*cases, strict=True)
    )
    result_df = make_df(spark, part=numerators, whole=denominators).select(
        money.format_percent(col("part"), col("whole"))
    )
    assert [row[0] for row in result_df.collect()] == list(cases.values())
