"""Rounding, truncation, strict parsing and export formatting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmart.functions.numeric import (
    decimal_text_to_double, integer_text_to, ratio_half_up, round_half_even_scaled, safe_div, trunc_to_long,
)
from civicmart.functions.text import plain_double_text, with_missing_as_text
from civicmart.operators.combine import derive_metrics


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("num,den,expected", [(201, 200, 1.01), (354, 101, 3.50), (25, 8, 3.13), (1, 8, 0.13),
                                              (0, 5, 0.0), (5, 0, None)])
def test_ratio_half_up(spark, num, den, expected):
    got = one(spark, ratio_half_up(F.col("n"), F.col("d")), "n long, d long", (num, den))
    assert (None if got is None else float(got)) == expected


@pytest.mark.parametrize("value,expected", [(2.9, 2), (-2.9, -2), (0.0, 0), (None, None), (float("nan"), None)])
def test_trunc_to_long(spark, value, expected):
    assert one(spark, trunc_to_long(F.col("v")), "v double", (value,)) == expected


@pytest.mark.parametrize("value,expected", [(92.125, 92.12), (90.775, 90.78), (3631 / 4000 * 100, 90.78)])
def test_round_half_even_scaled(spark, value, expected):
    assert one(spark, round_half_even_scaled(F.col("v")), "v double", (value,)) == expected


def test_zero_denominator_is_null(spark):
    assert one(spark, safe_div(F.col("a"), F.col("b")), "a int, b int", (3, 0)) is None


@pytest.mark.parametrize("text,expected", [("01000", 1000), ("-666666666", -666666666), ("N", None),
                                           ("12.5", None), (None, None), ("99999999999", None)])
def test_integer_text(spark, text, expected):
    assert one(spark, integer_text_to(F.col("t")), "t string", (text,)) == expected


@pytest.mark.parametrize("text,expected", [("1,234.5", 1234.5), ("(NA)", None), ("(D)", None), ("12.5", 12.5),
                                           ("-3", -3.0), (None, None), ("", None)])
def test_decimal_text(spark, text, expected):
    assert one(spark, decimal_text_to_double(F.col("t")), "t string", (text,)) == expected


def test_price_scaling_uses_truncated_per_capita(spark):
    df = spark.createDataFrame([(0.999, 10000, 128.2, 1, 1, 1)],
                               "gdp_value double, total_population int, rpp_value double, civ_employed int, "
                               "civ_labor_force_total int, median_household_income int")
    df = df.withColumns({"avg_trust_in_gov": F.lit(None).cast("decimal(3,2)"),
                         "perct_trust_in_gov": F.lit(None).cast("decimal(3,2)")})
    r = derive_metrics(df).first()
    assert (r.gdp_per_capita, r.gdp_per_capita_at_rpp) == (99, 126)


@pytest.mark.parametrize("value", [1.0e7, 12345678.9, 1.5e-5, 0.1 + 0.2, 100.0, 2512345.6, -3.1, 1e21,
                                   -1.234e-7, 0.0, 3.0, 2.5e-10, 98765.4321])
def test_plain_double_text(spark, value):
    expected = np.format_float_positional(value, unique=True, trim="0")
    expected = expected + "0" if expected.endswith(".") else expected
    assert one(spark, plain_double_text(F.col("v")), "v double", (value,)) == expected


def test_export_writes_na_and_keeps_text(spark):
    df = spark.createDataFrame([(1, None, " Köln ", 3.1, None)], "a long, b long, c string, d double, e double")
    r = with_missing_as_text(df).first()
    assert tuple(r) == ("1", "NA", " Köln ", "3.1", "NA")
