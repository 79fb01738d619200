"""Rounding, ratios and strict numeric parsing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def ratio_half_up(numerator: Column, denominator: Column, places: int = 2,
                  precision: int = 3) -> Column:
    """numerator / denominator rounded to ``places`` with ties away from zero.

    Exact for non-negative integer inputs: the rounding is done in integer
    arithmetic, so no intermediate decimal scale can round a value that lies
    just below a tie up onto it.  Null when the denominator is 0 or null.
    """
    unit = 10 ** places
    num = numerator.cast("decimal(28,0)")
    den = F.nullif(denominator.cast("decimal(28,0)"), F.lit(0))
    # (2 * unit * n + d) div (2 * d) is round-half-up of unit * n / d.
    scaled = F.call_function("div", num * F.lit(2 * unit) + den, den * F.lit(2))
    value = scaled.cast("decimal(38,0)") / F.lit(unit)
    return F.when(den != 0, value.cast(f"decimal({precision},{places})"))


def safe_div(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in double; null for a zero or null denominator."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def round_half_even_scaled(value: Column, places: int = 2) -> Column:
    """Scale by 10^places, round ties to even, scale back (double in, double out)."""
    unit = float(10 ** places)
    return F.rint(value * F.lit(unit)) / F.lit(unit)


def trunc_to_long(value: Column) -> Column:
    """Drop the fraction toward zero; NaN and what no long can hold become null."""
    v = value.cast("double")
    in_range = ~F.isnan(v) & (v >= F.lit(-2.0 ** 63)) & (v < F.lit(2.0 ** 63))
    return F.when(in_range, v.cast("long"))


def integer_text_to(value: Column, type_name: str = "int") -> Column:
    """Text that is an optional minus and digits, as an integer; else null.

    Out-of-range values become null too (try_cast), so a null result on a
    non-null input marks a cell that cannot be typed.
    """
    return F.when(value.rlike(INTEGER_TEXT), value.try_cast(type_name))


def decimal_text_to_double(value: Column) -> Column:
    """A decimal number written with optional thousands separators, as double."""
    cleaned = F.regexp_replace(value, ",", "")
    return F.when(cleaned.rlike(DECIMAL_TEXT), cleaned.try_cast("double"))
