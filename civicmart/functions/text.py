"""Text formatting of typed values for exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_TEXT = "NA"


def plain_double_text(value: Column) -> Column:
    """Decimal text of a double without exponent, at least one digit after the point.

    Starts from the JVM's shortest round-trip text (``Double.toString``,
    as Spark casts doubles to strings) and folds a scientific exponent into
    the digits: 1.0E7 -> 10000000.0, 1.5E-5 -> 0.000015, 3.1 stays 3.1.
    """
    v = value.cast("double")
    s = v.cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    lead = F.regexp_extract(s, r"^-?([0-9])\.([0-9]*)E", 1)
    frac = F.regexp_extract(s, r"^-?([0-9])\.([0-9]*)E", 2)
    exponent = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.concat(lead, frac), r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    point = exponent + F.lit(1)  # digits before the decimal point
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    mixed = F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n))
    expanded = F.concat(sign, F.when(point <= 0, below_one).when(point >= n, whole).otherwise(mixed))
    return F.when(s.contains("E"), expanded).otherwise(s)


def value_text(col_name: str, data_type: T.DataType) -> Column:
    """One column as export text: plain digits for integers, plain shortest
    decimals for fractional numbers, text unchanged; null becomes NA."""
    c = F.col(col_name)
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        text = plain_double_text(c)
    elif isinstance(data_type, T.StringType):
        text = c
    elif isinstance(data_type, T.TimestampType):
        text = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(MISSING_TEXT)).alias(col_name)


def with_missing_as_text(df):
    """Every column as text, each null written as NA."""
    return df.select(*[value_text(f.name, f.dataType) for f in df.schema.fields])


def strip_white_space(value: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")
