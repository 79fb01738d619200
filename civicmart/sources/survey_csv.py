"""Survey microdata as headered CSV text: export and lenient read-back.

The writer quotes every field with double quotes, doubles inner quotes,
writes nulls as empty cells and timestamps as ISO-8601 UTC.  The reader
parses quoted fields spanning lines, reads every cell as text and binds it by
header name (never by position), turns empty cells into nulls and casts
to the requested types; invalid UTF-8 bytes decode to U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.functions.numeric import INTEGER_TEXT

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Rows in a written file. Quoted fields may span lines, so a file is read by one task, whatever its size.
ROWS_PER_FILE = 50_000


def write_survey_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV files of bounded size, each with a header row."""
    (df.write.mode("errorifexists")
       .option("header", True).option("quoteAll", True).option("quote", '"').option("escape", '"')
       .option("nullValue", "").option("emptyValue", '""').option("encoding", "UTF-8")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", TIMESTAMP_TEXT).option("maxRecordsPerFile", ROWS_PER_FILE)
       .csv(path))


MISSING_TOKENS = ("", "NA")


def infer_csv_types(raw: DataFrame) -> T.StructType:
    """Column types for text columns: bigint when every present value is an
    integer, double when every present value is a decimal number, else text.

    Blank and NA cells count as missing and do not decide the type.  The
    decision is one aggregate over the data (a row of flags per column).
    """
    flags = []
    for c in raw.columns:
        v = F.col(c)
        present = v.isNotNull() & ~v.isin(*MISSING_TOKENS)
        flags += [F.count_if(present & (~v.rlike(INTEGER_TEXT) | v.try_cast("long").isNull())).alias(f"{c}__not_int"),
                  F.count_if(present & ~v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"))
                  .alias(f"{c}__not_num")]
    row = raw.agg(*flags).first()
    fields = []
    for c in raw.columns:
        if row[f"{c}__not_int"] == 0:
            fields.append(T.StructField(c, T.LongType()))
        elif row[f"{c}__not_num"] == 0:
            fields.append(T.StructField(c, T.DoubleType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields)


def read_survey_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV files into the columns and types of ``schema``.

    Names match without regard to case.  A column of ``schema`` absent from
    the header, or there more than once, is an error.  Without a
    schema, every header column is kept and its type inferred
    (``infer_csv_types``), with blank and NA cells read as null.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
           .option("inferSchema", False).option("mode", "PERMISSIVE")
           .option("nullValue", "").option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    if schema is None:
        schema = infer_csv_types(raw)
        raw = raw.select(*[F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in raw.columns])
    found = {c.lower(): c for c in raw.columns}  # the reader renames columns whose names collide
    missing = [f.name for f in schema.fields if f.name.lower() not in found]
    if missing:
        raise ValueError(f"CSV header lacks these columns, or repeats them: {', '.join(missing)}")

    def typed(field: T.StructField):
        cell = F.when(F.col(field.name) != "", F.col(field.name))
        if isinstance(field.dataType, T.StringType):
            return F.col(field.name).alias(field.name)
        if isinstance(field.dataType, T.TimestampType):
            return F.to_timestamp(cell, TIMESTAMP_TEXT).alias(field.name)
        return cell.cast(field.dataType).alias(field.name)

    raw = raw.select(*[F.col(found[f.name.lower()]).alias(f.name) for f in schema.fields])
    return raw.select(*[typed(f) for f in schema.fields])
