"""Population-profile rows: typing, quarantine and place-level metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.instants import instant
from civicmart.functions.numeric import INTEGER_TEXT, DIGITS_TEXT, round_half_even_scaled, safe_div
from civicmart.schemas import PROFILE_STORE_SCHEMA, PROFILE_VARIABLES, TRACT_MIN_ID, COUNTY_DIV
from civicmart.sources.payloads import PROFILE_COUNT_CELLS, PROFILE_GEO_CELL_NAMES, PROFILE_ROWS_CTE, flatten_profile_matrices

#: Order in which a place-year's row is chosen: earliest fetch, lower payload id, earlier row.
ROW_ORDER = ["fetched_at", "payload_id", "row_num"]


def bad_profile_cells(rows: DataFrame) -> DataFrame:
    """One row per count or geography cell that is null or not an integer.

    Geography cells count only when their name is in the header; negative
    placeholders such as -666666666 are integers and pass.
    """
    checks = []
    for header_name, col_name in PROFILE_COUNT_CELLS.items():
        c = F.col(col_name)
        checks.append(F.when(c.isNull() | ~c.rlike(INTEGER_TEXT),
                             F.struct(F.lit(header_name).alias("cell"), c.alias("raw_value"))))
    for header_name, col_name in PROFILE_GEO_CELL_NAMES.items():
        c = F.col(col_name)
        in_header = F.array_contains(F.col("header"), F.lit(header_name))
        checks.append(F.when(in_header & (c.isNull() | ~c.rlike(INTEGER_TEXT)),
                             F.struct(F.lit(header_name).alias("cell"), c.alias("raw_value"))))
    problems = rows.select("payload_id", "row_num",
                           F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_p"))
    return problems.select("payload_id", "row_num", "_p.cell", "_p.raw_value")


def _geo_id(rows: DataFrame):
    parts = [F.when(F.array_contains(F.col("header"), F.lit(h)), F.coalesce(F.col(c), F.lit("")))
             .otherwise(F.lit("")) for h, c in PROFILE_GEO_CELL_NAMES.items()]
    digits = F.concat(*parts)
    return F.when(digits.rlike(DIGITS_TEXT), digits.try_cast("long"))


def typed_profile_rows(rows: DataFrame) -> DataFrame:
    """Rows with every cell typed, plus ``reason`` for rows that cannot be.

    reason is 'bad_cell' (null or non-integer count or geography cell),
    'out_of_range' (an integer that does not fit) or null for a valid row.
    """
    typed = rows.select(
        "payload_id", "row_num", "fetched_at", "request_year", "dataset", "geo_level", "header",
        F.col("name").alias("geoname"),
        *[F.col(c).alias(f"_raw_{c}") for c in PROFILE_COUNT_CELLS.values()],
        *[F.col(c).try_cast("int").alias(PROFILE_VARIABLES[h]) for h, c in PROFILE_COUNT_CELLS.items()],
        _geo_id(rows).alias("geo_id"),
        *[F.col(c) for c in PROFILE_GEO_CELL_NAMES.values()],
    )
    geo_bad = F.lit(False)
    for h, c in PROFILE_GEO_CELL_NAMES.items():
        geo_bad = geo_bad | (F.array_contains(F.col("header"), F.lit(h))
                             & (F.col(c).isNull() | ~F.col(c).rlike(INTEGER_TEXT)))
    cell_bad = F.lit(False)
    range_bad = F.lit(False)
    for h, c in PROFILE_COUNT_CELLS.items():
        raw = F.col(f"_raw_{c}")
        cell_bad = cell_bad | raw.isNull() | ~raw.rlike(INTEGER_TEXT)
        range_bad = range_bad | F.col(PROFILE_VARIABLES[h]).isNull()
    reason = (F.when(cell_bad | geo_bad, "bad_cell")
              .when(range_bad | F.col("geo_id").isNull(), "out_of_range"))
    return typed.withColumn("reason", reason)


def profile_candidates(payloads: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Valid typed rows and the quarantined ones, from payloads fetched at or before as_of."""
    if as_of is not None:
        payloads = payloads.where(F.col("fetched_at") <= instant(as_of))
    return split_profile_rows(typed_profile_rows(flatten_profile_matrices(payloads)))


def split_profile_rows(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows as staged columns (with ordering columns) and quarantined rows."""
    valid = typed.where(F.col("reason").isNull()).select(
        "payload_id", "row_num", "fetched_at",
        *[F.col(f.name) for f in PROFILE_STORE_SCHEMA.fields if f.name not in ("timeperiod", "dblast_update")],
        F.col("request_year").cast("int").alias("timeperiod"),
        F.col("fetched_at").alias("dblast_update"),
    )
    bad = typed.where(F.col("reason").isNotNull()).select(
        "payload_id", "row_num", "geoname", "reason")
    return valid, bad


def employment_rate(employed, labor):
    """Employed per 100 of the civilian labour force, 2 places, ties to even."""
    return round_half_even_scaled(safe_div(employed, labor) * F.lit(100.0))


def tract_profile_metrics(staged: DataFrame) -> DataFrame:
    """Newest staged year of every tract with its employment rate."""
    tracts = staged.where(F.col("geo_id") >= TRACT_MIN_ID)
    newest = tracts.groupBy("geo_id").agg(F.max_by(
        F.struct("timeperiod", "total_population", "median_household_income",
                 "civ_employed", "civ_labor_force_total"), F.col("timeperiod")).alias("_v"))
    return newest.select(
        "geo_id",
        F.expr(f"geo_id div {COUNTY_DIV}").alias("county_geo_id"),
        F.col("_v.timeperiod").alias("timeperiod"),
        F.col("_v.total_population").alias("total_population"),
        F.col("_v.median_household_income").alias("median_household_income"),
        employment_rate(F.col("_v.civ_employed"), F.col("_v.civ_labor_force_total")).alias("employment_rate"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the operators above.

QUARANTINE_BAD_PROFILE_CELLS_SQL = f"""
WITH {PROFILE_ROWS_CTE},
cells AS (
  SELECT payload_id, row_num, header, unnest([
    {{'cell': 'DP03_0003E', 'raw_value': labor}}, {{'cell': 'DP03_0006E', 'raw_value': armed}},
    {{'cell': 'DP03_0004E', 'raw_value': employed}}, {{'cell': 'DP03_0062E', 'raw_value': income}},
    {{'cell': 'DP05_0001E', 'raw_value': population}}, {{'cell': 'DP03_0001E', 'raw_value': over16}},
    {{'cell': 'state', 'raw_value': state}}, {{'cell': 'county', 'raw_value': county}},
    {{'cell': 'tract', 'raw_value': tract}}]) AS c
  FROM profile_rows)
SELECT payload_id, row_num, c.cell AS cell, c.raw_value AS raw_value
FROM cells
WHERE (c.cell NOT IN ('state', 'county', 'tract') OR list_contains(header, c.cell))
  AND (c.raw_value IS NULL OR NOT regexp_full_match(c.raw_value, '-?[0-9]+'))
"""

TRACT_PROFILE_METRICS_SQL = """
WITH staged AS ({staged})
SELECT geo_id, geo_id // 1000000 AS county_geo_id, timeperiod, total_population, median_household_income,
       CASE WHEN civ_labor_force_total <> 0
            THEN round_even(civ_employed / civ_labor_force_total * 100 * 100, 0) / 100 END AS employment_rate
FROM (SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY timeperiod DESC) AS rn
      FROM staged WHERE geo_id >= 1000000000)
WHERE rn = 1
"""


def tract_profile_metrics_sql() -> str:
    from civicmart.operators.staging import STAGE_PROFILE_STATS_SQL
    return TRACT_PROFILE_METRICS_SQL.format(staged=STAGE_PROFILE_STATS_SQL)
