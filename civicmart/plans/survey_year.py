"""Conditions in the survey's year, and how trust goes with them."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.numeric import safe_div
from civicmart.operators.survey import eligible_responses, survey_state_summary
from civicmart.plans.analysis import state_rows
from civicmart.plans.mart import DEFAULT_AS_OF, stage_sources
from civicmart.schemas import PROFILE_COUNTS, SURVEY_YEAR
from civicmart.sinks.store import TableStore
from civicmart.sources.tables import Sources

SURVEY_YEAR_TABLE = "survey_year_mart"
#: Terms of the model of trust, each as an SQL expression over a state's row.
MODEL_TERMS = {"intercept": "1", "employment_rate": "employment_rate",
               "log_gdp_per_capita": "ln(gdp_per_capita)", "log_median_household_income": "ln(median_household_income)"}


def values_in_year(staged: DataFrame, place: str, values: list[str], year: int) -> DataFrame:
    """Each place's ``values`` in ``year``, as doubles, with the number of those estimated.

    A value of another year only counts if the year itself has none: then the nearest earlier and
    the nearest later year are joined by a straight line. Null and negative values count as none.
    All values come from one aggregation that is partial before the shuffle.
    """
    when = F.col("timeperiod")

    def points(value: str) -> list:
        point = F.when(F.col(value) >= 0, F.struct(when.cast("double").alias("t"), F.col(value).cast("double").alias("v")))
        return [F.max(F.when(when == year, point)).alias(f"{value}_own"), F.max(F.when(when < year, point)).alias(f"{value}_before"),
                F.min(F.when(when > year, point)).alias(f"{value}_after")]

    found = staged.groupBy(place).agg(*[p for value in values for p in points(value)])

    def on_line(value: str):
        before, after = F.col(f"{value}_before"), F.col(f"{value}_after")
        return before["v"] + (after["v"] - before["v"]) * (F.lit(float(year)) - before["t"]) / (after["t"] - before["t"])

    estimated = [(F.col(f"{value}_own").isNull() & on_line(value).isNotNull()).cast("int") for value in values]
    return found.select(place, *[F.coalesce(F.col(f"{value}_own")["v"], on_line(value)).alias(value) for value in values],
                        sum(estimated[1:], estimated[0]).alias("estimated"))


def survey_year_values(geo_dim: DataFrame, summary: DataFrame, profile: DataFrame, gdp: DataFrame, rpp: DataFrame, year: int = SURVEY_YEAR) -> DataFrame:
    """Every geography with its trust summary, its values in ``year`` and the metrics derived from them, unrounded."""
    trust = summary.select(F.col("res_state").alias("geo_id"), *[F.col(c).cast("double").alias(c) for c in ("avg_trust_in_gov", "perct_trust_in_gov")])
    people = values_in_year(profile, "geo_id", PROFILE_COUNTS, year).withColumnRenamed("estimated", "profile_estimated")

    def series(staged: DataFrame, name: str) -> DataFrame:
        return values_in_year(staged, "geofips", ["datavalue"], year).toDF("geo_fips", f"{name}_value", f"{name}_estimated")

    joined = geo_dim.join(trust, "geo_id", "left").join(people, "geo_id", "left").join(series(gdp, "gdp"), "geo_fips", "left").join(series(rpp, "rpp"), "geo_fips", "left")
    share = F.col("rpp_value") / 100
    per_capita = safe_div(F.col("gdp_value") * 1_000_000, F.col("total_population"))
    return joined.select(
        *geo_dim.columns, "avg_trust_in_gov", "perct_trust_in_gov", *PROFILE_COUNTS, "gdp_value", "rpp_value",
        (F.greatest(F.lit(0), "profile_estimated", "gdp_estimated", "rpp_estimated") > 0).alias("estimated"),
        per_capita.alias("gdp_per_capita"), (safe_div(F.col("civ_employed"), F.col("civ_labor_force_total")) * 100).alias("employment_rate"),
        (F.col("gdp_value") * share).alias("gdp_at_rpp"), (per_capita * share).alias("gdp_per_capita_at_rpp"),
        (F.col("median_household_income") * share).alias("median_household_income_at_rpp"))


def build_survey_year_mart(store: TableStore, sources: Sources, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stage what is new, then replace the mart of the survey's year; returns it as stored."""
    staged = stage_sources(store, sources, as_of)
    return store.replace(SURVEY_YEAR_TABLE, survey_year_values(sources.geo_dim, survey_state_summary(sources.survey_responses), staged["profile"], staged["gdp"], staged["rpp"]))


def trust_context_model(mart: DataFrame, survey: DataFrame) -> DataFrame:
    """Least squares of the trust answer on a state's conditions, with errors that allow for alike answers within a state.

    All responses of a state share its conditions, so each state's count and sum of answers say
    all that the model needs. Only that table, one row per state, reaches the driver. Null
    coefficients mean that the states differ too little to tell the terms apart.
    """
    counts = eligible_responses(survey).groupBy(F.col("res_state").alias("geo_id")).agg(F.count("*").alias("n"), F.sum("trust_in_gov").alias("total"))
    terms = state_rows(mart).select("geo_id", *[F.expr(term).cast("double").alias(name) for name, term in MODEL_TERMS.items()]).na.drop()
    states = terms.join(counts, "geo_id").orderBy("geo_id").collect()
    x = np.array([[row[name] for name in MODEL_TERMS] for row in states]).reshape(-1, len(MODEL_TERMS))
    n, total = (np.array([row[c] for row in states], float) for c in ("n", "total"))
    coefficients = errors = [None] * len(MODEL_TERMS)
    scale = np.abs(x).max(axis=0, initial=1e-300)
    weighted = x / scale * np.sqrt(n)[:, None]
    if len(states) and np.linalg.matrix_rank(weighted) == len(MODEL_TERMS):
        q, r = np.linalg.qr(weighted)
        inverse = np.linalg.inv(r)
        scaled = inverse @ (q.T @ (total / np.sqrt(n)))
        sums = x / scale * (total - n * (x / scale @ scaled))[:, None]
        coefficients = (scaled / scale).tolist()
        errors = (np.sqrt(((sums @ inverse @ inverse.T) ** 2).sum(axis=0)) / scale).tolist()
    rows = [(name, b, e, int(n.sum()), len(states)) for name, b, e in zip(MODEL_TERMS, coefficients, errors, strict=True)]
    return mart.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double, responses long, states long")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the mart of the survey's year.


def _survey_year_sql() -> str:
    from civicmart.operators.staging import staged_profile_sql, staged_series_sql
    from civicmart.operators.survey import SURVEY_STATE_SUMMARY_SQL

    cutoff = f"TIMESTAMPTZ '{DEFAULT_AS_OF:%Y-%m-%d %H:%M:%S}+00'"
    sources = [("profile", "geo_id", c, c) for c in PROFILE_COUNTS] + [(s, "geofips", "datavalue", f"{s}_value") for s in ("gdp", "rpp")]
    ctes, joins = [], []
    for table, key, value, name in sources:
        ctes.append(f"""at_{name} AS (
  SELECT place, coalesce(own, line) AS {name}, own IS NULL AND line IS NOT NULL AS estimated
  FROM (SELECT *, v0 + (v1 - v0) * ({SURVEY_YEAR} - t0) / (t1 - t0) AS line
        FROM (SELECT {key} AS place, max({value}) FILTER (timeperiod = {SURVEY_YEAR}) AS own,
                     max(timeperiod) FILTER (timeperiod < {SURVEY_YEAR}) AS t0, arg_max({value}, timeperiod) FILTER (timeperiod < {SURVEY_YEAR}) AS v0,
                     min(timeperiod) FILTER (timeperiod > {SURVEY_YEAR}) AS t1, arg_min({value}, timeperiod) FILTER (timeperiod > {SURVEY_YEAR}) AS v1
              FROM staged_{table} WHERE {value} >= 0 GROUP BY 1)))""")
        joins.append(f"LEFT JOIN at_{name} ON at_{name}.place = {'geo_id' if table == 'profile' else 'geo_fips'}")
    names = [name for *_, name in sources]
    return f"""
WITH staged_gdp AS ({staged_series_sql("gdp", "gdp_store", cutoff)}), staged_rpp AS ({staged_series_sql("rpp", "rpp_store", cutoff)}),
staged_profile AS ({staged_profile_sql(cutoff)}),
{", ".join(ctes)},
valued AS (
  SELECT geo_dim.*, CAST(avg_trust_in_gov AS DOUBLE) AS avg_trust_in_gov, CAST(perct_trust_in_gov AS DOUBLE) AS perct_trust_in_gov,
         {", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in names)}, {" OR ".join(f"coalesce(at_{name}.estimated, false)" for name in names)} AS estimated
  FROM geo_dim LEFT JOIN ({SURVEY_STATE_SUMMARY_SQL}) ON res_state = geo_id {" ".join(joins)})
SELECT *, gdp_value * 1000000 / nullif(total_population, 0) AS gdp_per_capita, civ_employed / nullif(civ_labor_force_total, 0) * 100 AS employment_rate,
       gdp_value * rpp_value / 100 AS gdp_at_rpp, gdp_value * 1000000 / nullif(total_population, 0) * rpp_value / 100 AS gdp_per_capita_at_rpp,
       median_household_income * rpp_value / 100 AS median_household_income_at_rpp
FROM valued
"""


SURVEY_YEAR_MART_SQL = _survey_year_sql()
