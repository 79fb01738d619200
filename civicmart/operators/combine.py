"""The geography star: dimension left-joined to the four fact sources, and
the derived metrics of the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.numeric import round_half_even_scaled, safe_div, trunc_to_long
from civicmart.operators.joins import BROADCAST_ROW_LIMIT
from civicmart.schemas import PROFILE_COUNTS

COMBINED_MEASURES = [
    "avg_trust_in_gov", "perct_trust_in_gov", *PROFILE_COUNTS,
    "gdp_cl_unit", "gdp_unit_multi", "gdp_value", "rpp_cl_unit", "rpp_unit_multi", "rpp_value",
    "anes_timeperiod", "acs_timeperiod", "gdp_timeperiod", "rpp_timeperiod",
]
DERIVED_METRICS = ["gdp_per_capita", "employment_rate", "gdp_at_rpp",
                   "gdp_per_capita_at_rpp", "median_household_income_at_rpp"]


def _indicator_side(df: DataFrame, prefix: str, extra_keys: list[str]) -> DataFrame:
    return df.select(
        *extra_keys,
        F.col("geofips").alias(f"_{prefix}_fips"),
        F.col("cl_unit").alias(f"{prefix}_cl_unit"),
        F.col("unit_mult").alias(f"{prefix}_unit_multi"),
        F.col("datavalue").alias(f"{prefix}_value"),
        F.col("timeperiod").alias(f"{prefix}_timeperiod"),
    )


def combine_star(geo_dim: DataFrame, summary: DataFrame, profile: DataFrame,
                 gdp: DataFrame, rpp: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Every dimension row with the facts of each source attached by left joins.

    The survey summary joins on res_state = geo_id, the profile on geo_id and
    both economic series on geofips = geo_fips.  No join has a year
    condition, so a place gets one row per combination of its matches.
    ``extra_keys`` (such as a run id present on the dimension and on every
    fact) are added to each join condition.

    The facts are reduced (per state, per place-year) before the joins.  The
    dimension is the preserved side, which Spark cannot broadcast, so facts
    of places it lacks are dropped first where they are read: its keys are
    counted and, when few, broadcast for that.
    """
    keys = list(extra_keys or [])
    few = geo_dim.count() <= BROADCAST_ROW_LIMIT

    def known(facts: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
        places = geo_dim.select(*keys, F.col(dim_key).alias(fact_key)).distinct()
        return facts.join(F.broadcast(places) if few else places, [*keys, fact_key], "left_semi")

    profile, gdp, rpp = known(profile, "geo_id", "geo_id"), known(gdp, "geofips", "geo_fips"), known(rpp, "geofips", "geo_fips")
    s = summary.select(*keys, F.col("res_state").alias("_s_geo"), "avg_trust_in_gov",
                       "perct_trust_in_gov", F.col("timeperiod").alias("anes_timeperiod"))
    p = profile.select(*keys, F.col("geo_id").alias("_p_geo"), *PROFILE_COUNTS,
                       F.col("timeperiod").alias("acs_timeperiod"))
    g = _indicator_side(gdp, "gdp", keys)
    r = _indicator_side(rpp, "rpp", keys)
    geo = geo_dim.alias("geo")

    def on(other, left_col, right_col):
        cond = F.col(f"geo.{left_col}") == other[right_col]
        for k in keys:
            cond = cond & (F.col(f"geo.{k}") == other[k])
        return cond

    out = geo.join(s, on(s, "geo_id", "_s_geo"), "left")
    out = out.join(p, on(p, "geo_id", "_p_geo"), "left")
    out = out.join(g, on(g, "geo_fips", "_gdp_fips"), "left")
    out = out.join(r, on(r, "geo_fips", "_rpp_fips"), "left")
    return out.select(*[F.col(f"geo.{c}") for c in geo_dim.columns],
                      *[F.col(c) for c in COMBINED_MEASURES])


def derive_metrics(combined: DataFrame, scale: float = 1_000_000.0) -> DataFrame:
    """Add per-capita GDP, employment rate and three price-parity-scaled metrics.

    Computed in doubles in this order and truncated toward zero into long;
    gdp_per_capita_at_rpp scales the already truncated per-capita value.  A
    null input or zero denominator gives null.  The survey mean and share
    become doubles.
    """
    base = combined.withColumns({
        "avg_trust_in_gov": F.col("avg_trust_in_gov").cast("double"),
        "perct_trust_in_gov": F.col("perct_trust_in_gov").cast("double"),
    })
    gdp, rpp = F.col("gdp_value").cast("double"), F.col("rpp_value").cast("double")
    first = base.withColumns({
        "gdp_per_capita": trunc_to_long(safe_div(gdp * F.lit(scale), F.col("total_population"))),
        "employment_rate": round_half_even_scaled(
            safe_div(F.col("civ_employed"), F.col("civ_labor_force_total")) * F.lit(100.0)),
        "gdp_at_rpp": trunc_to_long(gdp * rpp / F.lit(100.0)),
    })
    return first.withColumns({
        "gdp_per_capita_at_rpp": trunc_to_long(F.col("gdp_per_capita").cast("double") * rpp / F.lit(100.0)),
        "median_household_income_at_rpp": trunc_to_long(
            F.col("median_household_income").cast("double") * rpp / F.lit(100.0)),
    })


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the operators above.


def combined_sql(summary: str, profile: str, gdp: str, rpp: str) -> str:
    """The combined table from four relations given as SQL names or subqueries."""
    return f"""
SELECT geo.*, s.avg_trust_in_gov, s.perct_trust_in_gov,
       p.civ_labor_force_total, p.armed_forces, p.civ_employed, p.median_household_income,
       p.total_population, p.over16_population,
       g.cl_unit AS gdp_cl_unit, g.unit_mult AS gdp_unit_multi, g.datavalue AS gdp_value,
       r.cl_unit AS rpp_cl_unit, r.unit_mult AS rpp_unit_multi, r.datavalue AS rpp_value,
       s.timeperiod AS anes_timeperiod, p.timeperiod AS acs_timeperiod,
       g.timeperiod AS gdp_timeperiod, r.timeperiod AS rpp_timeperiod
FROM geo_dim geo
LEFT JOIN {summary} s ON s.res_state = geo.geo_id
LEFT JOIN {profile} p ON p.geo_id = geo.geo_id
LEFT JOIN {gdp} g ON g.geofips = geo.geo_fips
LEFT JOIN {rpp} r ON r.geofips = geo.geo_fips
"""


def derived_sql(combined: str) -> str:
    """The final table's columns computed over a combined relation."""
    return f"""
SELECT * EXCLUDE (avg_trust_in_gov, perct_trust_in_gov, gdp_per_capita_raw),
       CAST(avg_trust_in_gov AS DOUBLE) AS avg_trust_in_gov, CAST(perct_trust_in_gov AS DOUBLE) AS perct_trust_in_gov,
       gdp_per_capita_raw AS gdp_per_capita,
       CASE WHEN civ_labor_force_total <> 0
            THEN round_even(civ_employed / civ_labor_force_total * 100 * 100, 0) / 100 END AS employment_rate,
       CAST(trunc(gdp_value * rpp_value / 100) AS BIGINT) AS gdp_at_rpp,
       CAST(trunc(gdp_per_capita_raw * rpp_value / 100) AS BIGINT) AS gdp_per_capita_at_rpp,
       CAST(trunc(median_household_income * rpp_value / 100) AS BIGINT) AS median_household_income_at_rpp
FROM (SELECT *, CASE WHEN total_population <> 0
                     THEN CAST(trunc(gdp_value * 1000000 / total_population) AS BIGINT) END AS gdp_per_capita_raw
      FROM ({combined}))
"""


def _summary_subquery() -> str:
    from civicmart.operators.survey import SURVEY_STATE_SUMMARY_SQL
    return f"({SURVEY_STATE_SUMMARY_SQL})"


COMBINE_GEO_STAR_SQL = combined_sql(_summary_subquery(), "profile_store", "gdp_store", "rpp_store")
DERIVE_FINAL_METRICS_SQL = derived_sql(COMBINE_GEO_STAR_SQL)
