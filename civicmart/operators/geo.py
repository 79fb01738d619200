"""Geography operators: dimension checks, hierarchy walks, roll-ups and
per-place comparisons of the stored sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.config import reliable_checkpoint
from civicmart.functions.numeric import safe_div, trunc_to_long
from civicmart.functions.text import strip_white_space
from civicmart.schemas import COUNTY_DIV, STATE, STATE_OF_TRACT_DIV, TRACT_MIN_ID

ADDITIVE_COUNTS = ["civ_labor_force_total", "armed_forces", "civ_employed",
                   "total_population", "over16_population"]


def geo_dim_integrity(geo_dim: DataFrame) -> DataFrame:
    """Rows breaking a rule, with the first rule broken (checked in order)."""
    by_id = Window.partitionBy("geo_id")
    by_fips = Window.partitionBy("geo_fips")
    states = geo_dim.where(F.col("geo_level") == "state").select(F.col("geo_id").alias("_state_id")).distinct()
    flagged = geo_dim.withColumn("_id_n", F.count(F.lit(1)).over(by_id)) \
        .withColumn("_fips_n", F.count(F.lit(1)).over(by_fips)) \
        .join(states, F.col("parent_geo_id") == F.col("_state_id"), "left")
    problem = (F.when(F.col("_id_n") > 1, "dup_geo_id")
               .when(F.col("_fips_n") > 1, "dup_geo_fips")
               .when(F.col("parent_geo_id").isNotNull() & F.col("_state_id").isNull(), "orphan")
               .when((F.col("geo_level") == "county") & F.col("parent_geo_id").isNull(), "county_no_parent")
               .when(F.col("geo_name") != strip_white_space(F.col("geo_name")), "name_whitespace"))
    return flagged.select("geo_id", "geo_fips", problem.alias("problem")).where(F.col("problem").isNotNull())


def geo_ancestry_closure(geo_dim: DataFrame) -> DataFrame:
    """Every (geo_id, ancestor_id, depth) reached by following parent links.

    A walk stops at a null parent, at a parent missing from the dimension
    (which is still reached) or before a geo_id would repeat.  Each round
    joins the pairs found so far with themselves and so doubles the depth
    reached, until no new pair appears; a hierarchy may be of any depth.
    """
    pairs = reliable_checkpoint(
        geo_dim.where(F.col("parent_geo_id") != F.col("geo_id"))
        .select("geo_id", F.col("parent_geo_id").alias("ancestor_id"), F.lit(1).alias("depth")).distinct())
    count = 0
    while (found := pairs.count()) > count:
        count = found
        above = pairs.select(F.col("geo_id").alias("ancestor_id"), F.col("ancestor_id").alias("_above"), F.col("depth").alias("_more"))
        longer = pairs.join(above, "ancestor_id").where(F.col("geo_id") != F.col("_above")) \
            .select("geo_id", F.col("_above").alias("ancestor_id"), (F.col("depth") + F.col("_more")).alias("depth"))
        pairs = reliable_checkpoint(pairs.unionByName(longer).groupBy("geo_id", "ancestor_id").agg(F.min("depth").alias("depth")))
    return pairs


def unmatched_fact_keys(geo_dim: DataFrame, survey: DataFrame, profile: DataFrame,
                        gdp: DataFrame, rpp: DataFrame) -> DataFrame:
    """Per source, fact key values the geography joins drop, with row counts.

    Rows are counted per key first (a partial aggregate), then the few key
    values are checked against the dimension.
    """
    ids = geo_dim.select(F.col("geo_id").alias("_k")).distinct()
    fips = geo_dim.select(F.col("geo_fips").alias("_k")).distinct()

    def side(name, df, key, dim_keys):
        counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        return counts.join(dim_keys, F.col("key_value") == F.col("_k"), "left_anti") \
            .select(F.lit(name).alias("source"), F.col("key_value").cast("long"), "rows")

    return (side("survey", survey, STATE, ids)
            .unionByName(side("profile", profile, "geo_id", ids))
            .unionByName(side("gdp", gdp, "geofips", fips))
            .unionByName(side("rpp", rpp, "geofips", fips)))


def source_year_coverage(geo_dim: DataFrame, profile: DataFrame, gdp: DataFrame, rpp: DataFrame) -> DataFrame:
    """Per geography and source: sorted stored years and the newest one."""
    def years(df, key):
        return df.groupBy(F.col(key).alias("_k")).agg(F.sort_array(F.collect_set("timeperiod")).alias("_years"))

    dim = geo_dim.select("geo_id", "geo_fips")
    out = None
    for name, df, key, dim_key in (("profile", profile, "geo_id", "geo_id"),
                                    ("gdp", gdp, "geofips", "geo_fips"),
                                    ("rpp", rpp, "geofips", "geo_fips")):
        part = dim.join(years(df, key), F.col(dim_key) == F.col("_k"), "left").select(
            "geo_id", F.lit(name).alias("source"),
            F.coalesce(F.col("_years"), F.array().cast("array<int>")).alias("years"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("latest", F.array_max("years"))


def profile_rollup_to_county(profile: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """Tract counts summed to their county per year (median income is not additive)."""
    tracts = profile.where(F.col("geo_id") >= TRACT_MIN_ID) \
        .withColumn("county_geo_id", F.expr(f"geo_id div {COUNTY_DIV}"))
    rolled = tracts.groupBy("county_geo_id", "timeperiod").agg(
        F.count(F.lit(1)).alias("tracts"),
        *[F.sum(F.col(c).cast("long")).alias(c) for c in ADDITIVE_COUNTS])
    ids = geo_dim.select(F.col("geo_id").alias("_k")).distinct()
    return rolled.join(ids, F.col("county_geo_id") == F.col("_k"), "left") \
        .withColumn("in_dim", F.col("_k").isNotNull()).drop("_k")


def profile_rollup_to_state(profile: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """County populations summed to their state per year, against the stored state row."""
    counties = geo_dim.where(F.col("geo_level") == "county").select(
        F.col("geo_id").alias("_county"), F.col("parent_geo_id").alias("geo_id"))
    rows = profile.join(counties, profile["geo_id"] == counties["_county"]).select(
        counties["geo_id"], "timeperiod", "total_population")
    rolled = rows.groupBy("geo_id", "timeperiod").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum(F.col("total_population").cast("long")).alias("county_population"))
    state_rows = profile.select("geo_id", "timeperiod",
                                F.col("total_population").cast("long").alias("state_population"))
    out = rolled.join(state_rows, ["geo_id", "timeperiod"], "left")
    return out.withColumn("gap", F.col("state_population") - F.col("county_population"))


def _county_rows(gdp: DataFrame, geo_dim: DataFrame) -> DataFrame:
    counties = geo_dim.where(F.col("geo_level") == "county").select(
        F.col("geo_fips").alias("_fips"), F.col("parent_geo_id").alias("state_geo_id"))
    return gdp.join(counties, gdp["geofips"] == counties["_fips"]).drop("_fips")


def gdp_share_of_state(gdp: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """Each county's share of its state's summed county GDP per year."""
    rows = _county_rows(gdp, geo_dim)
    total = F.sum("datavalue").over(Window.partitionBy("state_geo_id", "timeperiod"))
    return rows.select("geofips", "timeperiod", "state_geo_id",
                       safe_div(F.col("datavalue"), total).alias("share"))


def gdp_county_state_consistency(gdp: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """State GDP against the sum of its counties' GDP per year."""
    sums = _county_rows(gdp, geo_dim).groupBy(F.col("state_geo_id").alias("geo_id"), "timeperiod").agg(
        F.sum("datavalue").alias("county_sum"), F.count(F.lit(1)).alias("counties"))
    states = geo_dim.where(F.col("geo_level") == "state").select("geo_id", F.col("geo_fips").alias("_fips"))
    state_rows = gdp.join(states, gdp["geofips"] == states["_fips"]).select(
        "geo_id", "timeperiod", F.col("datavalue").alias("state_value"))
    out = state_rows.join(sums, ["geo_id", "timeperiod"])
    return out.select("geo_id", "timeperiod", "state_value", "county_sum", "counties",
                      safe_div(F.col("county_sum"), F.col("state_value")).alias("ratio"))


def metric_time_series_panel(geo_dim: DataFrame, profile: DataFrame, gdp: DataFrame,
                             rpp: DataFrame) -> DataFrame:
    """Geography by year with population, GDP and price parity of the same year."""
    dim = geo_dim.select("geo_id", "geo_fips")
    p = profile.join(dim.select("geo_id"), "geo_id").select(
        "geo_id", F.col("timeperiod").alias("year"), "total_population")
    g = gdp.join(dim, gdp["geofips"] == dim["geo_fips"]).select(
        "geo_id", F.col("timeperiod").alias("year"), F.col("datavalue").alias("gdp_value"))
    r = rpp.join(dim, rpp["geofips"] == dim["geo_fips"]).select(
        "geo_id", F.col("timeperiod").alias("year"), F.col("datavalue").alias("rpp_value"))
    panel = p.join(g, ["geo_id", "year"], "full").join(r, ["geo_id", "year"], "full")
    return panel.withColumn("gdp_per_capita", trunc_to_long(
        safe_div(F.col("gdp_value") * F.lit(1_000_000.0), F.col("total_population"))))


def county_gdp_per_capita_top10(gdp: DataFrame, profile: DataFrame, geo_dim: DataFrame,
                                top: int = 10) -> DataFrame:
    """Per state, the counties with the highest GDP per resident in their
    latest year with both GDP and population (a top-k report)."""
    counties = geo_dim.where(F.col("geo_level") == "county").select(
        "geo_id", "geo_fips", F.col("parent_geo_id").alias("state_geo_id"))
    g = gdp.select(F.col("geofips").alias("geo_fips"), "timeperiod", "datavalue")
    p = profile.select("geo_id", "timeperiod", "total_population")
    both = counties.join(g, "geo_fips").join(p, ["geo_id", "timeperiod"])
    latest = both.groupBy("state_geo_id", "geo_id").agg(
        F.max_by(F.struct("timeperiod", "datavalue", "total_population"), F.col("timeperiod")).alias("_v"))
    per_capita = latest.select(
        "state_geo_id", "geo_id", F.col("_v.timeperiod").alias("year"),
        trunc_to_long(safe_div(F.col("_v.datavalue") * F.lit(1_000_000.0),
                               F.col("_v.total_population"))).alias("gdp_per_capita"),
    ).where(F.col("gdp_per_capita").isNotNull())
    w = Window.partitionBy("state_geo_id").orderBy(F.col("gdp_per_capita").desc(), F.col("geo_id"))
    ranked = per_capita.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("state_geo_id", "rank", "geo_id", "year", "gdp_per_capita")


def tract_income_at_rpp(profile: DataFrame, rpp: DataFrame) -> DataFrame:
    """Tract median income scaled by its state's price parity of the same year."""
    tracts = profile.where(F.col("geo_id") >= TRACT_MIN_ID).select(
        "geo_id", "timeperiod", "median_household_income",
        (F.expr(f"geo_id div {STATE_OF_TRACT_DIV}") * F.lit(1000)).alias("_fips"))
    r = rpp.select(F.col("geofips").alias("_fips"), "timeperiod", F.col("datavalue").alias("rpp_value"))
    joined = tracts.join(r, ["_fips", "timeperiod"])
    return joined.select(
        "geo_id", "timeperiod", "median_household_income", "rpp_value",
        trunc_to_long(F.col("median_household_income").cast("double") * F.col("rpp_value") / F.lit(100.0))
        .alias("income_at_rpp"))


def approx_income_quantiles_by_state(profile: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of tract median incomes per state and year
    (placeholder negatives left out)."""
    tracts = profile.where((F.col("geo_id") >= TRACT_MIN_ID) & (F.col("median_household_income") >= 0))
    q = tracts.groupBy(F.expr(f"geo_id div {STATE_OF_TRACT_DIV}").alias("state_geo_id"), "timeperiod").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("median_household_income", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("state_geo_id", "timeperiod", "n",
                    *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("q25", "q50", "q75"))])


def year_over_year(df: DataFrame, key: str) -> DataFrame:
    """Each row with the row of the same key one year earlier, when it exists."""
    w = Window.partitionBy(key).orderBy("timeperiod")
    cols = [c for c in df.columns if c not in (key, "timeperiod")]
    lagged = df.select(key, "timeperiod", *cols, F.lag("timeperiod").over(w).alias("_prev_year"),
                       *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols])
    return lagged.where(F.col("_prev_year") == F.col("timeperiod") - 1).drop("_prev_year")


def gdp_year_over_year(gdp: DataFrame) -> DataFrame:
    """Growth of stored GDP over the previous year, per place."""
    yoy = year_over_year(gdp.select("geofips", "timeperiod", "datavalue"), "geofips")
    return yoy.select("geofips", "timeperiod", "datavalue", F.col("prev_datavalue").alias("prev_value"),
                      (safe_div(F.col("datavalue"), F.col("prev_datavalue")) - F.lit(1.0)).alias("growth"))


def profile_year_over_year(profile: DataFrame) -> DataFrame:
    """Population change and employment-rate change over the previous stored year."""
    base = profile.select("geo_id", "timeperiod", F.col("total_population").cast("long").alias("pop"),
                          (safe_div(F.col("civ_employed"), F.col("civ_labor_force_total")) * F.lit(100.0))
                          .alias("rate"))
    yoy = year_over_year(base, "geo_id")
    return yoy.select("geo_id", "timeperiod", (F.col("pop") - F.col("prev_pop")).alias("population_change"),
                      (F.col("rate") - F.col("prev_rate")).alias("rate_change"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the operators above.

_STRIP = "regexp_replace({0}, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g')"

GEO_DIM_INTEGRITY_SQL = f"""
SELECT geo_id, geo_fips, problem FROM (
  SELECT g.geo_id, g.geo_fips,
    CASE WHEN count(*) OVER (PARTITION BY g.geo_id) > 1 THEN 'dup_geo_id'
         WHEN count(*) OVER (PARTITION BY g.geo_fips) > 1 THEN 'dup_geo_fips'
         WHEN g.parent_geo_id IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM geo_dim s WHERE s.geo_id = g.parent_geo_id AND s.geo_level = 'state') THEN 'orphan'
         WHEN g.geo_level = 'county' AND g.parent_geo_id IS NULL THEN 'county_no_parent'
         WHEN g.geo_name <> {_STRIP.format('g.geo_name')} THEN 'name_whitespace' END AS problem
  FROM geo_dim g)
WHERE problem IS NOT NULL
"""

GEO_ANCESTRY_CLOSURE_SQL = """
WITH RECURSIVE walk(geo_id, ancestor_id, depth, path) AS (
  SELECT geo_id, parent_geo_id, 1, [geo_id, parent_geo_id] FROM geo_dim
  WHERE parent_geo_id IS NOT NULL AND parent_geo_id <> geo_id
  UNION ALL
  SELECT w.geo_id, g.parent_geo_id, w.depth + 1, list_append(w.path, g.parent_geo_id)
  FROM walk w JOIN geo_dim g ON g.geo_id = w.ancestor_id
  WHERE g.parent_geo_id IS NOT NULL AND NOT list_contains(w.path, g.parent_geo_id))
SELECT geo_id, ancestor_id, CAST(depth AS INT) AS depth FROM walk
"""

UNMATCHED_FACT_KEYS_SQL = """
SELECT 'survey' AS source, v201014b AS key_value, count(*) AS rows FROM survey_responses
WHERE v201014b IS NULL OR v201014b NOT IN (SELECT geo_id FROM geo_dim) GROUP BY v201014b
UNION ALL
SELECT 'profile', geo_id, count(*) FROM profile_store WHERE geo_id NOT IN (SELECT geo_id FROM geo_dim) GROUP BY geo_id
UNION ALL
SELECT 'gdp', geofips, count(*) FROM gdp_store WHERE geofips NOT IN (SELECT geo_fips FROM geo_dim) GROUP BY geofips
UNION ALL
SELECT 'rpp', geofips, count(*) FROM rpp_store WHERE geofips NOT IN (SELECT geo_fips FROM geo_dim) GROUP BY geofips
"""

SOURCE_YEAR_COVERAGE_SQL = """
WITH p AS (SELECT geo_id AS k, list_sort(list(DISTINCT timeperiod)) AS years FROM profile_store GROUP BY 1),
g AS (SELECT geofips AS k, list_sort(list(DISTINCT timeperiod)) AS years FROM gdp_store GROUP BY 1),
r AS (SELECT geofips AS k, list_sort(list(DISTINCT timeperiod)) AS years FROM rpp_store GROUP BY 1),
u AS (
  SELECT d.geo_id, 'profile' AS source, coalesce(p.years, []::INT[]) AS years FROM geo_dim d LEFT JOIN p ON p.k = d.geo_id
  UNION ALL
  SELECT d.geo_id, 'gdp', coalesce(g.years, []::INT[]) FROM geo_dim d LEFT JOIN g ON g.k = d.geo_fips
  UNION ALL
  SELECT d.geo_id, 'rpp', coalesce(r.years, []::INT[]) FROM geo_dim d LEFT JOIN r ON r.k = d.geo_fips)
SELECT geo_id, source, years, list_max(years) AS latest FROM u
"""

PROFILE_ROLLUP_TO_COUNTY_SQL = """
SELECT geo_id // 1000000 AS county_geo_id, timeperiod, count(*) AS tracts,
       sum(civ_labor_force_total)::BIGINT AS civ_labor_force_total, sum(armed_forces)::BIGINT AS armed_forces,
       sum(civ_employed)::BIGINT AS civ_employed, sum(total_population)::BIGINT AS total_population,
       sum(over16_population)::BIGINT AS over16_population,
       (geo_id // 1000000) IN (SELECT geo_id FROM geo_dim) AS in_dim
FROM profile_store WHERE geo_id >= 1000000000 GROUP BY 1, 2
"""

PROFILE_ROLLUP_TO_STATE_SQL = """
WITH c AS (
  SELECT d.parent_geo_id AS geo_id, p.timeperiod, count(*) AS counties, sum(p.total_population)::BIGINT AS county_population
  FROM profile_store p JOIN geo_dim d ON d.geo_id = p.geo_id AND d.geo_level = 'county'
  GROUP BY 1, 2)
SELECT c.geo_id, c.timeperiod, c.counties, c.county_population, s.total_population::BIGINT AS state_population,
       s.total_population::BIGINT - c.county_population AS gap
FROM c LEFT JOIN profile_store s ON s.geo_id = c.geo_id AND s.timeperiod = c.timeperiod
"""

GDP_SHARE_OF_STATE_SQL = """
SELECT g.geofips, g.timeperiod, d.parent_geo_id AS state_geo_id,
       CASE WHEN sum(g.datavalue) OVER w <> 0 THEN g.datavalue / sum(g.datavalue) OVER w END AS share
FROM gdp_store g JOIN geo_dim d ON d.geo_fips = g.geofips AND d.geo_level = 'county'
WINDOW w AS (PARTITION BY d.parent_geo_id, g.timeperiod)
"""

GDP_COUNTY_STATE_CONSISTENCY_SQL = """
WITH c AS (
  SELECT d.parent_geo_id AS geo_id, g.timeperiod, sum(g.datavalue) AS county_sum, count(*) AS counties
  FROM gdp_store g JOIN geo_dim d ON d.geo_fips = g.geofips AND d.geo_level = 'county' GROUP BY 1, 2),
s AS (
  SELECT d.geo_id, g.timeperiod, g.datavalue AS state_value
  FROM gdp_store g JOIN geo_dim d ON d.geo_fips = g.geofips AND d.geo_level = 'state')
SELECT s.geo_id, s.timeperiod, s.state_value, c.county_sum, c.counties,
       CASE WHEN s.state_value <> 0 THEN c.county_sum / s.state_value END AS ratio
FROM s JOIN c USING (geo_id, timeperiod)
"""

METRIC_TIME_SERIES_PANEL_SQL = """
WITH keys AS (
  SELECT d.geo_id, p.timeperiod AS year FROM geo_dim d JOIN profile_store p ON p.geo_id = d.geo_id
  UNION SELECT d.geo_id, g.timeperiod FROM geo_dim d JOIN gdp_store g ON g.geofips = d.geo_fips
  UNION SELECT d.geo_id, r.timeperiod FROM geo_dim d JOIN rpp_store r ON r.geofips = d.geo_fips)
SELECT k.geo_id, k.year, p.total_population, g.datavalue AS gdp_value, r.datavalue AS rpp_value,
       CASE WHEN p.total_population <> 0 THEN CAST(trunc(g.datavalue * 1000000 / p.total_population) AS BIGINT) END
         AS gdp_per_capita
FROM keys k JOIN geo_dim d ON d.geo_id = k.geo_id
LEFT JOIN profile_store p ON p.geo_id = k.geo_id AND p.timeperiod = k.year
LEFT JOIN gdp_store g ON g.geofips = d.geo_fips AND g.timeperiod = k.year
LEFT JOIN rpp_store r ON r.geofips = d.geo_fips AND r.timeperiod = k.year
"""

COUNTY_GDP_PER_CAPITA_TOP10_SQL = """
WITH both_years AS (
  SELECT d.parent_geo_id AS state_geo_id, d.geo_id, g.timeperiod AS year, g.datavalue, p.total_population,
         row_number() OVER (PARTITION BY d.geo_id ORDER BY g.timeperiod DESC) AS newest
  FROM geo_dim d JOIN gdp_store g ON g.geofips = d.geo_fips
  JOIN profile_store p ON p.geo_id = d.geo_id AND p.timeperiod = g.timeperiod
  WHERE d.geo_level = 'county'),
pc AS (
  SELECT state_geo_id, geo_id, year, CAST(trunc(datavalue * 1000000 / total_population) AS BIGINT) AS gdp_per_capita
  FROM both_years WHERE newest = 1 AND total_population <> 0)
SELECT state_geo_id, CAST(rank AS INT) AS rank, geo_id, year, gdp_per_capita FROM (
  SELECT *, row_number() OVER (PARTITION BY state_geo_id ORDER BY gdp_per_capita DESC, geo_id) AS rank FROM pc)
WHERE rank <= 10
"""

TRACT_INCOME_AT_RPP_SQL = """
SELECT p.geo_id, p.timeperiod, p.median_household_income, r.datavalue AS rpp_value,
       CAST(trunc(p.median_household_income * r.datavalue / 100) AS BIGINT) AS income_at_rpp
FROM profile_store p JOIN rpp_store r ON r.geofips = (p.geo_id // 1000000000) * 1000 AND r.timeperiod = p.timeperiod
WHERE p.geo_id >= 1000000000
"""

GDP_YEAR_OVER_YEAR_SQL = """
SELECT c.geofips, c.timeperiod, c.datavalue, p.datavalue AS prev_value,
       CASE WHEN p.datavalue <> 0 THEN c.datavalue / p.datavalue - 1 END AS growth
FROM gdp_store c JOIN gdp_store p ON p.geofips = c.geofips AND p.timeperiod = c.timeperiod - 1
"""

PROFILE_YEAR_OVER_YEAR_SQL = """
SELECT c.geo_id, c.timeperiod, c.total_population::BIGINT - p.total_population::BIGINT AS population_change,
       (CASE WHEN c.civ_labor_force_total <> 0 THEN c.civ_employed / c.civ_labor_force_total * 100 END)
     - (CASE WHEN p.civ_labor_force_total <> 0 THEN p.civ_employed / p.civ_labor_force_total * 100 END) AS rate_change
FROM profile_store c JOIN profile_store p ON p.geo_id = c.geo_id AND p.timeperiod = c.timeperiod - 1
"""
