"""Analyses over the final mart: ranks, correlations, response context, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.text import value_text, with_missing_as_text
from civicmart.operators.joins import join_small_side
from civicmart.operators.survey import eligible_responses

RANKED_METRICS = {"rank_trust_share": "perct_trust_in_gov", "rank_gdp_per_capita": "gdp_per_capita",
                  "rank_employment": "employment_rate", "rank_income_at_rpp": "median_household_income_at_rpp"}
CORRELATED_METRICS = ["gdp_per_capita", "employment_rate", "gdp_per_capita_at_rpp",
                      "median_household_income_at_rpp"]


def state_rows(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("geo_level") == "state")


def state_metric_ranks(mart: DataFrame) -> DataFrame:
    """Dense rank (1 = highest) of each state on four metrics; null for a null value.

    The ranked set is the state rows of the mart, one per state of the
    dimension, so the un-partitioned window sorts a bounded handful of rows.
    """
    states = state_rows(mart)
    ranks = [F.when(F.col(m).isNotNull(), F.dense_rank().over(Window.orderBy(F.col(m).desc_nulls_last())))
             .cast("int").alias(name) for name, m in RANKED_METRICS.items()]
    return states.select("geo_id", *ranks)


def trust_economy_correlation(mart: DataFrame) -> DataFrame:
    """Pearson correlation across states of the trust share with each metric."""
    states = state_rows(mart)
    long = states.select("perct_trust_in_gov", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in CORRELATED_METRICS])).alias("_m")).select(
        F.col("_m.metric").alias("metric"), F.col("perct_trust_in_gov").cast("double").alias("x"),
        F.col("_m.value").alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"), F.corr("x", "y").alias("_r"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0) & ~F.isnan(F.col("_r"))
    metrics = long.sparkSession.createDataFrame([(m,) for m in CORRELATED_METRICS], "metric string")
    return metrics.join(stats, "metric", "left").select(
        "metric", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(ok, F.col("_r")).alias("pearson_r"))


def responses_with_state_context(survey: DataFrame, mart: DataFrame) -> DataFrame:
    """Each eligible response with its state's economic metrics from the mart.

    The mart holds one row per dimension row; it is counted and broadcast
    when small, so the responses of a state holding a large share of the
    rows are joined where they are read, without a shuffle.
    """
    resp = eligible_responses(survey).select("v200001", "res_state", "trust_in_gov")
    ctx = mart.select(F.col("geo_id").alias("res_state"), "employment_rate",
                      "gdp_per_capita_at_rpp", "median_household_income_at_rpp")
    return join_small_side(resp, ctx, ["res_state"])


def export_with_na(final: DataFrame) -> DataFrame:
    """The final table as text, nulls written as NA."""
    return with_missing_as_text(final)


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: type, rows, nulls, distinct values, and min and max as export text.

    All columns are profiled in one aggregate pass; the one-row result is
    then turned into one row per column.
    """
    fields = table.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
                 F.count_distinct(c).alias(f"{f.name}__distinct"),
                 F.min(c).alias(f"{f.name}__min"), F.max(c).alias(f"{f.name}__max")]
    wide = table.agg(*aggs)
    texts = wide.select("_rows", *[F.col(f"{f.name}__{k}") for f in fields for k in ("nulls", "distinct")],
                        *[value_text(f"{f.name}__{k}", f.dataType) for f in fields for k in ("min", "max")])
    rows = F.explode(F.array(*[F.struct(
        F.lit(i).alias("position"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
        F.col(f"{f.name}__nulls").alias("nulls"), F.col(f"{f.name}__distinct").alias("distinct_values"),
        F.col(f"{f.name}__min").alias("min_value"), F.col(f"{f.name}__max").alias("max_value"))
        for i, f in enumerate(fields, start=1)]))
    return texts.select(F.col("_rows").alias("rows"), rows.alias("_c")).select(
        "_c.position", "_c.column", "_c.type", "rows", "_c.nulls", "_c.distinct_values", "_c.min_value",
        "_c.max_value")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the mart built as of the default run time.


def _mart() -> str:
    from civicmart.plans.mart import BUILD_TRUST_MART_SQL
    return f"({BUILD_TRUST_MART_SQL})"


STATE_METRIC_RANKS_SQL = "SELECT geo_id, " + ", ".join(
    f"CAST(CASE WHEN {m} IS NOT NULL THEN dense_rank() OVER (ORDER BY {m} DESC NULLS LAST) END AS INT) AS {name}"
    for name, m in RANKED_METRICS.items()) + f" FROM {_mart()} WHERE geo_level = 'state'"

TRUST_ECONOMY_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS metric, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(perct_trust_in_gov) > 0 AND var_pop({m}::DOUBLE) > 0
            THEN corr(perct_trust_in_gov, {m}::DOUBLE) END AS pearson_r
FROM {_mart()} WHERE geo_level = 'state' AND perct_trust_in_gov IS NOT NULL AND {m} IS NOT NULL"""
    for m in CORRELATED_METRICS)

RESPONSES_WITH_STATE_CONTEXT_SQL = f"""
SELECT s.v200001, s.v201014b AS res_state, s.v201233 AS trust_in_gov,
       m.employment_rate, m.gdp_per_capita_at_rpp, m.median_household_income_at_rpp
FROM survey_responses s JOIN {_mart()} m ON m.geo_id = s.v201014b
WHERE s.v200005 = 0 AND s.v201650 IN (-9, -5, 4, 5) AND s.v201233 IN (1, 2, 3, 4, 5)
"""

MAP_LAYER_SQL = f"""
SELECT geo_id, geo_name, geo_level, avg_trust_in_gov, perct_trust_in_gov, total_population, gdp_per_capita, employment_rate, gdp_at_rpp, gdp_per_capita_at_rpp,
       median_household_income_at_rpp, CASE WHEN isfinite(centroid_lat) AND isfinite(centroid_lon) THEN centroid_lon END AS longitude,
       CASE WHEN isfinite(centroid_lat) AND isfinite(centroid_lon) THEN centroid_lat END AS latitude
FROM {_mart()}
"""
