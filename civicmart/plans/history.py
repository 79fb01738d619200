"""The mart as every scheduled run would have built it, in one distributed pass.

Rather than running the job once per run time, each staged row is tagged
with the first run that can see it: stored rows are always visible, and a
new key's row (its earliest valid fetch) appears at the first run whose
cut-off is at or after that fetch.  A source's year at a run is then the
newest year in the run's window with a visible row.  Rows and run choices
meet on equi-joins, so the work grows with the staged rows, not with
rows times runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.config import reliable_checkpoint, shared_dir
from civicmart.functions.instants import instant
from civicmart.operators.combine import combine_star, derive_metrics
from civicmart.operators.indicators import FETCH_ORDER, first_version_per_key, series_records, typed_records
from civicmart.operators.profile import ROW_ORDER, profile_candidates
from civicmart.operators.survey import survey_state_summary
from civicmart.parallel import run_concurrently
from civicmart.plans.mart import ATTEMPTS, FIRST_LAG
from civicmart.schemas import INDICATOR_KEY, INDICATOR_STORE_SCHEMA, PROFILE_KEY, PROFILE_STORE_SCHEMA
from civicmart.sources.tables import Sources

HISTORY_COLUMNS = ["acs_timeperiod", "gdp_timeperiod", "rpp_timeperiod", "gdp_per_capita",
                   "employment_rate", "gdp_per_capita_at_rpp", "median_household_income_at_rpp"]


def quarterly_run_times(first_year: int, last_year: int, months=(3, 6, 9, 12), day: int = 28,
                        at: dt.time = dt.time(23, 59, 59)) -> list[dt.datetime]:
    """Run cut-offs of the quarterly schedule (the 28th of Mar, Jun, Sep and Dec)."""
    return [dt.datetime.combine(dt.date(y, m, day), at)
            for y in range(first_year, last_year + 1) for m in months]


def _first_visible_run(ts: Column, run_times: list[dt.datetime]) -> Column:
    """Index of the first run whose cut-off is at or after ``ts`` (len(runs) if none)."""
    cutoffs = F.array(*[instant(t) for t in run_times])
    return F.size(F.filter(cutoffs, lambda c: c < ts))


def _visible_staged(stored: DataFrame, candidates: DataFrame, keys: list[str], order: list[str],
                    schema, run_times) -> DataFrame:
    cols = [f.name for f in schema.fields]
    first = first_version_per_key(candidates, keys, order, cols + [c for c in order if c not in cols])
    fresh = first.join(stored.select(*keys), keys, "left_anti") \
        .select(*cols, _first_visible_run(F.col("dblast_update"), run_times).alias("_first_run"))
    old = stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                        F.lit(0).alias("_first_run"))
    return old.unionByName(fresh.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                                        "_first_run"))


def _chosen_years(spark: SparkSession, staged: DataFrame, run_times, first_lag: int, attempts: int) -> DataFrame:
    """(run_idx, year): the newest visible year in each run's window."""
    n = len(run_times)
    his = F.array(*[F.lit(t.year - first_lag) for t in run_times])
    per_year = staged.groupBy("timeperiod").agg(F.min("_first_run").alias("_from"))
    runs = per_year.where(F.col("_from") < n).select(
        "timeperiod", F.explode(F.sequence(F.col("_from"), F.lit(n - 1))).alias("run_idx"))
    hi = F.element_at(his, F.col("run_idx") + 1)
    in_window = (F.col("timeperiod") <= hi) & (F.col("timeperiod") > hi - attempts)
    return runs.where(in_window).groupBy("run_idx").agg(F.max("timeperiod").alias("year"))


def _facts_per_run(staged: DataFrame, chosen: DataFrame) -> DataFrame:
    # chosen holds at most one row per run: a bounded, broadcast-safe side.
    joined = staged.join(F.broadcast(chosen), staged["timeperiod"] == chosen["year"])
    return joined.where(F.col("_first_run") <= F.col("run_idx")).drop("year", "_first_run")


def mart_history(spark: SparkSession, sources: Sources, run_times: list[dt.datetime],
                 first_lag: int = FIRST_LAG, attempts: int = ATTEMPTS) -> DataFrame:
    """One row per (run_as_of, geo_id): the final mart as each run would build it.

    A run for which some source has no year in its window has no rows.
    """
    run_times = sorted(run_times)
    shared_dir(spark)  # checkpoints below go to the session's shared folder
    payloads = sources.indicator_payloads
    gdp = _visible_staged(sources.gdp_store, typed_records(series_records(payloads, "gdp")),
                          INDICATOR_KEY, FETCH_ORDER, INDICATOR_STORE_SCHEMA, run_times)
    rpp = _visible_staged(sources.rpp_store, typed_records(series_records(payloads, "rpp")),
                          INDICATOR_KEY, FETCH_ORDER, INDICATOR_STORE_SCHEMA, run_times)
    valid_profile, _ = profile_candidates(sources.profile_payloads)
    profile = _visible_staged(sources.profile_store, valid_profile, PROFILE_KEY, ROW_ORDER,
                              PROFILE_STORE_SCHEMA, run_times)
    # Each staged view feeds both the year choice and the facts: write it once
    # to the shared checkpoint folder, which also cuts the parse lineage.
    views = run_concurrently({name: (lambda df=df: reliable_checkpoint(df))
                              for name, df in (("gdp", gdp), ("rpp", rpp), ("profile", profile))})
    gdp, rpp, profile = views["gdp"], views["rpp"], views["profile"]
    chosen = {name: _chosen_years(spark, df, run_times, first_lag, attempts)
              for name, df in (("gdp", gdp), ("rpp", rpp), ("profile", profile))}
    # Runs where every source has a year; at most len(run_times) small rows.
    ok = chosen["gdp"].select("run_idx").join(chosen["rpp"].select("run_idx"), "run_idx") \
        .join(chosen["profile"].select("run_idx"), "run_idx")
    ok_runs = sorted(r["run_idx"] for r in ok.collect())
    # With no complete run the list is empty and the same plan yields no rows.
    run_ids = F.array(*[F.lit(i) for i in ok_runs]).cast("array<int>")
    dim = sources.geo_dim.withColumn("run_idx", F.explode(run_ids))
    summary = survey_state_summary(sources.survey_responses).withColumn("run_idx", F.explode(run_ids))
    combined = combine_star(
        dim, summary,
        _facts_per_run(profile, chosen["profile"]),
        _facts_per_run(gdp, chosen["gdp"]),
        _facts_per_run(rpp, chosen["rpp"]),
        extra_keys=["run_idx"],
    )
    cutoffs = F.array(*[instant(t) for t in run_times])
    final = derive_metrics(combined).withColumn("run_as_of", F.element_at(cutoffs, F.col("run_idx") + 1))
    return final.select("run_as_of", *[c for c in final.columns if c not in ("run_as_of",)])


def mart_change_between_runs(history: DataFrame, columns: list[str] = HISTORY_COLUMNS) -> DataFrame:
    """Per run after the first and geography: the compared columns that changed."""
    w = Window.partitionBy("geo_id").orderBy("run_as_of")
    prev = history.select("run_as_of", "geo_id", *columns,
                          F.lag("run_as_of").over(w).alias("_prev_run"),
                          *[F.lag(c).over(w).alias(f"_prev_{c}") for c in columns])
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c))
                                 for c in columns]), lambda x: x.isNotNull())
    return prev.where(F.col("_prev_run").isNotNull()).select(
        "run_as_of", "geo_id", changed.alias("changed")).where(F.size("changed") > 0)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the job run once per quarterly cut-off, stacked.


def history_sql(run_times: list[dt.datetime]) -> str:
    from civicmart.plans.mart import mart_sql
    cols = ", ".join(HISTORY_COLUMNS)
    parts = [f"SELECT TIMESTAMPTZ '{t:%Y-%m-%d %H:%M:%S}+00' AS run_as_of, geo_id, {cols} FROM ({mart_sql(t)})"
             for t in sorted(run_times)]
    return "\nUNION ALL\n".join(parts)


def change_sql(history: str) -> str:
    cols = HISTORY_COLUMNS
    changed = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in cols)
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in cols)
    return f"""
SELECT run_as_of, geo_id, list_filter([{changed}], lambda x: x IS NOT NULL) AS changed
FROM (SELECT *, lag(run_as_of) OVER w AS prev_run, {lags} FROM ({history})
      WINDOW w AS (PARTITION BY geo_id ORDER BY run_as_of))
WHERE prev_run IS NOT NULL AND len(list_filter([{changed}], lambda x: x IS NOT NULL)) > 0
"""


MART_HISTORY_BY_RUN_SQL = history_sql(quarterly_run_times(2021, 2024))
MART_CHANGE_BETWEEN_RUNS_SQL = change_sql(MART_HISTORY_BY_RUN_SQL)
