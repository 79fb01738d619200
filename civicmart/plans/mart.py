"""The trust mart: stage every source, pick each source's year, combine, derive.

``build_trust_mart`` is one run of the job as of a given time; it writes the
staged tables (new keys only), their quarantine tables, the raw survey, the
survey summary, the combined table and the final table into a TableStore.
Every write is idempotent or a replace, so a stopped run is resumed by
running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.operators.combine import combine_star, derive_metrics
from civicmart.operators.loads import load_new_payloads, load_report
from civicmart.operators.staging import stage_indicator_series, stage_profile
from civicmart.operators.survey import project_survey_items, spread_rows, survey_state_summary
from civicmart.parallel import run_concurrently
from civicmart.schemas import INDICATOR_STORE_SCHEMA, PROFILE_STORE_SCHEMA
from civicmart.sinks.store import TableStore
from civicmart.sources.tables import Sources

DEFAULT_AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)
#: Years searched back from the run's year: first_lag .. first_lag + attempts - 1.
FIRST_LAG = 1
ATTEMPTS = 6

GDP_TABLE, RPP_TABLE, PROFILE_TABLE = "gdp_staged", "rpp_staged", "profile_staged"
STAGED_TABLES = {"gdp": GDP_TABLE, "rpp": RPP_TABLE, "profile": PROFILE_TABLE}
RAW_SURVEY_TABLE, SUMMARY_TABLE = "raw_survey", "survey_summary"
COMBINED_TABLE, FINAL_TABLE = "combined", "final"
#: Tables that each run writes anew.
REPLACED_TABLES = (RAW_SURVEY_TABLE, SUMMARY_TABLE, COMBINED_TABLE, FINAL_TABLE)


class NoVintageError(RuntimeError):
    """A source has no data year inside the run's search window."""


def year_window(as_of: dt.datetime, first_lag: int = FIRST_LAG, attempts: int = ATTEMPTS) -> tuple[int, int]:
    """Oldest and newest candidate data year for a run at ``as_of``."""
    return as_of.year - first_lag - attempts + 1, as_of.year - first_lag


def newest_staged_years(staged: dict[str, DataFrame], as_of: dt.datetime, first_lag: int = FIRST_LAG,
                        attempts: int = ATTEMPTS) -> dict[str, int]:
    """Newest year in the window with any staged row, for every source in one
    Spark job; NoVintageError names the sources without one."""
    lo, hi = year_window(as_of, first_lag, attempts)
    probes = [df.where(F.col("timeperiod").between(lo, hi))
              .agg(F.max("timeperiod").alias("y")).select(F.lit(name).alias("source"), "y")
              for name, df in staged.items()]
    union = probes[0]
    for probe in probes[1:]:
        union = union.unionByName(probe)
    years = {r["source"]: r["y"] for r in union.collect()}
    missing = sorted(name for name in staged if years.get(name) is None)
    if missing:
        raise NoVintageError(f"{', '.join(missing)}: no staged year between {lo} and {hi}")
    return {name: int(years[name]) for name in staged}


def stage_sources(store: TableStore, sources: Sources, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Stage GDP, RPP and profile rows of payloads fetched at or before as_of that no earlier run loaded.

    The three loads write different tables and do not depend on each other,
    so they are submitted as concurrent Spark jobs that share the cluster.
    """
    indicators = sources.indicator_payloads.where(F.col("line_code") == 1)

    def series(name: str, table: str, initial: DataFrame):
        return lambda: load_new_payloads(store, table, indicators.where(F.col("series") == name), as_of,
                                         lambda new: stage_indicator_series(store, table, new, name, initial=initial))

    return run_concurrently({
        "gdp": series("gdp", GDP_TABLE, sources.gdp_store),
        "rpp": series("rpp", RPP_TABLE, sources.rpp_store),
        "profile": lambda: load_new_payloads(store, PROFILE_TABLE, sources.profile_payloads, as_of,
                                             lambda new: stage_profile(store, PROFILE_TABLE, new, initial=sources.profile_store)),
    })


def load_by_run(store: TableStore, sources: Sources, run_times: list[dt.datetime]) -> DataFrame:
    """Stage what is new at each run time, oldest first; return what each run added and rejected."""
    for run_as_of in sorted(run_times):
        stage_sources(store, sources, run_as_of)
    return load_report(store, STAGED_TABLES, run_times)


def stage_survey(store: TableStore, sources: Sources) -> DataFrame:
    """Replace the raw survey table and the survey summary; return the summary."""
    store.replace(RAW_SURVEY_TABLE, spread_rows(project_survey_items(sources.survey_responses)))
    return store.replace(SUMMARY_TABLE, survey_state_summary(sources.survey_responses))


def build_trust_mart(store: TableStore, sources: Sources, as_of: dt.datetime = DEFAULT_AS_OF,
                     first_lag: int = FIRST_LAG, attempts: int = ATTEMPTS) -> DataFrame:
    """One run of the job; returns the final table as stored.

    Each source's year is searched from ``first_lag`` years before the run's
    year back over ``attempts`` years; only missing data moves it back.
    """
    done = run_concurrently({"staged": lambda: stage_sources(store, sources, as_of),
                             "summary": lambda: stage_survey(store, sources)})
    return combine_staged(store, sources, done["staged"], done["summary"], as_of, first_lag, attempts)


def combine_staged(store: TableStore, sources: Sources, staged: dict[str, DataFrame], summary: DataFrame, as_of: dt.datetime,
                   first_lag: int = FIRST_LAG, attempts: int = ATTEMPTS) -> DataFrame:
    """Replace the combined and the final table by ones built from what is staged; returns the final one."""
    years = newest_staged_years(staged, as_of, first_lag, attempts)
    picked = {name: staged[name].where(F.col("timeperiod") == years[name]) for name in staged}
    combined = combine_star(sources.geo_dim, summary, picked["profile"], picked["gdp"], picked["rpp"])
    combined = store.replace(COMBINED_TABLE, combined)
    return store.replace(FINAL_TABLE, derive_metrics(combined))


def refresh_trust_mart(store: TableStore, sources: Sources, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One run of the job, after which the tables it replaced are freed."""
    final = build_trust_mart(store, sources, as_of)
    free_replaced_tables(store)
    return final


def free_replaced_tables(store: TableStore) -> int:
    """Free what earlier runs of this store left of the tables that each run writes anew."""
    return sum(store.free_replaced(name) for name in REPLACED_TABLES)


def replaced_tables_report(store: TableStore) -> DataFrame:
    """Rows of each table that runs replace, and how many copies of its data the store holds."""
    return store.spark.createDataFrame([(name, store.read(name).count(), store.copies(name)) for name in REPLACED_TABLES],
                                       "table_name string, rows long, copies long")


def staged_tables(store: TableStore) -> dict[str, DataFrame]:
    return {"gdp": store.read(GDP_TABLE, INDICATOR_STORE_SCHEMA),
            "rpp": store.read(RPP_TABLE, INDICATOR_STORE_SCHEMA),
            "profile": store.read(PROFILE_TABLE, PROFILE_STORE_SCHEMA)}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the whole job as of one run time.


def mart_sql(as_of: dt.datetime = DEFAULT_AS_OF) -> str:
    """The final table built as of ``as_of``; no rows when a source has no year."""
    from civicmart.operators.combine import combined_sql, derived_sql
    from civicmart.operators.staging import staged_profile_sql, staged_series_sql
    from civicmart.operators.survey import SURVEY_STATE_SUMMARY_SQL

    cutoff = f"TIMESTAMPTZ '{as_of:%Y-%m-%d %H:%M:%S}+00'"
    lo, hi = year_window(as_of)
    staged = {"gdp": staged_series_sql("gdp", "gdp_store", cutoff),
              "rpp": staged_series_sql("rpp", "rpp_store", cutoff),
              "profile": staged_profile_sql(cutoff)}
    picked = {name: f"(SELECT * FROM ({sql}) WHERE timeperiod = "
                    f"(SELECT max(timeperiod) FROM ({sql}) WHERE timeperiod BETWEEN {lo} AND {hi}))"
              for name, sql in staged.items()}
    years_exist = " AND ".join(f"EXISTS (SELECT 1 FROM ({sql}) WHERE timeperiod BETWEEN {lo} AND {hi})"
                               for sql in staged.values())
    combined = combined_sql(f"({SURVEY_STATE_SUMMARY_SQL})", picked["profile"], picked["gdp"], picked["rpp"])
    return f"SELECT * FROM ({derived_sql(combined)}) WHERE {years_exist}"


BUILD_TRUST_MART_SQL = mart_sql()


def load_by_run_sql(run_times: list[dt.datetime]) -> str:
    """What each run takes, adds and rejects when it loads only what no earlier one did."""
    from civicmart.operators.staging import PROFILE_TYPED_CTE, staged_profile_sql, staged_series_sql
    from civicmart.sources.payloads import INDICATOR_RECORDS_CTE

    runs = ", ".join(f"(TIMESTAMPTZ '{t:%Y-%m-%d %H:%M:%S}+00')" for t in run_times)
    run_of = "(SELECT min(run_as_of) FROM runs WHERE run_as_of >= {})"
    taken = {s: f"(SELECT fetched_at FROM indicator_payloads WHERE series = '{s}' AND line_code = 1)" for s in ("gdp", "rpp")} | {"profile": "profile_payloads"}
    stored = {"gdp": "gdp_store", "rpp": "rpp_store", "profile": "profile_store"}
    staged = {s: staged_series_sql(s, f"{s}_store") for s in ("gdp", "rpp")} | {"profile": staged_profile_sql()}
    rejects = {s: f"(SELECT fetched_at FROM indicator_checked WHERE series = '{s}' AND line_code = 1 AND reason IS NOT NULL)" for s in ("gdp", "rpp")}
    rejects["profile"] = "(SELECT fetched_at FROM profile_checked WHERE reason IS NOT NULL)"
    parts = []
    for source in STAGED_TABLES:
        counted = {"payloads": f"(SELECT {run_of.format('fetched_at')} AS run FROM {taken[source]})",
                   "rows_added": f"(SELECT {run_of.format('dblast_update')} AS run FROM (SELECT * FROM ({staged[source]}) EXCEPT ALL SELECT * FROM {stored[source]}))",
                   "rejected": f"(SELECT {run_of.format('fetched_at')} AS run FROM {rejects[source]})"}
        parts.append(f"SELECT run_as_of, '{source}' AS source, " + ", ".join(f"(SELECT count(*) FROM {rows} WHERE run = run_as_of) AS {name}" for name, rows in counted.items()) + " FROM runs")
    return f"WITH {PROFILE_TYPED_CTE},\n{INDICATOR_RECORDS_CTE.strip()},\nruns(run_as_of) AS (VALUES {runs})\n" + "\nUNION ALL\n".join(parts)


LOAD_BY_RUN_SQL = load_by_run_sql([dt.datetime(year, month, 28, 23, 59, 59) for year in range(2021, 2025) for month in (3, 6, 9, 12)])
