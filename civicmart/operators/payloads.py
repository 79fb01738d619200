"""Payload-level views: slices, fetch outcomes, repeated records and the
newest available data year.  All per-payload work is row-local (array
functions over the parsed body), so it needs no shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.functions.instants import instant, utc
from civicmart.sources.payloads import (INDICATOR_RECORDS_CTE, PROFILE_ROWS_CTE, flatten_profile_matrices, parse_indicator_envelope,
                                        parse_profile_matrix, profile_body_state)


def select_indicator_slice(payloads: DataFrame, series: str, table_code: str, line_code: int,
                           geo_level: str, first_year: int, last_year: int) -> DataFrame:
    """Payload rows of one series, table, line, level and year range (exact match)."""
    return payloads.where(
        (F.col("series") == series) & (F.col("table_code") == table_code)
        & (F.col("line_code") == line_code) & (F.col("geo_level") == geo_level)
        & F.col("request_year").between(first_year, last_year))


def select_profile_variables(payloads: DataFrame, dataset: str, table_code: str, geo_level: str,
                             first_year: int, last_year: int, variables: list[str]) -> DataFrame:
    """Chosen variables of one profile dataset, level and year range, a row per place and variable.

    A variable is found by its name in each body's header; one that a header lacks gives no row there.
    """
    chosen = payloads.where((F.col("dataset") == dataset) & (F.col("table_code") == table_code)
                            & (F.col("geo_level") == geo_level) & F.col("request_year").between(first_year, last_year))
    names = F.array_intersect("header", F.array(*map(F.lit, variables)))
    rows = flatten_profile_matrices(chosen, keep_cells=True)
    return rows.select("payload_id", "row_num", F.explode(names).alias("variable"), "request_year", "fetched_at", "header", "cells").select(
        "payload_id", "row_num", "variable", "request_year", "fetched_at",
        F.try_element_at("cells", F.array_position("header", F.col("variable")).cast("int")).alias("value"))


def payload_fetch_audit(indicator_payloads: DataFrame, profile_payloads: DataFrame) -> DataFrame:
    """Per source, series, level and requested year: fetches with data, without
    data, failed, and the number of records received."""
    ind = parse_indicator_envelope(indicator_payloads).select(
        F.lit("indicator").alias("source"), "series", "geo_level", "request_year", "http_status",
        "body_state", F.size("records").alias("_n"))
    prof = profile_body_state(profile_payloads).select(
        F.lit("profile").alias("source"), F.col("dataset").alias("series"), "geo_level", "request_year",
        "http_status", "body_state", (F.size("matrix") - 1).alias("_n"))
    both = ind.unionByName(prof)
    status = F.col("http_status")
    with_data = (status == 200) & (F.col("body_state") == "data")
    no_data = (status == 404) | ((status == 200) & F.col("body_state").isin("no_data", "empty"))
    return both.groupBy("source", "series", "geo_level", "request_year").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(with_data).alias("with_data"),
        F.count_if(~with_data & no_data).alias("no_data"),
        F.count_if(~with_data & ~no_data).alias("failed"),
        F.coalesce(F.sum(F.when(with_data, F.col("_n").cast("long"))), F.lit(0)).alias("records"),
    )


def payload_duplicate_records(indicator_payloads: DataFrame, profile_payloads: DataFrame) -> DataFrame:
    """Payloads whose body repeats a record, with record and repeat counts.

    Indicator records are compared as sorted field lists (field order
    ignored); profile rows as arrays of cells.
    """
    def canonical(record):
        fields = F.array_sort(F.map_entries(F.from_json(record, "map<string,string>")))
        return F.struct(fields, F.when(~F.startswith(F.ltrim(record), F.lit("{")), record))  # what is no object compares by its text

    canon = F.transform("records", canonical)
    ind = parse_indicator_envelope(indicator_payloads.select("payload_id", "body")).select(
        F.lit("indicator").alias("source"), "payload_id",
        F.size("records").alias("records"), F.size(F.array_distinct(canon)).alias("_distinct"))
    rows = F.slice("matrix", 2, F.greatest(F.size("matrix") - 1, F.lit(1)))
    prof = parse_profile_matrix(profile_payloads).select(
        F.lit("profile").alias("source"), "payload_id",
        F.size(rows).alias("records"), F.size(F.array_distinct(rows)).alias("_distinct"))
    both = ind.unionByName(prof).where(F.col("records") > 0)
    return both.select("source", "payload_id", F.col("records").cast("long"),
                       (F.col("records") - F.col("_distinct")).cast("long").alias("repeats")) \
        .where(F.col("repeats") > 0)


def _chosen_year_per_run(spark: SparkSession, available: DataFrame, run_times: list[dt.datetime],
                         first_lag: int, attempts: int) -> DataFrame:
    """available(year, first_seen) -> one row per run time with the chosen year."""
    run_times = sorted(run_times)
    n = len(run_times)
    cutoffs = F.array(*[instant(t) for t in run_times])
    his = F.array(*[F.lit(t.year - first_lag) for t in run_times])
    from_run = F.size(F.filter(cutoffs, lambda c: c < F.col("first_seen")))
    per_run = available.select("year", from_run.alias("_from")).where(F.col("_from") < n) \
        .select("year", F.explode(F.sequence(F.col("_from"), F.lit(n - 1))).alias("run_idx"))
    hi = F.element_at(his, F.col("run_idx") + 1)
    chosen = per_run.where((F.col("year") <= hi) & (F.col("year") > hi - attempts)) \
        .groupBy("run_idx").agg(F.max("year").cast("int").alias("chosen_year"))
    runs = spark.createDataFrame([(i, utc(t)) for i, t in enumerate(run_times)], "run_idx int, as_of timestamp")
    return runs.join(chosen, "run_idx", "left").select("as_of", "chosen_year")


def latest_vintage_indicator(spark: SparkSession, payloads: DataFrame, series: str,
                             run_times: list[dt.datetime], line_code: int = 1, geo_level: str = "state",
                             first_lag: int = 1, attempts: int = 6) -> DataFrame:
    """Per run time, the newest year within the window whose payload (fetched by
    then) carries a non-empty Data array; null if none."""
    chosen = payloads.where((F.col("series") == series) & (F.col("line_code") == line_code)
                            & (F.col("geo_level") == geo_level))
    parsed = parse_indicator_envelope(chosen).where(F.col("body_state") == "data")
    available = parsed.groupBy(F.col("request_year").alias("year")).agg(F.min("fetched_at").alias("first_seen"))
    return _chosen_year_per_run(spark, available, run_times, first_lag, attempts)


def latest_vintage_profile(spark: SparkSession, payloads: DataFrame, run_times: list[dt.datetime],
                           dataset: str = "acs1", geo_level: str = "state",
                           first_lag: int = 1, attempts: int = 6) -> DataFrame:
    """As latest_vintage_indicator, over profile payloads with at least one data row."""
    chosen = payloads.where((F.col("dataset") == dataset) & (F.col("geo_level") == geo_level))
    parsed = profile_body_state(chosen).where(F.col("body_state") == "data")
    available = parsed.groupBy(F.col("request_year").alias("year")).agg(F.min("fetched_at").alias("first_seen"))
    return _chosen_year_per_run(spark, available, run_times, first_lag, attempts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the operators above.

SELECT_INDICATOR_SLICE_SQL = """
SELECT * FROM indicator_payloads
WHERE series = 'rpp' AND table_code = 'RPPX' AND line_code = 1 AND geo_level = 'state'
  AND request_year BETWEEN 2018 AND 2023
"""

PAYLOAD_FETCH_AUDIT_SQL = """
WITH ind AS (
  SELECT 'indicator' AS source, series, geo_level, request_year, http_status,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract(body, '$.BEAAPI.Results.Data') END AS data,
         body IS NOT NULL AND json_valid(body) AS valid
  FROM indicator_payloads),
ind_k AS (
  SELECT source, series, geo_level, request_year,
         CASE WHEN http_status = 200 AND json_type(data) = 'ARRAY' AND json_array_length(data) > 0 THEN 'with_data'
              WHEN http_status = 404 OR (http_status = 200 AND valid) THEN 'no_data' ELSE 'failed' END AS kind,
         CASE WHEN json_type(data) = 'ARRAY' THEN json_array_length(data) ELSE 0 END AS n
  FROM ind),
prof AS (
  SELECT 'profile' AS source, dataset AS series, geo_level, request_year, http_status,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY' THEN body::JSON END AS m
  FROM profile_payloads),
prof_k AS (
  SELECT source, series, geo_level, request_year,
         CASE WHEN http_status = 200 AND json_array_length(m) > 1 THEN 'with_data'
              WHEN http_status = 404 OR (http_status = 200 AND m IS NOT NULL) THEN 'no_data' ELSE 'failed' END AS kind,
         CASE WHEN m IS NOT NULL THEN json_array_length(m) - 1 ELSE 0 END AS n
  FROM prof),
k AS (SELECT * FROM ind_k UNION ALL SELECT * FROM prof_k)
SELECT source, series, geo_level, request_year, count(*) AS fetches,
       count(*) FILTER (WHERE kind = 'with_data') AS with_data,
       count(*) FILTER (WHERE kind = 'no_data') AS no_data,
       count(*) FILTER (WHERE kind = 'failed') AS failed,
       coalesce(sum(n) FILTER (WHERE kind = 'with_data'), 0)::BIGINT AS records
FROM k GROUP BY ALL
"""


def _latest_vintage_sql(available: str) -> str:
    return f"""
WITH runs AS (
  SELECT make_timestamptz(y, m, 28, 23, 59, 59, 'UTC') AS as_of
  FROM range(2021, 2025) t(y), (VALUES (3), (6), (9), (12)) q(m)),
available AS ({available})
SELECT r.as_of, CAST(max(a.year) AS INT) AS chosen_year
FROM runs r LEFT JOIN available a
  ON a.first_seen <= r.as_of AND a.year BETWEEN year(timezone('UTC', r.as_of)) - 6 AND year(timezone('UTC', r.as_of)) - 1
GROUP BY r.as_of
"""


def _indicator_available(series: str) -> str:
    return f"""
  SELECT request_year AS year, min(fetched_at) AS first_seen FROM indicator_payloads
  WHERE series = '{series}' AND line_code = 1 AND geo_level = 'state' AND body IS NOT NULL AND json_valid(body)
    AND json_type(json_extract(body, '$.BEAAPI.Results.Data')) = 'ARRAY'
    AND json_array_length(json_extract(body, '$.BEAAPI.Results.Data')) > 0
  GROUP BY request_year"""


LATEST_VINTAGE_GDP_SQL = _latest_vintage_sql(_indicator_available("gdp"))
LATEST_VINTAGE_RPP_SQL = _latest_vintage_sql(_indicator_available("rpp"))
LATEST_VINTAGE_PROFILE_SQL = _latest_vintage_sql("""
  SELECT request_year AS year, min(fetched_at) AS first_seen FROM profile_payloads
  WHERE dataset = 'acs1' AND geo_level = 'state' AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body::JSON) = 'ARRAY' AND json_array_length(body::JSON) > 1
  GROUP BY request_year""")

PAYLOAD_DUPLICATE_RECORDS_SQL = f"""
WITH {INDICATOR_RECORDS_CTE},
recs AS (SELECT payload_id, json_extract(data, '$[' || pos || ']') AS rec FROM indicator_elements),
canon AS (
  SELECT payload_id, list_sort(list_transform(json_keys(rec),
           lambda k: k || '=' || coalesce(json_extract_string(rec, '$."' || k || '"'), '<null>'))) AS c
  FROM recs),
{PROFILE_ROWS_CTE.strip()},
prow AS (SELECT payload_id, json_extract(m, '$[' || row_num || ']')::VARCHAR AS r FROM profile_elements)
SELECT 'indicator' AS source, payload_id, count(*) AS records, count(*) - count(DISTINCT c) AS repeats
FROM canon GROUP BY payload_id HAVING count(*) - count(DISTINCT c) > 0
UNION ALL
SELECT 'profile', payload_id, count(*), count(*) - count(DISTINCT r)
FROM prow GROUP BY payload_id HAVING count(*) - count(DISTINCT r) > 0
"""
