"""Keyed loads into the table store.

``append_new_keys`` is the staging rule: stored rows always win, a new key
takes its first candidate in fetch order, and nothing is written twice, so a
load can be repeated or resumed safely.  ``append_unique`` is the strict
all-or-nothing rule: a batch with a null, repeated or already stored key is
refused before anything is written.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.functions.instants import instant
from civicmart.operators.indicators import (
    FETCH_ORDER, classify_records, first_version_per_key, series_records, typed_records,
)
from civicmart.operators.joins import BROADCAST_ROW_LIMIT
from civicmart.operators.profile import ROW_ORDER, split_profile_rows, typed_profile_rows
from civicmart.parallel import run_concurrently
from civicmart.schemas import INDICATOR_KEY, INDICATOR_STORE_SCHEMA, PROFILE_KEY, PROFILE_STORE_SCHEMA
from civicmart.sinks.store import TableStore
from civicmart.sources.payloads import INDICATOR_RECORDS_CTE, PROFILE_ROWS_CTE, flatten_profile_matrices

INDICATOR_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("series", T.StringType()), T.StructField("geofips", T.StringType()),
    T.StructField("timeperiod", T.StringType()), T.StructField("raw_value", T.StringType()),
    T.StructField("reason", T.StringType()),
])
PROFILE_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("row_num", T.IntegerType()),
    T.StructField("geoname", T.StringType()), T.StructField("reason", T.StringType()),
])


class BatchRejected(ValueError):
    """A strict append found a null, repeated or already stored key."""

    def __init__(self, rule: str, key: dict):
        super().__init__(f"batch refused ({rule}): key {key}")
        self.rule = rule
        self.key = key


def _first_versions(candidates: DataFrame, keys: list[str], order: list[str],
                    schema: T.StructType) -> DataFrame:
    cols = [f.name for f in schema.fields]
    return first_version_per_key(candidates, keys, order, cols + [c for c in order if c not in cols])


def _unstored(first: DataFrame, stored: DataFrame, keys: list[str], schema: T.StructType,
              rows: int) -> DataFrame:
    """Rows of ``first`` (``rows`` of them) whose key the store lacks.

    When ``first`` is small its keys are broadcast to pick the matching
    stored keys where the store is read, so a large store is never shuffled
    for a small load, and the anti join then meets only those keys.
    """
    batch_keys = first.select(*keys)
    if rows <= BROADCAST_ROW_LIMIT:
        batch_keys = F.broadcast(batch_keys)
    hits = stored.select(*keys).join(batch_keys, keys, "left_semi")
    fresh = first.join(hits, keys, "left_anti")
    return fresh.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def new_keyed_rows(candidates: DataFrame, stored: DataFrame, keys: list[str],
                   order: list[str], schema: T.StructType) -> DataFrame:
    """First candidate per key, for keys the stored table does not hold."""
    first = _first_versions(candidates, keys, order, schema)
    return _unstored(first, stored, keys, schema, first.count())


def append_new_keys(store: TableStore, name: str, candidates: DataFrame, keys: list[str],
                    order: list[str] | None, schema: T.StructType) -> int:
    """Append the new-key rows of ``candidates`` to table ``name`` (which must exist).

    With ``order``, each key's first candidate in that order is taken; with
    none, the candidates' keys are already unique.  The candidates are kept
    for the count and the join, then released; a load without candidates
    writes nothing.  Returns the number of candidates considered.
    """
    first = candidates if order is None else _first_versions(candidates, keys, order, schema)
    first = first.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = first.count()
        if rows:
            store.append(name, _unstored(first, store.read(name, schema), keys, schema, rows))
        return rows
    finally:
        first.unpersist()


def append_unique(store: TableStore, name: str, batch: DataFrame, keys: list[str],
                  schema: T.StructType) -> None:
    """Append ``batch`` all or nothing; raise BatchRejected naming one offending key."""
    batch = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        incomplete = reduce(or_, [F.col(k).isNull() for k in keys])
        null_key = batch.where(incomplete).select(*keys).limit(1).collect()
        if null_key:
            raise BatchRejected("null key", null_key[0].asDict())
        repeated = batch.groupBy(*keys).count().where(F.col("count") > 1).select(*keys).limit(1).collect()
        if repeated:
            raise BatchRejected("key repeated in batch", repeated[0].asDict())
        stored = batch.select(*keys).join(store.read(name, schema).select(*keys), keys, "left_semi") \
            .limit(1).collect()
        if stored:
            raise BatchRejected("key already stored", stored[0].asDict())
        store.append(name, batch)
    finally:
        batch.unpersist()


def stage_indicator_series(store: TableStore, name: str, payloads: DataFrame, series: str,
                           initial: DataFrame | None = None, as_of=None,
                           line_code: int = 1) -> DataFrame:
    """Stage one economic series: create the table if absent, quarantine invalid
    records and append only keys not stored yet.  Returns the staged table."""
    store.create_if_absent(name, INDICATOR_STORE_SCHEMA, initial)
    store.create_if_absent(f"{name}_quarantine", INDICATOR_QUARANTINE_SCHEMA)
    records = classify_records(series_records(payloads, series, line_code, as_of)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = records.where(F.col("reason").isNotNull()).select(
            "payload_id", "pos", "series", "geofips", "timeperiod",
            F.col("datavalue").alias("raw_value"), "reason")
        typed = typed_records(records.drop("reason"))
        run_concurrently({
            "quarantine": lambda: append_new_keys(store, f"{name}_quarantine", bad, ["payload_id", "pos"],
                                                  None, INDICATOR_QUARANTINE_SCHEMA),
            "staged": lambda: append_new_keys(store, name, typed, INDICATOR_KEY, FETCH_ORDER,
                                              INDICATOR_STORE_SCHEMA),
        })
    finally:
        records.unpersist()
    return store.read(name, INDICATOR_STORE_SCHEMA)


def stage_profile(store: TableStore, name: str, payloads: DataFrame,
                  initial: DataFrame | None = None, as_of=None) -> DataFrame:
    """Stage profile rows: create the table if absent, quarantine rows with bad
    cells and append only new (geo_id, timeperiod) keys.  Returns the table."""
    store.create_if_absent(name, PROFILE_STORE_SCHEMA, initial)
    store.create_if_absent(f"{name}_quarantine", PROFILE_QUARANTINE_SCHEMA)
    typed = typed_profile_rows(flatten_profile_matrices(_up_to(payloads, as_of))) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, bad = split_profile_rows(typed)
        run_concurrently({
            "quarantine": lambda: append_new_keys(store, f"{name}_quarantine", bad, ["payload_id", "row_num"],
                                                  None, PROFILE_QUARANTINE_SCHEMA),
            "staged": lambda: append_new_keys(store, name, valid, PROFILE_KEY, ROW_ORDER, PROFILE_STORE_SCHEMA),
        })
    finally:
        typed.unpersist()
    return store.read(name, PROFILE_STORE_SCHEMA)


def _up_to(payloads: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        return payloads
    return payloads.where(F.col("fetched_at") <= instant(as_of))


def quarantine_summary(indicator_payloads: DataFrame, profile_payloads: DataFrame) -> DataFrame:
    """Records the staging rules reject, per source and reason, with the
    number of payloads they come from (indicator lines 1 only, as staged)."""
    ind = classify_records(series_records(indicator_payloads, "gdp")
                           .unionByName(series_records(indicator_payloads, "rpp"))) \
        .where(F.col("reason").isNotNull()).select(F.col("series").alias("source"), "reason", "payload_id")
    prof = typed_profile_rows(flatten_profile_matrices(profile_payloads)) \
        .where(F.col("reason").isNotNull()).select(F.lit("profile").alias("source"), "reason", "payload_id")
    return ind.unionByName(prof).groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("payload_id").alias("payloads"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): staged tables after one load over the stored rows.

_STORE_COLUMNS = "code, geofips, geoname, timeperiod, quarter, cl_unit, unit_mult, datavalue, dblast_update"


def staged_series_sql(series: str, store: str, as_of: str = "") -> str:
    """Staged table of one series; ``as_of`` is an optional SQL timestamp literal."""
    cutoff = f" AND fetched_at <= {as_of}" if as_of else ""
    return f"""
WITH {INDICATOR_RECORDS_CTE},
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY geofips, timeperiod
                                              ORDER BY fetched_at, payload_id, pos) AS rn
                 FROM indicator_typed WHERE series = '{series}' AND line_code = 1{cutoff})
  WHERE rn = 1)
SELECT {_STORE_COLUMNS} FROM {store}
UNION ALL
SELECT {_STORE_COLUMNS} FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM {store} s WHERE s.geofips = f.geofips AND s.timeperiod = f.timeperiod)
"""


STAGE_GDP_INDICATORS_SQL = staged_series_sql("gdp", "gdp_store")
STAGE_RPP_INDICATORS_SQL = staged_series_sql("rpp", "rpp_store")

PROFILE_TYPED_CTE = PROFILE_ROWS_CTE + """,
profile_checked AS (
  SELECT *,
    CASE WHEN NOT (coalesce(regexp_full_match(labor, '-?[0-9]+'), false)
                   AND coalesce(regexp_full_match(armed, '-?[0-9]+'), false)
                   AND coalesce(regexp_full_match(employed, '-?[0-9]+'), false)
                   AND coalesce(regexp_full_match(income, '-?[0-9]+'), false)
                   AND coalesce(regexp_full_match(population, '-?[0-9]+'), false)
                   AND coalesce(regexp_full_match(over16, '-?[0-9]+'), false))
              OR (list_contains(header, 'state') AND NOT coalesce(regexp_full_match(state, '-?[0-9]+'), false))
              OR (list_contains(header, 'county') AND NOT coalesce(regexp_full_match(county, '-?[0-9]+'), false))
              OR (list_contains(header, 'tract') AND NOT coalesce(regexp_full_match(tract, '-?[0-9]+'), false))
         THEN 'bad_cell' END AS reason
  FROM profile_rows),
profile_typed AS (
  SELECT payload_id, row_num, fetched_at, name AS geoname,
         TRY_CAST(labor AS INT) AS civ_labor_force_total, TRY_CAST(armed AS INT) AS armed_forces,
         TRY_CAST(employed AS INT) AS civ_employed, TRY_CAST(income AS INT) AS median_household_income,
         TRY_CAST(population AS INT) AS total_population, TRY_CAST(over16 AS INT) AS over16_population,
         TRY_CAST(coalesce(state, '') || coalesce(county, '') || coalesce(tract, '') AS BIGINT) AS geo_id,
         CAST(request_year AS INT) AS timeperiod, fetched_at AS dblast_update
  FROM profile_checked WHERE reason IS NULL)
"""

_PROFILE_COLUMNS = ("geoname, civ_labor_force_total, armed_forces, civ_employed, median_household_income, "
                    "total_population, over16_population, geo_id, timeperiod, dblast_update")

def staged_profile_sql(as_of: str = "") -> str:
    """Staged profile table; ``as_of`` is an optional SQL timestamp literal."""
    cutoff = f" AND dblast_update <= {as_of}" if as_of else ""
    return f"""
WITH {PROFILE_TYPED_CTE},
valid AS (
  SELECT * FROM profile_typed
  WHERE civ_labor_force_total IS NOT NULL AND armed_forces IS NOT NULL AND civ_employed IS NOT NULL
    AND median_household_income IS NOT NULL AND total_population IS NOT NULL
    AND over16_population IS NOT NULL AND geo_id IS NOT NULL{cutoff}),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY geo_id, timeperiod
                                              ORDER BY dblast_update, payload_id, row_num) AS rn FROM valid)
  WHERE rn = 1)
SELECT {_PROFILE_COLUMNS} FROM profile_store
UNION ALL
SELECT {_PROFILE_COLUMNS} FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM profile_store s WHERE s.geo_id = f.geo_id AND s.timeperiod = f.timeperiod)
"""


STAGE_PROFILE_STATS_SQL = staged_profile_sql()

APPEND_UNIQUE_INDICATOR_BATCH_SQL = f"""
WITH {INDICATOR_RECORDS_CTE},
batch AS (
  SELECT {_STORE_COLUMNS} FROM indicator_typed
  WHERE series = 'gdp' AND line_code = 1 AND CAST(timezone('UTC', fetched_at) AS DATE) = DATE '2024-12-28'),
refused AS (
  SELECT EXISTS (SELECT 1 FROM batch WHERE geofips IS NULL OR timeperiod IS NULL)
      OR EXISTS (SELECT 1 FROM batch GROUP BY geofips, timeperiod HAVING count(*) > 1)
      OR EXISTS (SELECT 1 FROM batch b JOIN gdp_store s USING (geofips, timeperiod)) AS r)
SELECT {_STORE_COLUMNS} FROM gdp_store
UNION ALL
SELECT {_STORE_COLUMNS} FROM batch WHERE NOT (SELECT r FROM refused)
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH {PROFILE_TYPED_CTE},
{INDICATOR_RECORDS_CTE.strip()},
ind AS (SELECT series AS source, reason, payload_id FROM indicator_checked
        WHERE series IN ('gdp', 'rpp') AND line_code = 1 AND reason IS NOT NULL),
prof AS (
  SELECT 'profile' AS source,
         CASE WHEN reason IS NOT NULL THEN reason
              WHEN TRY_CAST(labor AS INT) IS NULL OR TRY_CAST(armed AS INT) IS NULL
                OR TRY_CAST(employed AS INT) IS NULL OR TRY_CAST(income AS INT) IS NULL
                OR TRY_CAST(population AS INT) IS NULL OR TRY_CAST(over16 AS INT) IS NULL
                OR TRY_CAST(coalesce(state, '') || coalesce(county, '') || coalesce(tract, '') AS BIGINT) IS NULL
              THEN 'out_of_range' END AS reason, payload_id
  FROM profile_checked)
SELECT source, reason, count(*) AS records, count(DISTINCT payload_id) AS payloads
FROM (SELECT * FROM ind UNION ALL SELECT * FROM prof WHERE reason IS NOT NULL)
GROUP BY source, reason
"""
