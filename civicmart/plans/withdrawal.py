"""Undoing fetches that turned out wrong.

A withdrawal takes the rows that bad payloads supplied out of the staged tables, puts in what
staging would have taken from the other payloads, clears the quarantine tables and rebuilds the
mart. Afterwards all of these equal a build that never saw the bad payloads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.config import reliable_checkpoint
from civicmart.functions.instants import utc
from civicmart.operators.indicators import FETCH_ORDER, first_version_per_key, series_records, typed_records
from civicmart.operators.joins import BROADCAST_ROW_LIMIT, semi_join_checked
from civicmart.operators.loads import ledger_name
from civicmart.operators.profile import ROW_ORDER, split_profile_rows, typed_profile_rows
from civicmart.parallel import run_concurrently
from civicmart.plans.mart import DEFAULT_AS_OF, GDP_TABLE, PROFILE_TABLE, RPP_TABLE, SUMMARY_TABLE, combine_staged, staged_tables
from civicmart.schemas import INDICATOR_KEY, INDICATOR_STORE_SCHEMA, PROFILE_KEY, PROFILE_STORE_SCHEMA
from civicmart.sinks.store import TableStore
from civicmart.sources.payloads import flatten_profile_matrices
from civicmart.sources.tables import Sources

WITHDRAWN_SCHEMA = "payload_id long"
#: Loads in the order in which they stored their rows.
LOAD_ORDER = ["run_as_of", "segment"]


def withdraw_from(store: TableStore, table: str, records: DataFrame, initial: DataFrame, bad: DataFrame, keys: list[str], order: list[str], schema) -> DataFrame:
    """Take the payloads in ``bad`` (``payload_id``) out of a staged table.

    ``records`` are the typed records of all payloads and ``initial`` the rows that the table
    started with, which never change. Returns one row per key that a bad payload had
    supplied: the key, ``old`` (the row it held) and ``new`` (the row it holds now, or null).

    The payloads are noted as withdrawn last, so a stopped withdrawal is repeated. They also enter
    the table's ledger: no later load takes them, not even those that had not been loaded.
    """
    ledger, withdrawn, columns = ledger_name(table), f"{table}_withdrawn", [f.name for f in schema.fields]
    store.create_if_absent(withdrawn, store.spark.createDataFrame([], WITHDRAWN_SCHEMA).schema)
    gone = store.read(withdrawn)
    bad = reliable_checkpoint(bad.select("payload_id").distinct().join(gone, "payload_id", "left_anti"))
    loaded = store.read(ledger).select("payload_id", *LOAD_ORDER).join(gone, "payload_id", "left_anti").join(bad.withColumn("bad", F.lit(True)), "payload_id", "left")
    supplied = records.join(loaded, "payload_id")
    touched = supplied.where("bad").select(*keys).distinct().join(initial.select(*keys), keys, "left_anti")
    supplied = reliable_checkpoint(semi_join_checked(supplied, touched, keys))

    def first(rows: DataFrame, name: str) -> DataFrame:
        """What staging takes for each key: the earliest load wins, and within it the earliest fetch."""
        picked = first_version_per_key(rows, keys, [*LOAD_ORDER, *order], [*columns, "bad"])
        return picked.select(*keys, F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).alias(name), "bad")

    changed = reliable_checkpoint(first(supplied, "old").where("bad").drop("bad").join(first(supplied.where("bad IS NULL"), "new").drop("bad"), keys, "left"))
    out = changed.select(*keys)
    out = F.broadcast(out) if changed.count() <= BROADCAST_ROW_LIMIT else out
    kept = store.read(table, schema).join(out, keys, "left_anti").select(*columns)
    store.replace(table, kept.unionByName(changed.where("new IS NOT NULL").select("new.*")))
    rejects = store.read(f"{table}_quarantine")
    store.replace(f"{table}_quarantine", rejects.join(bad, "payload_id", "left_anti").select(*rejects.columns))
    unseen = bad.join(store.read(ledger), "payload_id", "left_anti")
    store.append(ledger, unseen.select("payload_id", F.lit(utc(dt.datetime.now(dt.timezone.utc))).alias("run_as_of"), F.lit("withdrawn").alias("load_id"),
                                       F.lit(store.newest_segment(table)).cast("long").alias("segment"), F.lit(0).cast("long").alias("rows_added"), F.lit(0).cast("long").alias("rejected")))
    store.append(withdrawn, bad)
    return changed


def withdraw_payloads(store: TableStore, sources: Sources, bad_indicators: DataFrame, bad_profiles: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Withdraw payloads, given by ``payload_id``, from everything that ``build_trust_mart`` stored.

    Returns one row per staged key that a bad payload had supplied, with the value and the load
    time before and after; both are null where no other payload has the key.
    """
    def report(source: str, changed: DataFrame, place: str, value: str) -> DataFrame:
        return changed.select(F.lit(source).alias("source"), F.col(place).alias("place_id"), "timeperiod", F.col("old.dblast_update").alias("loaded_at"), F.col("new.dblast_update").alias("reloaded_at"),
                              F.col(f"old.{value}").cast("double").alias("old_value"), F.col(f"new.{value}").cast("double").alias("new_value"))

    def series(name: str, table: str, initial: DataFrame) -> DataFrame:
        ours = bad_indicators.join(sources.indicator_payloads.where((F.col("series") == name) & (F.col("line_code") == 1)).select("payload_id"), "payload_id", "left_semi")
        records = typed_records(series_records(sources.indicator_payloads, name))
        return report(name, withdraw_from(store, table, records, initial, ours, INDICATOR_KEY, FETCH_ORDER, INDICATOR_STORE_SCHEMA), "geofips", "datavalue")

    def profile() -> DataFrame:
        rows, _ = split_profile_rows(typed_profile_rows(flatten_profile_matrices(sources.profile_payloads)))
        return report("profile", withdraw_from(store, PROFILE_TABLE, rows, sources.profile_store, bad_profiles, PROFILE_KEY, ROW_ORDER, PROFILE_STORE_SCHEMA), "geo_id", "total_population")

    found = run_concurrently({"gdp": lambda: series("gdp", GDP_TABLE, sources.gdp_store), "rpp": lambda: series("rpp", RPP_TABLE, sources.rpp_store), "profile": profile})
    combine_staged(store, sources, staged_tables(store), store.read(SUMMARY_TABLE), as_of)
    return found["gdp"].unionByName(found["rpp"]).unionByName(found["profile"])


def fetched_on(payloads: DataFrame, days: list[dt.date]) -> DataFrame:
    """Ids of the payloads fetched on one of these days, in UTC."""
    starts = [dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) for day in days]
    on_a_day = F.lit(False)
    for start in starts:
        on_a_day |= (F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(start + dt.timedelta(days=1)))
    return payloads.where(on_a_day).select("payload_id")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): staging with and without the payloads of some days.


def withdrawal_sql(days: list[dt.date]) -> str:
    from civicmart.operators.staging import staged_profile_sql, staged_series_sql

    cutoff = f"TIMESTAMPTZ '{DEFAULT_AS_OF:%Y-%m-%d %H:%M:%S}+00'"
    bad = ", ".join(f"DATE '{day}'" for day in days)
    parts = []
    for source, place, value, when in (("gdp", "geofips", "datavalue", "fetched_at"), ("rpp", "geofips", "datavalue", "fetched_at"), ("profile", "geo_id", "total_population", "dblast_update")):
        good = f"{cutoff} AND CAST(timezone('UTC', {when}) AS DATE) NOT IN ({bad})"
        before, after = (staged_profile_sql(c) if source == "profile" else staged_series_sql(source, f"{source}_store", c) for c in (cutoff, good))
        parts.append(f"""
SELECT '{source}' AS source, b.{place} AS place_id, b.timeperiod, b.dblast_update AS loaded_at, a.dblast_update AS reloaded_at,
       CAST(b.{value} AS DOUBLE) AS old_value, CAST(a.{value} AS DOUBLE) AS new_value
FROM ({before}) b LEFT JOIN ({after}) a ON a.{place} = b.{place} AND a.timeperiod = b.timeperiod
WHERE CAST(timezone('UTC', b.dblast_update) AS DATE) IN ({bad})
  AND NOT EXISTS (SELECT 1 FROM {source}_store s WHERE s.{place} = b.{place} AND s.timeperiod = b.timeperiod)""")
    return "\nUNION ALL\n".join(parts)


#: Days whose fetches are known to be wrong.
BAD_DAYS = [dt.date(2022, 12, 28), dt.date(2024, 12, 28)]
WITHDRAW_BAD_FETCHES_SQL = withdrawal_sql(BAD_DAYS)
