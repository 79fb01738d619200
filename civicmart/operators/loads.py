"""Loading only the payloads that no earlier load has taken.

Each staged table has a ledger beside it: one row per payload loaded, with the run that took it.
A load picks the payloads missing from the ledger, stages them, and only then writes its ledger
rows, all in one commit. A load that stops half way is therefore simply repeated: staging
adds no key and no reject twice. A payload that lands late, whatever its fetch time, is
taken by the next load.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.instants import instant, utc
from civicmart.operators.joins import BROADCAST_ROW_LIMIT
from civicmart.sinks.store import TableStore

#: ``segment`` is the newest part of the staged table once the load had stored its rows.
LEDGER_SCHEMA = "payload_id long, run_as_of timestamp, load_id string, segment long, rows_added long, rejected long"


def ledger_name(table: str) -> str:
    return f"{table}_loaded"


def load_new_payloads(store: TableStore, table: str, payloads: DataFrame, run_as_of: dt.datetime,
                      stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stage the payloads fetched by ``run_as_of`` that ``table`` has not loaded; return the staged table.

    ``stage`` adds the rows of the payloads it is given to ``table``, and its rejects to the
    quarantine table beside it, without storing anything twice. Only the ids of payloads
    already loaded are read, never their bodies.
    """
    spark, ledger = store.spark, ledger_name(table)
    due = payloads.where(F.col("fetched_at") <= instant(run_as_of))
    ids, last = due.select("payload_id"), 0
    first_load = not store.exists(ledger)
    if not first_load:
        loaded = store.read(ledger)
        last = loaded.agg(F.max("segment")).first()[0] or 0
        ids = ids.join(loaded.select("payload_id"), "payload_id", "left_anti")
    ids = ids.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count = ids.count()
        if first_load:
            new = due
        else:
            new = due.join(F.broadcast(ids) if count <= BROADCAST_ROW_LIMIT else ids, "payload_id", "left_semi")
        if not count and not first_load:
            return store.read(table)
        staged = stage(new)
        rejected = store.read(f"{table}_quarantine").join(ids, "payload_id", "left_semi").count()
        entries = ids.select("payload_id", F.lit(utc(run_as_of)).cast("timestamp").alias("run_as_of"), F.lit(uuid.uuid4().hex).alias("load_id"),
                             F.lit(store.newest_segment(table)).cast("long").alias("segment"),
                             F.lit(store.rows_appended(table, after=last)).cast("long").alias("rows_added"), F.lit(rejected).cast("long").alias("rejected"))
        if first_load:
            store.create_if_absent(ledger, spark.createDataFrame([], LEDGER_SCHEMA).schema, entries)
        else:
            store.append(ledger, entries)
        return staged
    finally:
        ids.unpersist()


def load_report(store: TableStore, tables: dict[str, str], run_times: list[dt.datetime]) -> DataFrame:
    """What each run added: payloads taken, keys newly stored and records rejected.

    ``tables`` names the staged table of each source. Every run has a row for each source,
    with zeros where it found nothing new.
    """
    spark = store.spark
    loads = None
    for source, table in tables.items():
        entries = store.read(ledger_name(table)).withColumn("source", F.lit(source))
        loads = entries if loads is None else loads.unionByName(entries)
    per_load = loads.groupBy("run_as_of", "source", "load_id").agg(F.count("*").alias("payloads"), F.max("rows_added").alias("rows_added"), F.max("rejected").alias("rejected"))
    per_run = per_load.groupBy("run_as_of", "source").agg(*[F.sum(c).alias(c) for c in ("payloads", "rows_added", "rejected")])
    runs = spark.createDataFrame([(utc(t), source) for t in run_times for source in tables], "run_as_of timestamp, source string")
    return runs.join(per_run, ["run_as_of", "source"], "left").na.fill(0, ["payloads", "rows_added", "rejected"])
