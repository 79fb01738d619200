"""The scheduled job: the whole trust mart four times a year.

Runs are at 00:00 UTC on the 28th of March, June, September and December;
each run uses the data fetched up to the end of its day.  A run that fails
for a transient reason is retried after a delay; a run whose sources have
no year in their window fails at once (retrying cannot create data).
Every run outcome is passed to ``notify`` and recorded in the returned log.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions.instants import utc
from civicmart.plans.history import quarterly_run_times
from civicmart.plans.mart import NoVintageError, refresh_trust_mart
from civicmart.sinks.store import TableStore
from civicmart.sources.tables import Sources

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = ("run_as_of timestamp, status string, attempts int, final_rows bigint, "
                  "acs_timeperiod int, gdp_timeperiod int, rpp_timeperiod int, error string")


def log_notification(event: dict) -> None:
    level = logging.INFO if event["status"] == "completed" else logging.ERROR
    log.log(level, "run %(run_as_of)s %(status)s after %(attempts)d attempt(s)", event)


def run_schedule(spark: SparkSession, store: TableStore, sources: Sources, run_times: list[dt.datetime],
                 retries: int = 5, retry_delay_s: float = 10.0,
                 notify: Callable[[dict], None] = log_notification,
                 build: Callable[..., DataFrame] = refresh_trust_mart) -> DataFrame:
    """Run the job (``build``) at each run time, in order, into one store; return the run log."""
    records = []
    for run_as_of in sorted(run_times):
        attempts, event = 0, None
        while event is None:
            attempts += 1
            try:
                final = build(store, sources, run_as_of)
                stats = final.agg(F.count(F.lit(1)).alias("n"), F.max("acs_timeperiod").alias("a"),
                                  F.max("gdp_timeperiod").alias("g"), F.max("rpp_timeperiod").alias("r")).first()
                event = dict(run_as_of=run_as_of, status="completed", attempts=attempts, final_rows=stats["n"],
                             acs_timeperiod=stats["a"], gdp_timeperiod=stats["g"], rpp_timeperiod=stats["r"],
                             error=None)
            except NoVintageError as err:
                event = dict(run_as_of=run_as_of, status="failed", attempts=attempts, final_rows=None,
                             acs_timeperiod=None, gdp_timeperiod=None, rpp_timeperiod=None, error=str(err))
            except Exception as err:  # transient failures are retried
                if attempts > retries:
                    event = dict(run_as_of=run_as_of, status="failed", attempts=attempts, final_rows=None,
                                 acs_timeperiod=None, gdp_timeperiod=None, rpp_timeperiod=None,
                                 error=f"{type(err).__name__}: {err}")
                else:
                    time.sleep(retry_delay_s)
        notify(event)
        records.append(event)
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in RUN_LOG_SCHEMA.split(", ")) for r in
                                  ({**r, "run_as_of": utc(r["run_as_of"])} for r in records)],
                                 RUN_LOG_SCHEMA)


def runs_of_year(year: int) -> list[dt.datetime]:
    """Data cut-offs of one year's four scheduled runs (end of each run day)."""
    return quarterly_run_times(year, year)
