"""Command line: run one job over a folder of input tables.

    python -m civicmart list
    python -m civicmart run JOB TABLES_DIR [--out FOLDER] [--show N] [--master local[*]]
    python -m civicmart mart TABLES_DIR --store ROOT [--as-of 2024-12-31T23:59:59]
    python -m civicmart schedule TABLES_DIR --store ROOT --year 2024

``run`` writes the result as Parquet to FOLDER (which must not exist) with
--out, otherwise prints the first N rows; jobs that keep state write it under
the session's spark.checkpoint.dir.  ``mart`` runs the whole job once into the
table store at ROOT, where the staged tables persist between runs;
``schedule`` runs one year's four quarterly runs into it and prints the run log.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from civicmart import jobs
from civicmart.config import build_session
from civicmart.plans.mart import DEFAULT_AS_OF, build_trust_mart
from civicmart.plans.schedule import run_schedule, runs_of_year
from civicmart.sinks.store import TableStore
from civicmart.sources.tables import Sources


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and name != "job"
            and getattr(fn, "__module__", "") == jobs.__name__}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="civicmart")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default="local[*]")
    one = sub.add_parser("mart")
    one.add_argument("tables_dir")
    one.add_argument("--store", required=True)
    one.add_argument("--as-of", type=dt.datetime.fromisoformat, default=DEFAULT_AS_OF)
    one.add_argument("--master", default="local[*]")
    sched = sub.add_parser("schedule")
    sched.add_argument("tables_dir")
    sched.add_argument("--store", required=True)
    sched.add_argument("--year", type=int, required=True)
    sched.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.cmd == "list":
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    if args.cmd in ("mart", "schedule"):
        store = TableStore(spark, args.store)
        sources = Sources.from_dir(spark, args.tables_dir)
        if args.cmd == "mart":
            final = build_trust_mart(store, sources, args.as_of)
            print(f"final table: {final.count()} rows in {store.table_dir('final')}")
        else:
            run_schedule(spark, store, sources, runs_of_year(args.year)).show(truncate=False)
        return
    result = found[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
