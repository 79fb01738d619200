"""The command-line runner lists and runs jobs."""

import os

from civicmart.__main__ import available_jobs, main

from tests.support import data_dir


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs()) >= 60
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_run_writes_parquet(spark, scratch):
    out = os.path.join(scratch, "summary")
    main(["run", "survey_state_summary", data_dir("sf0.001"), "--out", out, "--master", "local[2]"])
    assert spark.read.parquet(out).count() > 0


def test_mart_runs_into_a_persistent_store(spark, scratch, capsys):
    store = os.path.join(scratch, "store")
    for _ in range(2):  # a second run over the same store changes nothing
        main(["mart", data_dir("sf0.001"), "--store", store, "--as-of", "2024-12-31T23:59:59",
              "--master", "local[2]"])
    out = capsys.readouterr().out
    assert out.count("final table: 693 rows") == 2
    from civicmart.sinks.store import TableStore
    staged = TableStore(spark, store).read("gdp_staged")
    assert staged.groupBy("geofips", "timeperiod").count().where("count > 1").count() == 0
