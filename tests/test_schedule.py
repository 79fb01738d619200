"""The schedule: retries after transient failures, no retry without data, notifications."""

import datetime as dt

from civicmart.plans.history import quarterly_run_times
from civicmart.plans.mart import NoVintageError
from civicmart.plans.schedule import run_schedule, runs_of_year


def test_run_times_follow_the_quarterly_rule():
    assert runs_of_year(2024) == [dt.datetime(2024, m, 28, 23, 59, 59) for m in (3, 6, 9, 12)]
    assert len(quarterly_run_times(2021, 2024)) == 16


def test_transient_failures_are_retried_and_missing_data_is_not(spark):
    final = spark.createDataFrame([(1, 2020, 2021, 2022)],
                                  "geo_id long, acs_timeperiod int, gdp_timeperiod int, rpp_timeperiod int")
    calls, events = [], []

    def flaky_build(store, sources, as_of):
        calls.append(as_of)
        if as_of.month == 3 and calls.count(as_of) == 1:
            raise ConnectionError("made-up transient failure")
        if as_of.month == 6:
            raise NoVintageError("gdp: no staged year")
        return final

    log = run_schedule(spark, None, None, runs_of_year(2024), retry_delay_s=0.0,
                       notify=events.append, build=flaky_build).collect()
    by_month = {r.run_as_of.month: r for r in log}
    assert (by_month[3].status, by_month[3].attempts, by_month[3].gdp_timeperiod) == ("completed", 2, 2021)
    assert (by_month[6].status, by_month[6].attempts) == ("failed", 1)
    assert [e["status"] for e in events] == ["completed", "failed", "completed", "completed"]


def test_persistent_failure_stops_after_the_retry_budget(spark):
    def broken_build(store, sources, as_of):
        raise ConnectionError("made-up outage")

    log = run_schedule(spark, None, None, runs_of_year(2024)[:1], retries=2, retry_delay_s=0.0,
                       notify=lambda e: None, build=broken_build).collect()
    assert (log[0].status, log[0].attempts) == ("failed", 3) and "made-up outage" in log[0].error
