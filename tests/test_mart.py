"""The whole job: reruns change nothing, and a source without a year fails it."""

import datetime as dt

import pytest

from civicmart.config import new_run_dir
from civicmart.plans import mart
from civicmart.sinks.store import TableStore
from civicmart.sources.tables import Sources

from tests.support import data_dir


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_second_run_changes_nothing(spark):
    sources = Sources.from_dir(spark, data_dir("sf0.001"))
    store = TableStore(spark, new_run_dir(spark, "test-rerun"))
    first = snapshot(mart.build_trust_mart(store, sources))
    staged_first = {k: snapshot(v) for k, v in mart.staged_tables(store).items()}
    second = snapshot(mart.build_trust_mart(store, sources))
    staged_second = {k: snapshot(v) for k, v in mart.staged_tables(store).items()}
    assert first == second
    assert staged_first == staged_second
    gdp = mart.staged_tables(store)["gdp"]
    assert gdp.groupBy("geofips", "timeperiod").count().where("count > 1").count() == 0


def test_each_geography_once(spark):
    sources = Sources.from_dir(spark, data_dir("sf0.001"))
    store = TableStore(spark, new_run_dir(spark, "test-once"))
    final = mart.build_trust_mart(store, sources)
    assert final.count() == sources.geo_dim.count()
    assert final.select("geo_id").distinct().count() == final.count()


def test_run_without_any_year_fails(spark):
    sources = Sources.from_dir(spark, data_dir("sf0.001"))
    store = TableStore(spark, new_run_dir(spark, "test-no-year"))
    with pytest.raises(mart.NoVintageError):
        mart.build_trust_mart(store, sources, as_of=dt.datetime(2014, 6, 28, 23, 59, 59))


def staged_years(spark, years):
    return spark.createDataFrame([(y,) for y in years], "timeperiod int")


def test_newest_year_in_window(spark):
    as_of = dt.datetime(2024, 12, 31, 23, 59, 59)
    staged = {"gdp": staged_years(spark, [2020, 2022, 2024])}
    assert mart.newest_staged_years(staged, as_of) == {"gdp": 2022}
    assert mart.newest_staged_years(staged, as_of, first_lag=0) == {"gdp": 2024}


def test_year_outside_window_fails(spark):
    as_of = dt.datetime(2024, 12, 31, 23, 59, 59)
    with pytest.raises(mart.NoVintageError, match="2018 and 2023"):
        mart.newest_staged_years({"gdp": staged_years(spark, [2017])}, as_of)


def test_history_without_complete_runs_is_empty_with_full_schema(spark):
    from civicmart.plans.history import mart_history
    sources = Sources.from_dir(spark, data_dir("sf0.001"))
    early = [dt.datetime(2012, 3, 28, 23, 59, 59)]
    empty = mart_history(spark, sources, early)
    full = mart_history(spark, sources, [dt.datetime(2024, 3, 28, 23, 59, 59)])
    assert empty.count() == 0 and empty.columns == full.columns and full.count() > 0
