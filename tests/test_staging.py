"""Keyed writes: create-if-absent, append-new-keys, strict appends and reruns."""

import datetime as dt
import json
import os

import pytest

from civicmart.operators.staging import BatchRejected, append_unique, stage_indicator_series, stage_profile
from civicmart.schemas import INDICATOR_KEY, INDICATOR_STORE_SCHEMA, PROFILE_STORE_SCHEMA
from civicmart.sinks.store import TableStore

from tests.test_sources import IND_SCHEMA, PROF_SCHEMA, HEADER, envelope, rec

T1 = dt.datetime(2024, 3, 28, 0, 5)
T2 = dt.datetime(2024, 6, 28, 0, 5)


def stored_row(spark, fips=1000, year=2023, value=1.0):
    return spark.createDataFrame([("G-1", fips, "Alder", year, 1, "Millions", 6.0, value, T1)],
                                 INDICATOR_STORE_SCHEMA)


def payloads(spark, rows):
    return spark.createDataFrame(rows, IND_SCHEMA)


def test_create_if_absent_leaves_existing_table(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.create_if_absent("t", INDICATOR_STORE_SCHEMA, stored_row(spark))
    assert not store.create_if_absent("t", INDICATOR_STORE_SCHEMA)
    assert store.read("t").count() == 1


def test_new_keys_first_fetch_wins_and_stored_rows_are_kept(spark, scratch):
    store = TableStore(spark, scratch)
    pl = payloads(spark, [
        (2, "gdp", 1, "state", "STATE", 2023, T2, 200, envelope([rec("01000", "9.0"), rec("02000", "7.0")])),
        (1, "gdp", 1, "state", "STATE", 2023, T1, 200, envelope([rec("02000", "5.0"), rec("02000", "6.0")])),
        (3, "gdp", 2, "state", "STATE", 2023, T1, 200, envelope([rec("04000", "1.0")])),
    ])
    staged = stage_indicator_series(store, "gdp", pl, "gdp", initial=stored_row(spark))
    got = {(r.geofips, r.timeperiod): (r.datavalue, r.dblast_update, r.quarter) for r in staged.collect()}
    assert got == {(1000, 2023): (1.0, T1, 1), (2000, 2023): (5.0, T1, 1)}
    # Running again adds nothing.
    again = stage_indicator_series(store, "gdp", pl, "gdp")
    assert sorted(again.collect()) == sorted(staged.collect())


def test_invalid_records_are_quarantined_once(spark, scratch):
    store = TableStore(spark, scratch)
    pl = payloads(spark, [(1, "gdp", 1, "state", "STATE", 2023, T1, 200,
                           envelope([rec("01000", "(NA)"), rec("02000", "1,234.5")]))])
    staged = stage_indicator_series(store, "gdp", pl, "gdp")
    stage_indicator_series(store, "gdp", pl, "gdp")
    assert [(r.geofips, r.datavalue) for r in staged.collect()] == [(2000, 1234.5)]
    q = store.read("gdp_quarantine").collect()
    assert [(r.payload_id, r.pos, r.reason) for r in q] == [(1, 0, "datavalue_text")]


def test_as_of_ignores_later_fetches(spark, scratch):
    store = TableStore(spark, scratch)
    pl = payloads(spark, [(1, "gdp", 1, "state", "STATE", 2023, T2, 200, envelope([rec()]))])
    staged = stage_indicator_series(store, "gdp", pl, "gdp", as_of=T1)
    assert staged.count() == 0


@pytest.mark.parametrize("rows,rule", [
    ([(None, 2023)], "null key"),
    ([(3000, 2023), (3000, 2023)], "key repeated in batch"),
    ([(1000, 2023)], "key already stored"),
])
def test_strict_append_refuses_whole_batch(spark, scratch, rows, rule):
    store = TableStore(spark, scratch)
    store.create_if_absent("gdp", INDICATOR_STORE_SCHEMA, stored_row(spark))
    batch = spark.createDataFrame([("G-1", f, "X", y, 1, "Millions", 6.0, 2.0, T2) for f, y in rows]
                                  + [("G-1", 9000, "Y", 2023, 1, "Millions", 6.0, 2.0, T2)],
                                  INDICATOR_STORE_SCHEMA)
    with pytest.raises(BatchRejected) as err:
        append_unique(store, "gdp", batch, INDICATOR_KEY, INDICATOR_STORE_SCHEMA)
    assert err.value.rule == rule
    assert store.read("gdp").count() == 1


def test_strict_append_accepts_clean_batch(spark, scratch):
    store = TableStore(spark, scratch)
    store.create_if_absent("gdp", INDICATOR_STORE_SCHEMA, stored_row(spark))
    batch = stored_row(spark, fips=2000)
    append_unique(store, "gdp", batch, INDICATOR_KEY, INDICATOR_STORE_SCHEMA)
    assert store.read("gdp").count() == 2


def test_replace_is_invisible_until_committed(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("final", stored_row(spark))
    # A segment folder without Spark's commit marker (a stopped writer) is ignored.
    os.makedirs(os.path.join(scratch, "final", "seg-00000009-base"))
    assert store.read("final").count() == 1
    store.replace("final", stored_row(spark, fips=2000).union(stored_row(spark, fips=3000)))
    assert store.read("final").count() == 2


def test_profile_staging_keeps_first_row_per_key(spark, scratch):
    store = TableStore(spark, scratch)
    body1 = json.dumps([HEADER, ["A", "10", "0", "9", "100", "20", "15", "01", "001"],
                        ["A again", "11", "0", "9", "100", "20", "15", "01", "001"]])
    body2 = json.dumps([HEADER, ["A later", "12", "0", "9", "100", "20", "15", "01", "001"]])
    pl = spark.createDataFrame([(1, "acs1", "county", "01", 2023, T1, 200, body1),
                                (2, "acs1", "county", "01", 2023, T2, 200, body2)], PROF_SCHEMA)
    staged = stage_profile(store, "profile", pl)
    rows = staged.collect()
    assert [(r.geo_id, r.timeperiod, r.geoname, r.civ_labor_force_total) for r in rows] == [(1001, 2023, "A", 10)]
    assert stage_profile(store, "profile", pl).count() == 1
    assert staged.schema == PROFILE_STORE_SCHEMA or [f.name for f in staged.schema] == \
        [f.name for f in PROFILE_STORE_SCHEMA]


def test_materialize_rebuilds_from_sql(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", stored_row(spark).union(stored_row(spark, fips=2000)))
    store.read("t").createOrReplaceTempView("t_view")
    out = store.materialize("t", "SELECT * FROM t_view WHERE geofips = 2000")
    assert [r.geofips for r in out.collect()] == [2000]


def test_compact_keeps_rows_and_leaves_one_live_segment(spark, scratch):
    store = TableStore(spark, scratch)
    store.create_if_absent("t", INDICATOR_STORE_SCHEMA, stored_row(spark))
    for fips in (2000, 3000, 4000):
        store.append("t", stored_row(spark, fips=fips))
    before = sorted(store.read("t").collect())
    assert len(store.live_paths("t")) == 4
    store.compact("t", files=1)
    assert len(store.live_paths("t")) == 1
    assert sorted(store.read("t").collect()) == before


def test_replace_takes_new_rows_and_schema(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", stored_row(spark))
    out = store.replace("t", spark.createDataFrame([("x", 1)], "label string, n int"))
    assert out.columns == ["label", "n"] and [tuple(r) for r in out.collect()] == [("x", 1)]


def test_missing_survey_column_fails_before_writing(spark, scratch):
    from civicmart.operators.survey import project_survey_items
    store = TableStore(spark, scratch)
    survey = spark.createDataFrame([(1, 0)], "v200001 long, v200005 long")
    with pytest.raises(ValueError, match="v201014b"):
        store.replace("raw_survey", project_survey_items(survey))
    assert not store.exists("raw_survey")


@pytest.mark.parametrize("fetched,quarter", [(dt.datetime(2024, 3, 31, 23, 0), 1),
                                             (dt.datetime(2024, 4, 1, 0, 30), 2),
                                             (dt.datetime(2024, 12, 28, 0, 5), 4)])
def test_load_quarter_follows_the_fetch_time(spark, scratch, fetched, quarter):
    store = TableStore(spark, scratch)
    pl = payloads(spark, [(1, "gdp", 1, "state", "STATE", 2023, fetched, 200, envelope([rec()]))])
    staged = stage_indicator_series(store, "gdp", pl, "gdp").first()
    assert (staged.quarter, staged.dblast_update) == (quarter, fetched)


def test_stopped_replace_keeps_previous_table_and_its_appends(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", stored_row(spark))
    # a replace that stopped before Spark committed it leaves a folder without _SUCCESS
    os.makedirs(os.path.join(scratch, "t", "seg-00000002-base"))
    store.append("t", stored_row(spark, fips=2000))
    assert sorted(r.geofips for r in store.read("t").collect()) == [1000, 2000]
