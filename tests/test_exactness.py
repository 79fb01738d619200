"""Edge cases that must not lose, merge or shift rows. All inputs are made up for the tests."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.functions.numeric import decimal_text_to_double, integer_text_to, ratio_half_up, trunc_to_long
from civicmart.operators.geo import geo_ancestry_closure
from civicmart.operators.payloads import payload_duplicate_records, payload_fetch_audit, select_profile_variables
from civicmart.operators.staging import BatchRejected, append_unique
from civicmart.operators.survey import row_fingerprint
from civicmart.sinks.store import TableStore
from civicmart.sources.payloads import flatten_indicator_envelopes, flatten_profile_matrices
from civicmart.sources.survey_csv import read_survey_csv

INDICATOR = "payload_id long, series string, line_code int, geo_level string, geo_scope string, request_year int, fetched_at timestamp, http_status int, body string"
PROFILE = "payload_id long, dataset string, table_code string, geo_level string, geo_scope string, request_year int, fetched_at timestamp, http_status int, body string"
WHEN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def indicator(spark, *bodies):
    return spark.createDataFrame([(k, "gdp", 1, "state", "STATE", 2020, WHEN, 200, b) for k, b in enumerate(bodies)], INDICATOR)


def profile(spark, *bodies, status=200):
    return spark.createDataFrame([(k, "acs1", "profile", "state", "*", 2020, WHEN, status, b) for k, b in enumerate(bodies)], PROFILE)


def test_ratio_just_below_a_tie_rounds_down(spark):
    rows = spark.createDataFrame([(335001, 1000003), (20000, 4000001), (1, 8), (3, 0)], "n long, d long")
    got = [r[0] for r in rows.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert [None if x is None else str(x) for x in got] == ["0.33", "0.00", "0.13", None]


def test_numbers_followed_by_a_line_end_are_not_numbers(spark):
    row = spark.createDataFrame([("12\n", "1.5\n")], "i string, d string").select(integer_text_to(F.col("i")), decimal_text_to_double(F.col("d"))).first()
    assert tuple(row) == (None, None)


def test_truncation_reaches_the_long_limits(spark):
    rows = spark.createDataFrame([(9.223372036854774e18,), (-(2.0 ** 63),), (2.0 ** 63,), (float("nan"),)], "v double")
    assert [r[0] for r in rows.select(trunc_to_long(F.col("v"))).collect()] == [9223372036854773760, -(2 ** 63), None, None]


def test_odd_elements_do_not_spoil_a_body(spark):
    wrap = '{"BEAAPI":{"Results":{"Data":%s}}}'
    rows = flatten_indicator_envelopes(indicator(spark, wrap % '[{"Code":"a"},5,null]', wrap.replace('"', "'") % "[{'Code':'b'}]", wrap % '[{"Code":"c"}]' + " trailing"))
    assert [(r.payload_id, r.pos, r.code) for r in rows.orderBy("pos").collect()] == [(0, 0, "a"), (0, 1, None), (0, 2, None)]


def test_profile_bodies_must_be_json(spark):
    assert flatten_profile_matrices(profile(spark, "[['NAME'],['x']]", '[["NAME"],["x"]] trailing', '[["NAME"],["y"]]')).select("payload_id", "name").collect() == [(2, "y")]


def test_valid_json_without_records_is_no_data(spark):
    audit = payload_fetch_audit(indicator(spark, "[1]", "{", '{"BEAAPI":5}'), profile(spark, '{"error":"x"}', "{")).collect()
    assert {(r.source, r.with_data, r.no_data, r.failed) for r in audit} == {("indicator", 0, 2, 1), ("profile", 0, 1, 1)}


def test_repeats_count_whatever_the_status(spark):
    got = payload_duplicate_records(indicator(spark, None), profile(spark, '[["NAME"],["x"],["x"]]', status=404)).collect()
    assert [tuple(r) for r in got] == [("profile", 0, 2, 1)]


def test_profile_variables_follow_the_header(spark):
    got = select_profile_variables(profile(spark, '[["B","A"],["1",null],["2"]]'), "acs1", "profile", "state", 2018, 2023, ["A", "B", "C"])
    assert sorted((r.row_num, r.variable, r.value) for r in got.collect() if r.value) == [(1, "B", "1"), (2, "B", "2")]
    assert got.count() == 4


def test_rows_microseconds_apart_stay_apart(spark):
    rows = spark.createDataFrame([(1, WHEN), (1, WHEN + dt.timedelta(microseconds=5))], "a int, t timestamp")
    assert rows.select(row_fingerprint(rows)).distinct().count() == 2


def test_hierarchies_of_any_depth_are_walked(spark):
    chain = [(k, k + 1 if k < 66 else None) for k in range(67)] + [(100, 101), (101, 100)]
    pairs = geo_ancestry_closure(spark.createDataFrame(chain, "geo_id long, parent_geo_id long")).collect()
    assert sorted(tuple(p) for p in pairs) == sorted([(a, b, b - a) for a in range(67) for b in range(a + 1, 67)] + [(100, 101, 1), (101, 100, 1)])


def test_csv_keeps_long_integers_and_finds_names_in_any_case(spark, scratch):
    with open(os.path.join(scratch, "survey.csv"), "w", encoding="utf-8") as out:
        out.write("V200001,Big\n7,1234567890123456789\n")
    assert tuple(read_survey_csv(spark, scratch).first()) == (7, 1234567890123456789)
    schema = T.StructType([T.StructField("v200001", T.LongType())])
    assert read_survey_csv(spark, scratch, schema).columns == ["v200001"]
    with open(os.path.join(scratch, "survey.csv"), "w", encoding="utf-8") as out:
        out.write("V200001,v200001\n7,8\n")
    with pytest.raises(ValueError):
        read_survey_csv(spark, scratch, schema)


def test_append_unique_takes_a_single_key_column(spark, scratch):
    schema = T.StructType([T.StructField("geofips", T.LongType())])
    store = TableStore(spark, scratch)
    store.create_if_absent("t", schema, spark.createDataFrame([(1,)], schema))
    for batch, reason in (([(None,)], "null key"), ([(2,), (2,)], "repeated"), ([(1,)], "stored")):
        with pytest.raises(BatchRejected, match=reason):
            append_unique(store, "t", spark.createDataFrame(batch, schema), ["geofips"], schema)
    append_unique(store, "t", spark.createDataFrame([(2,)], schema), ["geofips"], schema)
    assert store.read("t", schema).count() == 2


CUT_OFF = """
import datetime as dt
from civicmart.config import build_session
from civicmart.functions.instants import instant
spark = build_session("local[1]")
print("instant", spark.range(1).select(instant(dt.datetime(2024, 3, 28, 23, 59, 59)).cast("long")).first()[0])
"""


def test_cut_offs_do_not_depend_on_the_machines_time_zone():
    run = subprocess.run([sys.executable, "-c", CUT_OFF], env=os.environ | {"TZ": "America/New_York"}, capture_output=True, text=True, timeout=120)
    assert "instant 1711670399" in run.stdout, run.stderr[-2000:]
