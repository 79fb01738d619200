"""Payload parsing and CSV read-back on small made-up inputs."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from civicmart.operators.indicators import quarantine_records
from civicmart.operators.profile import bad_profile_cells, profile_candidates
from civicmart.sources import survey_csv
from civicmart.sources.payloads import flatten_indicator_envelopes, flatten_profile_matrices, indicator_body_report
from civicmart.sources.survey_csv import read_survey_csv, write_survey_csv

T0 = dt.datetime(2024, 3, 28, 0, 5)
IND_SCHEMA = ("payload_id long, series string, line_code int, geo_level string, geo_scope string, "
              "request_year int, fetched_at timestamp, http_status int, body string")
PROF_SCHEMA = ("payload_id long, dataset string, geo_level string, geo_scope string, request_year int, "
               "fetched_at timestamp, http_status int, body string")


def envelope(records):
    return json.dumps({"BEAAPI": {"Results": {"Data": records}}})


def rec(fips="01000", value="500.5", **extra):
    r = {"Code": "G-1", "GeoFips": fips, "GeoName": "Alder", "TimePeriod": "2023", "CL_UNIT": "Millions",
         "UNIT_MULT": "6", "DataValue": value}
    r.update(extra)
    return r


def indicator_payloads(spark, bodies, status=200):
    rows = [(i + 1, "gdp", 1, "state", "STATE", 2023, T0, status if b is not None else 500, b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, IND_SCHEMA)


def test_envelope_records_keep_text_and_position(spark):
    body = envelope([rec(), rec("02000", "1,234.5", NoteRef="x"), {"code": "lower", "GeoFips": None}])
    rows = flatten_indicator_envelopes(indicator_payloads(spark, [body])).orderBy("pos").collect()
    assert [r.pos for r in rows] == [0, 1, 2]
    assert rows[1].datavalue == "1,234.5" and rows[0].geofips == "01000"
    assert rows[2].code is None and rows[2].geofips is None  # field names match with exact case


def test_numbers_keep_their_digits(spark):
    """Values that come as JSON numbers, beside texts that look like fields with numbers."""
    record = '{"GeoFips":"01000", "TimePeriod" : 2023,"GeoName":"a \\"x\\":1.10, {\\"y\\": 2}","UNIT_MULT":1.10,"CL_UNIT":":5,","DataValue":%s}'
    values = ["25123456.7", "1.10", "12345678901234567890", "-0.5", "1e3"]
    body = '{"BEAAPI":{"Results":{"Data":[' + ",".join(record % v for v in values) + "]}}}"
    rows = flatten_indicator_envelopes(indicator_payloads(spark, [body, body.replace("2023", "02023")])).orderBy("pos").collect()
    assert [r.datavalue for r in rows] == values  # a number with a leading zero is no JSON
    assert {(r.geoname, r.unit_mult, r.cl_unit, r.timeperiod) for r in rows} == {('a "x":1.10, {"y": 2}', "1.10", ":5,", "2023")}


def test_repeats_are_told_from_other_odd_elements(spark):
    from civicmart.operators.payloads import payload_duplicate_records
    bodies = ['{"BEAAPI":{"Results":{"Data":%s}}}' % data for data in ("[5,6]", "[5,5]", '[{"a":1,"b":2},{"b":2,"a":1}]', '["x",{"a":null},{}]')]
    got = payload_duplicate_records(indicator_payloads(spark, bodies), profile_payloads(spark, [])).collect()
    assert {(r.payload_id, r.records, r.repeats) for r in got} == {(2, 2, 1), (3, 2, 1)}


def test_names_compare_by_case_folding(spark):
    from civicmart.operators.indicators import geo_name_mismatches
    geo = spark.createDataFrame([(1, 1000, "Straße "), (2, 2000, "Birch")], "geo_id long, geo_fips long, geo_name string")
    body = envelope([rec(GeoName="STRASSE"), rec("02000", GeoName="Beech")])
    assert [r.source_name for r in geo_name_mismatches(geo, indicator_payloads(spark, [body])).collect()] == ["Beech"]


def test_bodies_without_records_are_reported(spark):
    bodies = [json.dumps({"BEAAPI": {"Results": {"Error": {"APIErrorCode": "101"}}}}),
              envelope([rec()])[:40], None, envelope([])]
    df = indicator_payloads(spark, bodies)
    assert flatten_indicator_envelopes(df).count() == 0
    reasons = {r.payload_id: r.reason for r in indicator_body_report(df).collect()}
    assert reasons == {1: "no_data", 2: "not_json", 3: "null", 4: "empty"}


def test_quarantine_reasons_in_order(spark):
    body = envelope([rec(fips="AB"), rec(TimePeriod="20x3"), rec(value=None), rec(value="(NA)"),
                     rec(value="(D)"), rec()])
    got = {r.pos: r.reason for r in quarantine_records(
        flatten_indicator_envelopes(indicator_payloads(spark, [body]))).collect()}
    assert got == {0: "geofips", 1: "timeperiod", 2: "datavalue_null", 3: "datavalue_text", 4: "datavalue_text"}


def profile_payloads(spark, bodies, status=200):
    rows = [(i + 1, "acs1", "county", "01", 2023, T0, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PROF_SCHEMA)


HEADER = ["NAME", "DP03_0003E", "DP03_0006E", "DP03_0004E", "DP03_0062E", "DP05_0001E", "DP03_0001E",
          "state", "county"]


def test_profile_rows_bind_by_header_name(spark):
    reordered = ["county", "state"] + HEADER[:7]
    body = json.dumps([reordered, ["003", "01", "Alder, County", "10", "0", "9", "-666666666", "20", "15"]])
    r = flatten_profile_matrices(profile_payloads(spark, [body])).first()
    assert (r.name, r.state, r.county, r.income, r.row_num) == ("Alder, County", "01", "003", "-666666666", 1)
    valid, bad = profile_candidates(profile_payloads(spark, [body]))
    v = valid.first()
    assert (v.geo_id, v.median_household_income, v.timeperiod) == (1003, -666666666, 2023)
    assert bad.count() == 0


def test_header_only_and_failed_profile_bodies_give_no_rows(spark):
    df = profile_payloads(spark, [json.dumps([HEADER]), "error: unknown/unsupported geography", None])
    assert flatten_profile_matrices(df).count() == 0


def test_bad_profile_cells_listed_per_cell(spark):
    body = json.dumps([HEADER, ["A", "N", None, "9", "100", "20", "15", "01", "001"],
                       ["B", "1", "0", "1", "1", "1", "1", "01", None]])
    cells = {(r.row_num, r.cell, r.raw_value) for r in bad_profile_cells(
        flatten_profile_matrices(profile_payloads(spark, [body]))).collect()}
    assert cells == {(1, "DP03_0003E", "N"), (1, "DP03_0006E", None), (2, "county", None)}
    valid, bad = profile_candidates(profile_payloads(spark, [body]))
    assert valid.count() == 0 and bad.count() == 2


def test_csv_round_trip_with_quotes_newlines_and_bad_bytes(spark, scratch):
    # Made-up open answers with quotes, separators, line breaks and white space.
    texts = ['he said "yes", then\nleft', "\ttabbed , text ", None, "emoji 😀 and 中文"]
    df = spark.createDataFrame([(i, t, T0) for i, t in enumerate(texts)],
                               "v200001 long, v201999_text string, batch_ts timestamp")
    out = os.path.join(scratch, "csv")
    write_survey_csv(df, out)
    back = {r.v200001: (r.v201999_text, r.batch_ts) for r in read_survey_csv(spark, out, df.schema).collect()}
    assert back == {i: (t, T0) for i, t in enumerate(texts)}


def test_csv_reader_binds_by_name_and_replaces_bad_bytes(spark, scratch):
    path = os.path.join(scratch, "raw.csv")
    with open(path, "wb") as fh:  # a made-up file with columns out of order and one invalid byte
        fh.write(b'v201999_text,v200001\n"x""y",1\n"bad \xff byte",2\n,3\n')
    schema = spark.createDataFrame([], "v200001 long, v201999_text string").schema
    back = {r.v200001: r.v201999_text for r in read_survey_csv(spark, path, schema).collect()}
    assert back == {1: 'x"y', 2: "bad � byte", 3: None}


def test_csv_types_inferred_with_missing_tokens(spark, scratch):
    path = os.path.join(scratch, "infer.csv")
    with open(path, "w", encoding="utf-8") as fh:  # made-up codes, weights and answers
        fh.write("code,weight,answer\n-9,1.5,yes\nNA,,no\n4,2e-1,NA\n")
    df = read_survey_csv(spark, path)
    assert dict(df.dtypes) == {"code": "bigint", "weight": "double", "answer": "string"}
    assert [tuple(r) for r in df.orderBy(F.col("weight").asc_nulls_last()).collect()] == \
        [(4, 0.2, None), (-9, 1.5, "yes"), (None, None, "no")]


def test_tables_read_from_file_or_plain_folder(spark, scratch):
    from civicmart.sources.tables import read_table
    spark.createDataFrame([(1,)], "geo_id long").write.parquet(os.path.join(scratch, "geo_dim"))
    spark.createDataFrame([(2,)], "geo_id long").write.parquet(os.path.join(scratch, "gdp_store.parquet"))
    assert read_table(spark, scratch, "geo_dim").first().geo_id == 1
    assert read_table(spark, scratch, "gdp_store").first().geo_id == 2


def test_survey_csv_files_are_bounded(spark, scratch, monkeypatch):
    """One task reads a file whole, as quoted fields may span lines."""
    monkeypatch.setattr(survey_csv, "ROWS_PER_FILE", 10)
    rows = spark.range(35).selectExpr("id as v200001", "concat('line\n\"', id, '\"') as v201999_text").coalesce(1)
    survey_csv.write_survey_csv(rows, f"{scratch}/csv")
    files = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    assert len(files) == 4
    assert sorted(survey_csv.read_survey_csv(spark, f"{scratch}/csv", rows.schema).collect()) == sorted(rows.collect())
