"""Answer changes, survey waves, the national estimate, gaps and the map layer, on small made-up rows."""

import datetime as dt
import glob
import json
import math

import pytest
from pyspark.sql import functions as F

from civicmart.operators import answers, waves
from civicmart.plans import mart, trust
from civicmart.schemas import CASE_ID, SURVEY_ITEMS
from civicmart.sinks.map_layer import export_map_layer, read_map_layer
from civicmart.sinks.store import TableStore
from civicmart.sources.tables import Sources

from tests.support import data_dir
from tests.test_sources import HEADER, IND_SCHEMA, PROF_SCHEMA, envelope, rec


def survey(spark, rows):
    """Rows of (case, day, answers by item); all other answers are null."""
    made = [(case, dt.datetime(2020, 9, day), *[given.get(item) for item in SURVEY_ITEMS]) for case, day, given in rows]
    return spark.createDataFrame(made, f"{CASE_ID} long, batch_ts timestamp, " + ", ".join(f"{item} long" for item in SURVEY_ITEMS))


def test_changes_turn_the_first_version_into_the_last(spark):
    a, b, c = SURVEY_ITEMS[:3]
    rows = [(1, 1, {a: 1, b: 2}), (1, 3, {a: 1, c: 5}), (1, 3, {a: 1, c: 5}), (1, 9, {a: 4, c: 5}), (2, 1, {a: 1}), (2, 1, {a: 1}),
            (3, 1, {a: 1}), (3, 2, {a: 2}), (3, 2, {a: 3}), (4, 1, {b: 1}), (5, 4, {a: 1}), (5, 4, {b: 1})]
    versions, unclear = answers.case_versions(survey(spark, rows))
    assert sorted((r[CASE_ID], r.batch_ts.day) for r in unclear.collect()) == [(3, 2), (5, 4)]
    changes = answers.survey_answer_changes(versions).orderBy(CASE_ID, "changed_at").collect()
    assert {r[CASE_ID] for r in changes} == {1}
    state = {a: 1, b: 2}
    for r in changes:
        assert state.get(r.item) == r.old_value
        state[r.item] = r.new_value
    assert state == {a: 4, b: None, c: 5}


def test_correlations_of_pairs_without_rows_or_spread(spark):
    a, b, c, d = sorted(set(SURVEY_ITEMS) - {"v201014b"})[:4]
    rows = [(k, 1, {a: k, b: 10 - 2 * k, c: 7, d: 998 if k else 3}) for k in range(4)]
    for frame, n in ((survey(spark, rows), 4), (survey(spark, []), 0)):
        got = {(r.item_a, r.item_b): (r.n, r.pearson_r) for r in answers.item_correlation_matrix(frame).collect()}
        assert len(got) == 4005
        assert got[a, b][0] == n and (got[a, b][1] is None if not n else math.isclose(got[a, b][1], -1))
        assert got[a, c] == (n, None) and got[a, d] == (min(n, 1), None)


def wave(spark, rows, prefix="v20"):
    frame = survey(spark, [(k, 1, {"v201014b": state, "v200005": 0, "v201650": 5, "v201233": answer}) for k, (state, answer) in enumerate(rows)])
    return frame.select(*[F.col(c).alias(prefix + c[3:] if c.startswith("v20") else c) for c in frame.columns])


def test_a_wave_is_replaced_alone(spark, scratch):
    store = TableStore(spark, scratch)
    waves.load_wave(store, wave(spark, [(1, 1), (1, 4), (2, 3)]), 2020, waves.names_in_wave("v20"))
    first = store.live_paths(f"{waves.SUMMARY_TABLE}/2020")
    for rows in ([(1, 5)], [(1, 2), (3, 4), (None, 4)], [(1, 2), (3, 4), (None, 4)]):
        waves.load_wave(store, wave(spark, rows, "v24"), 2024, waves.names_in_wave("v24"))
    assert store.read_parts(waves.RESPONSES_TABLE).groupBy("timeperiod").count().orderBy("timeperiod").collect() == [(2020, 3), (2024, 3)]
    assert store.live_paths(f"{waves.SUMMARY_TABLE}/2020") == first
    got = {r.res_state: [x if x is None else float(x) for x in r[1:]] for r in waves.compare_waves(store, 2020, 2024).collect()}
    assert got == {1: [2.5, 0.5, 2.0, 1.0, -0.5, 0.5], 2: [3.0, 0.0, None, None, None, None], 3: [None, None, 4.0, 0.0, None, None], None: [None, None, 4.0, 0.0, None, None]}


def test_a_wave_without_a_needed_column_writes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(ValueError, match="v241233"):
        waves.load_wave(store, wave(spark, [(1, 1)], "v24").drop("v241233"), 2024, waves.names_in_wave("v24"))
    with pytest.raises(FileNotFoundError):
        store.read_parts(waves.RESPONSES_TABLE)


def test_populations_are_weights_only(spark):
    responses = wave(spark, [(1, 1), (1, 2), (1, 2), (2, 5), (2, 5), (4, 3), (5, 1), (5, 1)])
    places = [(1, "state", 300), (2, "state", 100), (4, "state", 900), (5, "state", 0), (6, "county", 50)]
    results = []
    for factor in (1, 2):
        final = spark.createDataFrame([(k, level, people * factor) for k, level, people in places], "geo_id long, geo_level string, over16_population int")
        results.append({r.trust_in_gov: r for r in trust.national_trust_estimate(final, responses).collect()})
    once, twice = results
    assert sorted(once) == [1, 2, 3, 4, 5] and math.isclose(sum(r.share for r in once.values()), 1)
    assert math.isclose(once[1].share, 0.25) and math.isclose(once[1].std_error, math.sqrt(0.75 ** 2 * (1 / 3) * (2 / 3) / 2)) and once[3].responses == 0
    for answer, r in once.items():
        assert math.isclose(r.share, twice[answer].share) and math.isclose(r.std_error, twice[answer].std_error) and math.isclose(2 * r.people, twice[answer].people)


def test_rejected_and_absent_are_told_apart_for_every_source(spark, scratch):
    """Place 1 has everything, of place 2 all is rejected, and nothing arrived for place 4."""
    when = dt.datetime(2024, 3, 28)
    series = [(n, name, 1, "state", "STATE", 2023, when, 200, envelope([rec("01000"), rec("02000", "(NA)"), rec("02000", "(D)")])) for n, name in ((1, "gdp"), (2, "rpp"))]
    cells = ["10", "0", "9", "50", "20", "15"]
    body = json.dumps([HEADER[:8], ["A", *cells, "01"], ["B", *cells[:5], "N", "02"]])
    tables = Sources.from_dir(spark, data_dir("sf0.001"))
    sources = Sources(
        geo_dim=spark.createDataFrame([(k, 1000 * k, f"place {k}", "state") for k in (1, 2, 4)], "geo_id long, geo_fips long, geo_name string, geo_level string"),
        survey_responses=wave(spark, [(1, 1), (2, -9)]), indicator_payloads=spark.createDataFrame(series, IND_SCHEMA),
        profile_payloads=spark.createDataFrame([(1, "acs1", "state", "*", 2023, when, 200, body)], PROF_SCHEMA),
        gdp_store=tables.gdp_store.limit(0), rpp_store=tables.rpp_store.limit(0), profile_store=tables.profile_store.limit(0))
    store = TableStore(spark, scratch)
    mart.build_trust_mart(store, sources)
    got = {(r.geo_id, r.source): (r.received, r.reason) for r in trust.explain_missing_values(store, sources, mart.DEFAULT_AS_OF).collect()}
    assert got == {(2, "gdp"): (2, "rejected"), (2, "rpp"): (2, "rejected"), (2, "profile"): (1, "rejected"), (2, "survey"): (1, "rejected"),
                   **{(4, source): (0, "absent") for source in ("gdp", "rpp", "profile", "survey")}}


def test_map_files_are_json_and_read_back_equal(spark, scratch):
    rows = [(1, ' "Ä"\n日本 ', 1.5, -2.25, 0.1), (2, "NA", None, 3.0, None), (3, "", float("nan"), 1.0, 1e-7), (4, None, 1.0, float("inf"), 12345678.9)]
    final = spark.createDataFrame(rows, "geo_id long, geo_name string, centroid_lon double, centroid_lat double, value double")
    store, names = TableStore(spark, scratch), ("geo_id", "geo_name", "value")
    for _ in range(2):
        folder = export_map_layer(store, final, names)
    features = [f for path in glob.glob(f"{folder}/part-*") for f in json.load(open(path, encoding="utf-8"))["features"]]
    assert len(features) == 4 and all(set(f["properties"]) == set(names) for f in features)
    assert {f["properties"]["geo_id"]: f["geometry"] for f in features} == {1: {"type": "Point", "coordinates": [1.5, -2.25]}, 2: None, 3: None, 4: None}
    got = {r.geo_id: tuple(r)[1:] for r in read_map_layer(folder, final, names).collect()}
    assert got == {1: (' "Ä"\n日本 ', 0.1, 1.5, -2.25), 2: ("NA", None, None, None), 3: ("", 1e-7, None, None), 4: (None, 12345678.9, None, None)}
