"""Loading new payloads only, freeing replaced tables, and starting from raw files."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from civicmart.operators import loads
from civicmart.operators.staging import stage_indicator_series
from civicmart.plans import mart
from civicmart.sinks.store import TableStore
from civicmart.sources.payload_files import INDICATOR_REQUEST, MissingBody, read_payload_files
from civicmart.sources.tables import Sources

from tests.support import compare_with_sql, data_dir
from tests.test_sources import IND_SCHEMA, envelope, rec

MARCH, JUNE, SEPTEMBER = (dt.datetime(2024, m, 28, 23, 59, 59) for m in (3, 6, 9))


def fetched(number, month, *records):
    return number, "gdp", 1, "state", "STATE", 2023, dt.datetime(2024, month, 28), 200, envelope(list(records))


def load(spark, store, rows, run_as_of, stage=stage_indicator_series):
    asked = []

    def staged(new):
        asked.extend(r.payload_id for r in new.select("payload_id").collect())
        return stage(store, "gdp", new, "gdp")

    loads.load_new_payloads(store, "gdp", spark.createDataFrame(rows, IND_SCHEMA), run_as_of, staged)
    return sorted(asked)


def report(store, *runs):
    return [(r.run_as_of.month, r.payloads, r.rows_added, r.rejected) for r in loads.load_report(store, {"gdp": "gdp"}, runs).orderBy("run_as_of").collect()]


def test_each_payload_is_loaded_once_and_late_ones_in_the_next_run(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [fetched(1, 3, rec("01000"), rec("02000", "(NA)"), rec("02000", "(NA)")), fetched(2, 6, rec("01000", "9"), rec("04000")), fetched(3, 9, rec("05000"))]
    assert load(spark, store, rows, MARCH) == [1]
    assert load(spark, store, rows, MARCH) == []
    late = fetched(9, 3, rec("06000"))  # fetched before the first run, but landed after it
    assert load(spark, store, [*rows, late], JUNE) == [2, 9]
    assert load(spark, store, [*rows, late], SEPTEMBER) == [3]
    assert report(store, MARCH, JUNE, SEPTEMBER) == [(3, 1, 1, 2), (6, 2, 2, 0), (9, 1, 1, 0)]


def test_a_stopped_load_is_taken_up_again(spark, scratch):
    """The first attempt stores its rows, then stops before it records them."""
    store = TableStore(spark, scratch)
    load(spark, store, [fetched(1, 3, rec("01000"))], MARCH)
    rows = [fetched(1, 3, rec("01000")), fetched(2, 6, rec("02000"), rec("04000", "(D)"))]

    def stops(*args):
        stage_indicator_series(*args)
        raise ConnectionError("made-up stop")

    with pytest.raises(ConnectionError):
        load(spark, store, rows, JUNE, stops)
    assert report(store, JUNE) == [(6, 0, 0, 0)]
    assert load(spark, store, rows, JUNE) == [2]
    assert report(store, JUNE) == [(6, 1, 1, 1)]
    assert store.read("gdp").count() == 2 and store.read("gdp_quarantine").count() == 1


def test_loading_by_run_equals_one_load_of_everything(spark, scratch):
    sources = Sources.from_dir(spark, data_dir("odd"))
    store, once = TableStore(spark, f"{scratch}/a"), TableStore(spark, f"{scratch}/b")
    runs = [dt.datetime(2021, 6, 28, 23, 59, 59), dt.datetime(2023, 3, 28, 23, 59, 59), dt.datetime(2024, 12, 28, 23, 59, 59)]
    got = mart.load_by_run(store, sources, runs).collect()
    assert len(got) == 9
    compare_with_sql(spark.createDataFrame(got, "run_as_of timestamp, source string, payloads long, rows_added long, rejected long"), mart.load_by_run_sql(runs), data_dir("odd"))
    mart.load_by_run(once, sources, runs[-1:])
    for name in mart.STAGED_TABLES.values():
        assert sorted(store.read(name).collect(), key=str) == sorted(once.read(name).collect(), key=str)
        assert store.read(f"{name}_quarantine").count() == once.read(f"{name}_quarantine").count()
    taken = sources.profile_payloads.where(F.col("fetched_at") <= "2024-12-28 23:59:59").count()
    assert sum(r.payloads for r in got if r.source == "profile") == taken


def numbers(spark, count):
    return spark.range(count)


def test_replaced_copies_go_unless_someone_reads_them(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", numbers(spark, 3))
    store.append("t", numbers(spark, 1))
    with TableStore(spark, scratch).reading("t") as old:  # as another process would
        store.replace("t", numbers(spark, 5))
        store.replace("t", numbers(spark, 6))
        assert store.free_replaced("t") == 1 and store.copies("t") == 2
        assert old.count() == 4  # the appended row, too
    assert store.free_replaced("t") == 2 and store.copies("t") == 1
    assert store.free_replaced("t") == 0 and store.read("t").count() == 6
    store.append("t", numbers(spark, 2))
    assert store.free_replaced("t") == 0 and store.read("t").count() == 8


def test_copies_of_other_processes_stay(spark, scratch):
    TableStore(spark, scratch).replace("t", numbers(spark, 3))
    store = TableStore(spark, scratch)
    store.replace("t", numbers(spark, 4))
    assert store.free_replaced("t") == 0 and store.copies("t") == 2


def payload_folder(folder, bodies, listed=None):
    os.makedirs(f"{folder}/requests")
    os.makedirs(f"{folder}/bodies/2024")
    for name, body in bodies.items():
        with open(f"{folder}/bodies/2024/{name}", "wb") as out:
            out.write(body)
    with open(f"{folder}/requests/part.json", "w", encoding="utf-8") as out:
        for number, name in enumerate(listed or [*bodies, None], 1):
            out.write(json.dumps({"payload_id": number, "series": "gdp", "line_code": 1, "fetched_at": "2024-03-28T00:00:00.000Z", "http_status": 200, "file": name}) + "\n")


def test_bodies_are_read_whole_and_unchanged(spark, scratch):
    payload_folder(scratch, {"a.json": b'{"a":\n 1}\n\n', "b c.json": "é�".encode() + b"\xff"})
    got = {r.payload_id: r.body for r in read_payload_files(spark, scratch, INDICATOR_REQUEST).collect()}
    assert got == {1: '{"a":\n 1}\n\n', 2: "é��", 3: None}


def test_a_listed_body_that_is_missing_is_an_error(spark, scratch):
    payload_folder(scratch, {"a.json": b"{}"}, listed=["a.json", "b.json"])
    with pytest.raises(MissingBody, match="b.json"):
        read_payload_files(spark, scratch, INDICATOR_REQUEST)


@pytest.mark.parametrize("header", ["V200005,V201650", None])
def test_a_wrong_survey_header_stops_the_job_before_it_writes(spark, scratch, header):
    """One header lacks columns, the other has one twice, in different case."""
    from civicmart.schemas import SURVEY_ITEMS
    names = header or ",".join([*SURVEY_ITEMS, SURVEY_ITEMS[0].upper()])
    with open(f"{scratch}/survey.csv", "w", encoding="utf-8") as out:
        out.write(names + "\n" + ",".join("1" for _ in names.split(",")) + "\n")
    payload_folder(f"{scratch}/files", {"a.json": b"{}"})
    with pytest.raises(ValueError, match="v20"):
        Sources.from_files(spark, data_dir("sf0.001"), f"{scratch}/survey.csv", f"{scratch}/files", f"{scratch}/files")
