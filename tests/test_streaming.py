"""Streams over small made-up deliveries landed as files in two steps, with a
restart from the checkpoint in between."""

import datetime as dt
import os

from pyspark.sql import functions as F

from civicmart.operators.staging import stage_indicator_series
from civicmart.operators.survey import survey_state_summary
from civicmart.sinks.store import TableStore
from civicmart.streaming import staging_stream, survey_stream

from tests.test_sources import IND_SCHEMA, envelope, rec

SURVEY_SCHEMA = ("v200001 long, v201014b long, v200005 long, v201650 long, v201233 long, "
                 "interview_ts timestamp, batch_ts timestamp")
DAY = dt.datetime(2020, 9, 1)


def survey_rows():
    rows = []
    for i in range(40):
        interview = DAY + dt.timedelta(days=i % 12, hours=3)
        batch = interview.replace(hour=0) + dt.timedelta(days=1, hours=2)
        rows.append((i, 1 + i % 3, 0, 5 if i % 4 else -9, 1 + i % 5, interview, batch))
    # a late delivery (six days after its interview day) and an exact copy
    rows.append((100, 2, 0, 5, 1, DAY, DAY + dt.timedelta(days=6)))
    rows.append(rows[0])
    return rows


def land(spark, rows, schema, folder, name, order_col):
    df = spark.createDataFrame(rows, schema).orderBy(order_col).coalesce(1)
    tmp = os.path.join(folder, f"_{name}")
    df.write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def run_twice(spark, scratch, rows, schema, order_col, start):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    half = len(rows) // 2
    order_idx = [c.split()[0] for c in schema.split(", ")].index(order_col)
    rows = sorted(rows, key=lambda r: r[order_idx])
    land(spark, rows[:half], schema, landing, "a", order_col)
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    start(stream()).awaitTermination()
    land(spark, rows[half:], schema, landing, "b", order_col)
    start(stream()).awaitTermination()
    start(stream()).awaitTermination()  # nothing new: nothing changes


def test_stream_summary_equals_batch_summary(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "tables"))
    rows = survey_rows()
    run_twice(spark, scratch, rows, SURVEY_SCHEMA, "batch_ts",
              lambda s: survey_stream.run_state_summary(s, store, os.path.join(scratch, "ckpt")))
    expected = survey_state_summary(spark.createDataFrame(rows, SURVEY_SCHEMA))
    assert sorted(store.read(survey_stream.SUMMARY_TABLE).collect()) == sorted(expected.collect())


def test_daily_counts_drop_late_rows_and_copies(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "tables"))
    rows = survey_rows()
    run_twice(spark, scratch, rows, SURVEY_SCHEMA, "batch_ts",
              lambda s: survey_stream.run_daily_interviews(s, store, os.path.join(scratch, "ckpt")))
    got = {(r.res_state, r.interview_day): r.n for r in survey_stream.daily_counts(store).collect()}
    expected = {}
    for r in rows[:40]:  # the late row and the exact copy do not count
        key = (r[1], r[5].date())
        expected[key] = expected.get(key, 0) + 1
    assert got == expected


def test_stream_staging_equals_batch_staging(spark, scratch):
    t = [dt.datetime(2024, m, 28, 0, 5) for m in (3, 6, 9, 12)]
    rows = [(i + 1, "gdp", 1, "state", "STATE", 2023, t[i], 200,
             envelope([rec("01000", str(10 + i)), rec(f"0{2 + i}000", "5.0")])) for i in range(4)]
    store = TableStore(spark, os.path.join(scratch, "stream"))
    run_twice(spark, scratch, rows, IND_SCHEMA, "fetched_at",
              lambda s: staging_stream.run_indicator_staging(s, store, os.path.join(scratch, "ckpt"),
                                                             {"gdp": "gdp"}))
    batch = stage_indicator_series(TableStore(spark, os.path.join(scratch, "batch")), "gdp",
                                   spark.createDataFrame(rows, IND_SCHEMA), "gdp")
    assert sorted(store.read("gdp").collect()) == sorted(batch.collect())
    assert store.read("gdp").where(F.col("geofips") == 1000).first().datavalue == 10.0


def test_closed_days_are_emitted_once_with_final_counts(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "tables"))
    rows = survey_rows()
    run_twice(spark, scratch, rows, SURVEY_SCHEMA, "batch_ts",
              lambda s: survey_stream.run_daily_interviews(s, store, os.path.join(scratch, "ckpt")))
    current = {(r.res_state, r.interview_day): r.n for r in survey_stream.daily_counts(store).collect()}
    closed = store.read(survey_stream.CLOSED_DAILY_TABLE).collect()
    keys = [(r.res_state, r.interview_day) for r in closed]
    assert len(keys) == len(set(keys)) and keys  # each closed day once
    assert all(current[(r.res_state, r.interview_day)] == r.n for r in closed)
    newest = max(r[6] for r in rows)
    assert set(keys) == {key for key in current if newest > dt.datetime.combine(key[1], dt.time()) + dt.timedelta(days=4)}


def test_an_interview_dated_in_the_future_makes_no_other_late(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "tables"))
    rows = survey_rows()
    future = (200, 1, 0, 5, 1, dt.datetime(2031, 1, 1), DAY + dt.timedelta(days=1))
    run_twice(spark, scratch, [*rows, future], SURVEY_SCHEMA, "batch_ts",
              lambda s: survey_stream.run_daily_interviews(s, store, os.path.join(scratch, "ckpt")))
    got = {(r.res_state, r.interview_day): r.n for r in survey_stream.daily_counts(store).collect()}
    assert got.pop((1, dt.date(2031, 1, 1))) == 1
    assert sum(got.values()) == 40
    assert store.read(survey_stream.CLOSED_DAILY_TABLE).where("interview_day > '2030-01-01'").isEmpty()
