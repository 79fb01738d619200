"""Queries without one exact answer, checked against their allowed error or laws."""

import math

from pyspark.sql import functions as F

from civicmart import jobs
from civicmart.sources.tables import read_table

from tests.support import data_dir, duckdb_rows


def test_approx_distinct_cases_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.res_state: r.distinct_cases for r in jobs.approx_distinct_cases_by_state(spark, folder).collect()}
    _, exact = duckdb_rows("SELECT v201014b, count(DISTINCT v200001) FROM survey_responses GROUP BY 1", folder)
    assert len(got) == len(exact)
    for state, n in exact:
        assert abs(got[state] - n) <= max(0.05 * n, 0.5)


def test_income_quartiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.1")
    got = {(r.state_geo_id, r.timeperiod): r for r in jobs.approx_income_quantiles_by_state(spark, folder).collect()}
    _, groups = duckdb_rows("""
        SELECT geo_id // 1000000000, timeperiod, list_sort(list(median_household_income))
        FROM profile_store WHERE geo_id >= 1000000000 AND median_household_income >= 0 GROUP BY 1, 2""", folder)
    assert len(got) == len(groups)
    for state, year, values in groups:
        row = got[(state, year)]
        n = len(values)
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, p in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_sampled_share_within_bound(spark):
    folder = data_dir("sf0.1")
    got = jobs.sampled_state_summary(spark, folder).collect()
    _, exact = duckdb_rows("""
        SELECT v201014b, avg(CASE WHEN v201233 IN (1, 2) THEN 1.0 ELSE 0.0 END), count(*)
        FROM survey_responses WHERE v200005 = 0 AND v201650 IN (-9, -5, 4, 5) AND v201233 IN (1, 2, 3, 4, 5)
        GROUP BY 1 HAVING count(*) >= 100""", folder)
    share = {s: p for s, p, _ in exact}
    assert {r.res_state for r in got} == set(share)
    ok = 0
    for r in got:
        s = share[r.res_state]
        if r.n_sampled and abs(r.share_est - s) <= 4 * math.sqrt(s * (1 - s) / r.n_sampled) + 2 / r.n_sampled:
            ok += 1
    assert ok >= 0.95 * len(got)


def test_dedupe_keeps_one_latest_row_per_case(spark):
    folder = data_dir("odd")
    survey = read_table(spark, folder, "survey_responses")
    out = jobs.dedupe_survey_cases(spark, folder)
    assert out.count() == survey.select("v200001").distinct().count()
    assert out.subtract(survey).count() == 0  # every row is an input row (nulls compare equal)
    latest = survey.groupBy("v200001").agg(F.max("batch_ts").alias("m"))
    assert out.join(latest, "v200001").where(F.col("batch_ts") != F.col("m")).count() == 0


def test_export_writes_text_with_na(spark):
    folder = data_dir("sf0.001")
    text = jobs.export_final_with_na(spark, folder)
    assert all(t == "string" for _, t in text.dtypes)
    typed = {r.geo_id: r for r in jobs.build_trust_mart(spark, folder).collect()}
    rows = text.collect()
    assert len(rows) == len(typed)
    for r in rows:
        src = typed[int(r.geo_id)]
        for col in ("gdp_per_capita", "employment_rate", "avg_trust_in_gov", "geo_name", "rpp_value"):
            value = getattr(src, col)
            cell = getattr(r, col)
            if value is None:
                assert cell == "NA"
            elif isinstance(value, float):
                assert float(cell) == value and "E" not in cell and "." in cell
            else:
                assert cell == str(value)


def test_scheduled_runs_complete_with_years(spark):
    log = jobs.quarterly_scheduled_run(spark, data_dir("sf0.001")).collect()
    assert len(log) == 4
    assert all(r.status == "completed" and r.final_rows > 0 for r in log)
    assert all(2018 <= r.gdp_timeperiod <= 2023 for r in log)


def test_mart_column_profile_matches_pandas(spark):
    folder = data_dir("sf0.001")
    mart_df = jobs.build_trust_mart(spark, folder)
    pdf = mart_df.toPandas()
    prof = {r.column: r for r in jobs.mart_column_profile(spark, folder).collect()}
    assert list(prof) == mart_df.columns
    for col in mart_df.columns:
        r = prof[col]
        assert r.rows == len(pdf)
        assert r.nulls == int(pdf[col].isna().sum())
        assert r.distinct_values == pdf[col].dropna().nunique()
        values = pdf[col].dropna()
        if len(values) and r.type in ("bigint", "int", "double"):
            assert float(r.min_value) == float(values.min()) and float(r.max_value) == float(values.max())
