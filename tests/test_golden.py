"""Golden rows: small hand-made inputs with known results (values invented)."""


import pytest
from pyspark.sql import functions as F

from civicmart.operators.combine import combine_star, derive_metrics
from civicmart.operators.survey import survey_state_summary
from civicmart.schemas import SURVEY_ITEMS

GEO = [(1, 1000, "Alder"), (2, 2000, "Birch"), (4, 4000, "Cedar"), (5, 5000, "Dogwood")]

# (state, concern, seriousness, trust): ties, rejected rows, an ordinary state,
# a state with no eligible response, and codes the joins drop.
SURVEY = [
    (1, 0, 5, 1), (1, 0, 4, 3), (1, 0, -9, 3), (1, 0, -5, 3), (1, 0, 5, 3), (1, 0, 5, 4), (1, 0, 5, 4), (1, 0, 5, 4),
    (1, 1, 5, 1), (1, 0, 3, 1), (1, 0, 5, -9), (1, 0, None, 1), (1, None, 5, 1),
    (2, 0, 5, 2), (2, 0, 4, 5),
    (4, 0, 5, -8),
    (-1, 0, 5, 1), (None, 0, 4, 4),
]


def survey_frame(spark, rows):
    cols = ["v201014b", "v200005", "v201650", "v201233"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in cols))
    return df.withColumn("v200001", F.monotonically_increasing_id())


def test_survey_summary_golden(spark):
    got = {r.res_state: (float(r.avg_trust_in_gov), float(r.perct_trust_in_gov), r.timeperiod)
           for r in survey_state_summary(survey_frame(spark, SURVEY)).collect()}
    assert got == {1: (3.13, 0.13, 2020), 2: (3.5, 0.5, 2020), -1: (1.0, 1.0, 2020), None: (4.0, 0.0, 2020)}


def test_mean_rounds_exact_ratio_not_four_places(spark):
    rows = [(7, 0, 5, 4)] * 51 + [(7, 0, 5, 3)] * 50
    r = survey_state_summary(survey_frame(spark, rows)).first()
    assert float(r.avg_trust_in_gov) == 3.50


def test_share_ties_round_away_from_zero(spark):
    rows = [(8, 0, 5, 1)] + [(8, 0, 5, 3)] * 199
    r = survey_state_summary(survey_frame(spark, rows)).first()
    # 1 of 200 trusting is 0.005: half up gives 0.01 where half even would give 0.00
    assert float(r.perct_trust_in_gov) == 0.01


def _final(spark):
    geo = spark.createDataFrame(GEO, "geo_id bigint, geo_fips bigint, geo_name string")
    summary = survey_state_summary(survey_frame(spark, SURVEY))
    profile = spark.createDataFrame([
        (1, 4000, 10, 3631, 50000, 9000, 7000), (2, 3000, 20, 2900, 61234, 7000, 5000),
        (4, 800, 0, 737, 40000, 1500, 1200), (72, 100, 0, 90, 20000, 300, 200)],
        "geo_id bigint, civ_labor_force_total int, armed_forces int, civ_employed int, "
        "median_household_income int, total_population int, over16_population int"
    ).withColumn("timeperiod", F.lit(2023))
    ind = "geofips bigint, datavalue double"
    gdp = spark.createDataFrame([(0, 1020.4), (1000, 500.5), (2000, 420.0), (4000, 99.9)], ind)
    rpp = spark.createDataFrame([(0, 100.0), (1000, 128.2), (2000, 87.5), (4000, 100.0)], ind)
    extra = {"cl_unit": F.lit("Millions"), "unit_mult": F.lit(6.0), "timeperiod": F.lit(2023)}
    combined = combine_star(geo, summary, profile, gdp.withColumns(extra), rpp.withColumns(extra))
    return derive_metrics(combined)


def test_final_table_golden(spark):
    cols = ["geo_id", "avg_trust_in_gov", "perct_trust_in_gov", "gdp_per_capita", "employment_rate",
            "gdp_at_rpp", "gdp_per_capita_at_rpp", "median_household_income_at_rpp"]
    got = {r[0]: tuple(r[1:]) for r in _final(spark).select(*cols).collect()}
    assert got == {
        1: (3.13, 0.13, 55611, 90.78, 641, 71293, 64099),
        2: (3.5, 0.5, 60000, 96.67, 367, 52500, 53579),
        4: (None, None, 66600, 92.12, 99, 66600, 40000),
        5: (None, None, None, None, None, None, None),
    }


def test_final_table_keeps_dimension_columns_first(spark):
    df = _final(spark)
    assert df.columns[:3] == ["geo_id", "geo_fips", "geo_name"]
    assert df.columns[-5:] == ["gdp_per_capita", "employment_rate", "gdp_at_rpp",
                               "gdp_per_capita_at_rpp", "median_household_income_at_rpp"]
    assert dict(df.dtypes)["gdp_per_capita"] == "bigint"
    assert dict(df.dtypes)["avg_trust_in_gov"] == "double"


def test_codebook_has_91_items():
    assert len(SURVEY_ITEMS) == 91 and len(set(SURVEY_ITEMS)) == 91
    assert SURVEY_ITEMS[:4] == ["v200005", "v200006", "v201650", "v201233"]
    assert SURVEY_ITEMS[-1] == "v201014b"
