"""Property tests: exact rounding, export text and partition independence."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicmart.functions.numeric import ratio_half_up
from civicmart.functions.text import plain_double_text
from civicmart.operators.survey import survey_state_summary
from civicmart.sources.tables import read_table

from tests.support import data_dir


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 12), st.integers(1, 10 ** 9)), min_size=200, max_size=200))
def test_ratio_half_up_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [float(r.x) for r in df.select(ratio_half_up(F.col("n"), F.col("d"), precision=38).alias("x")).collect()]
    want = [float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e15, max_value=1e15),
                min_size=300, max_size=300))
def test_export_text_reads_back_without_exponent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for value, text in df.select("v", plain_double_text(F.col("v")).alias("t")).collect():
        assert "E" not in text and "e" not in text and "." in text
        assert float(text) == value


def test_summary_does_not_depend_on_partitioning(spark):
    survey = read_table(spark, data_dir("odd"), "survey_responses")
    def by_state(rows):
        return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0))

    one = by_state(survey_state_summary(survey.coalesce(1)).collect())
    many = by_state(survey_state_summary(survey.repartition(7, "v200001")).collect())
    assert one == many
    for _, mean, share, _ in one:
        assert 1 <= float(mean) <= 5 and 0 <= float(share) <= 1
