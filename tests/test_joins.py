"""Size-checked joins: the broadcast path and the shuffle path give the same rows."""

import pytest
from pyspark.sql import functions as F

from civicmart.operators.joins import join_small_side, semi_join_checked

from tests.test_plans import plan_text


def frames(spark):
    # made-up rows: one key holds most of the large side, one key is missing from it
    big = spark.range(0, 3000).select(F.when(F.col("id") < 2000, F.lit(6)).otherwise(F.col("id") % 50)
                                      .alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(6, "hot"), (7, "x"), (999, "absent")], "k long, label string")
    return big, small


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_join_small_side_both_paths(spark, limit):
    big, small = frames(spark)
    joined = join_small_side(big, small, ["k"], limit=limit)
    assert joined.count() == big.where(F.col("k").isin(6, 7)).count()
    if limit > 0:  # under the limit the small side is always broadcast
        assert "BroadcastHashJoin" in plan_text(joined)


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_semi_join_checked_both_paths(spark, limit):
    big, small = frames(spark)
    kept = semi_join_checked(big, small.select("k"), ["k"], limit=limit)
    assert sorted(r.v for r in kept.collect()) == sorted(r.v for r in big.where(F.col("k").isin(6, 7)).collect())
