from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from larkspur.operators.boosting import round_update, weighted_median
from larkspur.operators.splits import contiguous_folds


def test_holdout_ignores_partitioning(spark, sf_small):
    from larkspur.operators import panel as PN
    from larkspur.operators.sales import monthly_sales
    from larkspur.sources.retail import read_retail

    panel = monthly_sales(read_retail(spark, sf_small))
    a = PN.holdout(panel).select("year", "month", "customer_state",
                                 "product_category_name_english", "split")
    b = PN.holdout(panel.repartition(13)).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("n,k,sizes", [(8, 3, [3, 3, 2]), (64, 30, [3] * 4 + [2] * 26),
                                       (5, 30, [1] * 5)])
def test_fold_sizes(spark, n, k, sizes):
    df = spark.range(n).withColumn("fold", contiguous_folds(F.col("id"), F.lit(n), k))
    got = [r["count"] for r in df.groupBy("fold").count().orderBy("fold").collect()]
    assert got == sizes


def test_one_boosting_round_by_hand(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (6.0, 2.0)], "y double, f double")
    out = round_update(df.withColumn("u", F.lit(0.25)), "y", "f", "u", 1.0).orderBy("y").collect()
    assert out[0]["e"] == pytest.approx(0.28125)
    assert out[0]["beta"] == pytest.approx(0.391304, abs=1e-6)
    assert out[0]["tree_weight"] == pytest.approx(0.938270, abs=1e-6)
    assert [r["new_weight"] for r in out] == pytest.approx([0.176170, 0.186809, 0.186809, 0.450211],
                                                           abs=1e-6)


def test_weighted_median_cases(spark):
    df = spark.createDataFrame([(10.0, 20.0, 30.0, 0.2, 0.2, 0.6), (10.0, 20.0, None, 0.5, 0.5, 0.0)],
                               "a double, b double, c double, wa double, wb double, wc double")
    med = weighted_median([F.col("a"), F.col("b"), F.col("c")],
                          [F.col("wa"), F.col("wb"), F.col("wc")])
    assert [r[0] for r in df.select(med).collect()] == [30.0, 10.0]
