"""Least-squares sums and fits on hand-checked cases, and agreement between routes."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.operators.joins import driver_key_sums, join_driver_keys, salted_join
from farebox.operators.regression import (
    merge_stats, ols_fit, ols_from_sums, ols_two_predictors, regression_terms_long,
    sufficient_stats, weighted_stats,
)
from farebox.plans.regression import iterative_fit

BASIC = [(1, 2.0), (2, 3.0), (3, 5.0), (4, 6.0)]


def _xy(spark, rows):
    data = [(x, None if y is None else Decimal(str(y))) for x, y in rows]
    return spark.createDataFrame(data, "x int, y decimal(11,2)")


def _fit(df):
    r = ols_fit(df, "x", "y").first()
    return r["n"], r["slope"], r["intercept"]


def test_basic_sums_and_fit(spark):
    df = _xy(spark, BASIC)
    s = sufficient_stats(df, "x", "y").first()
    assert (s["n"], s["sx"], s["sy"], s["sxy"], s["sxx"]) == (4, 10, 16, 47, 30)
    n, slope, icpt = _fit(df)
    assert n == 4 and slope == pytest.approx(1.4) and icpt == pytest.approx(0.5)
    f = ols_from_sums(sufficient_stats(df, "x", "y")).first()
    assert f["slope"] == pytest.approx(1.4) and f["intercept"] == pytest.approx(0.5)


def test_missing_values_drop_whole_rows(spark):
    assert _fit(_xy(spark, BASIC + [(None, 9.0), (7, None)]))[0] == 4


def test_weighted_equals_repeated_rows(spark):
    w = spark.createDataFrame([(x, Decimal(str(y)), k) for (x, y), k in zip(BASIC, [2, 0, 0, 2])],
                              "x int, y decimal(11,2), w bigint")
    f = ols_from_sums(weighted_stats(w, "x", "y", "w")).first()
    assert f["n"] == 4 and f["slope"] == pytest.approx(4 / 3) and f["intercept"] == pytest.approx(2 / 3)
    repeated = _xy(spark, [BASIC[0]] * 2 + [BASIC[3]] * 2)
    assert _fit(repeated)[1] == pytest.approx(4 / 3)


def test_constant_x_gives_null(spark):
    assert _fit(_xy(spark, [(1, 2.0), (1, 3.0)]))[1:] == (None, None)
    f = ols_from_sums(sufficient_stats(_xy(spark, [(1, 2.0), (1, 3.0)]), "x", "y")).first()
    assert (f["slope"], f["intercept"]) == (None, None)


def test_large_x_does_not_overflow(spark):
    df = _xy(spark, [(50000, 1.0), (60000, 2.0)])
    assert sufficient_stats(df, "x", "y").first()["sxx"] == 6_100_000_000
    _, slope, icpt = _fit(df)
    assert slope == pytest.approx(0.0001) and icpt == pytest.approx(-4.0)


def test_merged_partials_equal_whole(spark):
    df = _xy(spark, BASIC).withColumn("part", F.col("x") % 2)
    merged = merge_stats(sufficient_stats(df, "x", "y", by=["part"]).drop("part")).first()
    whole = sufficient_stats(df, "x", "y").first()
    assert tuple(merged) == tuple(whole)


def test_tagged_records_sum_to_the_sums(spark):
    df = _xy(spark, BASIC)
    long = {r["key"]: r["t"] for r in regression_terms_long(df, "x", "y")
            .groupBy("key").agg(F.sum("value").alias("t")).collect()}
    assert long == {"N": 4, "X": 10, "Y": 16, "XY": 47, "X2": 30}


def test_two_predictors_match_numpy(spark):
    rng = np.random.default_rng(3)
    x1 = rng.integers(60, 4000, 300)
    x2 = rng.choice([0.0, 0.5, 1.0], 300)
    y = 2.5 + 0.01 * x1 + 1.5 * x2 + rng.normal(0, 1, 300)
    df = spark.createDataFrame([(int(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)],
                               "x1 int, x2 double, y double")
    got = {r["term"]: r["estimate"] for r in ols_two_predictors(df, "x1", "x2", "y").collect()}
    design = np.column_stack([x1, x2, np.ones(300)])
    b1, b2, b0 = np.linalg.lstsq(design, y, rcond=None)[0]
    assert got["x1"] == pytest.approx(b1, rel=1e-9)
    assert got["x2"] == pytest.approx(b2, rel=1e-9)
    assert got["intercept"] == pytest.approx(b0, rel=1e-9)
    it = {r["term"]: r["estimate"]
          for r in iterative_fit(df, ["x1", "x2"], "y", ["x1", "x2"]).collect()}
    for k in got:
        assert it[k] == pytest.approx(got[k], rel=1e-6)


def test_collinear_predictors_give_no_rows(spark):
    df = spark.createDataFrame([(i, 2.0 * i, float(i)) for i in range(10)], "a int, b double, y double")
    assert ols_two_predictors(df, "a", "b", "y").count() == 0


def test_driver_key_sums_equal_pairwise_join(spark):
    # Made-up ids: one busy driver-cab key with three trips and three fares.
    trips = spark.createDataFrame(
        [("M", "H", "V", f"t{i}", i, 60 * i) for i in range(1, 4)] + [("M", None, "V", "t9", 9, 5)],
        "medallion string, hack_license string, vendor_id string, src_file string, line_no bigint, trip_time_in_secs int")
    fares = spark.createDataFrame(
        [("M", "H", "V", f"f{i}", i, Decimal("0.00"), Decimal(f"{i}.50")) for i in range(1, 4)],
        "medallion string, hack_license string, vendor_id string, src_file string, line_no bigint, "
        "tolls_amount decimal(10,2), total_amount decimal(10,2)")
    pairs = join_driver_keys(trips, fares, ["trip_time_in_secs"], ["tolls_amount", "total_amount"])
    assert pairs.count() == 9
    brute = sufficient_stats(pairs.withColumn("y", F.col("total_amount") - F.col("tolls_amount")),
                             "trip_time_in_secs", "y").first()
    assert tuple(driver_key_sums(trips, fares).first()) == tuple(brute)


def test_salted_join_equals_plain_join(spark):
    # Made-up lines: one key with many lines on both sides, others with few.
    trips = spark.createDataFrame(
        [("M", "H", "V", f"t{i % 3}", i, i) for i in range(60)]
        + [("N", "H", "V", "t9", i, i) for i in range(3)],
        "medallion string, hack_license string, vendor_id string, src_file string, line_no bigint, trip_time_in_secs int")
    fares = spark.createDataFrame(
        [("M", "H", "V", f"f{i % 2}", i, Decimal("0.00"), Decimal("1.00")) for i in range(40)]
        + [("N", "H", "V", "f9", 1, Decimal("0.00"), Decimal("2.00"))],
        "medallion string, hack_license string, vendor_id string, src_file string, line_no bigint, "
        "tolls_amount decimal(10,2), total_amount decimal(10,2)")
    cols = (["trip_time_in_secs"], ["tolls_amount", "total_amount"])
    plain = join_driver_keys(trips, fares, *cols, pairs_per_task=None)
    salted = join_driver_keys(trips, fares, *cols, pairs_per_task=50)
    assert plain.count() == 60 * 40 + 3
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))



def test_one_line_with_many_partners_is_shared_out(spark):
    left = spark.createDataFrame([(1, 0)], "k int, lid int")
    right = spark.createDataFrame([(1, i) for i in range(1000)], "k int, rid int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = salted_join(left, right, ["k"], ["lid"], 20).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(r["count"] for r in pairs) == 1000
    assert max(r["count"] for r in pairs) < 500


@settings(max_examples=8, deadline=None)
@given(a=st.lists(st.integers(0, 3), min_size=1, max_size=40),
       b=st.lists(st.integers(0, 3), min_size=1, max_size=40),
       budget=st.integers(1, 30))
def test_salted_join_property(spark, a, b, budget):
    left = spark.createDataFrame([(k, i) for i, k in enumerate(a)], "k int, lid int")
    right = spark.createDataFrame([(k, i) for i, k in enumerate(b)], "k int, rid int")
    got = sorted(map(tuple, salted_join(left, right, ["k"], ["lid"], budget).collect()))
    want = sorted((k, i, j) for i, k in enumerate(a) for j, k2 in enumerate(b) if k == k2)
    assert got == want
