"""Jobs whose rows are random or iterative, checked against brute-force versions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.plans import alignment, bootstrap
from farebox.sources.tables import fare_lines_typed, trip_lines


def _positions(lines):
    return lines.select("src_file", "line_no", F.row_number().over(
        Window.partitionBy("src_file").orderBy("line_no")).alias("row_no"))


@pytest.mark.parametrize("k", [50000, 40])
def test_sample_rows_per_file(spark, sf001, k):
    got = alignment.sample_rows_per_file(spark, sf001, k=k)
    brute = _positions(trip_lines(spark, sf001))
    lengths = {r["src_file"]: r["count"] for r in brute.groupBy("src_file").count().collect()}
    counts = {r["src_file"]: r["count"] for r in got.groupBy("src_file").count().collect()}
    assert counts == {f: min(k, n) for f, n in lengths.items()}
    assert got.select("src_file", "row_no").distinct().count() == got.count()
    # Every drawn (row_no, line_no) is a true position of the file.
    assert got.join(brute, ["src_file", "row_no", "line_no"], "left_anti").count() == 0
    again = alignment.sample_rows_per_file(spark, sf001, k=k)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, again.collect()))


def _brute_differs(spark, tables_dir):
    """Pairs (by trip file) with some position 1..L differing on medallion, driver or pickup."""
    t = _positions(trip_lines(spark, tables_dir).select(
        "src_file", "line_no", "medallion", "hack_license", "pickup_datetime"))
    t = t.join(trip_lines(spark, tables_dir), ["src_file", "line_no"]).select(
        F.regexp_replace("src_file", "trip_data_", "trip_").alias("pair"), "row_no",
        F.col("src_file").alias("trip_src_file"), "medallion", "hack_license", "pickup_datetime")
    fl = fare_lines_typed(spark, tables_dir)
    f = _positions(fl).join(fl, ["src_file", "line_no"]).select(
        F.regexp_replace("src_file", "trip_fare_", "trip_").alias("pair"), "row_no",
        *[F.col(c).alias(f"f_{c}") for c in ["medallion", "hack_license", "pickup_datetime"]])
    z = t.join(f, ["pair", "row_no"])
    same = (F.col("medallion").eqNullSafe(F.col("f_medallion"))
            & F.col("hack_license").eqNullSafe(F.col("f_hack_license"))
            & F.col("pickup_datetime").eqNullSafe(F.col("f_pickup_datetime")))
    return {r["trip_src_file"]: (r["n"], r["ok"]) for r in
            z.groupBy("trip_src_file").agg(F.count(F.lit(1)).alias("n"),
                                           F.bool_and(same).alias("ok")).collect()}


def test_alignment_verdict_sampled(spark, odd):
    brute = _brute_differs(spark, odd)
    full = {r["trip_src_file"]: (r["n_checked"], r["all_equal"])
            for r in alignment.alignment_verdict_sampled(spark, odd).collect()}
    assert full == brute
    small = {r["trip_src_file"]: r for r in
             alignment.alignment_verdict_sampled(spark, odd, k=25).collect()}
    assert set(small) == set(brute)
    for name, (n, ok) in brute.items():
        assert small[name]["n_checked"] == min(25, n)
        assert small[name]["file_month"] == int(name.rsplit("_", 1)[1].split(".")[0])
        if ok:
            assert small[name]["all_equal"]


def test_bag_row_union(spark, sf001):
    run = bootstrap.LittleBootstrap(spark, sf001)
    union = bootstrap.blb_bag_row_union(spark, sf001)
    m = run.m
    total = union.agg(F.sum("n_bags")).first()[0]
    assert total == 10 * m and m <= union.count() <= 10 * m
    ids = ["trip_src_file", "trip_line_no", "fare_src_file", "fare_line_no"]
    brute = run.subsamples().groupBy(*ids).agg(F.count(F.lit(1)).alias("n_bags"))
    assert sorted(map(tuple, union.collect())) == sorted(map(tuple, brute.collect()))
