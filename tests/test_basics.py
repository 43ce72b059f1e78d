"""Small operators and the delimited-file scans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from farebox.operators.basics import attach_values, gather_rows
from farebox.operators.positions import number_lines_in_file_order
from farebox.sources.text import scan_trip_fare


def test_lookups(spark):
    rows = spark.createDataFrame([("f", 1, 10), ("f", 2, 20)], "src_file string, row_no long, x int")
    pos = spark.createDataFrame([("f", 2), ("f", 2)], "src_file string, row_no long")
    assert [r["x"] for r in gather_rows(rows, pos).collect()] == [20]
    slots = spark.createDataFrame([(1, 5), (2, 9)], "slot int, global_row long")
    values = spark.createDataFrame([(5, 1.5)], "global_row long, y double")
    got = sorted((r["slot"], r["y"]) for r in attach_values(slots, values).collect())
    assert got == [(1, 1.5), (2, None)]


def test_scan_and_number_fare_files_in_file_order(spark, scratch):
    # Made-up fare files: a header per file, then numbered lines.
    folder = f"{scratch}/in"
    os.makedirs(folder)
    header = ("medallion,hack_license,vendor_id,pickup_datetime,payment_type,fare_amount,"
              "surcharge,mta_tax,tip_amount,tolls_amount,total_amount\n")
    sizes = {1: 3000, 2: 10, 10: 2500}
    for month, n in sizes.items():
        with open(f"{folder}/trip_fare_{month}.csv", "w") as fh:
            fh.write(header)
            for i in range(1, n + 1):
                fh.write(f"M{i},H{i},AXV,2013-01-01 00:00:00,CSH,{i}.5,0,0.5,0,0,{i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        scanned = scan_trip_fare(spark, folder)
        numbered = number_lines_in_file_order(scanned, f"{scratch}/saved")
        bad = numbered.where(F.col("medallion") != F.concat(F.lit("M"), F.col("line_no").cast("string")))
        assert bad.count() == 0
        counts = {r["file_month"]: r["count"] for r in numbered.groupBy("file_month").count().collect()}
        assert counts == sizes
        assert numbered.schema["total_amount"].dataType.simpleString() == "decimal(10,2)"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_files_are_named_once_for_each_split(spark, scratch):
    # Made-up lines.
    spark.range(30).selectExpr("concat('M', id) as medallion").coalesce(2).write.text(f"{scratch}/in")
    numbered = number_lines_in_file_order(
        spark.read.text(f"{scratch}/in"), f"{scratch}/saved",
        lambda files: files.withColumns({"src_file": F.substring_index("src_file", "/", -1), "length": F.length("src_file")}))
    rows = numbered.collect()
    assert {r["src_file"] for r in rows} == {f for f in os.listdir(f"{scratch}/in") if f.startswith("part-")}
    assert all(r["length"] > len(r["src_file"]) for r in rows)
    assert sorted(r["line_no"] for r in rows) == sorted([*range(1, 16)] * 2)
    above_the_join = numbered._jdf.queryExecution().optimizedPlan().toString().partition("Join")[0]
    assert "substring_index(" not in above_the_join


def test_numbering_leaves_the_lines_where_they_are(spark, scratch):
    # Made-up lines; without automatic broadcasts a join would deal out both of its sides.
    spark.range(30).selectExpr("concat('M', id) as medallion").write.text(f"{scratch}/in")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = number_lines_in_file_order(spark.read.text(f"{scratch}/in"), f"{scratch}/saved")
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert numbered.count() == 30
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
