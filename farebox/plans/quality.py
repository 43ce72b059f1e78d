"""Data-quality reports over the loaded lines: fare arithmetic and late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import file_month
from farebox.sources.tables import fare_lines_typed, trip_lines

FARE_PARTS = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount"]


def fare_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fare file: lines whose total differs from the sum of its parts, plus totals.

    ``n_incomplete`` counts lines with a null part or total; ``n_mismatch``
    the complete lines whose parts do not add up to the total (exact cents);
    ``max_abs_gap`` the largest such difference.  A final row with null
    ``src_file`` holds the totals over all files.
    """
    fares = fare_lines_typed(spark, tables_dir)
    complete = F.lit(True)
    parts = F.lit(0).cast(T.DecimalType(10, 2))
    for c in FARE_PARTS + ["total_amount"]:
        complete = complete & F.col(c).isNotNull()
    for c in FARE_PARTS:
        parts = parts + F.col(c)
    gap = F.when(complete, F.abs(F.col("total_amount") - parts))
    return (fares.select("src_file", complete.alias("_complete"), gap.alias("_gap"))
            .rollup("src_file").agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.count(F.when(~F.col("_complete"), 1)).alias("n_incomplete"),
                F.count(F.when(F.col("_gap") > 0, 1)).alias("n_mismatch"),
                F.max(F.when(F.col("_gap") > 0, F.col("_gap"))).cast(T.DecimalType(12, 2))
                .alias("max_abs_gap")))


def late_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip file: lines whose pickup falls in another month than the file's.

    Late lines sit in the next month's file; by-month results count them in
    the month of their file.  ``n_null_pickup`` counts lines without a pickup
    time.  A final row with null ``src_file`` holds the totals.
    """
    trips = trip_lines(spark, tables_dir).select(
        "src_file", file_month(F.col("src_file")).alias("_fm"), "pickup_datetime")
    late = F.col("pickup_datetime").isNotNull() & (F.month("pickup_datetime") != F.col("_fm"))
    return (trips.rollup("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("pickup_datetime").isNull(), 1)).alias("n_null_pickup"),
        F.count(F.when(late, 1)).alias("n_late")))
