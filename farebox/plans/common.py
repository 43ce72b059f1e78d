"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import net_fare
from farebox.operators.joins import join_trip_fare
from farebox.sources.tables import read_table
from farebox.session import job_folder

#: The four source-line columns that identify a joined pair.
PAIR_ID = ["trip_src_file", "trip_line_no", "fare_src_file", "fare_line_no"]


def joined_pairs(spark: SparkSession, tables_dir: str,
                 trip_cols: tuple[str, ...] = ("trip_time_in_secs",),
                 fare_cols: tuple[str, ...] = ("tolls_amount", "total_amount")) -> DataFrame:
    """Distinct trip lines inner-joined to distinct fare lines on the trip key."""
    return join_trip_fare(read_table(spark, tables_dir, "trip_data"),
                          read_table(spark, tables_dir, "trip_fare"), trip_cols, fare_cols)


def regression_pairs(spark: SparkSession, tables_dir: str,
                     fare_cols: tuple[str, ...] = ()) -> DataFrame:
    """Joined pairs with ``x`` = trip time and ``y`` = net fare, both non-null."""
    pairs = joined_pairs(spark, tables_dir, fare_cols=("tolls_amount", "total_amount", *fare_cols))
    return (pairs.select(*PAIR_ID, "vendor_id", *fare_cols,
                         F.col("trip_time_in_secs").alias("x"), net_fare().alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def output_folder(spark: SparkSession, job: str, tables_dir: str, *params: object) -> str:
    return job_folder(spark, job, tables_dir.rstrip("/"), *params)


def as_int(c: str) -> F.Column:
    return F.col(c).cast(T.IntegerType()).alias(c)
