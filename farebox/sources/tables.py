"""Reading the stored tables.

Every stored line table carries ``src_file`` and ``line_no``; a retried load
can repeat a line exactly, so rows equal in both are copies of one line and
every job counts them once (:func:`distinct_lines`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import file_month
from farebox.schemas import LINE_ID


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per source line (``src_file``, ``line_no``).

    Copies of a line are equal in every column, so which copy survives does
    not matter.  Partial aggregation removes most copies before the shuffle.
    """
    return df.dropDuplicates(LINE_ID)


def lines_by_key(df: DataFrame, keys: Sequence[str], line_id: Sequence[str] = LINE_ID) -> DataFrame:
    """One row per source line, as :func:`distinct_lines`, with all lines of a key in one partition.

    A join, window or grouping by ``keys`` that follows moves no line again.
    The other columns are kept as one struct on the way, for which Spark removes
    copies in sorted order: the join needs that order too, and no task holds a hash table of its lines.
    """
    ids = [*keys, *line_id]
    moved, values = df.repartition(*keys), [c for c in df.columns if c not in ids]
    if not values:
        return moved.distinct()
    lines = moved.groupBy(*ids).agg(F.any_value(F.struct(*values)).alias("_values"))
    return lines.select(*[c if c in ids else f"_values.{c}" for c in df.columns])


def with_file_month(df: DataFrame, name: str = "file_month") -> DataFrame:
    return df.withColumn(name, file_month(F.col("src_file")))


def trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trip lines."""
    return distinct_lines(read_table(spark, tables_dir, "trip_data"))


def fare_lines_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed fare lines."""
    return distinct_lines(read_table(spark, tables_dir, "trip_fare"))


def raw_fare_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw fare lines (``src_file``, ``line_no``, ``line``)."""
    return distinct_lines(read_table(spark, tables_dir, "fare_lines"))


def raw_term_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw regression records (``src_file``, ``line_no``, ``line``)."""
    return distinct_lines(read_table(spark, tables_dir, "term_lines"))
