"""Scans of delimited files and raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import file_month
from farebox.schemas import TRIP_DATA, TRIP_FARE

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = True, sep: str = ",", glob: str | None = None,
                   null_text: str = r"\N") -> DataFrame:
    """Typed scan of delimited files (a file, a glob, or a folder with all folders below it).

    One header per file is skipped.  A field without any character is null,
    as is ``null_text``; a quoted empty field is empty text, and a quote inside
    quotes is doubled.  Bad fields become null (PERMISSIVE), so filtering stays
    explicit in the job.  Adds ``src_file`` (the file name) and ``file_month``
    (the number after its last ``_``).
    """
    reader = (spark.read.schema(schema).option("header", header).option("sep", sep)
              .option("mode", "PERMISSIVE").option("nullValue", null_text)
              .option("escape", '"').option("recursiveFileLookup", True)
              .option("timestampNTZFormat", TIMESTAMP_FORMAT))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(path)
    return (df.withColumn("src_file", F.col("_metadata.file_name"))
            .withColumn("file_month", file_month(F.col("src_file"))))


def scan_trip_data(spark: SparkSession, path: str, header: bool = True, null_text: str = r"\N") -> DataFrame:
    """The 14 trip columns of trip files."""
    return scan_delimited(spark, path, TRIP_DATA, header, glob="trip_data_*", null_text=null_text)


def scan_trip_fare(spark: SparkSession, path: str, header: bool = True, null_text: str = r"\N") -> DataFrame:
    """The 11 fare columns of fare files."""
    return scan_delimited(spark, path, TRIP_FARE, header, glob="trip_fare_*", null_text=null_text)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Schemaless line scan: ``value`` per line, headers included."""
    return spark.read.text(path)
