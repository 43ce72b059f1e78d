"""Streaming jobs run over the tables folder as their landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.common import output_folder
from farebox.streaming import jobs


def stream_net_fare_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running frequency table of net fare over fare files as they arrive."""
    out = output_folder(spark, "stream_net_fare_frequencies", tables_dir)
    return jobs.stream_net_fare_frequencies(spark, tables_dir, out)


def stream_net_fare_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact net fare deciles kept up to date over arriving fare files."""
    out = output_folder(spark, "stream_net_fare_deciles", tables_dir)
    return jobs.stream_net_fare_deciles(spark, tables_dir, out)


def stream_trip_fare_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched trip-fare pairs written as both streams arrive."""
    out = output_folder(spark, "stream_trip_fare_join", tables_dir)
    return jobs.stream_trip_fare_join(spark, tables_dir, out)


def stream_regression_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running regression sums and fit over the streaming join."""
    out = output_folder(spark, "stream_regression_sums", tables_dir)
    return jobs.stream_regression_sums(spark, tables_dir, out)


def stream_fare_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fare lines parsed as they arrive, bad lines quarantined."""
    out = output_folder(spark, "stream_fare_lines_quarantine", tables_dir)
    return jobs.stream_fare_lines_quarantine(spark, tables_dir, out)
