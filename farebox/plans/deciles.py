"""Frequency tables and deciles of net fare and trip time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import ascii_trim, file_month, net_fare
from farebox.operators.quantiles import (
    approx_deciles, cumulative_frequencies, deciles_of, exact_deciles, merge_frequencies,
    sorted_values, value_frequencies,
)
from farebox.plans.common import joined_pairs, output_folder
from farebox.schemas import TRIP_FARE_LINES, check_schema
from farebox.plans.outputs import save_intermediate, write_result_text
from farebox.sources.tables import fare_lines_typed, read_table, trip_lines


def net_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src_file, file_month, line_no, y`` for distinct fare lines (y may be null)."""
    fares = fare_lines_typed(spark, tables_dir)
    return fares.select("src_file", file_month(F.col("src_file")).alias("file_month"),
                        "line_no", net_fare().alias("y"), "payment_type")


def net_fare_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of each distinct net fare per month of fare files."""
    return value_frequencies(net_fares(spark, tables_dir), "y", by=["file_month"])


def net_fare_cumulative_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of net fares in ascending order of value."""
    freqs = value_frequencies(net_fares(spark, tables_dir), "y")
    return cumulative_frequencies(freqs)


def lowest_net_fares(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The k smallest net fares, ties as separate positions."""
    freqs = value_frequencies(net_fares(spark, tables_dir), "y")
    return sorted_values(freqs, k)


def fare_deciles_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven exact rounded-rank deciles of net fare, also written one per line as text."""
    raw = read_table(spark, tables_dir, "trip_fare")
    check_schema(raw.schema, TRIP_FARE_LINES, "trip_fare")
    deciles = deciles_of(net_fares(spark, tables_dir), "y")
    base = output_folder(spark, "fare_deciles_rank", tables_dir)
    saved = save_intermediate(deciles, f"{base}/deciles")
    write_result_text(saved, f"{base}/text", ["value"], order_by=["decile"], single_file=True)
    return saved


def fare_deciles_cumfreq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles by the cumulative-frequency rule from saved per-file frequency tables."""
    base = output_folder(spark, "fare_deciles_cumfreq", tables_dir)
    fares = net_fares(spark, tables_dir)
    parts = save_intermediate(value_frequencies(fares, "y", by=["src_file"]).repartition("src_file"),
                              f"{base}/partials", partition_by=["src_file"])
    merged = merge_frequencies(parts.drop("src_file"))
    return exact_deciles(merged, rule="cumfreq")


def merge_worker_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One frequency table of net fare from the workers' partial tables."""
    return merge_frequencies(read_table(spark, tables_dir, "freq_parts").select("value", "freq"))


def merged_parts_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles of the merged worker tables by both rules."""
    merged = merge_worker_frequencies(spark, tables_dir)
    rank = exact_deciles(merged, rule="rank", out="value_rank")
    cum = exact_deciles(merged, rule="cumfreq", out="value_cumfreq")
    return rank.join(cum, "decile").select("decile", "value_rank", "value_cumfreq")


def net_fare_deciles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded-rank deciles of net fare per month of fare files."""
    return deciles_of(net_fares(spark, tables_dir), "y", by=["file_month"])


def net_fare_deciles_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded-rank deciles per payment type, spelling variants merged."""
    fares = net_fares(spark, tables_dir).withColumn(
        "payment_type", F.upper(ascii_trim(F.col("payment_type"))))
    return deciles_of(fares, "y", by=["payment_type"])


def net_fare_deciles_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded-rank deciles of net fare per vendor code, as stored."""
    fares = fare_lines_typed(spark, tables_dir).select("vendor_id", net_fare().alias("y"))
    return deciles_of(fares, "y", by=["vendor_id"])


def joined_net_fare_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded-rank deciles of net fare over the trips joined to a fare."""
    pairs = joined_pairs(spark, tables_dir).select(net_fare().alias("y"))
    return deciles_of(pairs, "y")


def trip_time_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rounded-rank deciles of trip time over all trip lines."""
    trips = trip_lines(spark, tables_dir).select("trip_time_in_secs")
    return deciles_of(trips, "trip_time_in_secs")


def approx_net_fare_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of net fare in one bounded-memory pass."""
    return approx_deciles(net_fares(spark, tables_dir), "y")


def approx_trip_time_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of trip time with bounded rank error."""
    return approx_deciles(trip_lines(spark, tables_dir), "trip_time_in_secs")
