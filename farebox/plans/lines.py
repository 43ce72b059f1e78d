"""Jobs over raw text: fare lines received as text and tagged regression records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.parsing import (
    classify_fare_lines, net_fare_from_lines, parse_term_records, pick_fields, sum_by_key,
)
from farebox.operators.quantiles import deciles_of, value_frequencies
from farebox.operators.regression import fit_from_sums
from farebox.plans.common import output_folder
from farebox.plans.outputs import load_table, save_intermediate, write_result_text
from farebox.sources.tables import raw_fare_lines, raw_term_lines


def pick_fare_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields 1 and 5 and the last two fields of every raw fare line, as text."""
    return pick_fields(raw_fare_lines(spark, tables_dir),
                       {"medallion": 1, "payment_type": 5, "tolls_text": -2, "total_text": -1})


def net_fare_lines_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net fare per raw line; lines without two numeric last fields are dropped."""
    return net_fare_from_lines(raw_fare_lines(spark, tables_dir), "drop")


def net_fare_lines_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net fare per raw line; null where the last two fields are not numbers."""
    return net_fare_from_lines(raw_fare_lines(spark, tables_dir), "null")


def net_fare_lines_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net fare per raw line; a missing or non-numeric field counts as zero."""
    return net_fare_from_lines(raw_fare_lines(spark, tables_dir), "zero")


def fare_deciles_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded-rank deciles straight from raw fare lines, written as text."""
    lines = spark.read.parquet(f"{tables_dir.rstrip('/')}/fare_lines.parquet")
    usable = net_fare_from_lines(lines.dropDuplicates(["src_file", "line_no"]), "drop")
    deciles = deciles_of(usable, "net_fare")
    base = output_folder(spark, "fare_deciles_text", tables_dir)
    saved = save_intermediate(deciles, f"{base}/deciles")
    write_result_text(saved, f"{base}/text", ["value"], order_by=["decile"], single_file=True)
    return saved


def fare_frequency_table_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency table of net fare from raw lines, written as value TAB count."""
    usable = net_fare_from_lines(raw_fare_lines(spark, tables_dir), "drop")
    freqs = value_frequencies(usable, "net_fare")
    base = output_folder(spark, "fare_frequency_table_text", tables_dir)
    saved = save_intermediate(freqs, f"{base}/table")
    write_result_text(saved, f"{base}/text", ["value", "freq"])
    return saved


def quarantine_fare_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fare rows from raw lines, with unparseable lines set aside.

    Writes ``ok`` rows to a typed fare table and ``bad`` lines, unchanged, to
    a quarantine table; returns every line with its status.
    """
    classified = classify_fare_lines(raw_fare_lines(spark, tables_dir))
    base = output_folder(spark, "quarantine_fare_lines", tables_dir)
    saved = save_intermediate(classified, f"{base}/classified")
    write_fare_outcomes(saved, base)
    return saved


def write_fare_outcomes(classified: DataFrame, base: str) -> None:
    """Write the typed table ``fare_lines_ok`` of ``ok`` rows and the quarantine
    table ``fare_lines_quarantine`` of ``bad`` lines, unchanged, below ``base``."""
    ok = classified.where(F.col("status") == "ok").drop("status", "line")
    load_table(ok, "fare_lines_ok", f"{base}/fares")
    bad = classified.where(F.col("status") == "bad").select("src_file", "line_no", "line")
    load_table(bad, "fare_lines_quarantine", f"{base}/quarantine")


def fare_lines_parse_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw fare file: lines, headers, clean parses and failures, plus totals."""
    classified = classify_fare_lines(raw_fare_lines(spark, tables_dir)).select("src_file", "status")
    return (classified.rollup("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("status") == "header", 1)).alias("n_header"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("n_ok"),
        F.count(F.when(F.col("status") == "bad", 1)).alias("n_bad")))


def sum_term_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of numeric regression records per key."""
    return sum_by_key(parse_term_records(raw_term_lines(spark, tables_dir)))


def term_records_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope and intercept from the summed N, X, Y, XY and X2 records."""
    sums = sum_term_records(spark, tables_dir)
    pivot = sums.groupBy().pivot("key", ["N", "X", "Y", "XY", "X2"]).agg(F.first("total"))
    slope, intercept = fit_from_sums(F.col("N"), F.col("X"), F.col("Y"), F.col("XY"), F.col("X2"))
    complete = F.col("N").isNotNull() & F.col("X").isNotNull() & F.col("Y").isNotNull() \
        & F.col("XY").isNotNull() & F.col("X2").isNotNull()
    return pivot.select(F.col("N").cast(T.DoubleType()).alias("n"),
                        F.when(complete, slope).alias("slope"),
                        F.when(complete, intercept).alias("intercept"))
