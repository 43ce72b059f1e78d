"""Structured Streaming versions of the incremental jobs.

Every job reads Parquet files as they land in a folder, keeps its state in a
checkpoint (offsets, de-duplication and join state, aggregates), and writes
its outputs so that a stop and restart at any point neither loses nor
double-counts a line:

* aggregates run in ``complete`` mode and each micro-batch overwrites the
  output with the full current table;
* appended outputs go to ``foreachBatch`` folders named by batch id, which a
  re-run of that batch overwrites.

Exact copies of a line (same ``src_file`` and ``line_no``) may arrive in
different batches; streaming ``dropDuplicates`` keeps the ids it has seen in
the state store, and the trip-fare join keeps its lines as a table.  No watermark is set: a fare may arrive long before or
after its trip, and no line may be dropped as late.  State therefore grows
with the number of distinct lines; use the RocksDB state store provider
(see :mod:`farebox.session`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import net_fare
from farebox.operators.joins import join_trip_fare
from farebox.operators.parsing import classify_fare_lines
from farebox.operators.quantiles import exact_deciles
from farebox.operators.regression import SUMS, constant_x, fit_from_sums, merge_stats, sufficient_stats
from farebox.schemas import LINE_ID, RAW_LINES, TRIP_DATA_LINES, TRIP_FARE_LINES, TRIP_KEY


#: Files that one micro-batch takes at most, so that a first run works through
#: a large backlog in bounded steps.
MAX_FILES = 1000
#: What may follow a table's name in the name of a landed file or folder.
SUFFIX = "{,[-.0-9]*,_[0-9]*}"


def read_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                max_files: int | None = MAX_FILES) -> DataFrame:
    """A stream of the Parquet data of ``table`` landing in ``folder``.

    Picks up single files and folders of part files as they appear.  They are
    named ``<table>.parquet``, or carry a number or date after the table's name
    (``trip_fare_07.parquet``, ``trip_fare-2013-07.parquet``).
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{SUFFIX}.parquet")


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _fare_values(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    fares = read_stream(spark, source, "trip_fare", TRIP_FARE_LINES, max_files)
    return (fares.dropDuplicates(LINE_ID)
            .select(net_fare().alias("value")).where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("freq")))


FREQ_SCHEMA = "value decimal(11,2), freq bigint"


def stream_net_fare_frequencies(spark: SparkSession, source: str, out: str,
                                max_files: int | None = MAX_FILES) -> DataFrame:
    """Running frequency table of net fare over a stream of fare files."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/frequencies")

    _run(_fare_values(spark, source, max_files).writeStream.outputMode("complete")
         .foreachBatch(publish), f"{out}/checkpoint")
    return _read_or_empty(spark, f"{out}/frequencies", FREQ_SCHEMA)


def stream_net_fare_deciles(spark: SparkSession, source: str, out: str,
                            max_files: int | None = MAX_FILES) -> DataFrame:
    """Exact rounded-rank deciles of net fare, updated after every batch."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        frequencies = batch.persist()  # the deciles read it several times
        exact_deciles(frequencies).write.mode("overwrite").parquet(f"{out}/deciles")
        frequencies.unpersist()

    _run(_fare_values(spark, source, max_files).writeStream.outputMode("complete")
         .foreachBatch(publish), f"{out}/checkpoint")
    return _read_or_empty(spark, f"{out}/deciles", "decile int, value decimal(11,2)")


JOIN_COLUMNS = [*TRIP_KEY, "trip_time_in_secs", "tolls_amount", "total_amount",
                "trip_src_file", "trip_line_no", "fare_src_file", "fare_line_no"]


PAIR_SCHEMA = ("medallion string, hack_license string, vendor_id string, pickup_datetime timestamp_ntz, "
               "trip_time_in_secs int, tolls_amount decimal(10,2), total_amount decimal(10,2), "
               "trip_src_file string, trip_line_no bigint, fare_src_file string, fare_line_no bigint")


def _join_arriving(spark: SparkSession, source: str, out: str, max_files: int | None,
                   publish: Callable[[DataFrame, int], None]) -> None:
    """Call ``publish`` with the pairs that each batch of trip and fare lines completes, and the batch's id.

    The lines of every batch are kept as a table below ``out``, so a line that
    comes late still meets all lines before it.  New trips are joined with all
    fares, and earlier trips with the new fares; each pair forms once.  Copies
    within a batch are kept and count once in the join, which brings them together anyway.
    """
    # A null key part matches nothing: such lines are not kept.
    keyed = " and ".join(f"{k} is not null" for k in TRIP_KEY)

    def side(table: str, schema: T.StructType, *values: str) -> DataFrame:
        return read_stream(spark, source, table, schema, max_files).where(keyed).select(
            F.lit(table).alias("side"), *LINE_ID, *TRIP_KEY, *values)

    lines = side("trip_data", TRIP_DATA_LINES, "trip_time_in_secs").unionByName(
        side("trip_fare", TRIP_FARE_LINES, "tolls_amount", "total_amount"), allowMissingColumns=True)

    def pairs(trips: DataFrame, fares: DataFrame) -> DataFrame:
        return join_trip_fare(trips.where("side = 'trip_data'"), fares.where("side = 'trip_fare'"),
                              ["trip_time_in_secs"], ["tolls_amount", "total_amount"]).select(*JOIN_COLUMNS)

    def join(batch: DataFrame, batch_id: int) -> None:
        new, earlier = batch, None
        if batch_id:
            earlier = spark.read.parquet(f"{out}/lines").where(F.col("batch_id") < batch_id).select(*batch.columns)
            seen = batch.sparkSession.read.parquet(f"{out}/lines").where(F.col("batch_id") < batch_id)
            new = new.join(seen.select("side", *LINE_ID), ["side", *LINE_ID], "left_anti")
        folder = f"{out}/lines/batch_id={batch_id}"
        new.write.mode("overwrite").parquet(folder)
        new = spark.read.schema(batch.schema).parquet(folder)
        found = pairs(new, new)
        if earlier is not None:
            found = found.unionByName(pairs(new, earlier)).unionByName(pairs(earlier, new))
        publish(found, batch_id)

    _run(lines.writeStream.outputMode("append").foreachBatch(join), f"{out}/checkpoint")


def stream_trip_fare_join(spark: SparkSession, source: str, out: str,
                          max_files: int | None = MAX_FILES) -> DataFrame:
    """Inner join of both streams on the trip key; each pair appended exactly once."""
    def publish(pairs: DataFrame, batch_id: int) -> None:
        pairs.write.mode("overwrite").parquet(f"{out}/pairs/batch_id={batch_id}")

    _join_arriving(spark, source, out, max_files, publish)
    return _read_or_empty(spark, f"{out}/pairs", PAIR_SCHEMA).select(*JOIN_COLUMNS)


def stream_regression_sums(spark: SparkSession, source: str, out: str,
                           max_files: int | None = MAX_FILES) -> DataFrame:
    """Running regression sums and fit over the streaming trip-fare join.

    Each batch's new pairs are summed and saved under its batch id; the
    result merges all saved partial sums.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select(F.col("trip_time_in_secs").alias("x"), net_fare().alias("y"))
        (sufficient_stats(pairs, "x", "y").write.mode("overwrite")
         .parquet(f"{out}/sums/batch_id={batch_id}"))

    _join_arriving(spark, source, out, max_files, publish)
    parts = _read_or_empty(spark, f"{out}/sums",
                           "n bigint, sx decimal(38,0), sy decimal(38,2), "
                           "sxy decimal(38,2), sxx decimal(38,0)")
    merged = merge_stats(parts.select(*SUMS))
    slope, intercept = fit_from_sums(*[F.col(c) for c in SUMS],
                                     constant=constant_x(F.col("n"), F.col("sx"), F.col("sxx")))
    return merged.select(*SUMS, slope.alias("slope"), intercept.alias("intercept"))


QUARANTINE_COLUMNS = ["src_file", "line_no", "status", "line", "medallion", "pickup_datetime",
                      "tolls_amount", "total_amount"]


def stream_fare_lines_quarantine(spark: SparkSession, source: str, out: str,
                                 max_files: int | None = MAX_FILES) -> DataFrame:
    """Parse raw fare lines as they arrive; ok rows to a typed table, bad lines aside."""
    lines = read_stream(spark, source, "fare_lines", RAW_LINES, max_files).dropDuplicates(LINE_ID)

    def publish(batch: DataFrame, batch_id: int) -> None:
        classified = classify_fare_lines(batch).persist()  # written three times
        classified.write.mode("overwrite").parquet(f"{out}/lines/batch_id={batch_id}")
        (classified.where(F.col("status") == "ok").drop("line", "status")
         .write.mode("overwrite").parquet(f"{out}/fares/batch_id={batch_id}"))
        (classified.where(F.col("status") == "bad").select("src_file", "line_no", "line")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        classified.unpersist()

    _run(lines.writeStream.outputMode("append").foreachBatch(publish), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/lines").select(*QUARANTINE_COLUMNS)
