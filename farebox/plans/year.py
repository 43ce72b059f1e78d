"""Results for the year so far, refreshed as monthly files arrive.

A delivery holds the trip and fare lines of one or more months.  What later
results need of it is saved by month: a frequency table of net fares, the
narrow lines that may still find their partner, and the regression sums of the
pairs that the delivery completes.  New lines meet old ones in both directions,
since a trip may be delivered before its fare or after it; old lines never meet
old ones again.  The log of deliveries is written last: a delivery that stopped
halfway is never read, and a month delivered again takes the place of its
earlier delivery.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import net_fare
from farebox.operators.joins import join_trip_fare
from farebox.operators.quantiles import exact_deciles, value_frequencies
from farebox.operators.regression import merge_stats, ols_from_sums, sufficient_stats
from farebox.plans.common import output_folder
from farebox.schemas import LINE_ID, TRIP_KEY
from farebox.session import new_folder
from farebox.sources.tables import distinct_lines, read_table, with_file_month

#: The measure that each side brings to the regression.
MEASURES = {"trips": "trip_time_in_secs", "fares": "net_fare"}


def _live_months(spark: SparkSession, state: str) -> dict[int, tuple[int, str]]:
    """Month -> number and id of its latest delivery, from the log (a row for each month of each delivery)."""
    try:
        log = spark.read.parquet(f"{state}/log").collect()
    except AnalysisException:
        return {}
    return {r["file_month"]: (r["number"], r["delivery"]) for r in sorted(log, key=lambda r: r["number"])}


def _saved(spark: SparkSession, state: str, part: str, live: dict[int, tuple[int, str]], schema: T.StructType) -> DataFrame:
    """The live months' rows of a saved part; superseded months are skipped by their folders."""
    months = {}
    for month, (_, delivery) in live.items():
        months.setdefault(delivery, []).append(month)
    parts = [spark.read.schema(schema).parquet(f"{state}/{part}/{delivery}").where(F.col("file_month").isin(own))
             for delivery, own in months.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def deliver_months(spark: SparkSession, state: str, trips: DataFrame, fares: DataFrame) -> list[int]:
    """Take in all months that the given lines hold, in place of what was delivered of them before.

    ``state`` is the folder with everything delivered so far (one delivery
    at a time).  Lines of files without a month in their name are left out.
    Returns the months taken in.
    """
    lines = {"trips": trips, "fares": fares.withColumn("net_fare", net_fare())}
    lines = {side: with_file_month(distinct_lines(rows.select(*TRIP_KEY, *LINE_ID, MEASURES[side])))
             .where("file_month IS NOT NULL") for side, rows in lines.items()}
    live = _live_months(spark, state)
    delivery, number = uuid.uuid4().hex, 1 + max((n for n, _ in live.values()), default=0)

    new = {}
    for side, rows in lines.items():
        path = f"{state}/{side}/{delivery}"
        rows.write.partitionBy("file_month").parquet(path)
        new[side] = spark.read.schema(rows.schema).parquet(path)
    months = sorted(r[0] for r in new["trips"].select("file_month").union(new["fares"].select("file_month")).distinct().collect())
    value_frequencies(new["fares"], "net_fare", by=["file_month"]).write.partitionBy("file_month").parquet(
        f"{state}/frequencies/{delivery}")

    kept = {month: at for month, at in live.items() if month not in months}
    old = {side: _saved(spark, state, side, kept, new[side].schema) for side in new}
    pairs = _pairs(new["trips"], new["fares"].unionByName(old["fares"]) if kept else new["fares"])
    if kept:
        pairs = pairs.unionByName(_pairs(old["trips"], new["fares"]))
    sufficient_stats(pairs, "x", "y", by=["trip_month", "fare_month"]).write.parquet(f"{state}/sums/{delivery}")
    if months:
        spark.createDataFrame([(m, number, delivery) for m in months], "file_month int, number long, delivery string") \
            .write.mode("append").parquet(f"{state}/log")
    return months


def _pairs(trips: DataFrame, fares: DataFrame) -> DataFrame:
    joined = join_trip_fare(trips, fares.withColumnRenamed("file_month", "fare_month"), ["trip_time_in_secs", "file_month"],
                            ["net_fare", "fare_month"], distinct=False)
    return joined.select(F.col("file_month").alias("trip_month"), "fare_month", F.col("trip_time_in_secs").alias("x"),
                         F.col("net_fare").alias("y"))


def results_to_date(spark: SparkSession, state: str) -> DataFrame:
    """Deciles and line after each delivered month: ``file_month, measure, value``.

    A month's results cover the files of all months up to it, as they are now.
    """
    live = _live_months(spark, state)
    measures = [f"decile_{d}" for d in range(11)] + ["slope", "intercept"]
    wanted = spark.createDataFrame([(m,) for m in live], "file_month int")  # as many rows as there are months
    if not live:
        return wanted.select("file_month", F.lit("").alias("measure"), F.lit(0.0).alias("value"))

    def up_to(parts: DataFrame, month: F.Column) -> DataFrame:
        later = F.array(*[F.lit(m) for m in sorted(live)])
        return parts.withColumn("as_of", F.explode(F.filter(later, lambda m: m >= month)))

    counted = T.StructType([T.StructField("file_month", T.IntegerType()), T.StructField("value", T.DecimalType(11, 2)),
                            T.StructField("freq", T.LongType())])
    frequencies = up_to(_saved(spark, state, "frequencies", live, counted), F.col("file_month"))
    frequencies = frequencies.groupBy("as_of", "value").agg(F.sum("freq").alias("freq"))
    deciles = exact_deciles(frequencies, by=["as_of"]).select(
        "as_of", F.concat(F.lit("decile_"), "decile").alias("measure"), F.col("value").cast("double").alias("value"))

    # The sums of two months' pairs count from whichever of the two was delivered last.
    sums = None
    for number, delivery in sorted(set(live.values())):
        before = [m for m, (n, _) in live.items() if n <= number]
        own = [m for m, (n, _) in live.items() if n == number]
        part = spark.read.parquet(f"{state}/sums/{delivery}").where(
            F.col("trip_month").isin(before) & F.col("fare_month").isin(before)
            & (F.col("trip_month").isin(own) | F.col("fare_month").isin(own)))
        sums = part if sums is None else sums.unionByName(part)
    fits = ols_from_sums(merge_stats(up_to(sums, F.greatest("trip_month", "fare_month")), by=["as_of"]), by=["as_of"])
    line = fits.unpivot("as_of", ["slope", "intercept"], "measure", "value")

    found = deciles.unionByName(line).withColumnRenamed("as_of", "file_month")
    return (wanted.withColumn("measure", F.explode(F.array(*map(F.lit, measures))))
            .join(found, ["file_month", "measure"], "left").select("file_month", "measure", "value"))


def year_to_date_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net fare deciles and the line of net fare on trip time as they stood after each month.

    All months that wait in the tables are taken in as one delivery; see
    :func:`deliver_months` for months that arrive later or again.
    """
    state = new_folder(output_folder(spark, "year_to_date_results", tables_dir))
    deliver_months(spark, state, read_table(spark, tables_dir, "trip_data"), read_table(spark, tables_dir, "trip_fare"))
    return results_to_date(spark, state)
