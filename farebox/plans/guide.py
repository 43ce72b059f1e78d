"""What trips between areas cost, and whether a new month looks like the months before."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import file_month, net_fare
from farebox.operators.quantiles import deciles_of
from farebox.operators.timelines import running
from farebox.plans.common import output_folder
from farebox.plans.outputs import save_intermediate
from farebox.plans.trips import reconciled_lines
from farebox.sources.tables import fare_lines_typed, trip_lines

#: Columns of the four area numbers: the trip line's column and the most degrees it can have.
AREAS = {"pickup_lon": ("pickup_longitude", 180), "pickup_lat": ("pickup_latitude", 90),
         "dropoff_lon": ("dropoff_longitude", 180), "dropoff_lat": ("dropoff_latitude", 90)}


def fare_guide_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low, usual and high net fare and usual time of the trips from one area to another.

    An area is a hundredth of a degree wide and high.  Trips with a coordinate
    that is missing, 0 or off the globe are left out.
    """
    trips = reconciled_lines(spark, tables_dir, [c for c, _ in AREAS.values()]).where("status = 'paired' and net_fare is not null")
    for column, most in AREAS.values():
        trips = trips.where((F.abs(column) <= most) & (F.col(column) != 0))
    # A border such as -73.98 may be stored as a number just below it.
    numbers = [F.floor((F.col(c) + 1e-9) * 100).cast(T.IntegerType()).alias(area) for area, (c, _) in AREAS.items()]
    trips = save_intermediate(trips.select(*numbers, "net_fare", "trip_time_in_secs"),
                              f"{output_folder(spark, 'fare_guide_by_area', tables_dir)}/trips")

    def deciles(value: str, names: dict[int, str]) -> DataFrame:
        found = deciles_of(trips, value, by=list(AREAS)).where(F.col("decile").isin(*names))
        return found.select(*AREAS, *[F.when(F.col("decile") == d, F.col("value")).alias(n) for d, n in names.items()])

    # Put together by one grouping: a join would have the trips of each value counted again, without null areas.
    counted = trips.select(*AREAS, F.lit(1).alias("n"))
    fares = deciles("net_fare", {1: "low_fare", 5: "usual_fare", 9: "high_fare"})
    times = deciles("trip_time_in_secs", {5: "usual_time"})
    found = counted.unionByName(fares, allowMissingColumns=True).unionByName(times, allowMissingColumns=True)
    return found.groupBy(*AREAS).agg(F.sum("n").alias("n"), *[
        F.max(c).alias(c) for c in ("low_fare", "usual_fare", "high_fare", "usual_time")])


def month_arrival_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's fares, times and distances are spread unlike those of all months before.

    ``difference`` is the largest gap between the two cumulative shares
    (Kolmogorov and Smirnov's distance).  Only counts of different values are
    sorted, in ranges, with one column for each month.
    """
    def measured(lines: DataFrame, **measures: Column) -> DataFrame:
        return lines.select(file_month().alias("file_month"), F.explode(F.array(*[
            F.struct(F.lit(name).alias("measure"), value.cast(T.DoubleType()).alias("value"))
            for name, value in measures.items()])).alias("m")).select("file_month", "m.*")

    values = measured(fare_lines_typed(spark, tables_dir), net_fare=net_fare()).unionByName(measured(
        trip_lines(spark, tables_dir), trip_time_in_secs=F.col("trip_time_in_secs"), trip_distance=F.col("trip_distance")))
    finite = F.when(F.abs("value") < float("inf"), F.col("value"))
    folder = output_folder(spark, "month_arrival_check", tables_dir)
    counts = save_intermediate(values.where("file_month is not null").groupBy("measure", "file_month", finite.alias("value"))
                               .agg(F.count(F.lit(1)).alias("n")), f"{folder}/counts")
    delivered = counts.groupBy("file_month", "measure").agg(
        F.sum("n").alias("n_lines"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing"))

    months = sorted(r[0] for r in counts.select("file_month").distinct().collect())
    if not months:
        return delivered.withColumn("difference", F.lit(None).cast(T.DoubleType()))
    by_month = counts.where("value is not null").groupBy("measure", "value").agg(*[
        F.sum(F.when(F.col("file_month") == m, F.col("n")).otherwise(0)).alias(f"n{m}") for m in months])
    ranges = save_intermediate(by_month.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()),
                               f"{folder}/ranges")
    upto = running(ranges, ["measure"], "range", ["value"], F.sum, {f"upto{m}": F.col(f"n{m}") for m in months})
    totals = ranges.groupBy("measure").agg(*[F.sum(f"n{m}").alias(f"all{m}") for m in months])
    shares = upto.join(F.broadcast(totals), "measure")

    def gap(i: int) -> Column:
        def earlier(prefix: str) -> Column:
            return reduce(add, [F.col(f"{prefix}{m}") for m in months[:i]], F.lit(0))
        return F.abs(F.try_divide(F.col(f"upto{months[i]}"), F.col(f"all{months[i]}"))
                     - F.try_divide(earlier("upto"), earlier("all")))

    gaps = shares.groupBy("measure").agg(F.array(*[
        F.struct(F.lit(m).alias("file_month"), F.max(gap(i)).alias("difference")) for i, m in enumerate(months)]).alias("gaps"))
    return delivered.join(gaps.select("measure", F.inline("gaps")), ["file_month", "measure"], "left")
