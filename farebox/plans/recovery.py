"""Fares that the trip join loses to one wrong part of the key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.timelines import micros
from farebox.plans.common import output_folder
from farebox.plans.outputs import save_intermediate
from farebox.plans.trips import reconcile_trips_and_fares
from farebox.schemas import DRIVER_KEY, TRIP_KEY

#: Microseconds that two clocks may be apart for one ride.
CLOCK_GAP = 5_000_000


def recover_unmatched_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leftover trip and fare lines paired where each is the other's only near match.

    A near match agrees in three parts of the key; pickup times may differ by
    five seconds at most.  Lines are counted for each three parts before both
    sides meet, so lines that share an id with many others form no pairs.
    Lines without a partner are returned as ``ambiguous`` if they have near
    matches, else as ``unmatched``.
    """
    rows = reconcile_trips_and_fares(spark, tables_dir).where("status != 'paired'")
    lines = save_intermediate(rows.select(
        (F.col("status") == "trip_only").alias("is_trip"),
        F.struct(F.coalesce("trip_src_file", "fare_src_file").alias("src_file"),
                 F.coalesce("trip_line_no", "fare_line_no").alias("line_no")).alias("line"),
        *DRIVER_KEY, micros("pickup_datetime").alias("pickup_datetime"), "trip_time_in_secs", "net_fare"),
        f"{output_folder(spark, 'recover_unmatched_fares', tables_dir)}/leftovers")

    near = _near_matches(lines).groupBy("is_trip", "line").agg(
        F.sum("n").alias("n"), F.min("other").alias("other"), F.min("wrong_part").alias("wrong_part"))
    only = near.where("n = 1")
    mutual = only.where("is_trip").select(F.col("line").alias("trip"), F.col("other").alias("fare"), "wrong_part").join(
        only.where("not is_trip").select(F.col("line").alias("fare"), F.col("other").alias("trip")), ["trip", "fare"])

    trips = lines.where("is_trip").select(F.col("line").alias("trip"), "trip_time_in_secs")
    fares = lines.where("not is_trip").select(F.col("line").alias("fare"), "net_fare")
    recovered = mutual.join(trips, "trip").join(fares, "fare").withColumn("status", F.lit("recovered"))
    found = mutual.select(F.explode(F.array(F.struct(F.lit(True).alias("is_trip"), F.col("trip").alias("line")),
                                            F.struct(F.lit(False).alias("is_trip"), F.col("fare").alias("line")))).alias("l"))
    status = F.when(F.col("n").isNull(), "unmatched").otherwise("ambiguous")
    alone = (lines.join(found.select("l.*"), ["is_trip", "line"], "left_anti")
             .join(near.select("is_trip", "line", "n"), ["is_trip", "line"], "left")
             .select(status.alias("status"), F.when(F.col("is_trip"), F.col("line")).alias("trip"),
                     F.when(~F.col("is_trip"), F.col("line")).alias("fare"), "trip_time_in_secs", "net_fare"))
    return recovered.unionByName(alone, allowMissingColumns=True).select(
        "status", "wrong_part", F.col("trip.src_file").alias("trip_src_file"), F.col("trip.line_no").alias("trip_line_no"),
        F.col("fare.src_file").alias("fare_src_file"), F.col("fare.line_no").alias("fare_line_no"),
        "trip_time_in_secs", "net_fare")


def _near_matches(lines: DataFrame) -> DataFrame:
    """For each line and possibly wrong part, the number ``n`` of near matches and the first, ``other``."""
    def rest(part: str) -> Column:
        """The parts that must agree; the pickup time stays, as its neighbours are looked up."""
        kept = [c for c in TRIP_KEY if c != part or c == "pickup_datetime"]
        whole = F.lit(True)
        for c in kept:
            whole = whole & F.col(c).isNotNull()
        return F.when(whole, F.struct(F.lit(part).alias("wrong_part"), *[
            (F.col(c) if c in kept else F.lit(None).cast(lines.schema[c].dataType)).alias(c) for c in TRIP_KEY]))

    keyed = lines.select("is_trip", "line", F.explode(F.array_compact(F.array(*[rest(c) for c in TRIP_KEY]))).alias("key"))
    groups = keyed.groupBy("key", "is_trip").agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("other"))
    timed = F.col("key.wrong_part") == "pickup_datetime"

    same = groups.where(~timed).withColumn("is_trip", ~F.col("is_trip"))
    moment = F.col("key.pickup_datetime")
    span = F.floor(moment / CLOCK_GAP)
    ids = [F.col(f"key.{c}").alias(c) for c in DRIVER_KEY]
    here = groups.where(timed).select("key", "is_trip", *ids, span.alias("span"), moment.alias("moment"))
    there = groups.where(timed).select(
        (~F.col("is_trip")).alias("is_trip"), *ids, F.explode(F.array(span - 1, span, span + 1)).alias("span"),
        moment.alias("other_moment"), "n", "other")
    close = (here.join(there, ["is_trip", *DRIVER_KEY, "span"])
             .where(F.abs(F.col("moment") - F.col("other_moment")) <= CLOCK_GAP)
             .groupBy("key", "is_trip").agg(F.sum("n").alias("n"), F.min("other").alias("other")))
    return keyed.join(same.unionByName(close), ["key", "is_trip"]).select(
        "is_trip", "line", "key.wrong_part", "n", "other")
