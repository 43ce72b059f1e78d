"""What cabs and drivers do over time: shifts, and trips under way at once.

A placeholder id can stand for a large share of all lines, so every timeline
is worked through in stretches (:func:`farebox.operators.timelines.running`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.timelines import micros, running
from farebox.plans.common import output_folder
from farebox.plans.outputs import save_intermediate
from farebox.plans.trips import cleaned_ids, reconciled_lines
from farebox.schemas import TRIP_KEY
from farebox.sources.tables import read_table

SECOND = 1_000_000
HOUR = 3600 * SECOND
#: Length of a stretch: most ids have many trips in one, and a placeholder id still has many stretches.
DAY = 24 * HOUR
#: A pause longer than this ends a driver's shift.
LONGEST_PAUSE = 6 * HOUR


def driver_shift_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, cabs, busy and idle seconds and net fare of every shift of every driver.

    A trip without a drop-off time, or with one before its pickup, ends at its
    pickup.  Lines without driver or pickup time belong to no shift.
    """
    lines = reconciled_lines(spark, tables_dir, ["dropoff_datetime"]).where(
        "status != 'fare_only' and hack_license is not null and pickup_datetime is not null")
    trips = lines.withColumn("dropoff_datetime", F.greatest("pickup_datetime", "dropoff_datetime"))
    moments = trips.groupBy("hack_license", "pickup_datetime", "medallion").agg(
        F.count(F.lit(1)).alias("trips"), F.max("dropoff_datetime").alias("dropoff_datetime"),
        F.sum("net_fare").alias("fares"))
    moments = moments.select("*", micros("pickup_datetime").alias("begin"), micros("dropoff_datetime").alias("end"))
    moments = save_intermediate(moments.withColumn("day", F.floor(F.col("begin") / DAY)),
                                f"{output_folder(spark, 'driver_shift_earnings', tables_dir)}/moments")
    driver, order = ["hack_license"], ["begin", "medallion"]
    rows = running(moments, driver, "day", order, F.max, {"busy_until": F.col("end")}, itself=False)
    first = F.col("busy_until").isNull() | (F.col("begin") - F.col("busy_until") > LONGEST_PAUSE)
    rows = running(rows, driver, "day", order, F.max, {"shift": F.when(first, F.col("begin"))})
    busy = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", "busy_until"))
    length = F.max("end") - F.min("begin")
    return rows.groupBy("hack_license", "shift").agg(
        F.min("pickup_datetime").alias("shift_start"), F.max("dropoff_datetime").alias("shift_end"),
        F.sum("trips").alias("n_trips"), F.count_distinct("medallion").alias("n_cabs"),
        (F.sum(busy) / SECOND).alias("occupied_secs"), ((length - F.sum(busy)) / SECOND).alias("idle_secs"),
        F.sum("fares").cast(T.DecimalType(21, 2)).alias("net_fare")).drop("shift")


def trips_at_once_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every cab and driver id its trips, those that overlap others, and the most at one moment.

    An id with several trips at once can't be one cab or person.  Lines of one
    trip key are one trip; lines without a drop-off after their pickup are left out.
    """
    # Copies of a line share its key, so they need no step of their own.
    trips = (read_table(spark, tables_dir, "trip_data").where("dropoff_datetime > pickup_datetime")
             .select(*cleaned_ids(), "pickup_datetime", "dropoff_datetime")
             .groupBy(*TRIP_KEY).agg(F.max("dropoff_datetime").alias("dropoff_datetime"))
             .select("medallion", "hack_license", micros("pickup_datetime").alias("begin"), micros("dropoff_datetime").alias("end")))
    ids = trips.select("begin", "end", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("id_kind"), F.col(kind).alias("id")) for kind in ("medallion", "hack_license")])).alias("of"))
    changes = ids.where("of.id is not null").select("of.*", F.explode(F.array(
        F.struct(F.col("begin").alias("moment"), F.lit(1).alias("begun"), F.lit(0).alias("ended"), "end"),
        F.struct(F.col("end").alias("moment"), F.lit(0).alias("begun"), F.lit(1).alias("ended"),
                 F.lit(None).cast(T.LongType()).alias("end")))).alias("change"))
    moments = (changes.select("id_kind", "id", "change.*").groupBy("id_kind", "id", "moment")
               .agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"), F.max("end").alias("end"))
               .withColumn("day", F.floor(F.col("moment") / DAY)))
    folder = output_folder(spark, "trips_at_once_by_id", tables_dir)
    moments = save_intermediate(moments, f"{folder}/moments")
    who = ["id_kind", "id"]
    rows = running(moments, who, "day", ["moment"], F.sum, {"under_way": F.col("begun") - F.col("ended")})
    rows = save_intermediate(rows, f"{folder}/under_way")  # the next step reads them twice
    rows = running(rows, who, "day", ["moment"], F.min, {"next_begin": F.when(F.col("begun") > 0, F.col("moment"))},
                   itself=False, backwards=True)
    # Where one trip is under way after a pickup, it is the one that begins there, and ``end`` is its end.
    shared = (F.col("under_way") > 1) | (F.col("next_begin") < F.col("end"))
    return rows.groupBy(*who).agg(
        F.sum("begun").alias("n_trips"), F.sum(F.when(shared, F.col("begun")).otherwise(0)).alias("n_overlapping"),
        F.max("under_way").alias("max_at_once"))
