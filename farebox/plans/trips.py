"""Analyses of single trips: matching both files, fare bands and the quality of the fitted line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import ascii_trim, file_month, net_fare
from farebox.operators import bootstrap as blb
from farebox.operators.quantiles import exact_deciles
from farebox.operators.regression import (
    SUMS, constant_x, fit_from_sums, hc0_standard_errors, merge_stats, ols_fit, sufficient_stats,
)
from farebox.plans.bootstrap import LittleBootstrap
from farebox.plans.common import PAIR_ID, joined_pairs, output_folder, regression_pairs
from farebox.plans.outputs import save_intermediate
from farebox.schemas import DRIVER_KEY, LINE_ID, TRIP_KEY
from farebox.sources.tables import lines_by_key, read_table

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Trips that a meter can plausibly have recorded: seconds, and dollars above 0.
PLAUSIBLE_SECONDS, PLAUSIBLE_FARE = (60, 3600), 100


def cleaned_ids() -> list[Column]:
    """Cab, driver and vendor in capitals and without padding."""
    return [F.translate(ascii_trim(c), LOWER, UPPER).alias(c) for c in DRIVER_KEY]


def reconcile_trips_and_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip line with at most one fare line, and the lines of either side left over."""
    return reconciled_lines(spark, tables_dir)


def reconciled_lines(spark: SparkSession, tables_dir: str, trip_cols: Sequence[str] = ()) -> DataFrame:
    """Trip lines matched to fare lines one to one, with further columns of the trip line.

    Ids match despite case and padding.  Lines of one key pair up in the order
    of file and line number, so repeated keys never multiply rows.  A key names
    one cab at one second and holds few lines; the lines of both sides come
    together by key once.  Lines with a null key part match nothing.
    """
    def side(table: str, prefix: str) -> DataFrame:
        return read_table(spark, tables_dir, table).withColumns({
            f"{prefix}_{c}": F.col(c) for c in LINE_ID})

    trips = side("trip_data", "trip").select(*cleaned_ids(), "pickup_datetime", "trip_src_file", "trip_line_no",
                                             "trip_time_in_secs", *trip_cols)
    fares = side("trip_fare", "fare").select(*cleaned_ids(), "pickup_datetime", "fare_src_file", "fare_line_no",
                                             net_fare().alias("net_fare"))
    lines = trips.unionByName(fares, allowMissingColumns=True)
    whole = F.lit(True)
    for part in TRIP_KEY:
        whole = whole & F.col(part).isNotNull()
    so_far = Window.partitionBy(*TRIP_KEY).orderBy(*PAIR_ID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = F.when(F.col("trip_line_no").isNull(), F.count("fare_line_no").over(so_far)).otherwise(F.count("trip_line_no").over(so_far))
    keyed = lines_by_key(lines.where(whole), TRIP_KEY, PAIR_ID).withColumn("_turn", turn)
    # A turn has at most one line of each side, so the greatest value is the only one.
    rows = (keyed.groupBy(*TRIP_KEY, "_turn").agg(*[F.max(c).alias(c) for c in lines.columns if c not in TRIP_KEY])
            .drop("_turn").unionByName(lines.where(~whole).distinct()))
    status = (F.when(F.col("fare_line_no").isNull(), "trip_only")
              .when(F.col("trip_line_no").isNull(), "fare_only").otherwise("paired"))
    return rows.select(status.alias("status"), *PAIR_ID, *TRIP_KEY, "trip_time_in_secs", "net_fare", *trip_cols)


def net_fare_decile_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, length, distance and tip of the joined trips in each tenth of net fare.

    The trips are summed once for each different fare; both the cut points and
    the bands come from that small table.  Equal fares share a band.
    """
    pairs = joined_pairs(spark, tables_dir, ("trip_time_in_secs", "trip_distance"),
                         ("tip_amount", "tolls_amount", "total_amount"))
    measures = {"trip_time": F.col("trip_time_in_secs"), "trip_distance": F.nanvl("trip_distance", F.lit(None)),
                "tip": F.col("tip_amount")}
    sums = [s for name, value in measures.items()
            for s in (F.sum(value).alias(f"sum_{name}"), F.count(value).alias(f"n_{name}"))]
    fares = pairs.withColumn("y", net_fare()).where("y is not null").groupBy("y").agg(
        F.count(F.lit(1)).alias("freq"), *sums)
    fares = save_intermediate(fares, f"{output_folder(spark, 'net_fare_decile_profile', tables_dir)}/fares")
    cuts = [r["value"] for r in exact_deciles(fares, "y").where("decile between 1 and 9")
            .orderBy("decile").collect()]
    band = F.lit(1)
    for cut in cuts:
        band = band + (F.col("y") > F.lit(cut)).cast(T.IntegerType())
    means = [F.try_divide(F.sum(f"sum_{m}").cast(T.DoubleType()), F.sum(f"n_{m}")).alias(f"mean_{m}")
             for m in measures]
    return fares.groupBy(band.alias("band")).agg(
        F.sum("freq").alias("n"), F.min("y").alias("lowest"), F.max("y").alias("highest"), *means)


def held_out_month_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the line in each month when fitted on all others, and that of their mean fare.

    The training sums of a month are the year's sums less its own.
    """
    pairs = save_intermediate(
        regression_pairs(spark, tables_dir).select(file_month("trip_src_file").alias("file_month"), "x", "y"),
        f"{output_folder(spark, 'held_out_month_errors', tables_dir)}/pairs")
    months = sufficient_stats(pairs, "x", "y", by=["file_month"])
    year = merge_stats(months).first()
    others = months.select("file_month", F.col("n").alias("n_test"), *[
        (F.lit(year[c]) - F.col(c)).cast(months.schema[c].dataType).alias(c) for c in SUMS])
    sums = [F.col(c) for c in SUMS]
    slope, intercept = fit_from_sums(F.nullif("n", F.lit(0)), *sums[1:],
                                     constant=constant_x(F.col("n"), F.col("sx"), F.col("sxx")))
    fits = others.select("file_month", F.col("n").alias("n_train"), "n_test", slope.alias("slope"),
                         intercept.alias("intercept"),
                         F.try_divide(F.col("sy").cast(T.DoubleType()), F.col("n")).alias("_mean"))
    y = F.col("y").cast(T.DoubleType())
    errors = {"rmse": y - F.col("intercept") - F.col("slope") * F.col("x"), "baseline_rmse": y - F.col("_mean")}
    return (pairs.join(fits, "file_month")
            .groupBy("file_month", "n_train", "n_test", "slope", "intercept")
            .agg(*[F.sqrt(F.avg(e * e)).alias(name) for name, e in errors.items()]))


def influential_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction, residual, leverage and Cook's distance of every joined trip.

    All four are null when every trip takes equally long; Cook's distance is
    also null for fewer than three trips, for a trip that alone fixes the
    line, and when all trips lie on it.
    """
    pairs = save_intermediate(regression_pairs(spark, tables_dir).select(*PAIR_ID, "x", "y"),
                              f"{output_folder(spark, 'influential_trips', tables_dir)}/pairs")
    fit = ols_fit(pairs, "x", "y").first()
    spread = pairs.agg(F.avg("x").alias("mean"), F.var_pop("x").alias("variance")).first()
    number = T.DoubleType()
    slope, intercept, mean = (F.lit(v).cast(number) for v in (fit["slope"], fit["intercept"], spread["mean"]))
    predicted = intercept + slope * F.col("x")
    rows = pairs.withColumn("predicted", predicted).withColumn("residual", F.col("y").cast(number) - F.col("predicted"))
    squares = rows.agg(F.sum(F.col("residual") * F.col("residual"))).first()[0]
    error = squares / (fit["n"] - 2) if squares is not None and fit["n"] > 2 else None
    off = F.col("x") - mean
    leverage = F.when(slope.isNotNull(), F.try_divide(F.lit(1.0), F.lit(fit["n"])) + F.try_divide(
        off * off, F.lit(spread["variance"]).cast(number) * F.lit(fit["n"])))
    rest = F.lit(1.0) - F.col("leverage")
    return rows.withColumn("leverage", leverage).withColumn("cooks_distance", F.try_divide(
        F.col("residual") * F.col("residual") * F.col("leverage"),
        F.lit(2.0) * F.lit(error).cast(number) * rest * rest))


def ols_fit_without_planted_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line over plausible trips, with analytic (HC0) and bootstrap standard errors."""
    plausible = (F.col("x").between(*PLAUSIBLE_SECONDS) & (F.col("y") > 0) & (F.col("y") <= PLAUSIBLE_FARE))
    pairs = save_intermediate(
        regression_pairs(spark, tables_dir).where(plausible).select(*PAIR_ID, "x", "y"),
        f"{output_folder(spark, 'ols_fit_without_planted_outliers', tables_dir)}/pairs")
    fit = ols_fit(pairs, "x", "y").first()
    if fit["slope"] is None:
        return spark.createDataFrame(
            [(term, fit["n"], None, None, None) for term in blb.TERMS],
            "term string, n long, estimate double, hc0_se double, bootstrap_se double")
    run = LittleBootstrap(spark, tables_dir, population=pairs)
    resampled = blb.standard_errors(run.fits(), run.reps).select("term", F.col("se").alias("bootstrap_se"))
    return (hc0_standard_errors(pairs, "x", "y").join(resampled, "term")
            .select("term", F.lit(fit["n"]).cast(T.LongType()).alias("n"), "estimate",
                    F.col("se").alias("hc0_se"), "bootstrap_se"))
