"""Joins of trips to fares and the least-squares line of net fare on trip time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import file_month, net_fare
from farebox.operators.joins import (
    driver_key_sums, duplicate_keys, join_driver_keys, join_trip_fare, unmatched_lines,
)
from farebox.operators.parsing import pick_fields
from farebox.operators.regression import (
    SUMS, TERM_KEYS, ols_fit, ols_from_sums,
    regression_terms, sufficient_stats,
)
from farebox.operators.regression import regression_terms_long as tagged_terms
from farebox.operators.regression import hc0_standard_errors
from farebox.operators.regression import ols_two_predictors as two_predictor_fit
from farebox.plans.common import PAIR_ID, joined_pairs, output_folder, regression_pairs
from farebox.schemas import TRIP_DATA_LINES, TRIP_FARE_LINES, TRIP_KEY, check_schema
from farebox.plans.outputs import (
    load_table, save_intermediate, write_delimited, write_result_text,
)
from farebox.session import new_folder
from farebox.sources.tables import fare_lines_typed, read_table, trip_lines, with_file_month
from farebox.sources.text import scan_lines


def trip_fare_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips joined to fares on the four-part key, with the fields the analyses use."""
    pairs = join_trip_fare(
        read_table(spark, tables_dir, "trip_data"), read_table(spark, tables_dir, "trip_fare"),
        ["trip_time_in_secs", "trip_distance"],
        ["payment_type", "fare_amount", "surcharge", "tip_amount", "tolls_amount",
         "total_amount"])
    return pairs.select(*TRIP_KEY, "trip_time_in_secs", "trip_distance", "payment_type",
                        "fare_amount", "surcharge", "tip_amount", "tolls_amount",
                        "total_amount", *PAIR_ID)


EXPORT_COLUMNS = ["medallion", "trip_time_in_secs", "tolls_amount", "total_amount"]


def export_join(spark: SparkSession, tables_dir: str,
                own_text: bool = False) -> tuple[DataFrame, str]:
    """Load both tables (``export_trip_data``, ``export_trip_fare``), join them on the
    trip key and export four columns as text.

    Returns the saved pairs and the folder of the exported text.  That folder
    is replaced by every export, unless ``own_text`` asks for one of this run.
    """
    base = output_folder(spark, "join_export_text", tables_dir)
    trips_raw = read_table(spark, tables_dir, "trip_data")
    fares_raw = read_table(spark, tables_dir, "trip_fare")
    check_schema(trips_raw.schema, TRIP_DATA_LINES, "trip_data")
    check_schema(fares_raw.schema, TRIP_FARE_LINES, "trip_fare")
    trips = load_table(with_file_month(trips_raw.dropDuplicates(["src_file", "line_no"])),
                       "export_trip_data", f"{base}/tables/trip_data")
    fares = load_table(with_file_month(fares_raw.dropDuplicates(["src_file", "line_no"])),
                       "export_trip_fare", f"{base}/tables/trip_fare")
    pairs = join_trip_fare(trips, fares, ["trip_time_in_secs"], ["tolls_amount", "total_amount"])
    saved = save_intermediate(pairs.select(*EXPORT_COLUMNS, *PAIR_ID), f"{base}/pairs")
    text_dir = new_folder(f"{base}/text") if own_text else f"{base}/text"
    write_delimited(saved.select(*EXPORT_COLUMNS), text_dir)
    return saved, text_dir


def join_export_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported join: medallion, trip time, tolls and total of every matching pair."""
    saved, _ = export_join(spark, tables_dir)
    return saved


def read_export_points(spark: SparkSession, text_dir: str) -> DataFrame:
    """``label, x`` from exported lines: fields counted from the back.

    label = last - second-to-last, x = third-to-last; a line whose three
    fields are not all plain numbers is skipped.
    """
    lines = scan_lines(spark, text_dir).withColumnRenamed("value", "line")
    picked = pick_fields(lines, {"_x": -3, "_tolls": -2, "_total": -1})
    num = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
    ok = F.col("_x").rlike(num) & F.col("_tolls").rlike(num) & F.col("_total").rlike(num)
    return (picked.where(F.coalesce(ok, F.lit(False)))
            .select((F.col("_total").cast(T.DecimalType(10, 2))
                     - F.col("_tolls").cast(T.DecimalType(10, 2))).alias("label"),
                    F.col("_x").cast(T.DoubleType()).alias("x")))


def export_regression_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled points (net fare, trip time) parsed back from the exported join text."""
    _, text_dir = export_join(spark, tables_dir, own_text=True)
    return read_export_points(spark, text_dir)


def iterative_fit(points: DataFrame, features: list[str], label: str,
                  names: list[str], max_iter: int = 200) -> DataFrame:
    """Least squares by Spark ML's L-BFGS (no penalty, with intercept): ``term, estimate``.

    Features are standardised inside the solver, so unscaled seconds do not
    slow convergence; the tolerance is tight enough to reach the closed form.
    No rows when a feature is constant.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    kept = points
    for c in features + [label]:
        kept = kept.where(F.col(c).isNotNull())
    kept = kept.select(*[F.col(c).cast(T.DoubleType()).alias(c) for c in features + [label]])
    stds = kept.agg(*[F.stddev_pop(c).alias(c) for c in features]).collect()
    if not stds or any((stds[0][c] or 0.0) == 0.0 for c in features):
        return points.sparkSession.createDataFrame([], "term string, estimate double")
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(kept)
    model = LinearRegression(featuresCol="features", labelCol=label, solver="l-bfgs",
                             regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                             standardization=True, maxIter=max_iter, tol=1e-15).fit(assembled)
    rows = [(n, float(v)) for n, v in zip(names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return points.sparkSession.createDataFrame(rows, "term string, estimate double")


def iterative_fit_from_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net fare on trip time by an iterative fit over the exported join text."""
    _, text_dir = export_join(spark, tables_dir, own_text=True)
    points = read_export_points(spark, text_dir)
    return iterative_fit(points, ["x"], "label", ["slope"])


def regression_terms_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per joined pair: x*y, x squared, x, y and 1."""
    pairs = regression_pairs(spark, tables_dir)
    return regression_terms(pairs, "x", "y", keep=PAIR_ID)


def regression_terms_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five tagged records per joined pair, also written as key TAB value lines."""
    pairs = regression_pairs(spark, tables_dir)
    base = output_folder(spark, "regression_terms_long", tables_dir)
    saved = save_intermediate(tagged_terms(pairs, "x", "y", keep=PAIR_ID),
                              f"{base}/records")
    write_result_text(saved, f"{base}/text", ["key", "value"])
    return saved


def regression_term_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five sums as tagged records summed per tag, written as key TAB total."""
    saved, _ = export_join(spark, tables_dir)
    pairs = (saved.select(*PAIR_ID, F.col("trip_time_in_secs").alias("x"),
                          net_fare().alias("y")))
    records = tagged_terms(pairs, "x", "y")
    keys = spark.createDataFrame([(k,) for k in TERM_KEYS], "key string")
    sums = records.groupBy("key").agg(F.sum("value").alias("total"))
    result = (keys.join(sums, "key", "left")
              .select("key", F.coalesce(F.col("total"), F.lit(0))
                      .cast(T.DecimalType(38, 2)).alias("total")))
    base = output_folder(spark, "regression_term_sums", tables_dir)
    out = save_intermediate(result, f"{base}/sums")
    write_result_text(out, f"{base}/text", ["key", "total"], single_file=True)
    return out


def regression_sums_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact regression sums per month of the trip file, mergeable into the year."""
    pairs = regression_pairs(spark, tables_dir).withColumn(
        "file_month", file_month(F.col("trip_src_file")))
    return sufficient_stats(pairs, "x", "y", by=["file_month"]).select("file_month", *SUMS)


def ols_trip_time_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-form least squares of net fare on trip time over the joined trips."""
    return ols_fit(regression_pairs(spark, tables_dir), "x", "y")


def ols_fit_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line fitted separately for each month of trip files."""
    pairs = regression_pairs(spark, tables_dir).withColumn(
        "file_month", file_month(F.col("trip_src_file")))
    return ols_fit(pairs, "x", "y", by=["file_month"])


def ols_fit_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line fitted separately for each vendor code, as stored."""
    return ols_fit(regression_pairs(spark, tables_dir), "x", "y", by=["vendor_id"])


def _two_predictor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression_pairs(spark, tables_dir, fare_cols=("surcharge",)).where(
        F.col("surcharge").isNotNull())


def ols_two_predictors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net fare on trip time and surcharge, closed form."""
    return ols_two_predictors_of(_two_predictor_pairs(spark, tables_dir))


def ols_two_predictors_of(pairs: DataFrame) -> DataFrame:
    return two_predictor_fit(pairs, "x", "surcharge", "y", names=("trip_time", "surcharge"))


def ols_iterative_two_predictors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net fare on trip time and surcharge by L-BFGS; reaches the closed form."""
    # Every step of the fit reads the points, so the join runs once.
    pairs = save_intermediate(_two_predictor_pairs(spark, tables_dir).select("x", "surcharge", "y"),
                              f"{output_folder(spark, 'ols_iterative_two_predictors', tables_dir)}/points")
    if two_predictor_fit(pairs, "x", "surcharge", "y").isEmpty():  # collinear: no single solution
        return spark.createDataFrame([], "term string, estimate double")
    return iterative_fit(pairs, ["x", "surcharge"], "y", ["trip_time", "surcharge"])


def driver_key_join_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip-fare pair sharing medallion, driver and vendor."""
    # The net fare is worked out once for each fare line, not for each of its pairs.
    pairs = join_driver_keys(trip_lines(spark, tables_dir), fare_lines_typed(spark, tables_dir).withColumn("y", net_fare()),
                             ["trip_time_in_secs"], ["y"])
    return pairs.select("medallion", "hack_license", "vendor_id", *PAIR_ID, F.col("trip_time_in_secs").alias("x"), "y")


def driver_key_join_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression sums over the driver-key join, computed without forming the pairs."""
    return driver_key_sums(trip_lines(spark, tables_dir), fare_lines_typed(spark, tables_dir))


def driver_key_join_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line over the driver-key join (busy keys weigh by their squared counts)."""
    return ols_from_sums(driver_key_join_sums(spark, tables_dir))


def unmatched_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the inner join drops: trips without a fare and fares without a trip."""
    return unmatched_lines(trip_lines(spark, tables_dir), fare_lines_typed(spark, tables_dir))


def trip_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys held by more than one trip line."""
    return duplicate_keys(trip_lines(spark, tables_dir))


def ols_hc0_standard_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heteroscedasticity-consistent (HC0) standard errors of the joined-trip line.

    The analytic counterpart of the bootstrap: ``term, estimate, se``.
    """
    return hc0_standard_errors(regression_pairs(spark, tables_dir), "x", "y")


def ols_distance_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-form least squares of net fare on trip distance over the joined trips."""
    pairs = joined_pairs(spark, tables_dir, trip_cols=("trip_distance",))
    return ols_fit(pairs.select("trip_distance", net_fare().alias("y")), "trip_distance", "y")
