"""Jobs over tables that change, and results that stay readable after another run."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators.parsing import classify_fare_lines
from farebox.operators.regression import ols_from_sums, sufficient_stats
from farebox.plans import alignment, bootstrap, deciles, lines, loading, regression, streams
from farebox.schemas import TRIP_DATA_LINES, TRIP_FARE_LINES


@pytest.fixture()
def folders(spark, sf0001, scratch):
    """The tables stored as folders of part files, as Spark writes them."""
    for table in ("trip_data", "trip_fare", "fare_lines"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    # Made-up leftover that must not be taken for the fare table.
    shutil.copytree(f"{scratch}/trip_fare.parquet", f"{scratch}/trip_fare_old.parquet")
    return scratch


@pytest.mark.parametrize("name", ["stream_net_fare_frequencies", "stream_regression_sums", "stream_trip_fare_join",
                                  "stream_fare_lines_quarantine", "stream_net_fare_deciles"])
def test_streams_read_folders_like_files(spark, sf0001, folders, name):
    job = getattr(streams, name)
    assert sorted(map(str, job(spark, folders).collect())) == sorted(map(str, job(spark, sf0001).collect()))


@pytest.mark.parametrize("job", [
    deciles.fare_deciles_rank, deciles.fare_deciles_cumfreq, lines.fare_deciles_text, lines.fare_frequency_table_text,
    lines.quarantine_fare_lines, regression.regression_terms_long, regression.regression_term_sums,
    regression.join_export_text, regression.export_regression_points, alignment.monthly_regression_by_position,
    alignment.net_fare_column, loading.load_trip_tables, loading.month_partition_reload])
def test_first_result_survives_a_second_run(spark, sf0001, job):
    first = job(spark, sf0001)
    second = job(spark, sf0001)
    assert first.count() == second.count()


def test_bootstrap_draws_changed_fares_anew(spark, sf0001, folders):
    before = bootstrap.blb_subsamples(spark, folders).agg(F.avg("y")).first()[0]
    again = bootstrap.blb_subsamples(spark, folders).agg(F.avg("y")).first()[0]
    fares = spark.read.parquet(f"{sf0001}/trip_fare.parquet").withColumn(
        "total_amount", (F.col("total_amount") + 100).cast("decimal(10,2)"))
    fares.write.mode("overwrite").parquet(f"{folders}/trip_fare.parquet")
    after = bootstrap.blb_subsamples(spark, folders).agg(F.avg("y")).first()[0]
    assert before == again and abs(float(after - before) - 100) < 20


def test_constant_x_has_no_line(spark):
    rows = spark.range(159_463).select(F.lit(601).alias("x"), (F.col("id") % 50).cast("decimal(10,2)").alias("y"))
    row = ols_from_sums(sufficient_stats(rows, "x", "y")).first()
    assert (row["n"], row["slope"], row["intercept"]) == (159_463, None, None)


def _write(spark, folder, trips, fares):
    spark.createDataFrame(trips, TRIP_DATA_LINES).write.parquet(f"{folder}/trip_data.parquet")
    spark.createDataFrame(fares, TRIP_FARE_LINES).write.parquet(f"{folder}/trip_fare.parquet")


def _made_up(n):
    """Made-up trips and fares whose surcharge is always a hundredth of the trip time."""
    at = dt.datetime(2013, 1, 1)
    trips, fares = [], []
    for i in range(1, n + 1):
        key = {"medallion": f"M{i}", "hack_license": "H", "vendor_id": "AXV", "pickup_datetime": at}
        trips.append(key | {"trip_time_in_secs": 100 * i, "src_file": "a/trip_data_1.csv", "line_no": i})
        fares.append(key | {"surcharge": Decimal(i), "total_amount": Decimal(i * i), "tolls_amount": Decimal(0),
                            "src_file": "a/trip_fare_1.csv", "line_no": i})
    fill = lambda rows, schema: [tuple(r.get(f.name) for f in schema) for r in rows]
    return fill(trips, TRIP_DATA_LINES), fill(fares, TRIP_FARE_LINES)


def test_collinear_predictors_have_no_fit(spark, scratch):
    _write(spark, scratch, *_made_up(20))
    assert regression.ols_iterative_two_predictors(spark, scratch).count() == 0


def test_empty_tables_have_an_empty_fit(spark, scratch):
    _write(spark, scratch, [], [])
    assert [tuple(r) for r in alignment.monthly_regression_by_position(spark, scratch).collect()] == [(0, None, None)]


def test_vanished_month_is_emptied(spark, sf0001, scratch):
    trips = spark.read.parquet(f"{sf0001}/trip_data.parquet")
    loading.reload_months(trips, f"{scratch}/t", [1, 2, 3])
    loading.reload_months(trips.where(~F.col("src_file").endswith("_3.csv")), f"{scratch}/t", [3])
    left = {r[0] for r in spark.read.parquet(f"{scratch}/t").select("file_month").distinct().collect()}
    assert left == {1, 2}


@pytest.mark.parametrize("end", ["\u0085", "\u2028"])
def test_amount_followed_by_a_line_separator_is_bad(spark, end):
    # Made-up fare line with a stray separator at its end.
    line = "M,H,AXV,2013-01-01 00:00:00,CSH,12,0,0.5,0,0,12.5" + end
    rows = spark.createDataFrame([("a/trip_fare_1.csv", 2, line)], "src_file string, line_no long, line string")
    assert classify_fare_lines(rows).first()["status"] == "bad"


def test_values_by_position_match_the_located_rows(spark, sf0001):
    drawn = bootstrap.blb_values_by_position(spark, sf0001)
    every = alignment.locate_global_rows(spark, sf0001, every=1)
    assert drawn.join(every, drawn.columns[2:], "left_anti").where("x is not null and y is not null").count() == 0
    sizes = {r["count"] for r in drawn.groupBy("bag").count().collect()}
    assert len(sizes) == 1 and drawn.count() == drawn.select("bag", "global_row").distinct().count()
