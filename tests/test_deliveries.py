"""Monthly files as delivered, and results that follow months as they arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import deciles, regression, year
from farebox.plans.loading import load_delivered_files
from farebox.schemas import TRIP_DATA, TRIP_FARE
from tests.compare import diff_rows


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_delivered_fields_keep_their_values(spark, scratch, small_splits):
    # Made-up files whose text fields are hard to tell apart in delimited text.
    texts = {"": None, '""': "", " ": " ", '" a "': " a ", '"a,b"': "a,b", '"say ""hi"""': 'say "hi"', r"\N": r"\N", r"\\": r"\\",
             "NA": "NA", "#x": "#x", "'": "'", "é ü": "é ü"}
    written = list(texts) * 40
    folder = f"{scratch}/year of 2013+/b 1"
    os.makedirs(folder)
    for month in (2, 10):
        with open(f"{folder}/trip_data_{month}.csv", "w") as file:
            file.write(",".join(TRIP_DATA.names) + "\n")
            for i, text in enumerate(written, 1):
                file.write(f"M,H,{text},{i},{text},2013-0{month % 9 or 1}-01 00:00:07,,,{i * month},0.1234567890123456,,-73.5,0,1e-7\n")
    with open(f"{folder}/trip_fare_2.csv", "w") as file:
        file.write(",".join(TRIP_FARE.names) + "\nM,H,V,2013-02-01 00:00:07,CSH,1.25,0,,0,0,12.5\n")

    trips = load_delivered_files(spark, f"{scratch}/year of 2013+", f"{scratch}/work")
    assert trips.columns == ["src_file", "row_no", "file_month", *TRIP_DATA.names]
    for month in (2, 10):
        rows = trips.where(F.col("file_month") == month).orderBy("row_no").collect()
        assert [r["row_no"] for r in rows] == [r["rate_code"] for r in rows] == list(range(1, len(written) + 1))
        assert [r["store_and_fwd_flag"] for r in rows] == [r["vendor_id"] for r in rows] == [texts[t] for t in written]
        assert {r["src_file"] for r in rows} == {f"b 1/trip_data_{month}.csv"}
        last = rows[-1]
        assert (last["trip_distance"], last["dropoff_latitude"], last["pickup_longitude"]) == (0.1234567890123456, 1e-7, None)
        assert (last["pickup_datetime"].second, last["dropoff_datetime"]) == (7, None)
    fare = spark.table("delivered_fares").first()
    assert (str(fare["total_amount"]), fare["mta_tax"], fare["row_no"], fare["file_month"]) == ("12.50", None, 1, 2)


def test_months_arrive_in_parts_and_again(spark, sf0001, scratch):
    trips, fares = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("trip_data", "trip_fare"))

    def of(lines, *months):
        return lines.where(F.regexp_extract("src_file", r"_(\d+)\.csv$", 1).cast("int").isin(*months))

    # March first arrives with wrong amounts, and the fares of May before its trips.
    wrong = of(fares, 3).withColumn("total_amount", (F.col("total_amount") + 500).cast("decimal(10,2)"))
    assert year.deliver_months(spark, scratch, of(trips, 1, 2, 3, 4), of(fares, 1, 2, 4).unionByName(wrong)) == [1, 2, 3, 4]
    year.deliver_months(spark, scratch, of(trips, 6, 7, 8, 9, 10, 11, 12), of(fares, 6, 7, 8, 9, 10, 11, 12))
    year.deliver_months(spark, scratch, of(trips, 3, 5), of(fares, 3, 5))
    found = [tuple(r) for r in year.results_to_date(spark, scratch).collect()]
    at_once = [tuple(r) for r in year.year_to_date_results(spark, sf0001).collect()]
    assert len(found) == 12 * 13 and diff_rows(found, at_once, rel=1e-9) is None

    last = {measure: value for month, measure, value in found if month == 12}
    line = regression.ols_trip_time_fit(spark, sf0001).first()
    assert last["slope"] == pytest.approx(line["slope"]) and last["intercept"] == pytest.approx(line["intercept"])
    whole = {f"decile_{r['decile']}": float(r["value"]) for r in deciles.fare_deciles_rank(spark, sf0001).collect()}
    assert {m: v for m, v in last.items() if m in whole} == whole


def test_no_month_gives_no_results(spark, sf0001, scratch):
    none = [spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0) for t in ("trip_data", "trip_fare")]
    assert year.deliver_months(spark, scratch, *none) == []
    assert year.results_to_date(spark, scratch).count() == 0
