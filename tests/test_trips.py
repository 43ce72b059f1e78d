"""Trip analyses on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from farebox.plans import alignment, regression, trips
from farebox.schemas import TRIP_DATA_LINES, TRIP_FARE_LINES

NINE = dt.datetime(2013, 1, 1, 9)


def write_tables(spark, folder, trip_rows, fare_rows):
    """Trip rows (file, line, cab, seconds) and fare rows (file, line, cab, total) of one driver at nine."""
    def fill(schema, values):
        return tuple(values.get(f.name) for f in schema)
    ids = {"hack_license": "D", "vendor_id": "AXV", "pickup_datetime": NINE}
    spark.createDataFrame([fill(TRIP_DATA_LINES, ids | {
        "src_file": f"a/trip_data_{m}.csv", "line_no": n, "medallion": cab, "trip_time_in_secs": x})
        for m, n, cab, x in trip_rows], TRIP_DATA_LINES).write.parquet(f"{folder}/trip_data.parquet")
    spark.createDataFrame([fill(TRIP_FARE_LINES, ids | {
        "src_file": f"a/trip_fare_{m}.csv", "line_no": n, "medallion": cab,
        "total_amount": Decimal(y), "tolls_amount": Decimal(0)})
        for m, n, cab, y in fare_rows], TRIP_FARE_LINES).write.parquet(f"{folder}/trip_fare.parquet")
    return folder


@pytest.fixture()
def four_trips(spark, scratch):
    """Cabs a to d in months 1 and 2: 0, 1, 2, 3 seconds for 1, 3, 5 and 11 dollars."""
    return write_tables(spark, scratch, [(1, 1, "a", 0), (1, 2, "b", 1), (2, 1, "c", 2), (2, 2, "d", 3)],
                        [(1, 1, "a", 1), (1, 2, "b", 3), (2, 1, "c", 5), (2, 2, "d", 11)])


def test_reconciled_lines_match_once(spark, scratch):
    tables = write_tables(spark, scratch, [(1, 1, "ab", 5), (1, 2, "AB ", 6), (1, 2, "AB ", 6), (1, 3, None, 7)],
                          [(1, 9, "\tAb", 4), (1, 10, None, 8), (1, 11, "x", 2)])
    got = trips.reconcile_trips_and_fares(spark, tables)
    shown = (got.select("status", "trip_line_no", "fare_line_no", "medallion", "net_fare")
             .fillna(0, ["trip_line_no", "fare_line_no"]).fillna("-"))
    assert sorted(map(tuple, shown.collect())) == [
        ("fare_only", 0, 10, "-", Decimal(8)), ("fare_only", 0, 11, "X", Decimal(2)), ("paired", 1, 9, "AB", Decimal(4)),
        ("trip_only", 2, 0, "AB", None), ("trip_only", 3, 0, "-", None)]


def test_held_out_months(spark, four_trips):
    rows = {r["file_month"]: r for r in trips.held_out_month_errors(spark, four_trips).collect()}
    # Month 1 gives y = 1 + 2x and mean 2; month 2 gives y = 6x - 7 and mean 8.
    assert (rows[2]["slope"], rows[2]["intercept"]) == (2, 1)
    assert rows[2]["rmse"] == pytest.approx(8 ** 0.5) and rows[2]["baseline_rmse"] == pytest.approx(45 ** 0.5)
    assert (rows[1]["slope"], rows[1]["intercept"]) == (6, -7)
    assert rows[1]["rmse"] == pytest.approx(40 ** 0.5) and rows[1]["baseline_rmse"] == pytest.approx(37 ** 0.5)


def test_influence_of_each_trip(spark, four_trips):
    rows = trips.influential_trips(spark, four_trips).orderBy("x").collect()
    # The line is 0.2 + 3.2x, and the squared residuals add up to 4.8.
    assert [r["residual"] for r in rows] == pytest.approx([0.8, -0.4, -1.6, 1.2])
    assert [r["leverage"] for r in rows] == pytest.approx([0.7, 0.3, 0.3, 0.7])
    assert rows[0]["cooks_distance"] == pytest.approx(0.64 * 0.7 / (2 * 2.4 * 0.09))


def test_fare_bands(spark, four_trips):
    rows = trips.net_fare_decile_profile(spark, four_trips).orderBy("band").collect()
    # Positions round(0.3 d) of 1, 3, 5, 11: the cut points are 1, 3, 3, 3, 5, 5, 5, 5, 11 and 11 after decile 0.
    assert sum(r["n"] for r in rows) == 4
    assert [(r["lowest"], r["mean_trip_time"], r["mean_tip"]) for r in rows] == [
        (1, 0, None), (3, 1, None), (5, 2, None), (11, 3, None)]


def test_equal_times_have_no_line(spark, scratch):
    tables = write_tables(spark, scratch, [(1, 1, "a", 60), (2, 1, "b", 60)], [(1, 1, "a", 5), (2, 1, "b", 6)])
    assert {tuple(r)[-4:] for r in trips.influential_trips(spark, tables).collect()} == {(None,) * 4}
    assert {tuple(r)[1:] for r in trips.ols_fit_without_planted_outliers(spark, tables).collect()} == {(2, None, None, None)}
    assert {(r["slope"], r["rmse"], r["baseline_rmse"]) for r in trips.held_out_month_errors(spark, tables).collect()} == {
        (None, None, 1.0)}


def test_empty_tables(spark, scratch):
    tables = write_tables(spark, scratch, [], [])
    for job in (trips.reconcile_trips_and_fares, trips.net_fare_decile_profile, trips.held_out_month_errors,
                trips.influential_trips):
        assert job(spark, tables).collect() == []
    assert [r["n"] for r in trips.ols_fit_without_planted_outliers(spark, tables).collect()] == [0, 0]


def test_bootstrap_agrees_with_the_analytic_errors(spark, sf001):
    rows = trips.ols_fit_without_planted_outliers(spark, sf001).collect()
    assert {r["term"] for r in rows} == {"slope", "intercept"}
    for r in rows:
        assert r["n"] >= 1000 and r["bootstrap_se"] == pytest.approx(r["hc0_se"], rel=0.5)


def test_unmatched_and_repeated_keys(spark, scratch):
    tables = write_tables(spark, scratch, [(1, 1, "a", 5), (1, 2, "a", 6), (1, 3, "b", 7)], [(1, 1, "a", 4), (1, 2, "c", 8)])
    assert regression.trip_fare_join(spark, tables).count() == 2
    assert regression.unmatched_trip_keys(spark, tables).count() == 2
    assert regression.trip_key_duplicates(spark, tables).count() == 1


def test_positions_and_lengths(spark, scratch):
    """Fare lines 2 and 3 are swapped, and the fare file has one line more."""
    tables = write_tables(spark, scratch, [(1, 1, "a", 5), (1, 5, "b", 6), (1, 7, "c", 7)],
                          [(1, 1, "a", 1), (1, 2, "c", 2), (1, 3, "b", 3), (1, 4, "d", 4)])
    summary = alignment.misaligned_files_summary(spark, tables).first()
    assert summary.asDict() == {
        "trip_src_file": "a/trip_data_1.csv", "trip_rows": 3, "fare_rows": 4, "n_compared": 3,
        "n_unequal": 2, "first_unequal": 2, "aligned": False}
    repair = alignment.alignment_shift_repair(spark, tables).first()
    assert (repair["fare_rows"], repair["n_same"], repair["n_plus_one"], repair["n_minus_one"]) == (4, 1, 1, 1)
    assert (repair["first_missing"], repair["first_stray"]) == (2, 3)
    zipped = alignment.zip_trips_fares_full(spark, tables).orderBy("row_no").collect()
    assert [(r["trip_line_no"], r["fare_line_no"], r["net_fare"]) for r in zipped] == [
        (1, 1, 1), (5, 2, 2), (7, 3, 3), (None, 4, 4)]
    features = alignment.regression_features_by_position(spark, tables).orderBy("row_no").collect()
    assert [(r["trip_time"], r["net_fare"]) for r in features] == [(5, 1), (6, 2), (7, 3)]
    counts = {(r["kind"], r["src_file"]): r["n_rows"] for r in alignment.file_row_counts(spark, tables).collect()}
    assert counts == {("trip", "a/trip_data_1.csv"): 3, ("trip", None): 3, ("fare", "a/trip_fare_1.csv"): 4, ("fare", None): 4}
