"""Timelines, shifts, recovered fares, guides and fare models on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from farebox.plans import activity, guide, recovery
from farebox.schemas import TRIP_DATA_LINES, TRIP_FARE_LINES

DAY = dt.datetime(2013, 3, 10)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def write_tables(spark, folder, trips, fares=()):
    """Tables of the given rows, each a dict of columns; file and line number are filled in."""
    for name, schema, rows in (("trip_data", TRIP_DATA_LINES, trips), ("trip_fare", TRIP_FARE_LINES, fares)):
        ids = {"medallion": "A", "hack_license": "D", "vendor_id": "AXV", "tolls_amount": Decimal(0)}
        filled = [ids | {"src_file": f"a/{name}_1.csv", "line_no": i} | row for i, row in enumerate(rows, 1)]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in filled], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_shifts_end_with_a_long_pause(spark, scratch):
    # A long trip from 0 to 5 covers one from 1 to 2; 11 is six hours after it, and 18 more than six after 11.5.
    spans = [(0, 5), (1, 2), (11, 11.5), (18, 17)]
    trips = [{"pickup_datetime": at(a), "dropoff_datetime": at(b), "medallion": "ab"[i % 2]} for i, (a, b) in enumerate(spans)]
    fares = [{"pickup_datetime": at(0), "medallion": "A", "total_amount": Decimal(7)}]
    rows = activity.driver_shift_earnings(spark, write_tables(spark, scratch, trips, fares)).orderBy("shift_start").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (at(0), at(11.5), 3, 2, 5.5 * 3600, 6 * 3600, 7), (at(18), at(18), 1, 1, 0, 0, None)]


def test_trips_at_once(spark, scratch):
    # Back to back trips don't overlap; the one from 4 to 9 meets both that begin within it.
    spans = [(0, 1), (1, 2), (4, 9), (5, 6), (8, 10), (11, 11)]
    trips = [{"pickup_datetime": at(a), "dropoff_datetime": at(b), "medallion": None} for a, b in spans]
    rows = activity.trips_at_once_by_id(spark, write_tables(spark, scratch, trips)).collect()
    assert [tuple(r) for r in rows] == [("hack_license", "D", 5, 3, 2)]


def test_fares_are_recovered_where_only_one_fits(spark, scratch):
    second = 1 / 3600
    trips = [{"pickup_datetime": at(1)}, {"pickup_datetime": at(2)}, {"pickup_datetime": at(3)}, {"pickup_datetime": at(4)}]
    fares = [{"pickup_datetime": at(1), "hack_license": "X"}, {"pickup_datetime": at(2 + 5 * second)},
             {"pickup_datetime": at(3), "vendor_id": None}, {"pickup_datetime": at(3 - second)}, {"pickup_datetime": at(4 + 6 * second)}]
    rows = recovery.recover_unmatched_fares(spark, write_tables(spark, scratch, trips, fares)).collect()
    assert {(r["status"], r["wrong_part"], r["trip_line_no"], r["fare_line_no"]) for r in rows} == {
        ("recovered", "hack_license", 1, 1), ("recovered", "pickup_datetime", 2, 2), ("ambiguous", None, 3, None),
        ("ambiguous", None, None, 3), ("ambiguous", None, None, 4), ("unmatched", None, 4, None), ("unmatched", None, None, 5)}


def test_months_are_compared_with_all_before(spark, scratch):
    trips = [{"src_file": f"a/trip_data_{m}.csv", "trip_time_in_secs": x, "trip_distance": float("nan")}
             for m, x in ((1, 1), (1, 2), (2, 2), (2, None), (3, 9))]
    rows = guide.month_arrival_check(spark, write_tables(spark, scratch, trips)).where("measure = 'trip_time_in_secs'")
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, "trip_time_in_secs", 2, 0, None), (2, "trip_time_in_secs", 2, 1, 0.5), (3, "trip_time_in_secs", 1, 0, 1.0)]
