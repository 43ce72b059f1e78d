"""Plan checks: no per-row Python outside the weight draw, and routes that must agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.operators.joins import join_trip_fare
from farebox.operators.positions import zip_files
from farebox.plans import alignment, deciles, lines, regression, trips
from farebox.schemas import TRIP_KEY

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

BATCH_JOBS = [
    (deciles, "fare_deciles_cumfreq"), (deciles, "net_fare_deciles_by_payment_type"),
    (deciles, "joined_net_fare_deciles"), (deciles, "trip_time_deciles"),
    (deciles, "approx_trip_time_deciles"), (lines, "net_fare_lines_null"),
    (lines, "fare_lines_parse_check"), (lines, "term_records_fit"),
    (regression, "trip_fare_join"), (regression, "driver_key_join_sums"),
    (regression, "ols_fit_by_vendor"), (regression, "unmatched_trip_keys"),
    (alignment, "alignment_flags_with_extras"), (alignment, "global_row_numbers"),
    (alignment, "alignment_verdict_sampled"), (alignment, "locate_global_rows"),
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("module, name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_no_python_in_batch_jobs(spark, sf0001, capsys, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001), capsys)
    assert not [node for node in PYTHON_NODES if node in plan]


@pytest.mark.parametrize("module, name", [(deciles, "trip_time_deciles"),
                                          (deciles, "net_fare_deciles_by_month"),
                                          (alignment, "global_row_numbers"),
                                          (alignment, "alignment_flags_full")])
def test_single_partition_windows_only_over_small_tables(spark, sf0001, capsys, module, name):
    """A window without PARTITION BY may only run over bucket totals (at most
    65,536 rows) or over one row per file, never over lines."""
    plan = _plan(getattr(module, name)(spark, sf0001), capsys)
    specs = [line.split("windowspecdefinition(", 1)[1] for line in plan.splitlines()
             if line.startswith("Arguments:") and "windowspecdefinition(" in line]
    assert specs
    for spec in specs:
        head = spec.split(",")[0]
        unpartitioned = " ASC " in head or " DESC " in head
        if unpartitioned:
            # Bucket totals are ordered by bucket; the per-file table by file order.
            order = spec.split("specifiedwindowframe")[0]
            assert head.startswith("_bucket") or "src_file" in order, spec


def test_position_pairing_equals_key_join_on_aligned_files(spark):
    # Made-up, perfectly aligned trip and fare files.
    rows = [(f"b/trip_{kind}_{m}.csv", i, f"M{m}-{i}", f"H{i}", "V", f"2013-0{m}-01 00:00:{i:02d}")
            for kind in ("data", "fare") for m in (1, 2) for i in range(1, 30)]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, medallion string, "
                                     "hack_license string, vendor_id string, pickup_datetime string")
    trips = df.where(F.col("src_file").contains("trip_data_"))
    fares = df.where(F.col("src_file").contains("trip_fare_"))
    by_key = join_trip_fare(trips, fares).select("trip_src_file", "trip_line_no", "fare_src_file",
                                                 "fare_line_no")
    by_pos = zip_files(trips, fares, TRIP_KEY, TRIP_KEY).select(
        "trip_src_file", "trip_line_no", "fare_src_file", "fare_line_no")
    assert sorted(map(tuple, by_key.collect())) == sorted(map(tuple, by_pos.collect()))
    assert by_key.count() == 58


def test_joins_move_each_side_once(spark, sf0001):
    # Removing copies of a line, numbering and joining all use one distribution by trip key.
    pairs = regression.trip_fare_join(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert pairs.count("Exchange hashpartitioning") == 2


def test_lines_are_matched_where_they_came_together(spark, sf0001):
    # Lines with a whole key move once, those without one apart from them.
    matched = trips.reconcile_trips_and_fares(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert matched.count("Exchange hashpartitioning") == 2


def test_one_driver_three_trips(spark):
    # Made-up ids: one driver and cab with three trips and their three fares.
    rows = [(f"f{i}", i, "M", "H", "V", f"2013-01-01 0{i}:00:00") for i in range(1, 4)]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, medallion string, "
                                     "hack_license string, vendor_id string, pickup_datetime string")
    from farebox.operators.joins import join_driver_keys
    assert join_trip_fare(df, df).count() == 3
    assert join_driver_keys(df, df).count() == 9
