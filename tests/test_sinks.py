"""Sinks round-trip their rows."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from farebox import session
from farebox.plans import alignment, loading
from farebox.sources.sinks import (
    is_complete, save_intermediate, saved_or_compute, write_delimited, write_result_text,
)
from farebox.sources.text import scan_lines


def test_delimited_round_trip_keeps_nulls(spark, scratch):
    # Made-up medallions and amounts.
    df = spark.createDataFrame([("M1", 600, Decimal("5.33"), Decimal("20.33")), (None, 60, None, Decimal("2.50"))],
                               "m string, x int, tolls decimal(10,2), total decimal(10,2)")
    write_delimited(df, f"{scratch}/out")
    lines = sorted(r["value"] for r in scan_lines(spark, f"{scratch}/out").collect())
    assert lines == ["M1,600,5.33,20.33", "\\N,60,\\N,2.50"]


def test_result_text_one_ordered_file(spark, scratch):
    df = spark.createDataFrame([(i, Decimal(i) / 4) for i in range(11)][::-1], "decile int, value decimal(11,2)")
    write_result_text(df, f"{scratch}/txt", ["value"], order_by=["decile"], single_file=True)
    lines = [r["value"] for r in spark.read.text(f"{scratch}/txt").collect()]
    assert lines == [str(Decimal(i) / 4 + Decimal("0.00")) for i in range(11)]


def test_saved_step_is_reused(spark, scratch):
    path = f"{scratch}/step"
    assert not is_complete(spark, path)
    first = saved_or_compute(spark, path, lambda: spark.range(5))
    assert is_complete(spark, path)
    again = saved_or_compute(spark, path, lambda: spark.range(100))
    assert again.count() == first.count() == 5
    assert save_intermediate(spark.range(3), f"{scratch}/other").count() == 3


def test_sinks_keep_existing_output_unless_asked(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    path = f"{scratch}/kept"
    save_intermediate(spark.range(2), path)
    with pytest.raises(AnalysisException):
        save_intermediate(spark.range(3), path)
    assert save_intermediate(spark.range(3), path, mode="overwrite").count() == 3


def test_saved_steps_are_removed_at_the_end(spark, sf0001, scratch):
    fare = loading.load_trip_tables(spark, sf0001)
    first = fare.inputFiles()[0]
    again = loading.load_trip_tables(spark, sf0001)
    steps = alignment.net_fare_column(spark, sf0001)
    assert fare.count() == again.count() == steps.count()
    used = steps.inputFiles()[0].removeprefix("file://")
    assert session.remove_saved_steps(spark) >= 2
    # Tables stay where they are now; what they used before is gone, and so are the steps.
    assert again.count() == spark.table("trip_fare").count() > 0
    assert not os.path.exists(used) and not os.path.exists(first.removeprefix("file://"))
    (open(f"{scratch}/kept", "w")).close()
    with pytest.raises(ValueError):
        session.remove_folder(spark, scratch)
    assert os.listdir(scratch) == ["kept"]
