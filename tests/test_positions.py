"""Row positions, file offsets and position-wise pairing of files."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators.positions import (
    file_offsets, file_positions, keys_differ, locate_rows, zip_files,
)
from farebox.operators.ranking import blocked_row_number
from farebox.schemas import TRIP_KEY


def test_blocked_numbering_equals_window(spark):
    # Gaps in line numbers and tiny blocks make positions span many blocks.
    rows = [(f"f{i % 3}", (i * 37) % 5000 + 1) for i in range(4000)]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint").dropDuplicates()
    got = blocked_row_number(df, ["src_file"], "line_no", block_bits=4)
    want = df.withColumn("row_no", F.row_number().over(
        Window.partitionBy("src_file").orderBy("line_no")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _lines(spark, name, keys):
    return spark.createDataFrame(
        [(name, i + 1, *k) for i, k in enumerate(keys)],
        "src_file string, line_no bigint, medallion string, hack_license string, "
        "vendor_id string, pickup_datetime string")


def _keys(n):
    """Made-up trip keys for the tests."""
    return [(f"M{i}", f"H{i}", "V", f"2013-01-01 00:00:{i:02d}") for i in range(1, n + 1)]


def _flags(spark, trip_keys, fare_keys, how="inner"):
    z = zip_files(_lines(spark, "b/trip_data_1.csv", trip_keys),
                  _lines(spark, "b/trip_fare_1.csv", fare_keys), TRIP_KEY, TRIP_KEY, how)
    both = F.col("trip_src_file").isNotNull() & F.col("fare_src_file").isNotNull()
    return [r["u"] for r in z.select("row_no", F.when(both, keys_differ()).otherwise(1).alias("u"))
            .orderBy("row_no").collect()]


def test_swapped_rows_are_flagged(spark):
    keys = _keys(9)
    fares = keys[:3] + [keys[4], keys[3]] + keys[5:]
    assert _flags(spark, keys, fares) == [0, 0, 0, 1, 1, 0, 0, 0, 0]


def test_short_fare_file(spark):
    keys = _keys(9)
    assert _flags(spark, keys, keys[:8]) == [0] * 8
    assert _flags(spark, keys, keys[:8], how="full") == [0] * 8 + [1]


def test_null_equals_null_in_alignment(spark):
    keys = [("M1", None, "V", "2013-01-01 00:00:01")]
    assert _flags(spark, keys, keys) == [0]


def test_locate_rows_across_files(spark):
    lines = spark.createDataFrame(
        [("b/trip_data_1.csv", i) for i in range(1, 4)] + [("b/trip_data_2.csv", i) for i in range(1, 3)]
        + [("b/trip_data_10.csv", i) for i in range(1, 5)], "src_file string, line_no bigint")
    offsets = file_offsets(lines)
    order = [r["src_file"] for r in offsets.orderBy("lo").collect()]
    assert order == ["b/trip_data_1.csv", "b/trip_data_2.csv", "b/trip_data_10.csv"]
    wanted = spark.createDataFrame([(g,) for g in [3, 4, 5, 6]], "global_row bigint")
    got = sorted((r["global_row"], r["src_file"], r["row_no"])
                 for r in locate_rows(wanted, offsets).collect())
    assert got == [(3, "b/trip_data_1.csv", 3), (4, "b/trip_data_2.csv", 1),
                   (5, "b/trip_data_2.csv", 2), (6, "b/trip_data_10.csv", 1)]


def test_file_positions_skip_missing_line_numbers(spark):
    lines = spark.createDataFrame([("f", n) for n in [2, 5, 9]], "src_file string, line_no bigint")
    got = sorted((r["line_no"], r["row_no"]) for r in file_positions(lines).collect())
    assert got == [(2, 1), (5, 2), (9, 3)]


@settings(max_examples=10, deadline=None)
@given(lines=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 10_000)),
                      min_size=1, max_size=80, unique=True),
       bits=st.integers(0, 14))
def test_blocked_numbering_property(spark, lines, bits):
    df = spark.createDataFrame(lines, "src_file string, line_no bigint")
    got = {(f, n): r for f, n, r in
           (tuple(x) for x in blocked_row_number(df, ["src_file"], "line_no", block_bits=bits).collect())}
    for f in {f for f, _ in lines}:
        numbers = sorted(n for g, n in lines if g == f)
        assert [got[(f, n)] for n in numbers] == list(range(1, len(numbers) + 1))
