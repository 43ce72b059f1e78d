"""Positions drawn at random, and lines fetched by position."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from farebox.operators.lookups import draw_positions, line_blocks, lines_at, values_of


def test_lines_at_positions_with_gaps_and_repeats(spark):
    # Made-up files: "a" misses every 1000th line and begins late, "b" has no gap; some lines are repeated.
    a = [n for n in range(40, 100_000) if n % 1000]
    b = list(range(1, 70_001))
    lines = (spark.createDataFrame([("a", n) for n in a] + [("b", n) for n in b], "src_file string, line_no long")
             .withColumn("v", F.col("line_no") * 2))
    lines = lines.unionByName(lines.where("line_no % 7 = 0")).repartition(5)
    blocks = line_blocks(lines)
    assert {r["src_file"]: r["n"] for r in blocks.groupBy("src_file").agg(F.sum("n").alias("n")).collect()} == {
        "a": len(a), "b": len(b)}
    places = [1, 2, 961, 32_768, 32_769, 65_536, 65_537, 69_999, 70_000, 98_000, len(a), len(a) + 1]
    wanted = spark.createDataFrame([(f, p, "kept") for f in "abc" for p in places], "src_file string, row_no long, other string")
    found = lines_at(lines, blocks, wanted)
    want = {(f, p): numbers[p - 1] for f, numbers in (("a", a), ("b", b)) for p in places if p <= len(numbers)}
    assert {(r["src_file"], r["row_no"]): r["line_no"] for r in found.collect()} == want and found.count() == len(want)
    values = values_of(lines, found, ["v"]).collect()
    assert sorted(r["v"] for r in values) == sorted(2 * n for n in want.values())


def test_lines_are_found_without_sorting_the_table(spark):
    # Made-up lines with gaps.
    lines = spark.range(1, 5000, 3).select(F.lit("a").alias("src_file"), F.col("id").alias("line_no"), F.lit("x").alias("v"))
    wanted = spark.createDataFrame([("a", 2), ("a", 1000)], "src_file string, row_no long")
    found = lines_at(lines, spark.createDataFrame(line_blocks(lines).collect(), line_blocks(lines).schema), wanted)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    values = values_of(lines, found, ["v"])
    assert "ShuffledHashJoin" in values._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["line_no"] for r in values.collect()) == [4, 2998]


def test_draws_are_exact_repeatable_and_even(spark):
    sizes = spark.createDataFrame([("empty", 0), ("one", 1), ("few", 700), ("many", 10_000), ("huge", 10 ** 12)], "g string, n long")
    drawn = draw_positions(sizes, ["g"], "n", 400, seed=242)
    rows = drawn.collect()
    by_group = {g: [r for r in rows if r["g"] == g] for g in ("empty", "one", "few", "many", "huge")}
    assert {g: len(r) for g, r in by_group.items()} == {"empty": 0, "one": 1, "few": 400, "many": 400, "huge": 400}
    for g, n in (("few", 700), ("many", 10_000), ("huge", 10 ** 12)):
        places = [r["row_no"] for r in by_group[g]]
        assert len(set(places)) == 400 and 1 <= min(places) and max(places) <= n
        assert sorted(r["slot"] for r in by_group[g]) == list(range(1, 401))
        # The mean of 400 places lies within five standard errors of the middle.
        assert sum(places) / 400 == pytest.approx(n / 2, abs=5 * n / math.sqrt(12 * 400))
    again = draw_positions(sizes.repartition(3), ["g"], "n", 400, seed=242)
    assert sorted(rows) == sorted(again.collect())
    assert set(rows) != set(draw_positions(sizes, ["g"], "n", 400, seed=1).collect())


def test_every_position_is_equally_likely(spark):
    groups = spark.range(4000).select("id", F.lit(20).cast("long").alias("n"))
    for k in (3, 15):  # drawn one by one, and all put in order
        counts = [r["count"] for r in draw_positions(groups, ["id"], "n", k, seed=5).groupBy("row_no").count().collect()]
        expected = 4000 * k / 20
        assert len(counts) == 20 and all(abs(c - expected) < 5 * math.sqrt(expected) for c in counts)


def test_many_files_are_drawn_by_several_tasks(spark):
    sizes = spark.range(40).selectExpr("cast(id as string) as src_file", "100L as size")
    drawn = draw_positions(sizes, ["src_file"], "size", 10, 1)
    # Only a fixed number of tasks is left as it is by adaptive execution.
    assert "REPARTITION_BY_NUM" in drawn._jdf.queryExecution().executedPlan().toString()
    assert drawn.count() == 400
