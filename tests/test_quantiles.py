"""Decile rules, frequency tables and their partition independence."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.operators.quantiles import (
    approx_deciles, cumulative_frequencies, deciles_of, exact_deciles, merge_frequencies,
    sorted_values, value_frequencies,
)


def _values(spark, xs, dtype="int"):
    return spark.createDataFrame([(x,) for x in xs], f"v {dtype}")


def _deciles(df, **kw):
    return [r["value"] for r in deciles_of(df, "v", **kw).orderBy("decile").collect()]


@pytest.mark.parametrize("xs, rule, expected", [
    ([10, 20, 30, 40], "rank", [10, 10, 20, 20, 20, 30, 30, 30, 30, 40, 40]),
    ([10, 20, 30, 40], "cumfreq", [10, 10, 10, 10, 20, 20, 20, 30, 30, 30, 40]),
    ([5, 5, 5, 7, 7, 9], "rank", [5, 5, 5, 5, 5, 7, 7, 7, 7, 9, 9]),
    ([5, 5, 5, 7, 7, 9], "cumfreq", [None, None, None, None, 5, 5, 5, 5, 7, 7, 9]),
])
def test_small_cases(spark, xs, rule, expected):
    assert _deciles(_values(spark, xs), rule=rule) == expected


def test_rank_rule_rounds_half_up(spark):
    # n = 46, d = 7: 7/10 * 45 = 31.5 rounds up to position 32.
    assert _deciles(_values(spark, range(46)))[7] == 32


def test_empty_input_gives_no_rows(spark):
    assert deciles_of(_values(spark, []), "v").count() == 0
    assert deciles_of(_values(spark, [None, None]), "v").count() == 0


def test_decimals_and_nulls(spark):
    df = spark.createDataFrame(
        [(Decimal("-2.30"),), (Decimal("15.00"),), (None,), (Decimal("0.00"),)], "v decimal(11,2)")
    got = _deciles(df)
    assert got[0] == Decimal("-2.30") and got[10] == Decimal("15.00")
    assert got == sorted(got)


def test_many_buckets_agree_with_sorting(spark):
    # Wide range and few buckets force deciles to fall inside many different buckets.
    xs = [(i * 7919) % 100003 - 50000 for i in range(5000)] + [10 ** 9, -(10 ** 9)]
    df = _values(spark, xs, "bigint")
    s = sorted(xs)
    n = len(s)
    want = [s[(d * (n - 1) + 5) // 10] for d in range(11)]
    got = [r["value"] for r in exact_deciles(value_frequencies(df, "v"), max_buckets=16)
           .orderBy("decile").collect()]
    assert got == want


def test_grouped_deciles_keep_null_group(spark):
    rows = [("a", 1), ("a", 2), ("a", 3), (None, 10), (None, 20)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = {(r["g"], r["decile"]): r["value"] for r in deciles_of(df, "v", by=["g"]).collect()}
    assert out[("a", 0)] == 1 and out[("a", 10)] == 3
    assert out[(None, 0)] == 10 and out[(None, 10)] == 20


@pytest.mark.parametrize("rule", ["rank", "cumfreq"])
def test_grouped_deciles_over_many_buckets(spark, rule):
    # Groups of very unequal size and range, one of a single value and one of a null name.
    groups = {"wide": [(i * 7919) % 1000003 - 400000 for i in range(900)] + [7] * 300, "narrow": [3, 3, 5, 9], "one": [-70000],
              None: [10 ** 9, -(10 ** 9), 0, 0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "g string, v int")
    freqs = value_frequencies(df, "v", by=["g"])
    for buckets in (3, 65536):
        found = exact_deciles(freqs, by=["g"], rule=rule, max_buckets=buckets).collect()
        assert len(found) == 11 * len(groups)
        for g, values in groups.items():
            assert [v for _, v in sorted((r["decile"], r["value"]) for r in found if r["g"] == g)] == _brute(values, rule)


def test_values_of_groups_are_counted_once(spark):
    # A second join, or a null check on the bucket below the counts, would have them made again.
    df = spark.createDataFrame([("a", 1), ("b", 2)], "g string, v int")
    plan = deciles_of(df, "v", by=["g"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "isnotnull(FLOOR" not in plan


def test_counts_without_a_value_take_positions_but_are_no_decile(spark):
    freqs = spark.createDataFrame([("a", None, 5), ("a", 1, 3), ("a", 2, 3)], "g string, value int, freq bigint")
    for by in ([], ["g"]):
        found = exact_deciles(freqs, by=by).select("decile", "value").collect()
        assert sorted(map(tuple, found)) == [(5, 1), (6, 1), (7, 1), (8, 2), (9, 2), (10, 2)]
        below = exact_deciles(freqs, by=by, rule="cumfreq").select("decile", "value").collect()
        assert sorted(map(tuple, below)) == [(5, None), (6, None), (7, 1), (8, 1), (9, 1), (10, 2)]
        running = cumulative_frequencies(freqs, by=by).select("value", "cum_freq").collect()
        assert sorted(map(tuple, running)) == [(1, 8), (2, 11)]


def test_result_does_not_depend_on_partitioning(spark):
    df = _values(spark, [(i * 31) % 997 for i in range(3000)])
    one = _deciles(df.coalesce(1))
    many = _deciles(df.repartition(13))
    assert one == many


def test_merge_frequencies_is_associative(spark):
    a = spark.createDataFrame([(Decimal("1.00"), 2), (Decimal("2.00"), 0)], "value decimal(10,2), freq bigint")
    b = spark.createDataFrame([(Decimal("1.00"), 3), (None, 5)], "value decimal(10,2), freq bigint")
    merged = merge_frequencies([a, b])
    again = merge_frequencies([merged, merged.limit(0)])
    assert sorted(map(tuple, again.collect())) == [(Decimal("1.00"), 5), (Decimal("2.00"), 0)]


def test_cumulative_frequencies(spark):
    freqs = value_frequencies(_values(spark, [3, 1, 1, 2, 3, 3]), "v")
    got = [tuple(r) for r in cumulative_frequencies(freqs, max_buckets=2).orderBy("value").collect()]
    assert got == [(1, 2, 2), (2, 1, 3), (3, 3, 6)]


def test_sorted_values_keeps_ties(spark):
    freqs = value_frequencies(_values(spark, [5, 1, 1, 3, 1]), "v")
    got = [tuple(r) for r in sorted_values(freqs, 4).orderBy("position").collect()]
    assert got == [(1, 1), (2, 1), (3, 1), (4, 3)]


def test_approx_deciles_within_rank_error(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trip_data.parquet").dropDuplicates(["src_file", "line_no"])
    values = sorted(r[0] for r in trips.select("trip_time_in_secs").collect() if r[0] is not None)
    n = len(values)
    got = [r["value"] for r in approx_deciles(trips, "trip_time_in_secs").orderBy("decile").collect()]
    assert got[0] == values[0] and got[10] == values[-1]
    assert got == sorted(got)
    for d in range(1, 10):
        t = (d * (n - 1) + 5) // 10
        window = values[max(0, int(t - 0.001 * n)): int(t + 0.001 * n) + 1]
        assert got[d] in window


def _brute(xs, rule, parts=10):
    s = sorted(xs)
    n = len(s)
    if rule == "rank":
        return [s[(2 * d * (n - 1) + parts) // (2 * parts)] for d in range(parts + 1)]
    cum = {}
    for i, v in enumerate(s, start=1):
        cum[v] = i
    out = []
    for d in range(parts + 1):
        ok = [v for v, c in cum.items() if parts * c <= parts + d * (n - 1)]
        out.append(max(ok) if ok else None)
    return out



@settings(max_examples=12, deadline=None)
@given(xs=st.lists(st.integers(-300, 300), min_size=1, max_size=60),
       buckets=st.sampled_from([1, 2, 3, 7, 64]), rule=st.sampled_from(["rank", "cumfreq"]))
def test_deciles_equal_brute_force(spark, xs, buckets, rule):
    freqs = value_frequencies(_values(spark, xs), "v")
    got = [r["value"] for r in exact_deciles(freqs, rule=rule, max_buckets=buckets)
           .orderBy("decile").collect()]
    assert got == _brute(xs, rule)
