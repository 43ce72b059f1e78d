"""Frequency tables and exact / approximate deciles.

Exact deciles are read from a frequency table (one row per distinct value),
so only partial counts cross the shuffle.  Neither decile rule of the jobs is
a Spark built-in (``percentile`` interpolates and ``percentile_disc`` picks
other ranks), so both are written here over the frequency table:

* **rank** (default): decile d is the value at 0-based sorted position
  ``round_half_up(d/parts * (n-1))``, i.e. the smallest v with
  ``cum(v) > (2*d*(n-1) + parts) div (2*parts)``.
* **cumfreq**: decile d is the largest v with
  ``parts*cum(v) <= parts + d*(n-1)``, or null when none qualifies (so
  decile 0 is null when the minimum repeats).

Running counts never use a single-partition window over all distinct values.
Values map to integer keys (cents for money), the key range is cut into at
most ``max_buckets`` buckets, the running count is taken over bucket totals
(at most ``max_buckets`` rows per group), and only the buckets that hold a
decile are opened, each holding at most ``width`` distinct values per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import decimal_key

_ALL = "_all"
_GRP = "_grp"

#: Keys that a bucket of a group spans at least; a task sorts that many counts at ease.
GROUP_BUCKET = 65536


def value_frequencies(df: DataFrame, value: str, by: Sequence[str] = (),
                      out_value: str = "value", freq: str = "freq") -> DataFrame:
    """Count per distinct non-null value (per group): ``by..., value, freq``."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, F.col(value).alias(out_value))
            .agg(F.count(F.lit(1)).alias(freq)))


def merge_frequencies(parts: Sequence[DataFrame] | DataFrame, value: str = "value",
                      freq: str = "freq", by: Sequence[str] = ()) -> DataFrame:
    """Add partial frequency tables; a value absent from a part counts 0 there.

    Null values are left out.  Merging merged tables gives the same table.
    """
    frames = [parts] if isinstance(parts, DataFrame) else list(parts)
    union = reduce(lambda a, b: a.unionByName(b), frames)
    return (union.where(F.col(value).isNotNull())
            .groupBy(*by, value)
            .agg(F.sum(freq).cast(T.LongType()).alias(freq)))


def cumulative_frequencies(freqs: DataFrame, value: str = "value", freq: str = "freq",
                           by: Sequence[str] = (), max_buckets: int = 65536) -> DataFrame:
    """Add ``cum_freq`` = total freq of values <= value (per group).

    Rows with freq 0 are left out first, so ``cum_freq`` strictly increases.
    """
    groups, base = _grouped(freqs.where(F.col(freq) > 0), by)
    bucketed, _ = _bucketize(base, groups, value, freq, max_buckets)
    totals = _bucket_totals(bucketed, groups, value, freq)
    running = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (bucketed.join(totals.select(*groups, "_bucket", "_lo"), [*groups, "_bucket"])
           .withColumn("cum_freq", (F.col("_lo") + F.sum(freq).over(running)).cast(T.LongType()))
           .where(F.col(value).isNotNull())
           .select(*groups, value, F.col(freq), "cum_freq"))
    return _ungrouped(out, by, [value, freq, "cum_freq"])


def exact_deciles(freqs: DataFrame, value: str = "value", freq: str = "freq",
                  by: Sequence[str] = (), rule: str = "rank", parts: int = 10,
                  out: str = "value", max_buckets: int = 65536) -> DataFrame:
    """Deciles ``by..., decile, <out>`` of a frequency table by ``rule``.

    One row per group and decile 0..parts; no rows for an empty group.

    Each decile d reads one 0-based position p(d) of the sorted values:
    ``(2*d*(n-1) + parts) div (2*parts)`` for the rank rule, and
    ``d*(n-1) div parts`` (the last position the cumulative-frequency rule may
    reach) for the other.  p(d) never decreases with d, so a bucket, and then
    a value, that covers the positions ``[lo, hi)`` knows from lo, hi and n
    which deciles it holds; deciles are never joined to values.
    """
    if rule not in ("rank", "cumfreq"):
        raise ValueError(f"unknown decile rule {rule!r}")
    groups, base = _grouped(freqs.where(F.col(freq) > 0), by)
    bucketed, n = _bucketize(base, groups, value, freq, max_buckets)
    totals = _bucket_totals(bucketed, groups, value, freq).withColumn("_n", n)
    first, last = _deciles_held(F.col("_lo"), F.col("_hi"), rule, parts)
    rows = _open_buckets(bucketed, totals.where(first <= last), groups, value, freq)
    first, last = _deciles_held(F.col("_cum") - F.col(freq), F.col("_cum"), rule, parts)
    found = rows.where((first <= last) & F.col(value).isNotNull()).withColumn("decile", F.explode(F.sequence(
        first.cast(T.IntegerType()), last.cast(T.IntegerType()))))
    answer = F.col(value)
    if rule == "cumfreq":
        # The value counts if its running count stays within p + 1, else the one before it.
        position = F.floor(F.col("decile") * (F.col("_n") - F.lit(1)) / F.lit(parts))
        answer = F.when(F.col("_cum") <= position + F.lit(1), answer).otherwise(F.col("_before"))
    return _ungrouped(found.select(*groups, "decile", answer.alias(out)), by, ["decile", out])


def _deciles_held(lo: Column, hi: Column, rule: str, parts: int) -> tuple[Column, Column]:
    """First and last decile whose position lies in ``[lo, hi)`` of ``_n`` sorted values; first > last for none."""
    n1, P = F.col("_n") - F.lit(1), F.lit(parts).cast(T.LongType())
    if rule == "rank":
        first = _ceil_div(F.lit(2) * P * lo - P, F.lit(2) * n1)
        last = _ceil_div(F.lit(2) * P * hi - P, F.lit(2) * n1) - F.lit(1)
    else:
        first = _ceil_div(lo * P, n1)
        last = _ceil_div(hi * P, n1) - F.lit(1)
    # With n = 1 every decile reads position 0.
    first = F.when(n1 == 0, F.when(lo == 0, F.lit(0)).otherwise(F.lit(parts + 1))).otherwise(first)
    last = F.when(n1 == 0, F.lit(parts)).otherwise(last)
    return F.greatest(first, F.lit(0)), F.least(last, F.lit(parts))


def _ceil_div(a: Column, b: Column) -> Column:
    """Exact ceiling of a / b for integers, b > 0."""
    floor_div = (-a - F.pmod(-a, b)) / b
    return -(floor_div.cast(T.LongType()))


def deciles_of(df: DataFrame, value: str, by: Sequence[str] = (), rule: str = "rank",
               parts: int = 10, out: str = "value") -> DataFrame:
    """Exact deciles of a column: frequency table, then :func:`exact_deciles`."""
    freqs = value_frequencies(df, value, by, out_value="_v")
    return exact_deciles(freqs, "_v", "freq", by, rule, parts, out)


def sorted_values(freqs: DataFrame, k: int, value: str = "value", freq: str = "freq",
                  position: str = "position") -> DataFrame:
    """The k smallest values ascending, ties as separate positions.

    Reads the frequency table: the values whose running count starts below k
    are expanded into one row per position, so at most k rows are produced.
    """
    cum = cumulative_frequencies(freqs, value, freq)
    first = F.col("cum_freq") - F.col(freq) + F.lit(1)
    last = F.least(F.col("cum_freq"), F.lit(int(k)))
    return (cum.where(first <= F.lit(int(k)))
            .select(F.explode(F.sequence(first, last)).alias(position), value)
            .select(F.col(position).cast(T.IntegerType()), value))


def approx_deciles(df: DataFrame, value: str, by: Sequence[str] = (), parts: int = 10,
                   accuracy: int = 10000, out: str = "value") -> DataFrame:
    """Deciles in one bounded-memory pass (Greenwald-Khanna sketch).

    Interior deciles have rank error at most ``n / accuracy``; deciles 0 and
    ``parts`` are the exact minimum and maximum.  The sketch keeps about
    ``accuracy`` entries per task whatever n is, so partial sketches stay
    small to merge.
    """
    probs = [d / parts for d in range(1, parts)]
    kept = df.where(F.col(value).isNotNull())
    agg = kept.groupBy(*by).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi"),
        F.percentile_approx(value, probs, accuracy).alias("_mid"))
    arr = F.concat(F.array("_lo"), F.col("_mid"), F.array("_hi"))
    return (agg.select(*by, F.posexplode(arr).alias("decile", out))
            .select(*by, F.col("decile").cast(T.IntegerType()), out))


# -- internals -------------------------------------------------------------

def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[list[str], DataFrame]:
    """Pack the group columns into one struct key, so null groups join as equal."""
    if by:
        return [_GRP], df.withColumn(_GRP, F.struct(*by)).drop(*by)
    return [_ALL], df.withColumn(_ALL, F.lit(0))


def _ungrouped(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    if by:
        return df.select(*[F.col(f"{_GRP}.{c}").alias(c) for c in by], *cols)
    return df.select(*cols)


def _bucketize(df: DataFrame, groups: list[str], value: str, freq: str,
               max_buckets: int) -> tuple[DataFrame, Column]:
    """Add ``_bucket``: at most ``max_buckets`` equal-width key ranges over all groups.

    The range comes from a scalar subquery (one row), so no group's rows are
    joined to its own range.  With groups a bucket is at least
    :data:`GROUP_BUCKET` keys wide, so most groups have a single one.  Returns the
    bucketed rows and the count n of a group, to be added to :func:`_bucket_totals`.
    """
    keyed = df.withColumn("_key", decimal_key(value, df.schema[value].dataType))
    narrowest = 1 if groups == [_ALL] else GROUP_BUCKET
    width = F.ceil((F.col("_kmax") - F.col("_kmin") + F.lit(1)) / F.lit(max_buckets))
    stats = keyed.agg(F.min("_key").alias("_kmin"), F.max("_key").alias("_kmax"),
                      F.sum(freq).cast(T.LongType()).alias("_n"))
    # One scalar subquery carries all three statistics.
    one = stats.select(F.struct(F.col("_kmin").alias("kmin"),
                                F.greatest(F.lit(narrowest), width).cast(T.LongType()).alias("width"),
                                F.col("_n").alias("n"))).scalar()
    # Never null: a null check that a join adds would be pushed below the counts, and they would be counted twice.
    bucket = F.coalesce(F.floor((F.col("_key") - one["kmin"]) / one["width"]), F.lit(0))
    bucketed = keyed.withColumn("_bucket", bucket).drop("_key")
    return bucketed, one["n"] if groups == [_ALL] else F.sum("_cnt").over(Window.partitionBy(*groups))


def _bucket_totals(bucketed: DataFrame, groups: list[str], value: str, freq: str) -> DataFrame:
    totals = bucketed.groupBy(*groups, "_bucket").agg(
        F.sum(freq).cast(T.LongType()).alias("_cnt"), F.max(value).alias("_bmax"))
    running = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    previous = Window.partitionBy(*groups).orderBy("_bucket")
    return (totals.withColumn("_hi", F.sum("_cnt").over(running))
            .withColumn("_lo", F.col("_hi") - F.col("_cnt"))
            .withColumn("_prev_bmax", F.lag("_bmax").over(previous)))


def _open_buckets(bucketed: DataFrame, hit: DataFrame, groups: list[str],
                  value: str, freq: str) -> DataFrame:
    """The values of the buckets in ``hit`` with their running count ``_cum`` and the value ``_before`` each."""
    inside = Window.partitionBy(*groups, "_bucket").orderBy(value)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (bucketed.join(hit.select(*groups, "_bucket", "_lo", "_prev_bmax", "_n"), [*groups, "_bucket"])
            .withColumn("_cum", F.col("_lo") + F.sum(freq).over(running))
            .withColumn("_before", F.coalesce(F.lag(value).over(inside), F.col("_prev_bmax"))))
