"""Bag of Little Bootstraps (Kleiner, Talwalkar, Sarkar and Jordan, 2014).

Standard errors of a least-squares line without resampling n rows 1000
times: draw ``bags`` subsamples of m = ceil(n**gamma) rows, and for each bag
``reps`` weight vectors of m resample counts summing to n.  Each replicate is
a weighted fit over m rows, so the work grows with m * replicates.

* :func:`subsamples` -- hash-ranked draws, repeatable for a seed whatever the
  partitioning.
* :func:`resample_weights` -- multinomial (the method's law) or independent
  Poisson(n/m) counts, drawn by seeded NumPy inside ``mapInPandas`` tasks.
  One replicate's multinomial is split into chunks: first the chunk totals
  (a multinomial over chunks), then each chunk's counts given its total, so
  no task holds more than one chunk of slots.
* :func:`replicate_fits`, :func:`standard_errors`,
  :func:`confidence_intervals` -- joins and grouped aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import uniform01
from farebox.operators.regression import ols_from_sums, weighted_stats

TERMS = ["slope", "intercept"]


def bag_size(n: int, gamma: float = 0.6) -> int:
    """m = ceil(n ** gamma)."""
    return int(math.ceil(n ** gamma)) if n > 0 else 0


def subsamples(population: DataFrame, id_cols: Sequence[str], m: int, bags: int = 10,
               seed: int = 0, n: int | None = None, prefilter: bool = True) -> DataFrame:
    """``bag, slot, <ids>, <other columns>``: m distinct rows per bag, bags independent.

    Every (bag, row) gets u = a hash of (seed, bag, ids); each bag takes its m
    rows of smallest u, numbered 1..m by ``slot``.  Knowing n, only rows with
    ``u < (m + 6*sqrt(m) + 20) / n`` are ranked, about m per bag, in a single
    pass; a bag keeps fewer than m such rows with probability below 1e-8, and
    :func:`short_bags` finds it, after which ``prefilter=False`` ranks all rows.
    """
    exploded = population.withColumn("bag", F.explode(F.sequence(F.lit(1), F.lit(bags))))
    hashed = exploded.withColumn(
        "_u", uniform01(F.lit(seed), F.col("bag"), *[F.col(c) for c in id_cols]))
    if prefilter and n:
        threshold = min(1.0, (m + 6.0 * math.sqrt(m) + 20.0) / n)
        hashed = hashed.where(F.col("_u") < F.lit(threshold))
    order = Window.partitionBy("bag").orderBy("_u", *id_cols)
    drawn = hashed.withColumn("slot", F.row_number().over(order)).where(F.col("slot") <= m)
    return drawn.select(F.col("bag").cast(T.IntegerType()),
                        F.col("slot").cast(T.IntegerType()),
                        *[c for c in population.columns])


def short_bags(samples: DataFrame, m: int, bags: int = 10) -> bool:
    """True when some bag holds fewer than m rows (the pre-filter kept too few)."""
    full = samples.groupBy("bag").count().where(F.col("count") == m).count()
    return full < bags


_CHUNK_SCHEMA = "rep int, chunk int, first_slot int, size int, total long"
_WEIGHT_SCHEMA = "rep int, slot int, w long"


def _chunk_totals(n: int, m: int, chunk: int, seed: int, method: str):
    sizes = np.full(max(1, math.ceil(m / chunk)), chunk, dtype=np.int64)
    sizes[-1] = m - chunk * (len(sizes) - 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rep in pdf["rep"].tolist():
                if method == "multinomial":
                    rng = np.random.default_rng([seed, rep, 0])
                    totals = rng.multinomial(n, sizes / m)
                else:
                    totals = np.zeros(len(sizes), dtype=np.int64)
                out.append(pd.DataFrame({
                    "rep": np.int32(rep), "chunk": np.arange(len(sizes), dtype=np.int32),
                    "first_slot": (np.arange(len(sizes)) * chunk + 1).astype(np.int32),
                    "size": sizes.astype(np.int32), "total": totals.astype(np.int64)}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def _chunk_weights(n: int, m: int, seed: int, method: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rep, chunk, first, size, total in pdf[
                    ["rep", "chunk", "first_slot", "size", "total"]].itertuples(index=False):
                rng = np.random.default_rng([seed, int(rep), int(chunk) + 1])
                if method == "multinomial":
                    w = rng.multinomial(int(total), np.full(int(size), 1.0 / size))
                else:
                    w = rng.poisson(n / m, int(size))
                yield pd.DataFrame({
                    "rep": np.full(int(size), rep, dtype=np.int32),
                    "slot": np.arange(first, first + size, dtype=np.int32),
                    "w": w.astype(np.int64)})
    return run


def resample_weights(spark: SparkSession, n: int, m: int, bags: int = 10, reps: int = 100,
                     seed: int = 0, method: str = "multinomial",
                     chunk: int = 1 << 16) -> DataFrame:
    """``bag, rep, slot, w`` for replicates 1..bags*reps; reps 1..reps use bag 1, ...

    ``multinomial``: each replicate's weights are one Multinomial(n, 1/m)
    draw, so they sum to exactly n.  ``poisson``: independent Poisson(n/m)
    counts.  Draws are seeded by (seed, rep, chunk), so they do not depend on
    partitioning.
    """
    if method not in ("multinomial", "poisson"):
        raise ValueError(f"unknown weight method {method!r}")
    total_reps = bags * reps
    parallel = max(1, min(total_reps, spark.sparkContext.defaultParallelism * 2))
    reps_df = (spark.range(1, total_reps + 1, numPartitions=parallel)
               .select(F.col("id").cast(T.IntegerType()).alias("rep")))
    n_chunks = max(1, math.ceil(m / chunk))
    if n_chunks == 1:
        # One chunk holds every slot: its total is n, no first draw needed.
        plan = reps_df.select("rep", F.lit(0).alias("chunk"), F.lit(1).alias("first_slot"),
                              F.lit(m).alias("size"), F.lit(n).cast(T.LongType()).alias("total"))
    else:
        plan = reps_df.mapInPandas(_chunk_totals(n, m, chunk, seed, method), _CHUNK_SCHEMA)
    tasks = max(1, min(total_reps * n_chunks, spark.sparkContext.defaultParallelism * 4))
    weights = (plan.repartition(tasks, "rep", "chunk")
               .mapInPandas(_chunk_weights(n, m, seed, method), _WEIGHT_SCHEMA))
    bag = ((F.col("rep") - F.lit(1)) / F.lit(reps)).cast(T.IntegerType()) + F.lit(1)
    return weights.select(bag.alias("bag"), "rep", "slot", "w")


def replicate_fits(samples: DataFrame, weights: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """``bag, rep, slope, intercept``: one weighted least-squares fit per replicate."""
    joined = weights.join(samples.select("bag", "slot", x, y), ["bag", "slot"])
    stats = weighted_stats(joined, x, y, "w", by=["bag", "rep"])
    return ols_from_sums(stats, by=["bag", "rep"]).select(
        F.col("bag").cast(T.IntegerType()), F.col("rep").cast(T.IntegerType()),
        "slope", "intercept")


def _long_terms(fits: DataFrame) -> DataFrame:
    return fits.select("bag", "rep", F.inline(F.array(*[
        F.struct(F.lit(t).alias("term"), F.col(t).alias("estimate")) for t in TERMS])))


def standard_errors(fits: DataFrame, reps: int = 100) -> DataFrame:
    """``term, se, se_of_mean``: mean over bags of the replicates' sample sd.

    ``se_of_mean`` = se / sqrt(reps), the standard error of a bag's mean.
    """
    per_bag = (_long_terms(fits).groupBy("term", "bag")
               .agg(F.stddev_samp("estimate").alias("_sd")))
    return (per_bag.groupBy("term").agg(F.avg("_sd").alias("se"))
            .select("term", "se", (F.col("se") / F.lit(math.sqrt(reps))).alias("se_of_mean")))


def confidence_intervals(fits: DataFrame, estimates: DataFrame, level: float = 0.95) -> DataFrame:
    """``term, estimate, lo, hi`` from centred replicate quantiles averaged over bags.

    Each bag's quantiles of (replicate - bag mean) are averaged over bags and
    added to the full-data estimate (``estimates``: ``term, estimate``).
    """
    alpha = (1.0 - level) / 2.0
    long = _long_terms(fits)
    centred = long.withColumn(
        "_dev", F.col("estimate") - F.avg("estimate").over(Window.partitionBy("term", "bag")))
    per_bag = centred.groupBy("term", "bag").agg(
        F.percentile("_dev", F.array(F.lit(alpha), F.lit(1.0 - alpha))).alias("_q"))
    avg_q = per_bag.groupBy("term").agg(F.avg(F.col("_q")[0]).alias("_qlo"),
                                        F.avg(F.col("_q")[1]).alias("_qhi"))
    return (estimates.join(avg_q, "term")
            .select("term", "estimate", (F.col("estimate") + F.col("_qlo")).alias("lo"),
                    (F.col("estimate") + F.col("_qhi")).alias("hi")))
