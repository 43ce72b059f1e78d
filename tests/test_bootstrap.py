"""Sampling and the Bag of Little Bootstraps: exact laws and statistical checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators import bootstrap as blb
from farebox.operators.regression import hc0_standard_errors
from farebox.plans.bootstrap import LittleBootstrap


def test_multinomial_weights_laws(spark):
    n, m = 60_000, 737
    w = blb.resample_weights(spark, n, m, bags=2, reps=5, seed=7, chunk=100)
    sums = {r["rep"]: r["s"] for r in w.groupBy("rep").agg(F.sum("w").alias("s")).collect()}
    assert sums == {rep: n for rep in range(1, 11)}
    assert w.count() == 10 * m
    assert w.where(F.col("w") < 0).count() == 0
    assert {r["bag"] for r in w.where(F.col("rep") <= 5).select("bag").distinct().collect()} == {1}
    sd = w.agg(F.stddev_samp("w")).first()[0]
    assert sd == pytest.approx(math.sqrt(n / m * (1 - 1 / m)), rel=0.05)
    again = blb.resample_weights(spark, n, m, bags=2, reps=5, seed=7, chunk=100)
    assert sorted(map(tuple, w.collect())) == sorted(map(tuple, again.collect()))


def test_poisson_weights_mean(spark):
    n, m = 60_000, 737
    w = blb.resample_weights(spark, n, m, bags=1, reps=20, seed=3, method="poisson")
    assert w.agg(F.avg("w")).first()[0] == pytest.approx(n / m, rel=0.02)


def test_replicate_fit_matches_numpy(spark):
    samples = spark.createDataFrame([(1, s, float(x), float(y)) for s, (x, y) in
                                     enumerate([(1, 2), (2, 3), (3, 5), (4, 6)], start=1)],
                                    "bag int, slot int, x double, y double")
    weights = spark.createDataFrame([(1, 1, s, w) for s, w in enumerate([2, 0, 1, 3], start=1)],
                                    "bag int, rep int, slot int, w bigint")
    fit = blb.replicate_fits(samples, weights).first()
    x = np.array([1, 1, 3, 4, 4, 4.0])
    y = np.array([2, 2, 5, 6, 6, 6.0])
    slope, icpt = np.polyfit(x, y, 1)
    assert fit["slope"] == pytest.approx(slope) and fit["intercept"] == pytest.approx(icpt)


@pytest.fixture(scope="module")
def run(spark, sf001):
    return LittleBootstrap(spark, sf001)


def test_subsamples_laws(spark, run):
    s = run.subsamples()
    m = run.m
    assert m == math.ceil(run.n ** 0.6)
    per_bag = {r["bag"]: r["count"] for r in s.groupBy("bag").count().collect()}
    assert per_bag == {b: m for b in range(1, 11)}
    ids = ["trip_src_file", "trip_line_no", "fare_src_file", "fare_line_no"]
    assert s.select("bag", *ids).distinct().count() == 10 * m
    assert s.agg(F.min("slot"), F.max("slot")).first() == (1, m)


def test_replicate_fits_replay_in_numpy(spark, run):
    samples = {(r["bag"], r["slot"]): (float(r["x"]), float(r["y"]))
               for r in run.subsamples().collect()}
    weights = {}
    for r in run.weights().where(F.col("rep").isin(1, 250, 1000)).collect():
        weights.setdefault(r["rep"], []).append((r["bag"], r["slot"], r["w"]))
    fits = {r["rep"]: r for r in run.fits().where(F.col("rep").isin(1, 250, 1000)).collect()}
    for rep, ws in weights.items():
        x = np.array([samples[(b, s)][0] for b, s, _ in ws])
        y = np.array([samples[(b, s)][1] for b, s, _ in ws])
        w = np.array([k for _, _, k in ws], dtype=float)
        assert w.sum() == run.n
        slope, icpt = np.polyfit(x, y, 1, w=np.sqrt(w))
        assert fits[rep]["slope"] == pytest.approx(slope, rel=1e-7)
        assert fits[rep]["intercept"] == pytest.approx(icpt, rel=1e-7)


@pytest.fixture(scope="module")
def synthetic(spark):
    """Made-up heteroscedastic trips with no extreme outliers: 40,000 rows."""
    rng = np.random.default_rng(11)
    x = rng.integers(60, 3600, 40_000)
    y = 2.5 + 0.008 * x + rng.normal(0, 1, 40_000) * (0.5 + x / 1000)
    pop = spark.createDataFrame([(i, int(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                                "id bigint, x int, y double")
    n = pop.count()
    m = blb.bag_size(n)
    fits = blb.replicate_fits(blb.subsamples(pop, ["id"], m, seed=5),
                              blb.resample_weights(spark, n, m, seed=5))
    est = hc0_standard_errors(pop, "x", "y")
    return fits, est


def test_standard_errors_near_hc0(synthetic):
    fits, est = synthetic
    se = {r["term"]: r for r in blb.standard_errors(fits).collect()}
    hc0 = {r["term"]: r["se"] for r in est.collect()}
    for term in ("slope", "intercept"):
        assert se[term]["se"] == pytest.approx(hc0[term], rel=0.30)
        assert se[term]["se_of_mean"] == pytest.approx(se[term]["se"] / 10, rel=1e-12)


def test_confidence_intervals_near_hc0(synthetic):
    fits, est = synthetic
    hc0 = {r["term"]: r["se"] for r in est.collect()}
    estimates = est.select("term", "estimate")
    for r in blb.confidence_intervals(fits, estimates).collect():
        assert r["lo"] < r["estimate"] < r["hi"]
        half = 1.96 * hc0[r["term"]]
        assert r["estimate"] - r["lo"] == pytest.approx(half, rel=0.30)
        assert r["hi"] - r["estimate"] == pytest.approx(half, rel=0.30)


def test_hc0_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 10, 500)
    y = 1 + 2 * x + rng.normal(0, 1, 500) * (1 + x)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = {r["term"]: r["se"] for r in hc0_standard_errors(df, "x", "y").collect()}
    X = np.column_stack([np.ones(500), x])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    e = y - X @ beta
    bread = np.linalg.inv(X.T @ X)
    cov = bread @ (X.T * e ** 2) @ X @ bread
    assert got["intercept"] == pytest.approx(math.sqrt(cov[0, 0]), rel=1e-6)
    assert got["slope"] == pytest.approx(math.sqrt(cov[1, 1]), rel=1e-6)


def _fits_by_bag(run):
    fits = {}
    for r in run.fits().collect():
        fits.setdefault(r["bag"], []).append((r["slope"], r["intercept"]))
    return {b: np.array(v) for b, v in fits.items()}


def test_standard_errors_replay(spark, sf001, run):
    from farebox.plans.bootstrap import blb_standard_errors
    got = {r["term"]: r for r in blb_standard_errors(spark, sf001).collect()}
    by_bag = _fits_by_bag(run)
    sd = np.mean([np.std(v, axis=0, ddof=1) for v in by_bag.values()], axis=0)
    for i, term in enumerate(["slope", "intercept"]):
        assert got[term]["se"] == pytest.approx(sd[i], rel=1e-9)
        assert got[term]["se_of_mean"] == pytest.approx(sd[i] / 10, rel=1e-9)


def test_confidence_intervals_replay(spark, sf001, run):
    from farebox.plans.bootstrap import blb_confidence_intervals
    got = {r["term"]: r for r in blb_confidence_intervals(spark, sf001).collect()}
    est = {r["term"]: r["estimate"] for r in run.estimates().collect()}
    by_bag = _fits_by_bag(run)
    for i, term in enumerate(["slope", "intercept"]):
        lo = np.mean([np.percentile(v[:, i] - v[:, i].mean(), 2.5) for v in by_bag.values()])
        hi = np.mean([np.percentile(v[:, i] - v[:, i].mean(), 97.5) for v in by_bag.values()])
        assert got[term]["estimate"] == pytest.approx(est[term], rel=1e-12)
        assert got[term]["lo"] == pytest.approx(est[term] + lo, rel=1e-9)
        assert got[term]["hi"] == pytest.approx(est[term] + hi, rel=1e-9)
        assert got[term]["lo"] < got[term]["estimate"] < got[term]["hi"]
