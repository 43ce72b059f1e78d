"""Bag of Little Bootstraps for the line of net fare on trip time.

The steps save their outputs (subsamples, weights, fits) in a folder named by
the input, the parameters and a fingerprint of the joined data, so a stopped
run resumes from the last finished step, a rerun with the same seed reuses the
same draw, and changed data is drawn anew.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators import bootstrap as blb
from farebox.operators.basics import attach_values
from farebox.operators.lookups import draw_positions
from farebox.operators.regression import ols_fit
from farebox.plans.alignment import PositionedValues
from farebox.plans.common import PAIR_ID, output_folder, regression_pairs
from farebox.plans.outputs import save_intermediate, saved_or_compute

BAGS = 10
REPS = 100
GAMMA = 0.6


class LittleBootstrap:
    """One bootstrap run over the joined trips (or a given part): population, bags, weights, fits."""

    def __init__(self, spark: SparkSession, tables_dir: str, bags: int = BAGS,
                 reps: int = REPS, gamma: float = GAMMA, seed: int = 0,
                 method: str = "multinomial", population: DataFrame | None = None):
        self.spark, self.tables_dir = spark, tables_dir
        self.bags, self.reps, self.gamma, self.seed, self.method = bags, reps, gamma, seed, method
        self.given = population

    @cached_property
    def population(self) -> DataFrame:
        """The narrow pairs, saved once: the fingerprint, the draw and the estimate all read them."""
        if self.given is not None:
            return self.given.select(*PAIR_ID, "x", "y")
        pairs = regression_pairs(self.spark, self.tables_dir).select(*PAIR_ID, "x", "y")
        return save_intermediate(pairs, f"{output_folder(self.spark, 'blb', self.tables_dir)}/pairs")

    @cached_property
    def fingerprint(self) -> tuple[int, int | None]:
        """Row count and order-free checksum of the joined data, taken on every run."""
        row = self.population.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*PAIR_ID, "x", "y"))).first()
        return row[0], row[1]

    @property
    def n(self) -> int:
        """Rows of the joined data."""
        return self.fingerprint[0]

    @property
    def base(self) -> str:
        """Folder of the saved steps; other data never reuses them."""
        return output_folder(self.spark, "blb", self.tables_dir, self.bags, self.gamma,
                             self.seed, *self.fingerprint)

    @property
    def m(self) -> int:
        return blb.bag_size(self.n, self.gamma)

    def subsamples(self) -> DataFrame:
        path = f"{self.base}/subsamples"
        saved = saved_or_compute(
            self.spark, path,
            lambda: blb.subsamples(self.population, PAIR_ID, self.m, self.bags, self.seed, self.n))
        if blb.short_bags(saved, self.m, self.bags):
            saved = save_intermediate(
                blb.subsamples(self.population, PAIR_ID, self.m, self.bags, self.seed,
                               prefilter=False), f"{path}_full")
        return saved

    def weights(self) -> DataFrame:
        return saved_or_compute(
            self.spark, f"{self.base}/weights_{self.method}_{self.reps}",
            lambda: blb.resample_weights(self.spark, self.n, self.m, self.bags, self.reps,
                                         self.seed, self.method))

    def fits(self) -> DataFrame:
        return saved_or_compute(
            self.spark, f"{self.base}/fits_{self.method}_{self.reps}",
            lambda: blb.replicate_fits(self.subsamples(), self.weights()))

    def estimates(self) -> DataFrame:
        fit = ols_fit(self.population, "x", "y")
        return fit.select(F.inline(F.array(
            F.struct(F.lit("slope").alias("term"), F.col("slope").alias("estimate")),
            F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("estimate")))))


def blb_subsamples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten subsamples of ceil(n^0.6) distinct joined trips each."""
    s = LittleBootstrap(spark, tables_dir).subsamples()
    return s.select("bag", "slot", *PAIR_ID, F.col("x").cast(T.IntegerType()), "y")


def blb_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial resample counts for every slot of 1000 replicates."""
    return LittleBootstrap(spark, tables_dir).weights()


def blb_replicate_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted least-squares fit of each replicate from the saved draws."""
    return LittleBootstrap(spark, tables_dir).fits()


def blb_bag_row_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct joined trips drawn into any bag, with the number of bags holding each."""
    s = LittleBootstrap(spark, tables_dir).subsamples()
    return (s.groupBy(*PAIR_ID).agg(F.count(F.lit(1)).cast(T.IntegerType()).alias("n_bags")))


def blb_values_by_position(spark: SparkSession, tables_dir: str, bags: int = BAGS, gamma: float = GAMMA,
                           seed: int = 0) -> DataFrame:
    """Bags of global trip rows, with trip time and net fare fetched once for all bags."""
    values = PositionedValues(spark, tables_dir, "blb_values_by_position")
    sizes = spark.range(1, bags + 1).select(F.col("id").cast(T.IntegerType()).alias("bag"), F.lit(values.n).alias("n"))
    base = output_folder(spark, "blb_values_by_position", tables_dir)
    slots = save_intermediate(draw_positions(sizes, ["bag"], "n", blb.bag_size(values.n, gamma), seed).select(
        "bag", "slot", F.col("row_no").alias("global_row")), f"{base}/slots")
    fetched = save_intermediate(values.at(slots.select("global_row").distinct()), f"{base}/values")
    return attach_values(slots, fetched).select("bag", "slot", "global_row", "src_file", "row_no", "x", "y")


def blb_standard_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard errors of slope and intercept by the little bootstrap."""
    run = LittleBootstrap(spark, tables_dir)
    return blb.standard_errors(run.fits(), run.reps)


def blb_standard_errors_poisson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`blb_standard_errors`, with independent Poisson(n/m) counts."""
    run = LittleBootstrap(spark, tables_dir, method="poisson")
    return blb.standard_errors(run.fits(), run.reps)


def blb_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% intervals for slope and intercept from centred replicate quantiles."""
    run = LittleBootstrap(spark, tables_dir)
    return blb.confidence_intervals(run.fits(), run.estimates())
