"""Least squares of y on x: per-row terms, mergeable sums and fits.

Sums are exact decimals, so partial sums from months, workers or stream
batches add up to the same totals in any order.  Fits from rows use Spark's
one-pass ``regr_*`` aggregates; fits from sums use the textbook formula
``slope = (sxy - sx*sy/n) / (sxx - sx^2/n)``, ``intercept = sy/n - slope*sx/n``
in double precision, null when n = 0 or x is constant.  Whether x is constant
is decided on the exact sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMS = ["n", "sx", "sy", "sxy", "sxx"]


def regression_terms(df: DataFrame, x: str, y: str, keep: Sequence[str] = ()) -> DataFrame:
    """Per row with non-null x and y: ``xy, xsq, x, y, n`` (x widened to bigint)."""
    xl = F.col(x).cast(T.LongType())
    return (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .select(*keep,
                    (F.col(x).cast(T.DecimalType(20, 0)) * F.col(y))
                    .cast(T.DecimalType(32, 2)).alias("xy"),
                    (xl * xl).alias("xsq"), xl.alias("x"), F.col(y).alias("y"),
                    F.lit(1).alias("n")))


#: Tags of the five tagged regression records, in emission order.
TERM_KEYS = ["XY", "X", "Y", "X2", "N"]


def regression_terms_long(df: DataFrame, x: str, y: str, keep: Sequence[str] = ()) -> DataFrame:
    """Five tagged records ``key, value`` per row: XY, X, Y, X2 and N."""
    wide = regression_terms(df, x, y, keep)
    dec = T.DecimalType(32, 2)
    tagged = wide.select(*keep,
                         F.col("xy").cast(dec).alias("XY"), F.col("x").cast(dec).alias("X"),
                         F.col("y").cast(dec).alias("Y"), F.col("xsq").cast(dec).alias("X2"),
                         F.col("n").cast(dec).alias("N"))
    return tagged.unpivot(list(keep), TERM_KEYS, "key", "value")


def sufficient_stats(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ``n, sx, sy, sxy, sxx`` over rows with non-null x and y (per group)."""
    xd = F.col(x).cast(T.DecimalType(10, 0))
    yv = F.col(y)
    kept = df.where(F.col(x).isNotNull() & yv.isNotNull())
    return kept.groupBy(*by).agg(*_stat_aggs(xd, yv))


def _stat_aggs(xd: Column, yv: Column, w: Column | None = None) -> list[Column]:
    wd = F.lit(1) if w is None else w.cast(T.DecimalType(20, 0))
    n = F.count(F.lit(1)) if w is None else F.sum(wd)
    return [
        F.coalesce(n, F.lit(0)).cast(T.LongType()).alias("n"),
        F.coalesce(F.sum(wd * xd), F.lit(0)).cast(T.DecimalType(38, 0)).alias("sx"),
        F.coalesce(F.sum(wd * yv), F.lit(0)).cast(T.DecimalType(38, 2)).alias("sy"),
        F.coalesce(F.sum(wd * xd * yv), F.lit(0)).cast(T.DecimalType(38, 2)).alias("sxy"),
        F.coalesce(F.sum(wd * xd * xd), F.lit(0)).cast(T.DecimalType(38, 0)).alias("sxx"),
    ]


def weighted_stats(df: DataFrame, x: str, y: str, w: str, by: Sequence[str] = ()) -> DataFrame:
    """Frequency-weighted sums: n = sum w, sx = sum w*x, ... (per group)."""
    kept = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(w).isNotNull())
    return kept.groupBy(*by).agg(*_stat_aggs(F.col(x).cast(T.DecimalType(10, 0)),
                                             F.col(y), F.col(w)))


def merge_stats(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add partial sums (per group)."""
    return parts.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast(T.LongType()).alias("n"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(parts.schema[c].dataType).alias(c)
          for c in SUMS[1:]])


def constant_x(n: Column, sx: Column, sxx: Column) -> Column:
    """True when all of the n whole numbers behind exact sums are equal.

    They are equal to q exactly when their sum is n*q and that of their squares
    q times their sum, which needs far fewer digits than comparing n*sxx with
    the square of sx.
    """
    whole = T.DecimalType(25, 0)
    q = F.round(sx / F.nullif(n, F.lit(0)), 0).cast(T.DecimalType(12, 0))
    return (q * n.cast(whole) == sx) & (q * sx.cast(whole) == sxx)


def fit_from_sums(n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column,
                  constant: Column | None = None) -> tuple[Column, Column]:
    """Slope and intercept columns from the five sums (double precision).

    ``constant`` tells where x is constant, if the sums allow an exact test.
    """
    nd, sxd, syd, sxyd, sxxd = (c.cast(T.DoubleType()) for c in (n, sx, sy, sxy, sxx))
    den = sxxd - sxd * sxd / nd
    ok = (nd > 0) & (den != 0)
    if constant is not None:
        ok = ok & ~constant
    slope = F.when(ok, (sxyd - sxd * syd / nd) / den)
    intercept = F.when(ok, syd / nd - slope * sxd / nd)
    return slope, intercept


def ols_from_sums(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n, slope, intercept`` from a table of sums."""
    slope, intercept = fit_from_sums(*[F.col(c) for c in SUMS],
                                     constant=constant_x(F.col("n"), F.col("sx"), F.col("sxx")))
    return stats.select(*by, F.col("n").cast(T.LongType()).alias("n"),
                        slope.alias("slope"), intercept.alias("intercept"))


def ols_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Closed-form least squares of y on x over rows with both non-null (per group).

    Uses ``regr_slope`` / ``regr_intercept``, which update centred moments in
    one pass and so do not lose precision when the mean dwarfs the spread.
    Slope and intercept are null for constant x.
    """
    xd = F.col(x).cast(T.DoubleType())
    yd = F.col(y).cast(T.DoubleType())
    kept = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = kept.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(yd, xd).alias("_slope"), F.regr_intercept(yd, xd).alias("_icpt"),
        F.var_pop(xd).alias("_vx"))
    ok = F.col("_vx") > 0
    out = fit.select(*by, F.col("n").cast(T.LongType()).alias("n"),
                     F.when(ok, F.col("_slope")).alias("slope"),
                     F.when(ok, F.col("_icpt")).alias("intercept"))
    # Without groups a global aggregate yields one row even for empty input (n = 0).
    return out


def ols_two_predictors(df: DataFrame, x1: str, x2: str, y: str,
                       names: Sequence[str] = ("x1", "x2")) -> DataFrame:
    """Least squares y = b0 + b1*x1 + b2*x2 in closed form: ``term, estimate``.

    Centred second moments come from one aggregate; the 2x2 normal equations
    are solved with column arithmetic.  No rows when fewer than 3 rows remain
    or the predictors are collinear.
    """
    a, b, c = (F.col(v).cast(T.DoubleType()) for v in (x1, x2, y))
    kept = df.where(F.col(x1).isNotNull() & F.col(x2).isNotNull() & F.col(y).isNotNull())
    m = kept.agg(F.count(F.lit(1)).alias("n"),
                 F.var_pop(a).alias("s11"), F.var_pop(b).alias("s22"),
                 F.covar_pop(a, b).alias("s12"), F.covar_pop(a, c).alias("s1y"),
                 F.covar_pop(b, c).alias("s2y"),
                 F.avg(a).alias("m1"), F.avg(b).alias("m2"), F.avg(c).alias("my"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    scale = F.col("s11") * F.col("s22")
    b1 = (F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12")) / det
    b2 = (F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12")) / det
    b0 = F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")
    solved = m.where((F.col("n") >= 3) & (scale > 0) & (F.abs(det) > F.lit(1e-12) * scale))
    terms = F.array(
        F.struct(F.lit(names[0]).alias("term"), b1.alias("estimate")),
        F.struct(F.lit(names[1]).alias("term"), b2.alias("estimate")),
        F.struct(F.lit("intercept").alias("term"), b0.alias("estimate")))
    return solved.select(F.inline(terms))


def hc0_standard_errors(df: DataFrame, x: str, y: str) -> DataFrame:
    """Heteroscedasticity-consistent (HC0) standard errors of slope and intercept.

    Two passes: the fit, then sums of squared residuals weighted by the
    centred x.  ``term, estimate, se``.
    """
    xd = F.col(x).cast(T.DoubleType())
    yd = F.col(y).cast(T.DoubleType())
    kept = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(xd.alias("x"), yd.alias("y"))
    fit = kept.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"),
                   F.regr_slope("y", "x").alias("b1"), F.regr_intercept("y", "x").alias("b0"),
                   F.var_pop("x").alias("vx"))
    # The fit is one row; its fields enter the second pass as scalar subqueries.
    n, mx, b1, b0, vx = (fit.select(c).scalar() for c in ("n", "mx", "b1", "b0", "vx"))
    res = kept.select((F.col("x") - mx).alias("dx"),
                      (F.col("y") - b0 - b1 * F.col("x")).alias("e"))
    agg = res.agg(
        F.sum(F.col("dx") * F.col("dx") * F.col("e") * F.col("e")).alias("sdde"),
        F.sum(F.col("dx") * F.col("e") * F.col("e")).alias("sde"),
        F.sum(F.col("e") * F.col("e")).alias("see")).select(
        "*", n.alias("n"), mx.alias("mx"), b1.alias("b1"), b0.alias("b0"), vx.alias("vx"))
    sxx = F.col("vx") * F.col("n")
    var_b1 = F.col("sdde") / (sxx * sxx)
    # intercept = ybar - b1*xbar; influence of row i: e_i/n - xbar*dx_i*e_i/sxx
    var_b0 = (F.col("see") / (F.col("n") * F.col("n"))
              - F.lit(2.0) * F.col("mx") * F.col("sde") / (F.col("n") * sxx)
              + F.col("mx") * F.col("mx") * F.col("sdde") / (sxx * sxx))
    terms = F.array(
        F.struct(F.lit("slope").alias("term"), F.col("b1").alias("estimate"),
                 F.sqrt(var_b1).alias("se")),
        F.struct(F.lit("intercept").alias("term"), F.col("b0").alias("estimate"),
                 F.sqrt(var_b0).alias("se")))
    return agg.select(F.inline(terms))
