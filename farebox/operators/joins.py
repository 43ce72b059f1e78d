"""Trip-to-fare joins.

Both sides are first reduced to distinct source lines.  Keys compare as
stored (exact strings) and a null key part matches nothing, which is plain
SQL equality.  Adaptive execution picks broadcast or sort-merge from measured
sizes and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import DRIVER_KEY, LINE_ID, TRIP_KEY
from farebox.sources.tables import lines_by_key


def _side(df: DataFrame, prefix: str, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.select(*keys, *cols,
                     F.col("src_file").alias(f"{prefix}_src_file"),
                     F.col("line_no").alias(f"{prefix}_line_no"))


#: Pairs one join task should produce at most; keys that would produce more
#: are split over several tasks.
PAIRS_PER_TASK = 5_000_000

#: Right rows that a left row of a split key meets at a time.
ROWS_PER_BLOCK = 200


def join_trip_fare(trips: DataFrame, fares: DataFrame, trip_cols: Sequence[str] = (),
                   fare_cols: Sequence[str] = (), keys: Sequence[str] = TRIP_KEY,
                   distinct: bool = True, pairs_per_task: int | None = None) -> DataFrame:
    """Inner equi-join of trip lines and fare lines on ``keys``.

    Each pair is identified by ``trip_src_file, trip_line_no, fare_src_file,
    fare_line_no``; a key on a trip lines and b fare lines gives a*b rows.

    With ``distinct`` the inputs may hold copies of a line; they are removed
    where the lines of a key have come together for the join
    (:func:`farebox.sources.tables.lines_by_key`), so each side moves once.
    Lines with a null key part never match and are dropped before any shuffle.
    With ``pairs_per_task``, keys that would produce more pairs than that are
    split over several tasks (:func:`salted_join`).  The four-part trip key
    includes the pickup second, so a key holds a few lines and the default
    is a plain join; the driver-key join, whose keys can hold many lines, splits by default.
    """
    def side(df: DataFrame, prefix: str, cols: Sequence[str]) -> DataFrame:
        kept = df.where(_all_not_null(keys)).select(*keys, *cols, *LINE_ID)
        if distinct:
            kept = lines_by_key(kept, keys)
        return _side(kept, prefix, keys, cols)

    left, right = side(trips, "trip", trip_cols), side(fares, "fare", fare_cols)
    if pairs_per_task is None:
        return left.join(right, list(keys), "inner")
    return salted_join(left, right, keys, ["trip_src_file", "trip_line_no"], pairs_per_task,
                       ["fare_src_file", "fare_line_no"])


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                left_id: Sequence[str], pairs_per_task: int, right_id: Sequence[str] | None = None) -> DataFrame:
    """Inner equi-join that splits keys with many pairs into blocks of pairs.

    Lines per key are counted on both sides (partial aggregation, so a hot
    key costs one row per task).  The right rows of a key are dealt out to
    parts of about :data:`ROWS_PER_BLOCK` by a hash of ``right_id`` (by default all
    their columns), its left rows to parts by a hash of ``left_id``, so that two
    parts make about ``pairs_per_task`` pairs.  Each part is copied to
    every part of the other side and every pair is produced exactly once.
    Other keys keep part 0.  The table of split keys holds only keys with more
    than one part; its size is measured at run time before it is broadcast.

    A join holds all pairs of one left row at a time, so short right parts keep
    them in the processor's cache.  The time follows the pairs and not the bytes
    read, so small partitions are not merged before the join.
    """
    keys = list(keys)
    most_right = min(ROWS_PER_BLOCK, pairs_per_task)
    most_left = pairs_per_task // most_right
    a = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_a"))
    b = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_b"))
    splits = (a.join(b, keys)
              .where((F.col("_a") > most_left) | (F.col("_b") > most_right))
              .select(*keys, F.ceil(F.col("_a") / most_left).cast(T.IntegerType()).alias("_lefts"),
                      F.ceil(F.col("_b") / most_right).cast(T.IntegerType()).alias("_rights")))
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def parts(side: DataFrame, ids: Sequence[str], own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*[F.col(c) for c in ids]), F.col(own)).cast(T.IntegerType())
        return (side.join(splits, keys, "left")
                .withColumn(f"{own}_part", F.coalesce(part, F.lit(0)))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1)))
                .drop(own, other)
                .repartition(partitions, *keys, "_lefts_part", "_rights_part"))

    return (parts(left, left_id, "_lefts", "_rights")
            .join(parts(right, right_id or right.columns, "_rights", "_lefts"), [*keys, "_lefts_part", "_rights_part"], "inner")
            .drop("_lefts_part", "_rights_part"))


def join_driver_keys(trips: DataFrame, fares: DataFrame, trip_cols: Sequence[str] = (),
                     fare_cols: Sequence[str] = (),
                     pairs_per_task: int | None = PAIRS_PER_TASK) -> DataFrame:
    """Every trip-fare pair sharing medallion, driver and vendor (pickup time ignored).

    ``trips`` and ``fares`` must hold distinct lines.  One driver-cab key can
    hold a large share of all lines and its pairs grow with the product of
    its trip and fare lines, so keys above ``pairs_per_task`` pairs are split
    over several tasks (:func:`salted_join`).  When only sums are wanted use
    :func:`driver_key_sums`, which never forms the pairs.
    """
    return join_trip_fare(trips, fares, trip_cols, fare_cols, keys=DRIVER_KEY, distinct=False,
                          pairs_per_task=pairs_per_task)


def driver_key_sums(trips: DataFrame, fares: DataFrame, x: str = "trip_time_in_secs",
                    total: str = "total_amount", tolls: str = "tolls_amount") -> DataFrame:
    """Five regression sums over the driver-key join without forming the pairs.

    Each side is summed per key first (partial aggregation keeps a hot key
    to one row per task), then n = sum(nl*nr), sx = sum(sxl*nr),
    sy = sum(nl*syr), sxy = sum(sxl*syr), sxx = sum(sxxl*nr).  Exact decimals.
    """
    xd = F.col(x).cast(T.DecimalType(10, 0))
    left = (trips.where(_all_not_null(DRIVER_KEY) & F.col(x).isNotNull())
            .groupBy(*DRIVER_KEY)
            .agg(F.count(F.lit(1)).cast(T.DecimalType(20, 0)).alias("_nl"),
                 F.sum(xd).alias("_sxl"), F.sum(xd * xd).alias("_sxxl")))
    y = F.col(total) - F.col(tolls)
    right = (fares.where(_all_not_null(DRIVER_KEY) & y.isNotNull())
             .groupBy(*DRIVER_KEY)
             .agg(F.count(F.lit(1)).cast(T.DecimalType(20, 0)).alias("_nr"),
                  F.sum(y).alias("_syr")))
    joined = left.join(right, DRIVER_KEY, "inner")
    return joined.agg(
        F.coalesce(F.sum(F.col("_nl") * F.col("_nr")), F.lit(0)).cast(T.LongType()).alias("n"),
        _sum0(F.col("_sxl") * F.col("_nr"), T.DecimalType(38, 0)).alias("sx"),
        _sum0(F.col("_nl") * F.col("_syr"), T.DecimalType(38, 2)).alias("sy"),
        _sum0(F.col("_sxl") * F.col("_syr"), T.DecimalType(38, 2)).alias("sxy"),
        _sum0(F.col("_sxxl") * F.col("_nr"), T.DecimalType(38, 0)).alias("sxx"))


def unmatched_lines(trips: DataFrame, fares: DataFrame,
                    keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Lines of either side with no line of equal key on the other side.

    A line with a null key part matches nothing, so it is unmatched without
    a join; keeping those lines out of the anti-joins also keeps a common
    null key from landing in one task.
    """
    cols = ["src_file", "line_no", *keys]
    full = _all_not_null(keys)

    def side(name: str, this: DataFrame, other: DataFrame) -> DataFrame:
        this = this.select(*cols)
        keyed = this.where(full).join(other.where(full).select(*keys), list(keys), "left_anti")
        return keyed.unionByName(this.where(~full)).withColumn("side", F.lit(name))

    return (side("trip", trips, fares).unionByName(side("fare", fares, trips))
            .select("side", *cols))


def duplicate_keys(lines: DataFrame, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Keys held by two or more distinct lines (lines with a null key part left out)."""
    return (lines.where(_all_not_null(keys)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_lines"))
            .where(F.col("n_lines") >= 2))


def _all_not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _sum0(expr, dtype):
    return F.coalesce(F.sum(expr), F.lit(0)).cast(dtype)
