"""Jobs that rely on row position: numbering, file pairing and alignment checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import file_month, net_fare, pair_of
from farebox.operators.lookups import draw_positions, line_blocks, lines_at, values_of
from farebox.operators.positions import (
    file_offsets as offsets_of, file_positions, file_row_counts as counts_of,
    global_row_numbers as numbered, keys_differ, locate_rows, offsets_from_counts, with_pair, zip_files,
)
from farebox.operators.regression import SUMS, merge_stats, ols_from_sums, sufficient_stats
from farebox.plans.common import output_folder
from farebox.schemas import TRIP_KEY
from farebox.plans.outputs import save_intermediate
from farebox.sources.tables import fare_lines_typed, read_table, trip_lines


def global_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip line numbered within its file and across files in file order."""
    return numbered(_saved_line_ids(trip_lines(spark, tables_dir), "global_row_numbers", tables_dir))


def _saved_line_ids(lines: DataFrame, job: str, tables_dir: str) -> DataFrame:
    """``src_file, line_no`` of distinct lines, saved, so that numbering does not read the table again."""
    folder = output_folder(lines.sparkSession, job, tables_dir)
    return save_intermediate(lines.select("src_file", "line_no"), f"{folder}/line_ids")


def file_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range of global row numbers of each trip file."""
    return offsets_of(trip_lines(spark, tables_dir).select("src_file", "line_no"))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows per trip file and fare file, plus a total row per kind."""
    def kind(name: str, lines: DataFrame) -> DataFrame:
        per_file = counts_of(lines.select("src_file", "line_no"))
        total = per_file.agg(F.sum("n_rows").alias("n_rows")).select(
            F.lit(None).cast(T.StringType()).alias("src_file"),
            F.lit(None).cast(T.IntegerType()).alias("file_month"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast(T.LongType()).alias("n_rows"))
        return per_file.unionByName(total).select(F.lit(name).alias("kind"), "src_file",
                                                  "file_month", "n_rows")
    return kind("trip", trip_lines(spark, tables_dir)).unionByName(
        kind("fare", fare_lines_typed(spark, tables_dir)))


def _zip_keys(spark: SparkSession, tables_dir: str, how: str = "inner") -> DataFrame:
    return zip_files(trip_lines(spark, tables_dir), fare_lines_typed(spark, tables_dir),
                     TRIP_KEY, TRIP_KEY, how)


def alignment_flags_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every position up to the shorter file: 1 if the trip keys differ."""
    z = _zip_keys(spark, tables_dir)
    return z.select("trip_src_file", "row_no", keys_differ().alias("unequal"))


def alignment_flags_with_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`alignment_flags_full`, also flagging lines only one file has."""
    z = _zip_keys(spark, tables_dir, how="full")
    trip_files = (trip_lines(spark, tables_dir).select("src_file").distinct()
                  .select(pair_of(F.col("src_file")).alias("pair"),
                          F.col("src_file").alias("_trip_file")))
    both = F.col("trip_src_file").isNotNull() & F.col("fare_src_file").isNotNull()
    return (z.join(trip_files, "pair")
            .select(F.col("_trip_file").alias("trip_src_file"), "row_no",
                    F.when(both, keys_differ()).otherwise(1).cast(T.IntegerType())
                    .alias("unequal")))


def misaligned_files_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file pair: lengths, disagreeing positions and the first of them."""
    z = _zip_keys(spark, tables_dir, how="full")
    both = F.col("trip_src_file").isNotNull() & F.col("fare_src_file").isNotNull()
    differs = both & (keys_differ() == 1)
    return (z.groupBy("pair").agg(
        F.max("trip_src_file").alias("trip_src_file"),
        F.count("trip_src_file").alias("trip_rows"), F.count("fare_src_file").alias("fare_rows"),
        F.count_if(differs).alias("n_unequal"),
        F.min(F.when(differs, F.col("row_no"))).cast(T.LongType()).alias("first_unequal"))
        .where("trip_rows > 0 AND fare_rows > 0")
        .select("trip_src_file", "trip_rows", "fare_rows",
                F.least("trip_rows", "fare_rows").alias("n_compared"), "n_unequal", "first_unequal",
                ((F.col("n_unequal") == 0) & (F.col("trip_rows") == F.col("fare_rows"))).alias("aligned")))


def _blocks_of(lines: DataFrame, job: str, tables_dir: str) -> DataFrame:
    """:func:`farebox.operators.lookups.line_blocks` of a table, saved: a row for some 30,000 lines."""
    return save_intermediate(line_blocks(lines), f"{output_folder(lines.sparkSession, job, tables_dir)}/blocks")


def alignment_verdict_sampled(spark: SparkSession, tables_dir: str, k: int = 50000,
                              seed: int = 242) -> DataFrame:
    """One verdict per file pair from min(k, L) sampled positions (vendor ignored).

    Positions are drawn from the files' lengths alone; keys are fetched only
    for the drawn lines.
    """
    lines = {"trip": read_table(spark, tables_dir, "trip_data"), "fare": read_table(spark, tables_dir, "trip_fare")}
    blocks = {side: _blocks_of(rows, f"verdict_{side}s", tables_dir) for side, rows in lines.items()}
    sizes = {side: with_pair(b.groupBy("src_file").agg(F.sum("n").alias(f"{side}_rows"))).withColumnRenamed(
        "src_file", f"{side}_src_file") for side, b in blocks.items()}
    pairs = sizes["trip"].join(sizes["fare"], "pair").withColumn("size", F.least("trip_rows", "fare_rows"))
    folder = output_folder(spark, "alignment_verdict_sampled", tables_dir)
    drawn = save_intermediate(
        draw_positions(pairs, ["pair", "trip_src_file", "fare_src_file"], "size", k, seed), f"{folder}/drawn")
    keys = ["medallion", "hack_license", "pickup_datetime"]

    def keys_of(side: str) -> DataFrame:
        wanted = lines_at(lines[side], blocks[side], drawn.select(
            "pair", "row_no", F.col(f"{side}_src_file").alias("src_file")))
        found = wanted.join(values_of(lines[side], wanted, keys), ["src_file", "line_no"])
        return found.select("pair", "row_no", *[F.col(c).alias(f"{side}_{c}") for c in ["src_file", *keys]])

    return (keys_of("trip").join(keys_of("fare"), ["pair", "row_no"]).groupBy("pair", "trip_src_file").agg(
        F.count(F.lit(1)).alias("n_checked"), (F.max(keys_differ(keys=keys)) == 0).alias("all_equal"))
        .select("trip_src_file", file_month(F.col("trip_src_file")).alias("file_month"),
                "n_checked", "all_equal"))


def sample_rows_per_file(spark: SparkSession, tables_dir: str, k: int = 50000,
                         seed: int = 242) -> DataFrame:
    """A repeatable uniform sample of min(k, L) positions per trip file."""
    trips = read_table(spark, tables_dir, "trip_data")
    blocks = _blocks_of(trips, "sample_rows_per_file", tables_dir)
    sizes = blocks.groupBy("src_file").agg(F.sum("n").alias("size"))
    drawn = draw_positions(sizes, ["src_file"], "size", k, seed)
    return lines_at(trips, blocks, drawn).select("src_file", "row_no", "line_no")


def zip_trips_fares_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line i of each trip file next to line i of its fare file, extras kept."""
    z = zip_files(trip_lines(spark, tables_dir), fare_lines_typed(spark, tables_dir),
                  ["medallion", "trip_time_in_secs"],
                  ["medallion", "tolls_amount", "total_amount"], how="full")
    return z.select("pair", "row_no", "trip_line_no", "fare_line_no", "trip_medallion",
                    "fare_medallion", F.col("trip_trip_time_in_secs").alias("trip_time_in_secs"),
                    net_fare("fare_total_amount", "fare_tolls_amount").alias("net_fare"))


def regression_features_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip time of trip line i with surcharge and net fare of fare line i."""
    z = zip_files(trip_lines(spark, tables_dir), fare_lines_typed(spark, tables_dir),
                  ["trip_time_in_secs"], ["surcharge", "tolls_amount", "total_amount"])
    return z.select("trip_src_file", "row_no",
                    F.col("trip_trip_time_in_secs").alias("trip_time"),
                    F.col("fare_surcharge").alias("surcharge"),
                    net_fare("fare_total_amount", "fare_tolls_amount").alias("net_fare"))


def monthly_regression_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line from position-paired files: per-month x, y and sums saved, then merged."""
    base = output_folder(spark, "monthly_regression_by_position", tables_dir)
    z = zip_files(trip_lines(spark, tables_dir), fare_lines_typed(spark, tables_dir),
                  ["trip_time_in_secs"], ["tolls_amount", "total_amount"])
    xy = z.select(file_month(F.col("trip_src_file")).alias("file_month"),
                  F.col("trip_trip_time_in_secs").alias("x"),
                  net_fare("fare_total_amount", "fare_tolls_amount").alias("y"))
    columns = save_intermediate(xy, f"{base}/xy", partition_by=["file_month"])
    monthly = save_intermediate(sufficient_stats(columns, "x", "y", by=["file_month"]),
                                f"{base}/sums")
    return ols_from_sums(merge_stats(monthly.select(*SUMS)))


def net_fare_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net fare of every fare line, stored partitioned by month and reloaded."""
    fares = fare_lines_typed(spark, tables_dir)
    col = fares.select("src_file", file_month(F.col("src_file")).alias("file_month"),
                       "line_no", net_fare().alias("net_fare"))
    base = output_folder(spark, "net_fare_column", tables_dir)
    saved = save_intermediate(col, f"{base}/net_fare", partition_by=["file_month"])
    return saved.select("src_file", "file_month", "line_no", "net_fare")


class PositionedValues:
    """Trip time and net fare by position over all files, for a few positions at a time."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str) -> None:
        self.trips = read_table(spark, tables_dir, "trip_data")
        self.fares = read_table(spark, tables_dir, "trip_fare").withColumn("y", net_fare())
        self.trip_blocks, self.fare_blocks = (
            _blocks_of(rows, f"{job}_{side}", tables_dir) for side, rows in (("trips", self.trips), ("fares", self.fares)))
        counts = self.trip_blocks.groupBy("src_file").agg(F.sum("n").alias("n_rows"))
        self.offsets = offsets_from_counts(counts.select("src_file", file_month("src_file").alias("file_month"), "n_rows"))
        #: Lines of all trip files together.
        self.n = self.offsets.agg(F.max("hi")).first()[0] or 0

    def at(self, wanted: DataFrame) -> DataFrame:
        """``global_row, src_file, row_no, x, y`` for the distinct global rows in ``wanted``.

        x is the trip time there and y the net fare at the same position of
        the paired fare file, null where that file has no such line.
        """
        located = with_pair(locate_rows(wanted, self.offsets))
        trip_lines_there = lines_at(self.trips, self.trip_blocks, located)
        x = trip_lines_there.join(values_of(self.trips, trip_lines_there, ["trip_time_in_secs"]), ["src_file", "line_no"])
        fare_files = with_pair(self.fare_blocks.select("src_file").distinct())
        fare_lines_there = lines_at(self.fares, self.fare_blocks, located.select("global_row", "pair", "row_no").join(
            fare_files, "pair"))
        y = fare_lines_there.join(values_of(self.fares, fare_lines_there, ["y"]), ["src_file", "line_no"])
        return (x.select("global_row", "src_file", "row_no", F.col("trip_time_in_secs").alias("x"))
                .join(y.select("global_row", "y"), "global_row", "left"))


def locate_global_rows(spark: SparkSession, tables_dir: str, every: int = 97) -> DataFrame:
    """Trip time and net fare at chosen global rows, found through the file offsets.

    The positions are every global row g with ``g mod every = 1``, a stand-in
    for a bootstrap's drawn rows.
    """
    values = PositionedValues(spark, tables_dir, "locate_global_rows")
    # Positions are generated in parallel, never as one array.
    return values.at(spark.range(1, values.n + 1, every).select(F.col("id").alias("global_row")))


def alignment_shift_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file pair, where fare lines match trip lines one position off.

    A fare file missing a line matches trip line i+1 at fare position i from
    that point on; a stray extra line matches trip line i-1.  For every fare
    position up to the fare file's length the trip key (null equals null) is
    compared with the trip lines at positions i, i+1 and i-1.  One row per
    pair with both files: fare_rows, positions matching at each shift, and
    the first position that matches only one off (``first_missing`` for +1,
    ``first_stray`` for -1), null when there is none.
    """
    trips = with_pair(file_positions(trip_lines(spark, tables_dir).select(
        "src_file", "line_no", *TRIP_KEY)))
    fares = with_pair(file_positions(fare_lines_typed(spark, tables_dir).select(
        "src_file", "line_no", *TRIP_KEY)))
    t = trips.select("pair", F.col("src_file").alias("trip_src_file"), "row_no",
                     *[F.col(k).alias(f"trip_{k}") for k in TRIP_KEY])
    f = fares.select("pair", "row_no", *[F.col(k).alias(f"fare_{k}") for k in TRIP_KEY])

    # Every trip line meets the fare lines at its own position and one to either side.
    near = t.withColumn("shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).withColumn(
        "row_no", F.col("row_no") - F.col("shift"))
    equal = F.coalesce(keys_differ() == 0, F.lit(False))
    flags = f.join(near, ["pair", "row_no"]).groupBy("pair", "row_no").agg(
        F.max("trip_src_file").alias("trip_src_file"),
        *[F.bool_or(equal & (F.col("shift") == i)).alias(name)
          for i, name in ((0, "same"), (1, "plus"), (-1, "minus"))])
    lengths = fares.groupBy("pair").agg(F.count(F.lit(1)).alias("fare_rows"))
    same, plus, minus = F.col("same"), F.col("plus"), F.col("minus")
    return (flags.groupBy("pair", "trip_src_file").agg(
        F.count(F.when(same, 1)).alias("n_same"),
        F.count(F.when(plus, 1)).alias("n_plus_one"),
        F.count(F.when(minus, 1)).alias("n_minus_one"),
        F.min(F.when(plus & ~same, F.col("row_no"))).alias("first_missing"),
        F.min(F.when(minus & ~same, F.col("row_no"))).alias("first_stray"))
        .join(lengths, "pair")
        .select("trip_src_file", "fare_rows", "n_same", "n_plus_one", "n_minus_one",
                "first_missing", "first_stray"))
