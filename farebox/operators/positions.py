"""Row positions in files, file offsets and position-wise pairing of files.

Line i of a fare file describes line i of the paired trip file.  Position i
of a file is its i-th distinct ``line_no`` in ascending order; numbering uses
:func:`farebox.operators.ranking.blocked_row_number`, so no task sorts a whole
file.  Pairing by position is then an equi-join on (pair, row_no).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import file_month, pair_of
from farebox.operators.ranking import blocked_row_number
from farebox.schemas import TRIP_KEY


def file_positions(lines: DataFrame, block_bits: int = 20) -> DataFrame:
    """Add ``row_no`` (1-based position in the file) to distinct lines."""
    return blocked_row_number(lines, ["src_file"], "line_no", "row_no", block_bits)


def file_order_columns(src_file: Column) -> list[Column]:
    """Sort key of files: folder as text, then month as a number."""
    folder = F.regexp_extract(src_file, r"^(.*)/[^/]*$", 1)
    return [folder, file_month(src_file), src_file]


def file_row_counts(lines: DataFrame) -> DataFrame:
    """``src_file, file_month, n_rows`` (distinct lines per file)."""
    return (lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("src_file", file_month(F.col("src_file")).alias("file_month"), "n_rows"))


def file_offsets(lines: DataFrame) -> DataFrame:
    """``src_file, file_month, n_rows, lo, hi``: global rows lo < g <= hi of each file.

    The running sum runs over one row per file, a table bounded by the number
    of files.
    """
    return offsets_from_counts(file_row_counts(lines))


def offsets_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`file_offsets` from the number of lines in each file (``src_file, file_month, n_rows``)."""
    order = Window.orderBy(*file_order_columns(F.col("src_file"))).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hi = F.sum("n_rows").over(order)
    return counts.select("src_file", "file_month", "n_rows",
                         (hi - F.col("n_rows")).cast(T.LongType()).alias("lo"),
                         hi.cast(T.LongType()).alias("hi"))


def global_row_numbers(lines: DataFrame) -> DataFrame:
    """``src_file, line_no, row_no, global_row`` in file order."""
    positioned = file_positions(lines.select("src_file", "line_no"))
    offsets = file_offsets(lines.select("src_file", "line_no"))
    return (positioned.join(offsets.select("src_file", "lo"), "src_file")
            .select("src_file", "line_no", "row_no",
                    (F.col("lo") + F.col("row_no")).alias("global_row")))


def locate_rows(positions: DataFrame, offsets: DataFrame, g: str = "global_row") -> DataFrame:
    """Map global rows to ``src_file, row_no`` with ``lo < g <= hi`` (a range join).

    The file table is small, but its size is not bounded by a constant, so the
    range join is an equi-join on the block of ``g`` (each file's range is
    cut into blocks of ``2**bits`` rows) plus the range condition.
    """
    bits = 20
    spans = offsets.select("src_file", "lo", "hi", F.explode(F.sequence(
        F.shiftright(F.col("lo"), bits),
        F.shiftright(F.col("hi") - F.lit(1), bits))).alias("_gb"))
    probe = positions.withColumn("_gb", F.shiftright(F.col(g) - F.lit(1), bits))
    return (probe.join(spans, "_gb")
            .where((F.col(g) > F.col("lo")) & (F.col(g) <= F.col("hi")))
            .select(*positions.columns, "src_file",
                    (F.col(g) - F.col("lo")).alias("row_no")))


def with_pair(df: DataFrame) -> DataFrame:
    return df.withColumn("pair", pair_of(F.col("src_file")))


def zip_files(trips: DataFrame, fares: DataFrame, trip_cols: Sequence[str],
              fare_cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Pair position i of each trip file with position i of its fare file.

    Inputs are distinct lines.  ``how='inner'`` stops at the shorter file;
    ``'full'`` keeps the extra lines of the longer file with the other side
    null.  Output: ``pair, row_no`` plus the chosen columns of each side
    prefixed ``trip_`` / ``fare_`` (and each side's ``src_file`` and
    ``line_no``).
    """
    t = with_pair(file_positions(trips.select("src_file", "line_no", *trip_cols)))
    f = with_pair(file_positions(fares.select("src_file", "line_no", *fare_cols)))
    t = t.select("pair", "row_no", *[F.col(c).alias(f"trip_{c}")
                                     for c in ["src_file", "line_no", *trip_cols]])
    f = f.select("pair", "row_no", *[F.col(c).alias(f"fare_{c}")
                                     for c in ["src_file", "line_no", *fare_cols]])
    return t.join(f, ["pair", "row_no"], how)


def keys_differ(prefix_a: str = "trip_", prefix_b: str = "fare_",
                keys: Sequence[str] = TRIP_KEY) -> Column:
    """1 unless every key part is equal (null equals null), as an int."""
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"{prefix_a}{k}").eqNullSafe(F.col(f"{prefix_b}{k}"))
    return F.when(same, 0).otherwise(1).cast(T.IntegerType())


def number_lines_in_file_order(scanned: DataFrame, saved_path: str,
                               name_files: Callable[[DataFrame], DataFrame] = lambda files: files) -> DataFrame:
    """Add ``line_no`` (1-based data line in its file) to rows of a delimited-file scan.

    Text scans carry no line numbers, and a DataFrame has no order, so the
    position comes from the scan itself: each input split reads one byte range
    of one file, in order, and ``monotonically_increasing_id`` numbers rows
    within a split in read order.  The ids are fixed by saving the scan (so a
    recomputed task cannot renumber), then per (file, split start) the row
    count and first id give, with a running sum over splits of a file, the
    line number ``offset + id - first_id + 1``.  Blank lines get no number.
    Returns the saved rows with ``src_file`` (the full file path) and ``line_no``.
    ``name_files`` may change ``src_file`` and add columns that follow from it; it
    gets one row for each split, so a name is not worked out again for every line.
    """
    from farebox.sources.sinks import save_intermediate

    tagged = scanned.select("*", F.col("_metadata.file_path").alias("_path"),
                            F.col("_metadata.file_block_start").alias("_split"),
                            F.monotonically_increasing_id().alias("_id"))
    saved = save_intermediate(tagged, saved_path)
    splits = saved.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"),
                                                  F.min("_id").alias("_first"))
    order = Window.partitionBy("_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = F.sum("_n").over(order) - F.col("_n") - F.col("_first") + F.lit(1)
    splits = name_files(splits.select("_path", "_split", before.alias("_before"), F.col("_path").alias("src_file")))
    replaced = [c for c in splits.columns if c not in ("_path", "_split")]
    # One row for each split that was read: sent to every task, so the lines themselves stay where they are.
    return (saved.drop(*replaced).join(F.broadcast(splits), ["_path", "_split"])
            .withColumn("line_no", F.col("_before") + F.col("_id"))
            .drop("_path", "_split", "_id", "_before"))
