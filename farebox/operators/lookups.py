"""Drawing positions of lines, and fetching the lines there without numbering all others.

A file's distinct line numbers are counted in blocks by bitmaps, which merge
before the shuffle, so repeated lines count once without being brought
together.  In a block without gaps the line at a position follows from the
block's first line number, in a block with gaps from its bitmap.  So no task
numbers or sorts a table's lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.basics import gather_rows
from farebox.schemas import LINE_ID

#: Line numbers in one of Spark's bitmaps.
BLOCK_LINES = 32768
#: Positions drawn in one chunk, and chunks for each task.
DRAWS_AT_ONCE, CHUNKS_PER_TASK = 1 << 16, 4


def line_blocks(lines: DataFrame) -> DataFrame:
    """``src_file, block, n, first, last, gaps, lo``: distinct lines in each block of a file, and before it.

    ``lines`` may hold repeated lines; line numbers start at 1.  ``gaps`` is the
    bitmap of a block that misses lines between its first and last, else null.
    """
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))
    blocks = lines.groupBy("src_file", F.bitmap_bucket_number("line_no").alias("block")).agg(
        F.bitmap_count(bits).alias("n"), F.min("line_no").alias("first"), F.max("line_no").alias("last"),
        F.when(F.bitmap_count(bits) <= F.max("line_no") - F.min("line_no"), bits).alias("gaps"))
    before = Window.partitionBy("src_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("lo", F.coalesce(F.sum("n").over(before), F.lit(0)))


def set_bits(bitmap: Column) -> Column:
    """The numbers of the bits that are set in a bitmap, from 0 and ascending."""
    values = F.transform(F.sequence(F.lit(1), F.length(bitmap)),
                         lambda at: F.conv(F.hex(F.substring(bitmap, at, F.lit(1))), 16, 10).cast("int"))
    return F.flatten(F.transform(values, lambda value, at: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(7)), lambda bit: F.getbit(value, bit) == 1), lambda bit: at * 8 + bit)))


def lines_at(lines: DataFrame, blocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (with ``src_file`` and ``row_no``) and the ``line_no`` at each position that its file has.

    The ``blocks`` of ``lines`` say it all, so the lines themselves are not read again.
    """
    lo, n, row = F.col("lo"), F.col("n"), F.col("row_no")
    # A block's positions touch at most two spans of as many rows, so the range join is an equi-join on spans.
    spans = blocks.withColumn("_whole", F.col("gaps").isNull()).drop("gaps").withColumn("_span", F.explode(F.sequence(
        F.floor(lo / BLOCK_LINES), F.floor((lo + n - 1) / BLOCK_LINES))))
    found = (wanted.withColumn("_span", F.floor((row - 1) / BLOCK_LINES)).join(spans, ["src_file", "_span"])
             .where((row > lo) & (row <= lo + n)).withColumn("_at", row - lo))
    known = found.where("_whole").select(*wanted.columns, (F.col("first") + F.col("_at") - 1).alias("line_no"))

    # A bitmap meets all positions of its block at once: at most as many as the block has lines.
    places = (found.where("not _whole").groupBy("src_file", "block").agg(F.collect_list(F.struct(*wanted.columns, "_at")).alias("_rows"))
              .join(blocks.select("src_file", "block", "gaps"), ["src_file", "block"]))
    picked = places.select("block", "_rows", set_bits(F.col("gaps")).alias("_bits")).select("block", "_bits", F.explode("_rows").alias("_row"))
    return known.unionByName(picked.select(*[F.col(f"_row.{c}").alias(c) for c in wanted.columns], (
        (F.col("block") - 1) * BLOCK_LINES + F.get("_bits", F.col("_row._at").cast("int") - 1) + 1).alias("line_no")))


def values_of(lines: DataFrame, wanted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the lines that ``wanted`` names by file and line number, each line once."""
    return gather_rows(lines.select(*LINE_ID, *columns), wanted, LINE_ID).dropDuplicates(LINE_ID)


def draw_positions(sizes: DataFrame, by: Sequence[str], size: str, k: int, seed: int) -> DataFrame:
    """``by..., slot, row_no``: min(k, size) distinct positions from 1 to ``size`` per row of ``sizes``.

    Every set of positions is equally likely, and a seed repeats the draw
    whatever the partitioning.  Positions are drawn one after the other, and
    the first k different ones count, so the work follows k and not the size.
    A group of at most 2k positions has all of them put in random order.  Of
    2k + 100 draws from a larger group k are different but for a probability
    far below 1e-20.
    """
    by, total = list(by), F.col(size)
    few = total <= 2 * k
    tries = F.when(few, total).otherwise(F.lit(2 * k + 100)).cast("long")
    chunks = (sizes.where(total > 0).select(*by, total.alias("_size"), tries.alias("_tries"))
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_tries") - 1) / DRAWS_AT_ONCE)))))
    # A chunk is one small row until it is drawn; without a number of tasks, adaptive execution would merge them all.
    chunks = chunks.repartition(chunks.count() // CHUNKS_PER_TASK + 1, *by, "_chunk")
    draws = chunks.select(*by, "_size", F.explode(F.sequence(
        F.col("_chunk") * DRAWS_AT_ONCE + 1, F.least("_tries", (F.col("_chunk") + 1) * DRAWS_AT_ONCE))).alias("_draw"))
    few, chance = F.col("_size") <= 2 * k, F.xxhash64(F.lit(seed), *by, "_draw")
    drawn = draws.select(*by, F.when(few, F.col("_draw")).otherwise(F.pmod(chance, "_size") + 1).alias("row_no"),
                         F.when(few, chance).otherwise(F.col("_draw")).alias("_order"))
    order = Window.partitionBy(*by).orderBy("_order", "row_no")
    return (drawn.groupBy(*by, "row_no").agg(F.min("_order").alias("_order"))
            .withColumn("slot", F.row_number().over(order)).where(F.col("slot") <= k).select(*by, "slot", "row_no"))
