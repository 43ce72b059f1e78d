"""Exact row numbers without one-task windows.

A window ``row_number() OVER (PARTITION BY file ORDER BY line_no)`` sorts a
whole file in one task, which does not survive files of billions of lines.
:func:`blocked_row_number` gives the same numbers by cutting the order key
into fixed-width blocks: it counts rows per block (a small table), turns the
counts into per-block offsets with a running sum over blocks, and numbers
rows inside each block.  No task sorts more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_blk"
_OFFSET = "_blk_offset"


def blocked_row_number(df: DataFrame, partition_by: Sequence[str], order_key: str,
                       out: str = "row_no", block_bits: int = 20,
                       tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = 1-based position of each row within ``partition_by``.

    Rows are ordered by ``order_key`` (a ``bigint`` column), then by
    ``tie_breakers``.  Blocks hold ``2**block_bits`` consecutive key values,
    so at most that many rows per block when keys are distinct.
    """
    parts = list(partition_by)
    blocked = df.withColumn(_BLOCK, F.shiftright(F.col(order_key), block_bits))
    per_block = blocked.groupBy(*parts, _BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*parts).orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = per_block.select(
        *parts, _BLOCK, (F.sum("_n").over(running) - F.col("_n")).alias(_OFFSET))
    inner = Window.partitionBy(*parts, _BLOCK).orderBy(order_key, *tie_breakers)
    return (blocked.join(offsets, [*parts, _BLOCK])
            .withColumn(out, F.col(_OFFSET) + F.row_number().over(inner))
            .drop(_BLOCK, _OFFSET))
