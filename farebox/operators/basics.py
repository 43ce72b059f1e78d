"""Lookups of rows by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def gather_rows(df: DataFrame, positions: DataFrame, on: Sequence[str] = ("src_file", "row_no")) -> DataFrame:
    """Rows of ``df`` at the given positions (a semi-join; no position repeats a row).

    A task keeps its positions in memory and lets the rows pass by unsorted.
    """
    return df.join(positions.select(*on).distinct().hint("shuffle_hash"), list(on), "left_semi")


def attach_values(slots: DataFrame, values: DataFrame, on: str = "global_row") -> DataFrame:
    """Each slot with the values of its row (a lookup join; missing rows give nulls)."""
    return slots.join(values, on, "left")
