"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import save_step


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, and links with a null end are ignored.  Returns
    ``node`` and ``component`` (the smallest node reachable), one row per node
    that has a link to another node; no links give an empty table.

    Each pass links the neighbours of every node to the smallest of them
    (first the larger neighbours, then the smaller ones), which shortens every
    chain until each component is a star.  A node's smallest neighbour comes
    from a map-side aggregate and reaches the links by a join, so a node with
    very many links is never gathered in one task.
    """
    pairs = save_step(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    state = _state(pairs)
    while state[0]:
        pairs = save_step(_small_star(_large_star(pairs)), "links")
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(pairs: DataFrame) -> tuple[int, int | None]:
    """Row count and order-free checksum, to tell whether a pass changed anything."""
    row = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (``a > b`` in every row)."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    moved = pairs.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
