"""Nearest neighbours by stable projections, kd-trees and a chi-square stopping test.

Every vector is projected onto a few random directions.  For two vectors at
distance ``d`` the squared distance of their projections, divided by ``d``
squared, follows a chi-square distribution, whatever their dimension.  A query
visits the leaves of kd-trees over the projections from near to far, verifies
the true vectors there, and stops once a still nearer neighbour would almost
surely have shown up.  Few long vectors, or vectors along few directions, can
make one unlucky direction mislead every query, so an exact check follows: a
leaf left out is visited after all unless its centre and radius rule out a
nearer vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import save_step

LEAF_ROWS = 256


def chi_square_quantile(certainty: float, degrees: int) -> float:
    """The value that a chi-square variable stays below with probability ``certainty`` (even ``degrees``)."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1.0
    while below(high) < certainty:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < certainty else (low, middle)
    return high


class ProjectedTree:
    """A kd-tree over projected vectors, kept as its leaves with their bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray) -> None:
        leaves = list(self._split(projected, np.arange(len(ids))))
        self.low = np.array([projected[rows].min(axis=0) for rows in leaves])
        self.high = np.array([projected[rows].max(axis=0) for rows in leaves])
        self.edges = np.cumsum([0, *map(len, leaves)]).tolist()
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres = np.array([vectors[rows].mean(axis=0) for rows in leaves])
        self.radii = np.array([np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1).max())
                               for rows, centre in zip(leaves, self.centres)])

    def _split(self, projected: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        if len(rows) <= LEAF_ROWS:
            yield rows
            return
        axis = int(np.ptp(projected[rows], axis=0).argmax())
        halves = rows[np.argpartition(projected[rows, axis], len(rows) // 2)]
        yield from self._split(projected, halves[:len(rows) // 2])
        yield from self._split(projected, halves[len(rows) // 2:])

    def nearest(self, query_id: int, query: np.ndarray, projected: np.ndarray, k: int,
                squared: float, stop: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best candidates, best first, ties to the smaller id.

        ``squared`` is the sum of the squared lengths that turns an inner
        product ``s`` into the squared distance ``squared - 2 * s``.  The first
        part of the search ends when all that is left lies, in projection,
        beyond ``stop`` times the squared distance of the ``k``-th candidate;
        the second visits what can still hold a larger inner product.
        """
        gap = np.maximum(0, np.maximum(self.low - projected, projected - self.high))
        reach = (gap ** 2).sum(axis=1)
        order = np.argsort(reach, kind="stable")
        ids, scores, worst = np.empty(0, np.int64), np.empty(0), -math.inf
        slack = 1e-9 * squared  # the quick product may differ from the exact one in the last digits

        def visit(leaf: int) -> None:
            nonlocal ids, scores, worst
            rows = slice(self.edges[leaf], self.edges[leaf + 1])
            worth = np.flatnonzero(self.vectors[rows] @ query >= worst - slack) + rows.start
            worth = worth[self.ids[worth] != query_id]
            if len(worth):
                ids = np.concatenate((ids, self.ids[worth]))
                scores = np.concatenate((scores, (self.vectors[worth] * query).sum(axis=1)))
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                worst = float(scores[-1]) if len(ids) == k else -math.inf

        visited = 0
        for leaf, far in zip(order.tolist(), reach[order].tolist()):
            if far > 0 and far >= stop * max(0.0, squared - 2 * worst):
                break
            visit(leaf)
            visited += 1
        left = order[visited:]
        most = self.centres[left] @ query + self.radii[left] * math.sqrt(query @ query)
        for i in np.argsort(-most).tolist():
            if most[i] < worst - slack:
                break
            visit(int(left[i]))
        return ids, scores


def nearest_neighbours(vectors: DataFrame, id_col: str, vector_col: str, query_every: int, k: int = 20,
                       projections: int = 12, certainty: float = 0.97, block_rows: int = 20_000,
                       seed: int = 42) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row whose id is divisible by ``query_every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product in double precision; equal scores are ranked by ``vec_id``.
    A query's own id is no candidate; with fewer than ``k`` candidates all are
    returned.  Rows without an id and vectors that are null, empty, zero, of
    another length than most (the longer one where two are equally frequent), or
    that hold null or non-finite components take no part.  Repeated rows count once; of different vectors
    with one id the smallest counts.  Other columns are ignored.

    All rows are indexed, in trees of about ``block_rows`` vectors dealt out by
    a hash of the id, and the query set passes every tree in blocks.  No true
    neighbour is missed; ``certainty`` only sets how early the search turns
    from the projections to its exact check.  Vectors of unequal length are
    given one more component that makes them equally long, after which the
    largest inner product is the smallest distance.  ``projections`` is an even
    number.
    """
    v = F.col("v")
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
              .where(F.col("id").isNotNull() & (F.size(v) > 0)
                     & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
                     & F.exists(v, lambda x: x != 0))
              .groupBy("id", F.size(v).alias("size")).agg(F.min("v").alias("v")))
    usable = save_step(usable, "vectors")
    shape = usable.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).select("count", "size").first()
    result = "query_id long, vec_id long, score double"
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = shape[1]
    usable = usable.where(F.col("size") == size).select("id", "v")
    longest = usable.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    directions = np.random.default_rng(seed).normal(size=(size + 1, projections))
    stop = chi_square_quantile(certainty, projections)
    trees = math.ceil(shape[0] / block_rows)
    tree = F.pmod(F.xxhash64("id"), F.lit(trees)).alias("tree")
    asked = usable.where(F.pmod("id", F.lit(query_every)) == 0)
    n_asked = math.ceil(asked.count() / block_rows) or 1
    part = F.pmod(F.xxhash64("id", F.lit("query")), F.lit(n_asked)).alias("part")
    stored = usable.select(tree, F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))).alias("part"), "id", "v")
    asking = asked.select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), part, "id", "v")

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(-1, size)

    def search(stored: pa.Table, asking: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if stored.num_rows and asking.num_rows:
            rows = matrix(stored["v"])
            rest = np.sqrt(np.maximum(0, longest - (rows ** 2).sum(axis=1)))
            index = ProjectedTree(stored["id"].to_numpy(), rows, rows @ directions[:-1] + np.outer(rest, directions[-1]))
            for query_id, query in zip(asking["id"].to_pylist(), matrix(asking["v"])):
                ids, scores = index.nearest(query_id, query, query @ directions[:-1], k,
                                            longest + float(query @ query), stop)
                out.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    found = stored.groupBy("tree", "part").cogroup(asking.groupBy("tree", "part")).applyInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
