"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Anchors meet all rows in blocks of vectors.  The scores worth keeping go
through a secondary sort: the shuffle deals them out by anchor and sorts each
anchor's by descending score and id.  A stream over them then meets every
positive before the negatives of its window, so it opens windows, fills them
and forgets them, and never holds the scores of an anchor together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import save_step

#: Anchors scored at once against a block of rows.
ANCHORS_AT_ONCE = 64
EXACT_DOUBLES, LONGEST = 1 << 53, (1 << 63) - 1
PAIRS = "anchor_id long, score long, negative boolean, id long"


def window_of(positive: int, low: int, high: int) -> tuple[int, int]:
    """Least and largest negative score between ``low`` and ``high`` percent of a positive score."""
    return -(-low * positive // 100), high * positive // 100


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those beyond 64 bits are held at the nearest end."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT_DOUBLES:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -LONGEST, LONGEST).astype(np.int64)


def _scored_blocks(anchors: DataFrame, rows: DataFrame, size: int, choose: Callable) -> DataFrame:
    """What ``choose`` keeps of each anchor's scores in each block of rows, as :data:`PAIRS`.

    It gets the anchor (as a dictionary), and ids, labels and scores of the
    block, best score first and ties by id.
    """
    def score(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and stored.num_rows:
            stored = stored.sort_by("id")
            ids, labels = stored["id"].to_numpy(), stored["label"].to_numpy()
            vectors, questions = _matrix(stored["v"], size), _matrix(asked["v"], size)
            about = asked.drop_columns(["v"]).to_pylist()
            for i in range(0, len(about), ANCHORS_AT_ONCE):
                scores = inner_products(questions[i:i + ANCHORS_AT_ONCE], vectors)
                for anchor, own in zip(about[i:i + ANCHORS_AT_ONCE], scores):
                    found += [(anchor["id"], *pair) for pair in choose(anchor, ids, labels, own)]
        columns = zip(*found) if found else ([], [], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), pa.int64()))],
                        ["anchor_id", "score", "negative", "id"])

    return (anchors.groupBy("anchors", "rows").cogroup(rows.groupBy("anchors", "rows")).applyInArrow(score, PAIRS))


def _best(ids: np.ndarray, scores: np.ndarray, worth: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best scores among ``worth``, ties by id (positions ascend with ids)."""
    if len(worth) > k:
        least = np.partition(scores[worth], len(worth) - k)[len(worth) - k]
        worth = worth[scores[worth] >= least]
    return worth[np.argsort(-scores[worth], kind="stable")][:k]


def sorted_stream(pairs: DataFrame, consume: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """``consume`` over the pairs of whole anchors, by anchor, descending score, positives first, and id."""
    keyed = pairs.rdd.map(lambda r: ((r["anchor_id"], -r["score"], r["negative"], r["id"]), None))
    parts = max(1, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = keyed.repartitionAndSortWithinPartitions(parts, lambda key: key[0] % parts)
    return dealt.mapPartitions(lambda rows: consume(key for key, _ in rows)).toDF(schema)


def mine_hard_negatives(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, anchor_every: int = 50,
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
                        block_rows: int = 20_000) -> DataFrame:
    """Hard negatives for each row whose id is divisible by ``anchor_every`` and each of its positives.

    Components count as whole numbers, ``floor(scale * x)``, so inner products
    are exact.  An anchor's positives are its ``positives`` best other rows of
    the same label; a positive's hard negatives are the ``negatives`` best rows
    of other labels that score ``low`` to ``high`` percent of it.  Equal scores
    are ranked by id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id or label, and vectors that are null, empty, of another
    length than most (the longer one where two are equally frequent) or hold
    null or non-finite components take no part.  Repeated rows count once; of
    different rows with one id the smallest counts.  Other columns are ignored.

    Every anchor is compared with every row, in blocks of ``block_rows``.  A
    block passes on at most ``positives`` scores of an anchor, and at most
    ``negatives`` for each of its positives.
    """
    spark, v = vectors.sparkSession, F.col("v")
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * scale)
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), scaled.alias("v"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size(v) > 0)
                     & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))
              .select("id", F.struct("label", F.transform(v, lambda x: F.floor(x).cast("double")).alias("v")).alias("row")))
    usable = save_step(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").withColumn(
        "size", F.size("v")), "labelled-vectors")
    shape = usable.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    result = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if shape is None:
        return spark.createDataFrame([], result)
    usable = usable.where(F.col("size") == shape["size"]).drop("size")
    anchors = usable.where(F.pmod("id", F.lit(anchor_every)) == 0)
    row_blocks, anchor_blocks = (math.ceil(n / block_rows) or 1 for n in (shape["count"], anchors.count()))

    def block(of: int, name: str) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(of)).alias(name)

    def each(of: int, name: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(of - 1).cast("long"))).alias(name)

    stored = usable.select(each(anchor_blocks, "anchors"), block(row_blocks, "rows"), "*")

    def asked(about: DataFrame) -> DataFrame:
        return about.select(block(anchor_blocks, "anchors"), each(row_blocks, "rows"),
                            *[F.col(c).alias(c) for c in about.columns])

    def same_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        worth = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        for i in _best(ids, scores, worth, positives).tolist():
            yield int(scores[i]), False, int(ids[i])

    def first_of_each(pairs: Iterator[tuple]) -> Iterator[tuple]:
        anchor_id, taken = None, 0
        for anchor, score, _, row_id in pairs:
            anchor_id, taken = (anchor_id, taken + 1) if anchor == anchor_id else (anchor, 1)
            if taken <= positives:
                yield anchor, -score, False, row_id

    near = save_step(sorted_stream(_scored_blocks(asked(anchors), stored, shape["size"], same_label), first_of_each, PAIRS),
                     "positives")

    def in_windows(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        windows = [window_of(p, low, high) for p in anchor["positives"]]
        worth = np.flatnonzero((labels != anchor["label"]) & (scores >= min(w[0] for w in windows))
                               & (scores <= max(w[1] for w in windows)))
        kept = {i for least, most in windows for i in _best(
            ids, scores, worth[(scores[worth] >= least) & (scores[worth] <= most)], negatives).tolist()}
        for i in kept:
            yield int(scores[i]), True, int(ids[i])

    def fill_windows(pairs: Iterator[tuple]) -> Iterator[tuple]:
        anchor_id, windows = None, []
        for anchor, score, negative, row_id in pairs:
            score = -score
            if anchor != anchor_id:
                anchor_id, windows = anchor, []
            if not negative:
                windows.append([*window_of(score, low, high), row_id, score, 0])
                continue
            # Scores only fall from here on, so a window that is full or passed is closed for good.
            windows = [w for w in windows if w[0] <= score and w[4] < negatives]
            for w in windows:
                if score <= w[1]:
                    w[4] += 1
                    yield anchor, w[2], w[4], row_id, w[3], score

    by_anchor = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positives"))
    hard = _scored_blocks(asked(anchors.join(by_anchor, "id")), stored, shape["size"], in_windows)
    return sorted_stream(near.unionByName(hard), fill_windows, result)
