"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's fingerprint sums up its word shingles in 64 bits; near copies differ
in few of them.  Every fingerprint is cut into segments.  By the pigeonhole
principle two fingerprints within the allowed distance agree in some segment
up to a small number of bits, so each fingerprint looks up the small Hamming
ball around each of its segments and only what it meets there is compared in
full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import free_name, save_step
from farebox.llm.components import connected_components

BITS = 64
#: Hashes turned into bits at a time, which bounds the memory of one long text.
HASH_BLOCK = 1 << 16
#: Buckets with more comparisons than this are searched breadth-first, so that
#: a dense group yields a spanning tree and not all of its pairs.
FEW_COMPARISONS = 4096


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space.  A bit is
    set when it is set in over half of the shingles' XXH64 hashes; repeated
    shingles count each time, and a text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, HASH_BLOCK):
        pieces = map(joined.__getitem__, map(slice, first[at:at + HASH_BLOCK], last[at:at + HASH_BLOCK]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(seed)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str, name: str, shingle_words: int) -> DataFrame:
    """``docs`` with a long column ``name`` holding the SimHash of ``text_col`` (null text: 0)."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return docs.withColumn(name, of(F.col(text_col).cast("binary")))


def segment_balls(segments: int, max_distance: int) -> list[tuple[int, int, int]]:
    """(shift, width, flipped bits) of every look-up that a fingerprint makes.

    With ``q, r = divmod(max_distance, segments)``, fingerprints within the
    distance differ in at most ``q`` bits in one of the first ``r + 1``
    segments, or in at most ``q - 1`` bits in one of the others.
    """
    q, r = divmod(max_distance, segments)
    edges = [BITS * i // segments for i in range(segments + 1)]
    balls = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        for flips in range(q + (i <= r)):
            balls += [(low, high - low, sum(1 << b for b in bits))
                      for bits in combinations(range(high - low), flips)]
    return balls


def fingerprint_links(prints: DataFrame, max_distance: int, segments: int = 3,
                      block_rows: int = 200_000) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one long column ``fingerprint`` without repeats.  Every
    returned link is within the distance, and fingerprints that are connected
    by such links are connected by the returned ones; dense groups return a
    spanning tree.  Fingerprints that own a segment value stand first in its
    bucket, those that look it up stream past them.  A value owned by more
    than ``block_rows`` fingerprints is split into blocks, each of which all
    visitors of the value pass.
    """
    balls = F.array(*[F.struct(F.lit(low).alias("low"), F.lit((1 << width) - 1).alias("mask"),
                               F.lit(flip).alias("flip")) for low, width, flip
                      in segment_balls(segments, max_distance)])
    at = F.explode(balls).alias("ball")
    looked = prints.select("fingerprint", at).select(
        "fingerprint", (F.col("ball.flip") == 0).alias("owner"), F.col("ball.low").alias("segment"),
        (F.expr("shiftrightunsigned(fingerprint, ball.low)").bitwiseAND(F.col("ball.mask"))
         .bitwiseXOR(F.col("ball.flip"))).alias("value"))
    full = save_step(looked.where("owner").groupBy("segment", "value").count()
                     .where(F.col("count") > block_rows)
                     .select("segment", "value", F.ceil(F.col("count") / block_rows).alias("blocks")),
                     "full-buckets")
    placed = looked.join(full, ["segment", "value"], "left")
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
    placed = (placed.withColumn("own_block", own)
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
              .select("segment", "value", "block",
                      (F.col("owner") & (F.col("block") == F.col("own_block"))).alias("owner"),
                      "fingerprint"))
    key = ["segment", "value", "block"]
    dealt = placed.repartition(*key).sortWithinPartitions(*key, F.desc("owner"))
    numbered = dealt.select(F.xxhash64(*key).alias("bucket"), "owner", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.uint64))
        for batch in batches:
            bucket, owner, prints_ = (np.concatenate(x) for x in zip(kept, (
                batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False),
                batch.column(2).to_numpy().view(np.uint64))))
            if not len(bucket):
                continue
            a, b = _links_in_buckets(bucket, owner, prints_, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             ["a", "b"])
            last = (bucket == bucket[-1]) & owner
            kept = (bucket[last], owner[last], prints_[last])

    return numbered.mapInArrow(search, "a long, b long").distinct()


def _links_in_buckets(bucket, owner, prints, max_distance) -> tuple[np.ndarray, np.ndarray]:
    """Links found in consecutive buckets whose owners stand first."""
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.append(starts, len(bucket)))
    owners = np.add.reduceat(owner.astype(np.int64), starts)
    found = []
    few = owners * sizes <= FEW_COMPARISONS
    for start, size in zip(starts[~few], sizes[~few]):
        found.append(_spanning_links(prints[start:start + size], max_distance))
    starts, sizes, owners = starts[few], sizes[few], owners[few]
    for i in range(owners.max(initial=0)):  # the i-th owner of every bucket with all that follow it
        here = (owners > i) & (sizes > i + 1)
        length = sizes[here] - i - 1
        first = np.repeat(starts[here] + i, length)
        other = first + 1 + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        near = np.bitwise_count(prints[first] ^ prints[other]) <= max_distance
        found.append((prints[first[near]], prints[other[near]]))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    a, b = (np.concatenate(x) for x in zip(*found))
    return a[a != b], b[a != b]


def _spanning_links(prints: np.ndarray, max_distance: int, step: int = 256):
    """A spanning forest of the fingerprints within ``max_distance``, found breadth-first."""
    left = np.unique(prints)
    a, b = [], []
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            now, frontier = frontier[:step], frontier[step:]
            near = np.bitwise_count(now[:, None] ^ left[None, :]) <= max_distance
            met = near.any(axis=0)
            a.append(now[near[:, met].argmax(axis=0)])
            b.append(left[met])
            frontier, left = np.concatenate((frontier, left[met])), left[~met]
    return (np.concatenate(a), np.concatenate(b)) if a else (left, left)


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 4,
                    max_distance: int = 4, segments: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Returns ``id_col``, ``fingerprint`` (long), ``component_id``: the smallest
    id among the rows reachable over links of at most ``max_distance``
    differing bits, the row itself included, and ``component``: the smallest
    fingerprint of the group.  Null, empty and blank texts have fingerprint 0
    and link like any other; repeated rows stay repeated; null ids are kept
    and never chosen as group id (a group without any id has a null one); an
    empty table gives an empty result.  Other columns are ignored.  Fewer
    ``segments`` mean more look-ups per fingerprint and emptier buckets, which
    pays off from about a billion distinct texts.
    """
    rows = save_step(with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                      "text", "fingerprint", shingle_words)
                     .select("id", "fingerprint"), "fingerprints")
    prints = save_step(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-prints")
    linked = connected_components(fingerprint_links(prints.select("fingerprint"), max_distance, segments))
    member = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    group = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = member.join(group, "component").select("fingerprint", "component_id", "component")
    return rows.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id", "component")


def keep_one_of_each(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 4,
                     max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Of repeated rows with that id the first in text order stays.  Rows with a
    null id stay only in groups where no row has an id.  Columns are returned
    as they were.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    first = (groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).groupBy("component")
             .agg(F.min("fingerprint").alias("_first_print"), F.min(id_col).alias("_first_id")))
    mark, place = free_name(docs, "_fingerprint"), free_name(docs, "_place")
    marked = with_fingerprint(docs, text_col, mark, shingle_words)
    kept = marked.join(first, F.col(id_col).eqNullSafe(F.col("_first_id"))
                       & F.col(mark).eqNullSafe(F.col("_first_print")), "left_semi")
    order = Window.partitionBy(id_col, mark).orderBy(text_col)
    return kept.withColumn(place, F.row_number().over(order)).where(F.col(place) == 1).select(*docs.columns)
