"""Repeated paragraphs across documents, by MinHash bands and exact Jaccard similarity.

A paragraph is a line of text.  Equal paragraphs share a hash.  Of different
ones, those that agree in all minima of some band of their MinHash signature
are compared by their word shingles, and everything linked by a similarity
above the threshold is one class, of which the first occurrence stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import UNSPACED, free_name, run_hashes, save_step, with_words_apart
from farebox.llm.components import connected_components

#: Minima in one band; two keep the bands few at a high recall.
BAND_ROWS = 2
#: Text hashed at a time, which bounds the memory of a batch of long paragraphs.
BLOCK_BYTES = 1 << 21
#: Characters that count as one more row where the size of a block of texts is bounded.
CHARS_A_ROW = 10_000


def bands_for(similarity: float, recall: float) -> int:
    """Fewest bands that let a pair of the given similarity collide with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** BAND_ROWS))


def shingle_hashes(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' runs of ``words`` words, one text after the other.

    Returns the hashes, where each text's begin, and which of them count: the
    places at the end of a text, where no whole run begins, don't.  A text of
    fewer words is one run.
    """
    parts = [t.lower().split() for t in texts]
    filler = [b""] * words
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(
        chain.from_iterable(zip(parts, repeat(filler))))), np.uint64)
    sizes = np.array([len(p) for p in parts])
    starts = np.cumsum(sizes + words) - sizes - words
    runs = run_hashes(np.append(hashes, np.zeros(words - 1, np.uint64)), words)
    place = np.arange(len(runs)) - np.repeat(starts, sizes + words)
    return runs, starts, place < np.repeat(np.maximum(sizes - words + 1, 1), sizes + words)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text."""
    runs, starts, counts = shingle_hashes(texts, words)
    return [np.unique(part[kept]) for part, kept in zip(np.split(runs, starts[1:]), np.split(counts, starts[1:]))]


def in_blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``BLOCK_BYTES`` at most, or of one longer text."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def split_paragraphs(docs: DataFrame, id_col: str, text_col: str, least_words: int) -> DataFrame:
    """``id``, ``row``, ``paragraph`` (from 1), ``text`` and its hash of every line with enough words."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("lines"),
                       F.monotonically_increasing_id().alias("row"))
    lines = rows.select("id", "row", F.posexplode(F.split("lines", "\n")).alias("paragraph", "text"))
    words = F.regexp_count("text", F.lit(r"[^ \t-\r]++"))
    unspaced = F.regexp_count("text", F.lit(UNSPACED)) >= 2 * least_words
    return lines.where(F.length("text") >= 2 * least_words - 1).where((words >= least_words) | unspaced).select(
        "id", "row", (F.col("paragraph") + 1).alias("paragraph"), "text", F.xxhash64("text").alias("hash"))


def similar_links(texts: DataFrame, similarity: float, recall: float, shingle_words: int,
                  block_rows: int = 5_000) -> DataFrame:
    """Links (``a``, ``b``) between different texts with at least the given Jaccard similarity.

    ``texts`` has ``hash`` and ``text``.  Links that texts of one band bucket
    have through each other are not all returned, only a spanning tree.  A
    bucket of more than ``block_rows`` texts (fewer, if they are long) is split
    so that any two of its texts still meet in one task.
    """
    bands = bands_for(similarity, recall)
    mix = np.random.default_rng(7).integers(1, 2**63, bands * BAND_ROWS, np.uint64) | np.uint64(1)

    @F.arrow_udf("array<long>")
    def buckets(column: pa.Array) -> pa.Array:
        found = [np.empty((0, bands), np.uint64)]
        for texts in in_blocks(column):
            runs, starts, counts = shingle_hashes(texts, shingle_words)
            least = np.empty((len(texts), bands * BAND_ROWS), np.uint64)
            for i, factor in enumerate(mix):
                mixed = runs * factor
                mixed ^= mixed >> np.uint64(31)
                mixed[~counts] = np.iinfo(np.uint64).max
                least[:, i] = np.minimum.reduceat(mixed, starts)
            found.append((least.reshape(-1, bands, BAND_ROWS) * mix[:BAND_ROWS]).sum(axis=2)
                         + np.arange(bands, dtype=np.uint64))
        values = np.concatenate(found).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * bands, pa.int32()), values.ravel())

    weight = 1 + F.floor(F.length("text") / CHARS_A_ROW).cast("int")
    members = save_step(texts.select("hash", F.explode(buckets(with_words_apart(F.col("text")).cast("binary"))).alias("bucket"), weight.alias("weight"))
                        .distinct(), "bands")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).where("n > 1").select(
        "bucket", F.least("n", F.ceil(F.col("weight") / block_rows)).cast("int").alias("blocks"))
    met = members.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("hash"), F.col("blocks")).cast("int"))
    met = save_step(met.select("hash", "bucket", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda i: F.struct(F.least(i, "own").alias("i"), F.greatest(i, "own").alias("j")))).alias("block")), "collisions")
    wanted = texts.join(met.select("hash").distinct(), "hash", "left_semi").groupBy("hash").agg(
        with_words_apart(F.first("text")).alias("text"))

    def link(table: pa.Table) -> pa.Table:
        sets = [s for texts in in_blocks(table["text"].cast("binary")) for s in shingle_sets(texts, shingle_words)]
        a, b = _linked(table["hash"].to_numpy(), sets, similarity)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return met.join(wanted, "hash").groupBy("bucket", "block").applyInArrow(link, "a long, b long")


def _linked(ids: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple[list[int], list[int]]:
    """A spanning forest of the sets with at least the given Jaccard similarity, found breadth-first."""
    a, b = [], []
    sizes = np.array([len(s) for s in sets])
    owner, flat = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    left = np.ones(len(sets), bool)
    while left.any():
        frontier = [int(left.argmax())]
        left[frontier] = False
        while frontier:
            now = frontier.pop()
            place = np.minimum(np.searchsorted(sets[now], flat), sizes[now] - 1)
            shared = np.bincount(owner[sets[now][place] == flat], minlength=len(sets))
            near = left & (shared >= similarity * (sizes + sizes[now] - shared))
            found = np.flatnonzero(near)
            a += [int(ids[now])] * len(found)
            b += ids[found].tolist()
            left[found] = False
            frontier += found.tolist()
            if len(found) > len(sets) // 8:  # drop the shingles of what is linked already
                still = left[owner]
                owner, flat = owner[still], flat[still]
    return a, b


def repeated_paragraphs(docs: DataFrame, id_col: str, text_col: str, least_words: int = 25,
                        shingle_words: int = 5, similarity: float = 0.8, recall: float = 0.98) -> DataFrame:
    """Every paragraph that occurs more than once, with its class.

    Returns ``id_col``, ``row`` (tells repeated ids apart), ``paragraph`` (line
    number from 1), ``class_id`` and ``removed``, which is false for the first
    occurrence by id, row and line and true for all others.  Lines of fewer
    than ``least_words`` words (in scripts without spaces twice as many
    characters) are no evidence of copying and never listed;
    null and empty texts have none; a row with a null id comes last in its
    class.  Other columns are ignored.
    """
    lines = save_step(split_paragraphs(docs, id_col, text_col, least_words), "paragraphs")
    linked = connected_components(similar_links(lines.select("hash", "text"), similarity, recall, shingle_words))
    classes = lines.drop("text").join(linked.withColumnRenamed("node", "hash"), "hash", "left").select(
        "id", "row", "paragraph", F.coalesce("component", "hash").alias("class_id"))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "paragraph")
    first = classes.groupBy("class_id").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    return classes.join(first, "class_id").select(
        F.col("id").alias(id_col), "row", "paragraph", "class_id", (place != F.col("first")).alias("removed"))


def without_repeats(docs: DataFrame, id_col: str, text_col: str, **settings) -> DataFrame:
    """``docs`` with all but the first occurrence of every repeated paragraph cut from ``text_col``.

    ``settings`` are those of :func:`repeated_paragraphs`.  All rows and
    columns stay; texts without a removed paragraph stay as they are.
    """
    row, cut = free_name(docs, "_row"), free_name(docs, "_cut")
    gone = (repeated_paragraphs(docs, id_col, text_col, **settings).where("removed")
            .groupBy(F.col("row").alias(row)).agg(F.collect_list("paragraph").alias(cut)))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains(cut, i + 1)), "\n")
    return (docs.withColumn(row, F.monotonically_increasing_id()).join(gone, row, "left")
            .withColumn(text_col, F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(kept)).select(*docs.columns))
