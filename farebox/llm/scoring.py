"""Text probabilities under a subword lattice model, next to a plain word model.

A text can be cut into vocabulary pieces in many ways, and its probability is
the sum over all segmentations, by a forward recursion in log space.  No piece
crosses a space, so it is a product over words and each different word needs
one recursion.  Words seen in learning are segments of their own beside the
pieces: with ``T`` words seen of ``K`` kinds, a word seen ``n`` times has
probability ``(n + K * p) / (T + K)``, where ``p`` is what its pieces give
(Witten and Bell's estimate, with the pieces in charge of new words).
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import larger_batches, save_step
from farebox.llm.lattice import WordLattice
from farebox.llm.pieces import PieceVocabulary

#: Words counted in a task before the counts are passed on, and words searched at a time.
HELD_WORDS, SEARCHED_WORDS = 400_000, 100_000
#: Added to the expected count of every piece, so that unused ones stay possible.
PIECE_PRIOR = 0.1


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased."""
    return (text or b"").lower().split()


def word_counts(docs: DataFrame, text_col: str, learn_col: str) -> DataFrame:
    """Every word of the texts with its count ``n`` in the rows where ``learn_col`` is true."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, other = Counter(), set()
        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1).to_pylist()):
                (learned if learn else other).update(tokens(text.as_py()))
                if len(learned) + len(other) > HELD_WORDS:
                    yield _counted(learned, other)
                    learned, other = Counter(), set()
        yield _counted(learned, other)

    return (docs.select(F.col(text_col).cast("binary"), learn_col).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counted(learned: Counter, other: set[bytes]) -> pa.RecordBatch:
    unseen = other.difference(learned)
    return pa.RecordBatch.from_arrays(
        [pa.array([*learned, *unseen], pa.binary()).cast(pa.string()),
         pa.array([*learned.values(), *[0] * len(unseen)], pa.int64())], ["word", "n"])


def learn_pieces(words: DataFrame, vocabulary: PieceVocabulary, rounds: int) -> PieceVocabulary:
    """The vocabulary with probabilities re-estimated on the different words seen in learning.

    Each round starts from the present probabilities and counts how often
    every piece is expected over all segmentations of all words (expectation
    maximisation); only one sum for each piece reaches the driver.
    """
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: PieceVocabulary = vocabulary):
            lattice = WordLattice(model)
            total = np.zeros(len(lattice.log_p))
            for table in larger_batches(batches, SEARCHED_WORDS):
                total += lattice.expected_counts([f" {w}" for w in table["word"].to_pylist()],
                                                 np.ones(table.num_rows))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        sums = (words.where("n > 0").select("word").mapInArrow(expect, "piece long, n double")
                .groupBy("piece").agg(F.sum("n").alias("n")).toArrow())
        counts = dict.fromkeys(vocabulary.log_p, PIECE_PRIOR)
        for piece, n in zip(sums["piece"].to_pylist(), sums["n"].to_pylist()):
            counts[piece] += n
        mass = math.log(sum(counts.values()))
        vocabulary = copy.copy(vocabulary)
        vocabulary.log_p = {piece: math.log(n) - mass for piece, n in counts.items()}
    return vocabulary


def score_texts(docs: DataFrame, text_col: str, learn_col: str, keep: list[str], vocabulary: PieceVocabulary,
                rounds: int = 2, common_words: int = 200_000) -> DataFrame:
    """Log10 probabilities of every text under the lattice model and under a smoothed word model.

    Both learn from the rows where the boolean ``learn_col`` is true.  Returns
    the columns ``keep`` and ``n_tokens`` (words and one end mark), ``n_known``
    (tokens seen in learning), ``train_tokens``, ``base_score`` (each token
    counts ``(n + 0.1) / (train_tokens + 0.1 * (different tokens + 1))``) and
    ``score``.  A null or empty text is an end mark alone; repeated rows are
    scored each; an empty table gives an empty result.

    The most frequent words, at most ``common_words`` of them, are sent to the
    tasks and cover most of a text; all other words reach their counts
    by a join, and none of those is frequent enough to make it uneven.
    """
    counted = save_step(word_counts(docs, text_col, learn_col), "word-counts")
    seen = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    texts = docs.where(learn_col).count()
    train_tokens, kinds = seen[0] + texts, seen[1] + (texts > 0)
    model = learn_pieces(counted, vocabulary, rounds)
    new_words = math.log(max(1, seen[1]))
    total = math.log(seen[0] + max(1, seen[1]) + texts + 1)  # the end mark is seen once more than it was

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = WordLattice(model)
        for table in larger_batches(batches, SEARCHED_WORDS):
            pieces = lattice.log_probability([f" {w}" for w in table["word"].to_pylist()])
            with np.errstate(divide="ignore"):
                found = np.logaddexp(np.log(table["n"].to_numpy()), new_words + pieces) - total
            yield from table.append_column("log_p", pa.array(found / math.log(10))).to_batches()

    words = save_step(counted.mapInArrow(search, "word string, n long, log_p double"), "word-scores")
    # The least count that no more than common_words words reach, from a table of the different counts.
    reached = words.groupBy("n").count().withColumn("words", F.sum("count").over(Window.orderBy(F.desc("n"))))
    least = reached.where(F.col("words") <= common_words).agg(F.min("n")).first()[0]
    common = words.where(F.col("n") >= F.lit(least)).toArrow()
    known = {w.encode(): (n > 0, math.log10(n + 0.1), p) for w, n, p in
             zip(*(common[c].to_pylist() for c in ("word", "n", "log_p")))}
    end_mark = (int(texts > 0), math.log10(texts + 0.1), (math.log(texts + 1) - total) / math.log(10))
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
                      ("words", pa.list_(pa.string())), ("times", pa.list_(pa.int32()))])

    @F.arrow_udf("n_tokens long, n_known long, base double, score double, words array<string>, times array<int>")
    def sums(column: pa.Array) -> pa.Array:
        rows = []
        for text in column:
            n_tokens = 1
            n_known, base, score = end_mark
            rare, times = [], []
            for word, n in Counter(tokens(text.as_py())).items():
                n_tokens += n
                if (of := known.get(word)) is None:
                    rare.append(word)
                    times.append(n)
                else:
                    n_known += n * of[0]
                    base += n * of[1]
                    score += n * of[2]
            rows.append((n_tokens, n_known, base, score, rare, times))
        columns = [*zip(*rows)] or [()] * 6
        return pa.StructArray.from_arrays(
            [pa.array(c, f.type) if f.name != "words" else pa.array(c, pa.list_(pa.binary())).cast(f.type)
             for c, f in zip(columns, kind)], fields=list(kind))

    scored = save_step(docs.select(*keep, F.monotonically_increasing_id().alias("_row"),
                                   sums(F.col(text_col).cast("binary")).alias("_sums")), "text-sums")
    rare = (scored.select("_row", F.explode(F.arrays_zip("_sums.words", "_sums.times")).alias("w"))
            .select("_row", F.col("w.words").alias("word"), F.col("w.times").alias("times")).join(words, "word")
            .groupBy("_row").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("_known"),
                                 F.sum(F.col("times") * F.log10(F.col("n") + 0.1)).alias("_base"),
                                 F.sum(F.col("times") * F.col("log_p")).alias("_score")))
    mass = math.log10(train_tokens + 0.1 * (kinds + 1))
    return scored.join(rare, "_row", "left").select(
        *keep, F.col("_sums.n_tokens"), (F.col("_sums.n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("_sums.base") + F.coalesce("_base", F.lit(0.0)) - F.col("_sums.n_tokens") * mass).alias("base_score"),
        (F.col("_sums.score") + F.coalesce("_score", F.lit(0.0))).alias("score"))
