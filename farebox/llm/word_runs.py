"""Runs of words that several texts share, wherever in a line they begin.

Every text is cut into overlapping runs of equal length, and only those whose
hash is the least among their neighbours are kept (winnowing).  Equal passages
keep equal runs, because the choice depends on nothing but the words around.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import run_hashes, save_step, with_words_apart


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = np.minimum(values[:-step], values[step:]), size + step
    return values


def chosen_runs(text: bytes | None, words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word (from 1) and hash of the chosen runs, each different run once, by hash.

    Of any ``words + 1`` consecutive runs at least one is chosen.  A-Z are
    lower-cased and words are separated by ASCII white space.
    """
    parts = (text or b"").lower().split()
    if len(parts) < words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    runs = run_hashes(np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts)), words)
    width = min(len(runs), words + 1)
    least = sliding_least(runs, width)
    new = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    found, at = np.unique(least[new], return_index=True)
    first = new[at]
    near = runs[first[:, None] + np.arange(width)]
    return first + near.argmin(axis=1) + 1, found.view(np.int64)


def shared_runs(docs: DataFrame, id_col: str, text_col: str, words: int = 25) -> DataFrame:
    """Runs of ``words`` words that occur in more than one row; in scripts without spaces a character is a word.

    Any passage of ``2 * words`` words or more that two rows share contains at
    least one of them.  Returns ``id_col``, ``row`` (tells repeated ids apart),
    ``first_word`` (from 1), ``class_id`` (the run's hash) and ``removed``,
    which is false in the first row by id with that run and true in the others.  Null and
    shorter texts have no runs, a row with a null id comes last, and other
    columns are ignored.
    """
    @F.arrow_udf("array<struct<first_word: long, hash: long>>")
    def runs_of(texts: pa.Array) -> pa.Array:
        found = [chosen_runs(t.as_py(), words) for t in texts]
        ends = np.cumsum([0, *(len(at) for at, _ in found)])
        at, hashes = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2
        runs = pa.StructArray.from_arrays([pa.array(at), pa.array(hashes)], ["first_word", "hash"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)

    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       runs_of(with_words_apart(F.col(text_col)).cast("binary")).alias("runs"))
    runs = save_step(rows.select("id", "row", F.inline("runs")), "word-runs")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    shared = (runs.groupBy("hash").agg(F.min(place).alias("first"), F.max("row").alias("last_row"),
                                       F.min("row").alias("first_row"))
              .where("first_row < last_row").select("hash", F.col("first.row").alias("kept_row")))
    return runs.join(shared, "hash").select(
        F.col("id").alias(id_col), "row", "first_word", F.col("hash").alias("class_id"),
        (F.col("row") != F.col("kept_row")).alias("removed"))
