"""Helpers shared by the operators: saved steps, free column names, splitting of hot groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import new_folder, shared_root

#: Odd factor of the polynomial hash that sums up a run of words.
RUN_FACTOR = np.uint64(0x9E3779B97F4A7C15)
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters and marks of scripts that put no space between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "[\u0e01-\u0e4e\u0e81-\u0ecd\u1000-\u103f\u1780-\u17d3\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff]"


def save_step(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and return the reloaded table.

    Later steps then start from files that survive the loss of an executor,
    and Spark knows their size when it chooses a join.
    """
    path = new_folder(f"{shared_root(df.sparkSession)}/farebox/steps/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first variant of it that is no column of ``df`` (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def lower_ascii(text: F.Column) -> F.Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def with_words_apart(text: F.Column) -> F.Column:
    """``text`` with spaces around every character of a script that has none between words."""
    return F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)


def text_checksum(doc_id: F.Column) -> F.Column:
    """CRC-32 of an id written as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")))


def run_hashes(word_hashes: np.ndarray, words: int) -> np.ndarray:
    """One hash for every run of ``words`` consecutive words, made from the words' own hashes."""
    n = max(0, len(word_hashes) - words + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(words):
        runs = runs * RUN_FACTOR + word_hashes[i:i + n]
    return runs


def larger_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of at least ``rows`` rows (the last may be smaller)."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)
