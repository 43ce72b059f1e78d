"""Sinks: delimited text, result text, saved intermediates and named tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TEXT = r"\N"


#: Default save mode: never replace what is already at a caller's path.
KEEP = "errorifexists"


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = KEEP) -> None:
    """Write headerless delimited rows to ``path``, nulls as ``\\N``.

    ``mode='overwrite'`` replaces an earlier output at ``path``.
    """
    (df.write.mode(mode)
     .option("header", False).option("sep", sep).option("nullValue", NULL_TEXT)
     .option("emptyValue", "").option("quote", '"').option("escape", '"')
     .csv(path))


def write_result_text(df: DataFrame, path: str, cols: Sequence[str],
                      order_by: Sequence[str] = (), single_file: bool = False,
                      mode: str = KEEP) -> None:
    """Write one line per row: the columns joined by TAB (one column: the value).

    ``single_file`` gathers a small, bounded result (for example 11 deciles)
    into one ordered file; large results keep their partitioning.
    """
    text = df.select(*order_by, F.concat_ws("\t", *[F.col(c).cast("string") for c in cols])
                     .alias("value"))
    if single_file:
        text = text.coalesce(1)
        if order_by:
            text = text.sortWithinPartitions(*order_by)
    text.select("value").write.mode(mode).text(path)


def save_intermediate(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                      mode: str = KEEP) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and return the reloaded table.

    The reload cuts the lineage: later steps read the saved files, which
    survive executor loss and can be reused by a later run.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def saved_or_compute(spark: SparkSession, path: str, compute, partition_by: Sequence[str] = (),
                     mode: str = KEEP) -> DataFrame:
    """Reuse a finished save at ``path``; otherwise compute, save and reload.

    A run that stopped before its write finished left no ``_SUCCESS``
    marker, so the step runs again (``mode='overwrite'`` lets it replace the
    unfinished files); a finished step is never redone.
    """
    if is_complete(spark, path):
        return spark.read.parquet(path)
    return save_intermediate(compute(), path, partition_by, mode)


def load_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = (),
               mode: str = KEEP) -> DataFrame:
    """Create the named table ``name`` stored at ``path`` (``mode='overwrite'`` replaces it)."""
    writer = df.write.mode(mode).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
