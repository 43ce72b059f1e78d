"""Sinks for a job's own output folder.

Every job writes below its folder in the shared work area (see
:func:`farebox.plans.common.output_folder`).  Tables that a job returns or
registers go to a new folder on every run, so a result stays readable after
the job has run again; text outputs have one place, which a rerun replaces.
:func:`farebox.session.remove_saved_steps` deletes what a process has saved.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from farebox.session import new_folder
from farebox.sources import sinks

OVERWRITE = "overwrite"

saved_or_compute = partial(sinks.saved_or_compute, mode=OVERWRITE)
write_delimited = partial(sinks.write_delimited, mode=OVERWRITE)
write_result_text = partial(sinks.write_result_text, mode=OVERWRITE)


def save_intermediate(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder next to ``path`` and return the reloaded table."""
    return sinks.save_intermediate(df, new_folder(path), partition_by)


def load_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Point the named table at a new folder next to ``path`` that holds ``df``; return that data."""
    folder = new_folder(path, table=name)
    sinks.load_table(df, name, folder, partition_by, mode=OVERWRITE)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
