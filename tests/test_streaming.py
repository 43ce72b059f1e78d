"""Streaming jobs: files arrive in several runs, with copies across runs; results are exact."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from farebox.plans import sql
from farebox.streaming import jobs
from tests.compare import diff_rows, duckdb_rows


def _land(src: str, landing: str, table: str, files: list[str], tag: str) -> None:
    """Copy the lines of ``files`` of ``table`` into one new Parquet file in ``landing``."""
    t = pq.read_table(f"{src}/{table}.parquet")
    part = t.filter(pc.is_in(t["src_file"], value_set=pa.array(files)))
    pq.write_table(part, f"{landing}/{table}_{tag}.parquet")


def _files(src: str, table: str) -> list[str]:
    t = pq.read_table(f"{src}/{table}.parquet", columns=["src_file"])
    return sorted(set(t["src_file"].to_pylist()))


def _arrive_in_three_runs(src, landing, tables, run_job):
    result = None
    for step in range(3):
        for table in tables:
            files = _files(src, table)
            chunk = files[step::3]
            _land(src, landing, table, chunk, f"{step}")
            if step == 2:
                # The same lines delivered again in a later file.
                _land(src, landing, table, files[:2], f"{step}_again")
        result = run_job()
    return result


def _check(spark, src, df, name):
    cols, want = duckdb_rows(src, sql.load(name))
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], want) is None


def test_the_join_keeps_its_lines_as_a_table(spark, sf0001, scratch):
    out = f"{scratch}/kept_lines"
    pairs = jobs.stream_trip_fare_join(spark, sf0001, out).count()
    assert pairs and pairs == jobs.stream_trip_fare_join(spark, sf0001, out).count()
    assert os.path.isdir(f"{out}/lines") and not os.path.exists(f"{out}/checkpoint/state")
