"""Result comparison helpers: rows as multisets, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["trip_data", "trip_fare", "fare_lines", "term_lines", "freq_parts"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float))
                 else (2, round(float(v), 6)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, show: int = 5) -> str | None:
    """None when the multisets agree, else a short description of the difference."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    if len(g) != len(w):
        return f"row counts differ: got {len(g)}, want {len(w)}"
    bad = [(a, b) for a, b in zip(g, w)
           if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b))]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"got {a} want {b}" for a, b in bad[:show])
    return None
