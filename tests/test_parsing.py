"""Raw line parsing: dirty fare lines, field picking, statuses, tagged records."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.functions import parse_money
from farebox.operators.parsing import (
    classify_fare_lines, net_fare_from_lines, parse_term_records, pick_fields, sum_by_key,
)


def _lines(spark, texts):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)],
                                 "src_file string, line_no bigint, line string")


# Deliberately corrupted fare lines, made up for the test.
DIRTY = ["M1,600,5.33,20.33", "M2,60,4.80,2.50\r", "medallion,secs,tolls,total",
         "M3,300,\\N,7.00", "12.5", "", "M4,1, 1.5 ,  3 ", "M5,2,1e3,4", "M6,3,12abc,4"]


@pytest.mark.parametrize("mode, expected", [
    ("drop", {1: "15.00", 2: "-2.30", 7: "1.50"}),
    ("null", {1: "15.00", 2: "-2.30", 3: None, 4: None, 5: None, 6: None, 7: "1.50",
              8: None, 9: None}),
    ("zero", {1: "15.00", 2: "-2.30", 3: "0.00", 4: "7.00", 5: "12.50", 6: "0.00",
              7: "1.50", 8: "4.00", 9: "4.00"}),
])
def test_net_fare_modes(spark, mode, expected):
    out = {r["line_no"]: r["net_fare"] for r in net_fare_from_lines(_lines(spark, DIRTY), mode).collect()}
    assert out == {k: (None if v is None else Decimal(v)) for k, v in expected.items()}


def test_pick_fields_from_front_and_back(spark):
    df = pick_fields(_lines(spark, ["a,b,c,d,e,f", "x", ""]),
                     {"first": 1, "fifth": 5, "tolls": -2, "total": -1})
    rows = {r["line_no"]: tuple(r)[2:] for r in df.collect()}
    assert rows[1] == (6, "a", "e", "e", "f")
    assert rows[2] == (1, "x", None, None, "x")
    assert rows[3] == (1, "", None, None, "")


def test_classify_fare_lines(spark):
    # Made-up ids and deliberately broken lines for the test.
    good = "AB12,CD34,AXV,2013-01-05 10:00:00,CRD,10,0.5,0.5,2,\\N,13"
    texts = ["\ufeffmedallion,hack_license,vendor_id", good, good + "\r\r",
             "AB12,CD34,AXV,2013-02-30 10:00:00,CRD,10,0.5,0.5,2,0,13",
             "AB12,CD34,AXV,2013-01-05 10:00:00,CRD,10,0.5,0.5,2,0",
             "AB12,CD34,AXV,2013-01-05 10:00:00,CRD,10,0.5,0.5,2,NA,13",
             "AB12, CD34 ,axv,2013-01-05 10:00:00,crd ,,0.5,0.5,2,0,13.456"]
    rows = {r["line_no"]: r for r in classify_fare_lines(_lines(spark, texts)).collect()}
    assert [rows[i]["status"] for i in range(1, 8)] == \
        ["header", "ok", "ok", "bad", "bad", "bad", "bad"]
    ok = rows[2]
    assert ok["tolls_amount"] is None and ok["total_amount"] == Decimal("13.00")
    assert ok["vendor_id"] == "AXV" and str(ok["pickup_datetime"]) == "2013-01-05 10:00:00"
    assert rows[3]["line"] == good + "\r\r"
    assert rows[4]["medallion"] is None


def test_term_records(spark):
    texts = ["X\t1007.0", "Y\t14.98\r", "XY\t None ", "X2\tnan", "N\t", "x2\t5", "no tab",
             "X\t-2e1", "Y\t.5", "N\t1\textra"]
    sums = {r["key"]: (r["total"], r["n_values"])
            for r in sum_by_key(parse_term_records(_lines(spark, texts))).collect()}
    assert sums == {"X": (987.0, 2), "Y": (15.48, 2), "x2": (5.0, 1)}


_PLAIN = re.compile(r"[+-]?[0-9]{1,8}(\.[0-9]{0,2})?")


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(st.text(alphabet="0123456789+-. eN\\", min_size=0, max_size=12),
                      min_size=1, max_size=40))
def test_parse_money_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_money(F.col("t"))).collect()]
    want = [Decimal(t).quantize(Decimal("0.01")) if _PLAIN.fullmatch(t) else None for t in texts]
    assert got == want


_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


@settings(max_examples=10, deadline=None)
@given(records=st.lists(st.tuples(st.sampled_from(["X", "Y", "x2", "N ", ""]),
                                  st.text(alphabet="0123456789.+-e \r\tna", max_size=8),
                                  st.booleans()),
                        min_size=1, max_size=40))
def test_term_records_match_python(spark, records):
    lines = [f"{k}\t{v}" if tab else f"{k}{v}" for k, v, tab in records]
    got = {r["key"]: (r["total"], r["n_values"])
           for r in sum_by_key(parse_term_records(_lines(spark, lines))).collect()}
    want = {}
    for line in lines:
        if "\t" not in line:
            continue
        key, value = line.split("\t", 1)
        value = value.strip(" \t\n\x0b\f\r")
        if _NUMBER.fullmatch(value):
            total, n = want.get(key, (0.0, 0))
            want[key] = (total + float(value), n + 1)
    assert set(got) == set(want)
    for key, (total, n) in want.items():
        assert got[key][1] == n and got[key][0] == pytest.approx(total, rel=1e-12, abs=1e-12)


def _status(line: str) -> str:
    """The fare-line rule, written directly in Python for comparison."""
    import datetime as dt

    text = line.rstrip("\r")
    if text.startswith("\ufeff"):
        text = text[1:]
    fields = [f.strip(" \t\n\x0b\f\r") for f in text.split(",")]
    if fields[0] == "medallion":
        return "header"
    if len(fields) != 11:
        return "bad"
    try:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", fields[3]):
            return "bad"
        dt.datetime.strptime(fields[3], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad"
    ok = all(a in ("", "\\N") or _PLAIN.fullmatch(a) for a in fields[5:11])
    return "ok" if ok else "bad"


# Made-up fare lines, many of them deliberately broken.
_AMOUNT = st.sampled_from(["", "\\N", "12", "12.5", "12.50", "-3.25", "1e3", "NA", " 7 ", "1.234", "x"])
_PICKUP = st.sampled_from(["2013-01-05 10:00:00", "2013-02-30 10:00:00", "2013-1-5 10:00:00",
                           "2013-01-05T10:00:00", "", "2013-12-31 23:59:59"])


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["M1", "medallion", " m2 "]), _PICKUP,
                               st.lists(_AMOUNT, min_size=6, max_size=6),
                               st.integers(-2, 1), st.sampled_from(["", "\r", "\r\r"])),
                     min_size=1, max_size=30))
def test_fare_statuses_match_python(spark, rows):
    lines = []
    for med, pickup, amounts, extra, end in rows:
        fields = [med, "H1", "AXV", pickup, "CRD", *amounts] + ["9"] * max(0, extra)
        fields = fields[:len(fields) + min(0, extra)]
        lines.append(",".join(fields) + end)
    got = [r["status"] for r in classify_fare_lines(_lines(spark, lines)).orderBy("line_no").collect()]
    assert got == [_status(line) for line in lines]
