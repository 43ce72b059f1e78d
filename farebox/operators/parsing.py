"""Raw text lines to typed rows, with explicit rules for bad input.

All parsing is built-in string functions (regex checks, ``split``,
``try_cast``), evaluated inside whole-stage codegen; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import (
    ascii_trim, field_at, fields_of, is_plain_decimal, parse_money, strip_trailing_cr,
)
from farebox.functions.columns import RECORD_NUMBER
from farebox.schemas import TRIP_FARE_FIELDS

#: Field names of a fare line, in file order.
FARE_FIELDS = [f.name for f in TRIP_FARE_FIELDS]
AMOUNT_FIELDS = ["fare_amount", "surcharge", "mta_tax", "tip_amount",
                 "tolls_amount", "total_amount"]
#: The header line of a fare file starts with this field.
HEADER_FIRST_FIELD = "medallion"
NULL_TOKEN = r"\N"


def split_line(lines: DataFrame, line: str = "line", sep: str = ",",
               out: str = "_fields") -> DataFrame:
    """Strip trailing CRs and split on ``sep`` (a regex); fields are trimmed when picked."""
    return lines.withColumn(out, fields_of(F.col(line), sep))


def pick_fields(lines: DataFrame, positions: dict[str, int], line: str = "line",
                sep: str = ",") -> DataFrame:
    """Text fields by position: ``{name: pos}`` with pos 1-based from the front or
    negative from the back.  A position outside the line gives null.  Adds
    ``n_fields``.
    """
    split = split_line(lines, line, sep)
    picked = [field_at("_fields", p).alias(name) for name, p in positions.items()]
    return split.select(*[c for c in lines.columns if c != line],
                        F.size("_fields").cast(T.IntegerType()).alias("n_fields"), *picked)


def net_fare_from_lines(lines: DataFrame, on_error: str = "drop", line: str = "line",
                        out: str = "net_fare") -> DataFrame:
    """Net fare = last field - second-to-last field of each line.

    ``on_error``: ``'drop'`` removes lines where either field is missing or
    not a plain decimal, ``'null'`` keeps them with a null, ``'zero'`` reads
    each bad or missing field as 0 (no numeric-prefix reading).
    """
    if on_error not in ("drop", "null", "zero"):
        raise ValueError(f"unknown on_error {on_error!r}")
    split = split_line(lines, line)
    n = F.size("_fields")
    total_txt = F.when(n >= 1, field_at("_fields", -1))
    tolls_txt = F.when(n >= 2, field_at("_fields", -2))
    total, tolls = parse_money(total_txt), parse_money(tolls_txt)
    dtype = T.DecimalType(12, 2)
    if on_error == "zero":
        zero = F.lit(0).cast(T.DecimalType(10, 2))
        value = (F.coalesce(total, zero) - F.coalesce(tolls, zero)).cast(dtype)
    else:
        value = (total - tolls).cast(dtype)
    keep = [c for c in lines.columns if c != line]
    result = split.select(*keep, value.alias(out))
    return result.where(F.col(out).isNotNull()) if on_error == "drop" else result


def _amount(text: Column) -> tuple[Column, Column]:
    """(is acceptable, value) for a money field: empty and \\N are null."""
    empty = (text == "") | (text == F.lit(NULL_TOKEN))
    ok = empty | is_plain_decimal(text)
    return ok, F.when(~empty, parse_money(text))


def classify_fare_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Status ``header`` / ``ok`` / ``bad`` and typed fields for every raw fare line.

    A line is split after removing trailing CRs and one leading byte-order
    mark.  ``header``: the first field is ``medallion``.  ``ok``: exactly 11
    fields, a pickup time of the form ``yyyy-MM-dd HH:mm:ss`` that is a real
    time, and six amounts each empty, ``\\N`` or a plain decimal.  Typed
    fields are null unless the status is ``ok``; ids and payment type are
    kept as trimmed text.
    """
    text = F.regexp_replace(strip_trailing_cr(F.col(line)), "^\ufeff", "")
    staged = lines.withColumn("_f", F.split(text, ",", -1))
    f = [field_at("_f", i + 1) for i in range(len(FARE_FIELDS))]
    pickup_txt = f[3]
    pickup = F.when(pickup_txt.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                    pickup_txt.try_cast(T.TimestampNTZType()))
    amounts = [_amount(f[4 + i + 1]) for i in range(len(AMOUNT_FIELDS))]
    good = (F.size("_f") == len(FARE_FIELDS)) & pickup.isNotNull()
    for ok, _ in amounts:
        good = good & ok
    status = (F.when(f[0] == HEADER_FIRST_FIELD, "header")
              .when(good, "ok").otherwise("bad"))
    staged = staged.withColumn("status", status)
    is_ok = F.col("status") == "ok"
    typed = [F.when(is_ok, f[0]).alias("medallion"),
             F.when(is_ok, f[1]).alias("hack_license"),
             F.when(is_ok, f[2]).alias("vendor_id"),
             F.when(is_ok, pickup).alias("pickup_datetime"),
             F.when(is_ok, f[4]).alias("payment_type")]
    typed += [F.when(is_ok, value).alias(name)
              for name, (_, value) in zip(AMOUNT_FIELDS, amounts)]
    keep = [c for c in lines.columns if c != line]
    return staged.select(*keep, "status", F.col(line), *typed)


def parse_term_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """``key, value`` from ``KEY<TAB>VALUE`` records; only numeric values kept.

    The key is the text before the first tab, exactly as written; the value
    is the rest with ASCII white space trimmed.  Lines with no tab and values
    such as ``nan``, ``None`` or empty are skipped.
    """
    parts = F.split(F.col(line), "\t", 2)
    staged = lines.where(F.col(line).contains("\t")).select(
        *[c for c in lines.columns if c != line],
        F.try_element_at(parts, F.lit(1)).alias("key"),
        ascii_trim(F.try_element_at(parts, F.lit(2))).alias("_text"))
    return (staged.where(F.col("_text").rlike(RECORD_NUMBER))
            .withColumn("value", F.col("_text").try_cast(T.DoubleType()))
            .where(F.col("value").isNotNull())
            .drop("_text"))


def sum_by_key(records: DataFrame) -> DataFrame:
    """``key, total, n_values``: sum and count of numeric values per key."""
    return records.groupBy("key").agg(F.sum("value").alias("total"),
                                      F.count(F.lit(1)).alias("n_values"))
