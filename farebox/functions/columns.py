"""Column expressions: all built-in Spark functions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\x0b\f\r"

#: A plain decimal: optional sign, one to eight digits, optional point and at
#: most two fraction digits.  Anything else (exponents, ``nan``, ``\N``,
#: ``NA``, thousands separators) is not a number for money fields.
PLAIN_DECIMAL = r"^[+-]?[0-9]{1,8}(\.[0-9]{0,2})?\z"

#: A number in a regression record: optional sign, digits with an optional
#: point and fraction (at least one digit overall), optional exponent.
RECORD_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_fare(total: str | Column = "total_amount",
             tolls: str | Column = "tolls_amount") -> Column:
    """Total minus tolls, exact to the cent; null when either is null."""
    return col_of(total) - col_of(tolls)


def file_month(src_file: str | Column = "src_file") -> Column:
    """The number after the last ``_`` of a file name (``.../trip_fare_10.csv`` -> 10)."""
    digits = F.regexp_extract(col_of(src_file), r"_([0-9]+)[^_]*$", 1)
    return F.when(digits != "", digits).cast(T.IntegerType())


def pair_of(src_file: str | Column = "src_file") -> Column:
    """The name shared by a trip file and its fare file (``trip_data_`` / ``trip_fare_`` -> ``trip_``)."""
    return F.regexp_replace(col_of(src_file), "trip_(data|fare)_", "trip_")


def strip_trailing_cr(line: str | Column) -> Column:
    """Remove every carriage return at the end of a line."""
    return F.rtrim(col_of(line), F.lit("\r"))


def ascii_trim(text: str | Column) -> Column:
    """Trim ASCII white space (unlike ``trim``, this also removes tabs and CRs)."""
    return F.btrim(col_of(text), F.lit(ASCII_WHITESPACE))


def fields_of(line: str | Column, sep: str = ",") -> Column:
    """Split a line on ``sep`` (a regex) after removing trailing CRs; empty fields are kept.

    Fields are left untrimmed: pick them with :func:`field_at`, which trims
    only the fields used (a per-field lambda over the whole array would leave
    whole-stage code generation).
    """
    return F.split(strip_trailing_cr(line), sep, -1)


def field_at(fields: str | Column, pos: int) -> Column:
    """Field ``pos`` (1-based; negative counts from the back), trimmed; null outside the line."""
    return ascii_trim(F.try_element_at(col_of(fields), F.lit(pos)))


def is_plain_decimal(text: str | Column) -> Column:
    return F.coalesce(col_of(text).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_money(text: str | Column, scale: int = 2) -> Column:
    """Plain decimal text to ``decimal(10, scale)``; null for anything else."""
    c = col_of(text)
    return F.when(is_plain_decimal(c), c.try_cast(T.DecimalType(10, scale)))


def decimal_key(c: str | Column, dtype: T.DataType) -> Column:
    """An order-preserving ``bigint`` for an integral or decimal column.

    Decimals map to their unscaled value (cents for money), so equal values
    get equal keys and the key range bounds the number of distinct values.
    """
    c = col_of(c)
    if isinstance(dtype, T.DecimalType):
        return (c * F.lit(10 ** dtype.scale)).cast(T.LongType())
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast(T.LongType())
    raise TypeError(f"no integer key for {dtype.simpleString()}")


def uniform01(*parts: Column) -> Column:
    """A repeatable uniform number in [0, 1) from the given columns.

    It depends only on the values hashed, never on partitioning or row order.
    """
    h = F.xxhash64(*parts)
    return F.shiftrightunsigned(h, 11).cast(T.DoubleType()) / F.lit(float(1 << 53))
