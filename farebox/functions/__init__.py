"""Column expressions shared by the operators."""

from farebox.functions.columns import (
    ascii_trim,
    decimal_key,
    field_at,
    fields_of,
    file_month,
    is_plain_decimal,
    net_fare,
    pair_of,
    parse_money,
    strip_trailing_cr,
    uniform01,
)

__all__ = [
    "ascii_trim", "decimal_key", "field_at", "fields_of", "file_month", "is_plain_decimal",
    "net_fare", "pair_of", "parse_money", "strip_trailing_cr", "uniform01",
]
