"""Column expressions shared by the operators: rounding, parsing, windows and time."""

from candela.functions.numeric import nan_to_null, round_half_even, safe_divide
from candela.functions.series import last_valid, last_rows, running, ticker_window, whole_series
from candela.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    drop_suffix,
    is_blank_bar,
    parse_decimal,
    parse_volume,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "drop_suffix",
    "is_blank_bar",
    "last_rows",
    "last_valid",
    "nan_to_null",
    "parse_decimal",
    "parse_volume",
    "round_half_even",
    "running",
    "safe_divide",
    "ticker_window",
    "whole_series",
]
