"""Parsing of vendor text fields and ticker labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.config import EXCHANGE_SUFFIX

# A decimal number: optional sign, digits with an optional '.' fraction (or a
# bare fraction), and an optional exponent. 'NaN', 'Infinity', '12,34' and
# '1e' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_decimal(text: Column) -> Column:
    """Text that reads as a decimal number becomes that double; anything else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_volume(text: Column) -> Column:
    """Volume text to BIGINT.

    An integer reads as itself, a decimal number is truncated toward zero
    ('12.7' gives 12), and anything else, NULL included, gives 0.
    """
    as_integer = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    as_decimal = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double").try_cast("bigint"))
    return F.coalesce(as_integer, as_decimal, F.lit(0).cast("bigint"))


def is_blank_bar(open_: Column, high: Column, low: Column, close: Column, volume: Column) -> Column:
    """True when all five bar fields are missing; NaN counts as missing for doubles."""

    def missing(c: Column) -> Column:
        return c.isNull() | F.isnan(c)

    return open_.isNull() & missing(high) & missing(low) & missing(close) & volume.isNull()


def drop_suffix(ticker: Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Display label: the ticker with every literal occurrence of the suffix removed."""
    return F.replace(ticker, F.lit(suffix), F.lit(""))
