"""Money typed as text, and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Apart from surrounding spaces: an optional sign, digits with an optional decimal point
# and fraction, and an optional exponent such as 1e5.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text: Column | str) -> Column:
    """True when the text is a plain number (see ``NUMBER_PATTERN``); NULL for NULL text."""
    c = _col(text)
    return F.when(c.isNotNull(), c.rlike(NUMBER_PATTERN))


def round_to_decimal(value: Column | str, precision: int, scale: int) -> Column:
    """Round an exact value to ``scale`` places, ties away from zero, as
    ``decimal(precision, scale)``; NULL when the rounded value does not fit.

    Spark's decimal cast rounds HALF_UP (away from zero on ties); ``try_cast`` turns an
    overflow into NULL instead of an error.
    """
    return _col(value).try_cast(f"decimal({precision},{scale})")


def parse_decimal_text(text: Column | str, precision: int, scale: int) -> Column:
    """Money text as ``decimal(precision, scale)``: NULL when not a number or not fitting.

    The text is read exactly (string to decimal, never through double), exponent included.
    """
    c = _col(text)
    return F.when(is_number_text(c), round_to_decimal(F.trim(c), precision, scale))


def fits_decimal(value: Column | str, precision: int, scale: int) -> Column:
    """True when a non-NULL value fits ``decimal(precision, scale)`` once rounded; NULL for NULL."""
    c = _col(value)
    return F.when(c.isNotNull(), round_to_decimal(c, precision, scale).isNotNull())
