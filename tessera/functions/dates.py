"""Strict ISO calendar dates from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four-digit year, two-digit month and day, nothing around them.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column | str) -> Column:
    """``yyyy-mm-dd`` text as a proleptic Gregorian date; anything else (``1606``,
    ``1606/07/15``, ``2026-02-30``, empty text, surrounding spaces) gives NULL.

    Pre-1582 dates are valid. ``try_to_date`` never raises under ANSI mode, and the
    pattern check keeps lenient forms such as one-digit months out.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date(text: Column | str) -> Column:
    """True when the text parses under :func:`parse_iso_date`, NULL when the text is NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.isNotNull(), parse_iso_date(c).isNotNull())
