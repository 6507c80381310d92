"""Length limits on text columns, counted in characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def over_limit(text: Column | str, limit: int) -> Column:
    """True when the text is longer than ``limit`` characters once trailing spaces are
    removed (excess made only of spaces is allowed, as for a ``varchar(n)`` column)."""
    c = _col(text)
    return F.coalesce(F.char_length(F.rtrim(c)) > F.lit(limit), F.lit(False))


def fit_to_limit(text: Column | str, limit: int) -> Column:
    """The stored form of a value that passes :func:`over_limit`: text whose excess over
    ``limit`` is only trailing spaces is cut to ``limit``; other text is kept as given."""
    c = _col(text)
    cut = (F.char_length(c) > F.lit(limit)) & ~over_limit(c, limit)
    return F.when(cut, F.substring(c, 1, limit)).otherwise(c)
