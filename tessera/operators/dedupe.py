"""Keeping one row per key, deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that comes first in ascending ``order`` (NULLs first),
    remaining ties broken by the other columns in their schema order.

    Written as ``groupBy(keys).agg(min(struct(order..., rest...)))`` rather than a
    ``row_number`` window: the aggregate is combined map-side before the shuffle, so a key
    that owns a large share of the rows is reduced in every task instead of being sorted
    whole in one.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ordered = list(order) + rest
    picked = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in ordered])).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in ordered]).select(*df.columns)
