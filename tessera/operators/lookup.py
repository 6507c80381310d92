"""Natural-key lookups: replace a natural key with a parent's surrogate key.

A plain join drops rows whose key has no parent and multiplies rows whose key matches
several parents. Here the parent side is first reduced to one row per natural key with the
number of matching parents, so the lookup keeps every input row exactly once and says
whether the key missed, matched once or was ambiguous.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_index(parent: DataFrame, parent_keys: list[str], parent_id: str) -> DataFrame:
    """One row per non-NULL natural key of ``parent``: the number of parent rows holding it
    and, when exactly one does, its id."""
    cond = None
    for k in parent_keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return (parent.where(cond).groupBy(*parent_keys)
            .agg(F.count(F.lit(1)).alias("_n"), F.min(parent_id).alias("_id"))
            .select(*parent_keys, F.col("_n"), F.when(F.col("_n") == 1, F.col("_id")).alias("_id")))


@dataclass(frozen=True)
class Indexed:
    """A parent given by its stored :func:`key_index`, for callers that look up one batch of rows after another."""

    index: DataFrame


def resolve_key(rows: DataFrame, parent: DataFrame | Indexed, on: Mapping[str, str], parent_id: str,
                out_id: str, out_matches: str | None = None) -> DataFrame:
    """Left-join ``rows`` to ``parent`` on ``on`` (row column -> parent column), exact text.

    Adds ``out_id`` (the parent id when exactly one parent matches, else NULL) and
    ``out_matches`` (0 for a miss or a NULL key, 1, or the number of ambiguous matches).
    The index side has one row per key; whether it is broadcast or shuffled is decided at
    run time by adaptive execution from its measured size, and a hot child key is split by
    the skew-join rule.
    """
    out_matches = out_matches or f"{out_id}_matches"
    index = parent.index if isinstance(parent, Indexed) else key_index(parent, list(on.values()), parent_id)
    renamed = index.select(*[F.col(p).alias(f"_key_{i}") for i, p in enumerate(on.values())],
                           F.col("_n").alias(out_matches), F.col("_id").alias(out_id))
    cond = None
    for i, r in enumerate(on.keys()):
        c = rows[r] == renamed[f"_key_{i}"]
        cond = c if cond is None else cond & c
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[f"_key_{i}" for i in range(len(on))]).withColumn(
        out_matches, F.coalesce(F.col(out_matches), F.lit(0)).cast("long"))
