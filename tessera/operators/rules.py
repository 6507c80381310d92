"""Constraint rules as data-quality jobs.

A rule is a name and a predicate that is TRUE on a violating row. Instead of failing at the
first bad row, every rule is counted over the whole batch in one aggregation pass; a write
goes ahead only when all counts are zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named row rule; ``violated`` is TRUE on a breaking row (NULL counts as passing)."""

    name: str
    violated: Column


def not_null(name: str, col: str) -> Rule:
    return Rule(name, F.col(col).isNull())


def check(name: str, predicate: Column) -> Rule:
    """A CHECK clause: violated only when the predicate is FALSE (NULL passes)."""
    return Rule(name, ~predicate)


def flag_columns(df: DataFrame, rules: Sequence[Rule], prefix: str = "_v_") -> DataFrame:
    """Add one boolean column per rule (NULL treated as no violation)."""
    return df.withColumns({f"{prefix}{r.name}": F.coalesce(r.violated, F.lit(False)) for r in rules})


def count_violations(df: DataFrame, rules: Sequence[Rule], table_name: str,
                     extra: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """One row per rule: ``table_name``, ``rule``, ``n_violations`` (zero counts included).

    All rules are counted in a single aggregation (partial counts per task, one final merge).
    ``extra`` adds already-aggregated counts (e.g. key uniqueness) as (name, scalar Column).
    """
    aggs = [F.count_if(F.coalesce(r.violated, F.lit(False))).alias(f"c{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs) if aggs else df.sparkSession.range(1).select()
    pairs = [F.struct(F.lit(r.name).alias("rule"), F.col(f"c{i}").cast("long").alias("n"))
             for i, r in enumerate(rules)]
    out = counts.select(F.explode(F.array(*pairs)).alias("p")).select(
        F.lit(table_name).alias("table_name"), F.col("p.rule").alias("rule"),
        F.col("p.n").alias("n_violations"))
    for name, value in extra:
        out = out.unionByName(df.sparkSession.range(1).select(
            F.lit(table_name).alias("table_name"), F.lit(name).alias("rule"),
            value.cast("long").alias("n_violations")))
    return out


def observe_violations(df: DataFrame, rules: Sequence[Rule], observation: Observation) -> DataFrame:
    """The same rows; an action on them also counts them (``rows``) and what breaks each rule."""
    counts = [F.count_if(F.coalesce(r.violated, F.lit(False))).alias(r.name) for r in rules]
    return df.observe(observation, F.count(F.lit(1)).alias("rows"), *counts)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Sorted array of the names of the rules a row breaks (empty when none)."""
    names = [F.when(F.coalesce(r.violated, F.lit(False)), F.lit(r.name)) for r in rules]
    return F.array_sort(F.array_compact(F.array(*names)))


def repeated_key_rows(df: DataFrame, keys: Sequence[str]) -> Column:
    """Number of rows whose key (no part NULL) is held by two or more rows, as a scalar
    subquery Column over an aggregation of ``df`` (NULL keys never repeat)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    grouped = df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return grouped.agg(F.coalesce(F.sum("_n"), F.lit(0))).scalar()
