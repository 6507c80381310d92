"""Spans of pattern matches, and running states over arrays, with built-in column functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK, NEUTRAL = "\u0001", "\u0002"
BLOCK = 128
SPANS = "array<struct<start:int,end:int,value:string>>"


def running(items: Column, state: Column, step: Callable[[Column, Column], Column], out: Callable[[Column, Column], Column], kind: str) -> Column:
    """``out(state, item)`` for every item, an array of type ``kind``, with the state before it.

    Growing an array copies it, so blocks of items grow short arrays, which are joined at the end.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.size(items) - 1, F.lit(BLOCK)), lambda i: F.slice(items, i + 1, BLOCK))

    def add_item(s: Column, x: Column) -> Column:
        return F.struct(step(s["state"], x).alias("state"), F.concat(s["found"], F.array(out(s["state"], x))).alias("found"))

    def add_block(s: Column, block: Column) -> Column:
        start = F.struct(s["state"].alias("state"), F.array().cast(kind).alias("found"))
        return F.aggregate(block, start, add_item, lambda e: F.struct(e["state"].alias("state"), F.concat(s["found"], F.array(e["found"])).alias("found")))

    start = F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("found"))
    found = F.aggregate(blocks, start, add_block, lambda s: F.flatten(s["found"]))
    return F.when(F.size(items) > 0, found).otherwise(F.array().cast(kind))


def find_matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap, with start and end in characters.

    The pattern must not depend on the character U+0001, which is read as U+0002.
    """
    # Matches are put between marks and the text is cut there, so every second piece is a match.
    pieces = F.split(F.regexp_replace(F.translate(text, MARK, NEUTRAL), pattern, f"{MARK}$0{MARK}"), MARK)
    span = lambda at, x: F.struct(at.alias("start"), (at + F.length(x)).alias("end"), x.alias("value"))
    spans = running(pieces, F.lit(0), lambda at, x: at + F.length(x), span, SPANS)
    return F.when(F.size(pieces) > 1, F.filter(spans, lambda x, i: i % 2 == 1)).otherwise(F.array().cast(SPANS))
