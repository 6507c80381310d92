"""Removal of long byte strings that an earlier document already holds.

A sparse suffix array lists the suffixes that begin at anchors of the text; here each entry is the
fingerprint of the stretch of windows around its anchor, and the order is that of the fingerprints.
Each pack of documents is a batch with its own sorted array. For a range of fingerprints, one task
folds the batches into an index of a logarithmic number of levels: a new array enters as the lowest
level, and levels of about equal size are merged. Then every batch is scanned against the levels.

Where a whole stretch occurs in an earlier document, it is settled. Where only the anchor does, a
repeat begins or ends inside the stretch, and its windows are looked up one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import repeats
from tessera.llm.repeats import Pack

STRETCH, ANCHOR, WINDOW = 0, 1, 2
#: Anchors travel with 40 of their 64 bits. Two that agree by chance only cause more windows to be looked up.
ANCHOR_BITS = np.uint64(2**64 - 2**24)


class LevelIndex:
    """Sorted levels of (key, least owner); sizes fall at least by half from level to level."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, owners: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(keys):
            keys, owners = merge(*self.levels.pop(), keys, owners)
        self.levels.append((keys, owners))

    def least(self, keys: np.ndarray) -> np.ndarray:
        """The least owner of each key in any level."""
        best = np.full(len(keys), np.iinfo(np.uint64).max, np.uint64)
        for own, owners in self.levels:
            place = np.minimum(np.searchsorted(own, keys), len(own) - 1)
            hit = own[place] == keys
            best[hit] = np.minimum(best[hit], owners[place[hit]])
        return best


def merge(a: np.ndarray, a_owner: np.ndarray, b: np.ndarray, b_owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, owners = np.concatenate((a, b)), np.concatenate((a_owner, b_owner))
    order = np.argsort(keys, kind="stable")  # two sorted runs: one linear merge
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.minimum.reduceat(owners, first)


def decide(kind: int, keys: list[np.ndarray], extra: list[np.ndarray]) -> list[np.ndarray]:
    """Stretches and windows: is there an earlier owner? Anchors: do their stretches differ?"""
    if kind == ANCHOR:
        return differing(keys, extra)
    index = LevelIndex()
    for own, owners in zip(keys, extra, strict=True):
        index.add(own, owners)
    return [index.least(own) < owners for own, owners in zip(keys, extra, strict=True)]


def differing(keys: list[np.ndarray], contexts: list[np.ndarray]) -> list[np.ndarray]:
    every, context = np.concatenate(keys), np.concatenate(contexts)
    order = np.argsort(every, kind="stable")
    ranked, context = every[order], context[order]
    group = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    differ = np.minimum.reduceat(context, group) != np.maximum.reduceat(context, group)
    bits = np.zeros(len(every), bool)
    bits[order] = np.repeat(differ, np.diff(np.append(group, len(every))))
    return np.split(bits, np.cumsum([len(x) for x in keys])[:-1])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50, anchor: int = 20, pack_bytes: int = repeats.PACK_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document
    with a smaller id.

    Returns one row per input row: ``id_column``, ``n_bytes``, ``kept`` (binary, the remaining
    bytes; a cut may fall inside a character) and ``removed`` (maximal runs, start and end in
    bytes). Matches never cross documents and are judged on the input. A null text counts as
    empty; a row without an id ranks after all others; rows with equal ids don't remove each
    other's text. Other columns are left out. An empty table gives an empty result.
    """
    if not 1 < anchor < length:
        raise ValueError("anchor must lie between 1 and length")
    packed = repeats.deal(docs, id_column, text_column, pack_bytes)
    buckets = packed.buckets

    def read(table: pa.Table):
        pack = Pack.of(table, words=False)
        runs = repeats.find_runs(pack, length, anchor)
        stretches = repeats.first_of(runs.context, pack.ids[runs.doc])
        return pack, runs, stretches, anchor_keys(runs)

    def ask(table: pa.Table) -> pa.Table:
        _, _, (keys, owners, _), (names, contexts, _) = read(table)
        number = table["pack"][0].as_py()
        return repeats.rows_table([*repeats.questions(STRETCH, number, keys, owners, buckets), *repeats.questions(ANCHOR, number, names, contexts, buckets)], repeats.QUESTION_ARROW)

    def settle(table: pa.Table, replies: pa.Table):
        """Positions of settled windows; positions, keys and owners of those still to look up."""
        pack, runs, (keys, owners, place), (names, _, name_place) = read(table)
        earlier = repeats.answers(replies, STRETCH, keys, buckets)
        # In the pack itself, only the first owner of a stretch is asked about.
        whole = earlier[place] | (owners[place] < pack.ids[runs.doc].astype(np.uint64))
        open_runs = ~whole & repeats.answers(replies, ANCHOR, names, buckets)[name_place]
        position, hashes = repeats.window_hashes(pack, runs, open_runs, length)
        doc = np.repeat(pack.ids[runs.doc[open_runs]], (runs.last - runs.start + 1)[open_runs])
        return pack, repeats.expand(runs.start[whole], runs.last[whole] + 1), position, doc, repeats.first_of(hashes, doc)

    def ask_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        *_, (keys, owners, _) = settle(table, replies)
        return repeats.rows_table(list(repeats.questions(WINDOW, table["pack"][0].as_py(), keys, owners, buckets)), repeats.QUESTION_ARROW)

    def finish(table: pa.Table, replies: pa.Table) -> pa.Table:
        pack, settled, position, doc, (keys, owners, place) = settle(table, replies)
        earlier = repeats.answers(replies, WINDOW, keys, buckets)[place] | (owners[place] < doc.astype(np.uint64))
        gone = repeats.covered(len(pack.units), np.concatenate((settled, position[earlier])), length)
        return repeats.keep_rest(pack, gone)

    replies = repeats.collect_answers(packed.ask(ask), decide)
    windows = repeats.collect_answers(packed.ask_again(replies, ask_windows), decide)
    kept = packed.ask_again(replies.unionByName(windows), finish, repeats.KEPT)
    return kept.select(F.nullif("doc", F.lit(repeats.LAST)).alias(id_column), F.col("n_units").alias("n_bytes"), "kept", "removed")


def anchor_keys(runs: repeats.Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor once with the check value of one of its stretches, and once more with another
    one if the pack holds a different stretch; and each run's place among them."""
    check = runs.context >> np.uint64(32)
    name = runs.name & ANCHOR_BITS
    order = np.argsort(name, kind="stable")
    name, check = name[order], check[order]
    group = np.flatnonzero(np.concatenate(([True], name[1:] != name[:-1]))[:len(name)])
    if not len(group):
        return name, check, np.zeros(0, np.int64)
    least, most = np.minimum.reduceat(check, group), np.maximum.reduceat(check, group)
    copies = 1 + (least != most)
    keys = np.repeat(name[group], copies)
    values = np.repeat(least, copies)
    at = np.cumsum(copies) - copies
    values[at + copies - 1] = most
    place = np.zeros(len(order), np.int64)
    place[order] = np.repeat(at, np.diff(np.append(group, len(name))))
    return keys, values, place


def removed_repeats(spark, data_dir: str) -> DataFrame:
    """Digest of what is left of each document after removing strings of 50 bytes seen earlier."""
    out = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
