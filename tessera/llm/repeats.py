"""Passages that occur in an earlier document: the exchange shared by the substring operators.

Documents are dealt by a hash of their id into packs of a few megabytes. Every window of
``window`` consecutive units (bytes or words) is named after the least hash among the short
anchors it holds, so equal windows always carry the same name, and neighbouring windows with one
name form a run. Packs exchange sorted keys of runs or windows with key ranges ("buckets"), each
of which answers one bit per key. A pack sends every key once, however often it holds it, so a
passage that a third of all documents share adds one entry per pack, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays

PACK_BYTES = 4 << 20
#: Packs whose keys one bucket holds on average.
PACKS_A_BUCKET = 3
LAST = 2**63 - 1

QUESTION = "kind int, pack long, bucket long, keys binary, extra binary"
ANSWER = "kind int, pack long, bucket long, found binary"


@dataclass
class Runs:
    """Runs of windows with one name, in text order; positions count units of the pack."""

    start: np.ndarray
    last: np.ndarray
    name: np.ndarray
    context: np.ndarray
    doc: np.ndarray


@dataclass
class Pack:
    """The documents of a pack in ascending id order, cut into units."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    units: np.ndarray
    first: np.ndarray
    start: np.ndarray | None = None
    end: np.ndarray | None = None

    @classmethod
    def of(cls, table: pa.Table, words: bool) -> Pack:
        table = table.sort_by("doc")
        data, offsets = arrays.text_bytes(table["text"])
        ids = table["doc"].to_numpy()
        if not words:
            return cls(ids, data, offsets, data, offsets)
        starts, ends, units, first = [], [], [], [np.zeros(1, np.int64)]
        for low, high in arrays.slices(offsets):
            own = offsets[low:high + 1] - offsets[low]
            part = data[offsets[low]:offsets[high]]
            start, end, count = arrays.split_words(part, own)
            units.append(arrays.Rolling(arrays.BYTE_VALUES[part]).between(start, end))
            starts.append(start + offsets[low])
            ends.append(end + offsets[low])
            first.append(count[1:] + first[-1][-1])
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return cls(ids, data, offsets, join(units, np.uint64), np.concatenate(first), join(starts, np.int64), join(ends, np.int64))

    def parts(self, size: int):
        """Slices of the pack as (first unit, hashes over the units, document of each unit)."""
        for low, high in arrays.slices(self.first, size):
            at, to = self.first[low], self.first[high]
            units = self.units[at:to]
            yield at, arrays.Rolling(arrays.BYTE_VALUES[units] if units.dtype == np.uint8 else units), np.repeat(np.arange(low, high, dtype=np.int32), np.diff(self.first[low:high + 1]))


def find_runs(pack: Pack, window: int, anchor: int) -> Runs:
    found = []
    for at, rolling, doc in pack.parts(arrays.SLICE_BYTES):
        if len(doc) < window:
            continue
        name = arrays.sliding_min(rolling.windows(anchor), window - anchor + 1)
        inside = doc[:len(name)] == doc[window - 1:]
        cut = np.ones(len(name) + 1, bool)
        cut[1:-1] = (name[1:] != name[:-1]) | (inside[1:] != inside[:-1])
        edge = np.flatnonzero(cut)
        start, last = edge[:-1], edge[1:] - 1
        keep = inside[start]
        start, last = start[keep], last[keep]
        # Minima crowd at the low end of the range; mixing spreads them evenly over the buckets.
        found.append((start + at, last + at, arrays.mix(name[start]), rolling.between(start, last + window), doc[start]))
    if not found:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    return Runs(*(np.concatenate(x) for x in zip(*found, strict=True)))


def window_hashes(pack: Pack, runs: Runs, chosen: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every window in the chosen runs."""
    start, last = runs.start[chosen], runs.last[chosen]
    position = expand(start, last + 1)
    hashes = np.zeros(len(position), np.uint64)
    for at, rolling, doc in pack.parts(arrays.SLICE_BYTES):
        low, high = np.searchsorted(position, (at, at + len(doc)))
        own = position[low:high] - at
        hashes[low:high] = rolling.between(own, own + window)
    return position, hashes


def expand(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of the half-open ranges, in order."""
    size = end - start
    jump = np.repeat(start - np.concatenate(([0], np.cumsum(size)[:-1])), size) if len(size) else np.zeros(0, np.int64)
    return jump + np.arange(len(jump))


def covered(n_units: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which units lie in one of the windows."""
    steps = np.zeros(n_units + 1, np.int32)
    np.add.at(steps, starts, 1) if len(starts) < 1000 else steps.__setitem__(slice(None), np.bincount(starts, minlength=n_units + 1))
    total = np.cumsum(steps[:-1])
    total[window:] -= total[:-window].copy()
    return total > 0


# Keys on their way to the buckets and answers on their way back


def bounds(buckets: int) -> np.ndarray:
    return np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)


def questions(kind: int, pack: int, keys: np.ndarray, extra: np.ndarray, buckets: int) -> Iterable[dict]:
    """One row for each bucket that owns some of the ascending keys."""
    cut = np.concatenate(([0], np.searchsorted(keys, bounds(buckets)), [len(keys)]))
    for bucket in np.flatnonzero(np.diff(cut)):
        low, high = cut[bucket], cut[bucket + 1]
        yield {"kind": kind, "pack": pack, "bucket": int(bucket), "keys": arrays.pack_sorted(keys[low:high]), "extra": arrays.pack_numbers(extra[low:high])}


def answers(table: pa.Table, kind: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bit that came back for each of the keys sent before."""
    cut = np.concatenate(([0], np.searchsorted(keys, bounds(buckets)), [len(keys)]))
    found = np.zeros(len(keys), bool)
    for row in table.to_pylist():
        if row["kind"] == kind:
            low, high = cut[row["bucket"]], cut[row["bucket"] + 1]
            found[low:high] = np.unpackbits(np.frombuffer(row["found"], np.uint8), count=high - low)
    return found


def answer_with(decide: Callable[[int, list[np.ndarray], list[np.ndarray]], list[np.ndarray]]):
    """A bucket's task: decide(kind, keys of each pack, extras of each pack) gives the bits of each pack."""

    def task(table: pa.Table) -> pa.Table:
        rows = table.sort_by("pack").to_pylist()
        found = decide(rows[0]["kind"], [arrays.unpack_sorted(r["keys"]) for r in rows], [arrays.unpack_numbers(r["extra"]) for r in rows])
        return rows_table([{k: r[k] for k in ("kind", "pack", "bucket")} | {"found": np.packbits(bits).tobytes()} for r, bits in zip(rows, found, strict=True) if bits.any()], ANSWER_ARROW)

    return task


QUESTION_ARROW = pa.schema([("kind", pa.int32()), ("pack", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("extra", pa.binary())])
ANSWER_ARROW = pa.schema([("kind", pa.int32()), ("pack", pa.int64()), ("bucket", pa.int64()), ("found", pa.binary())])


def rows_table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=schema)


def least_owner(keys: list[np.ndarray], owners: list[np.ndarray]) -> list[np.ndarray]:
    """For each key of each pack: does a smaller document own the same key?"""
    every, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(every, kind="stable")
    ranked = every[order]
    group = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    least = np.minimum.reduceat(owner[order], group)
    beaten = np.zeros(len(every), bool)
    beaten[order] = np.repeat(least, np.diff(np.append(group, len(every)))) < owner[order]
    return np.split(beaten, np.cumsum([len(x) for x in keys])[:-1])


def first_of(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the owner that comes first in the pack, and each input's place among them."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    place = np.zeros(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], owners[order[new]].astype(np.uint64), place


# The dealing of documents into packs


@dataclass
class Packed:
    """Documents dealt into packs. Every use in one query reads the same shuffled texts."""

    docs: DataFrame
    buckets: int
    total_bytes: int

    def ask(self, task: Callable[[pa.Table], pa.Table]) -> DataFrame:
        return self.docs.groupBy("pack").applyInArrow(task, QUESTION)

    def ask_again(self, replies: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str = QUESTION) -> DataFrame:
        return self.docs.groupBy("pack").cogroup(replies.groupBy("pack")).applyInArrow(task, schema)


def deal(docs: DataFrame, id_column: str, text_column: str, pack_bytes: int = PACK_BYTES) -> Packed:
    """A row without an id ranks after all others."""
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    packs = total // pack_bytes + 1
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("doc"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    # Rows that share an id (or lack one) are spread by their text.
    rows = rows.withColumn("pack", F.pmod(F.xxhash64("doc", "text"), F.lit(packs)))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Packed(rows.repartition(partitions, "pack"), max(1, packs // PACKS_A_BUCKET), total)


def collect_answers(asked: DataFrame, decide) -> DataFrame:
    return asked.groupBy("kind", "bucket").applyInArrow(answer_with(decide), ANSWER)


KEPT = "doc long, n_units long, kept binary, removed array<struct<start:long,end:long>>"
KEPT_ARROW = pa.schema([("doc", pa.int64()), ("n_units", pa.int64()), ("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def keep_rest(pack: Pack, gone: np.ndarray) -> pa.Table:
    """What is left of each document, and the maximal removed runs in units of the document."""
    rows = []
    for i, doc in enumerate(pack.ids):
        low, high = pack.first[i], pack.first[i + 1]
        own = gone[low:high]
        step = np.flatnonzero(np.diff(np.concatenate(([0], own.view(np.int8), [0]))))
        spans = [{"start": int(a), "end": int(b)} for a, b in zip(step[::2], step[1::2], strict=True)]
        if pack.start is None:
            part = pack.data[low:high]
            kept = part[~own].tobytes() if spans else part.tobytes()
        else:
            text = pack.data[pack.offsets[i]:pack.offsets[i + 1]].tobytes()
            text = text.translate(TO_SPACE).split()
            kept = b" ".join(word for word, out in zip(text, own.tolist(), strict=True) if not out) if spans else b" ".join(text)
        rows.append({"doc": int(doc), "n_units": int(high - low), "kept": kept, "removed": spans})
    return rows_table(rows, KEPT_ARROW)


#: bytes.split() cuts at exactly the bytes that end a word here.
TO_SPACE = bytes(32 if arrays.IS_SPACE[b] else b for b in range(256))
