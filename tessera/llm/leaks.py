"""Benchmark items that occur in documents.

The five-word shingles that a document has in common with an item tell how much of the item it can
hold at most. Where that is enough, each of them marks where a window of the item's size would lie.
The share of the item's shingles, weighted by their count, that the window holds then decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.llm.repeats import expand

SHINGLE = 5
#: Items that travel with one pass over the documents.
ITEMS_A_PASS = 20_000
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each lower-cased word, and the number of words before each text."""
    start, end, first = arrays.split_words(data, offsets)
    return arrays.Rolling(arrays.BYTE_VALUES[LOWER[data]]).between(start, end), first


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    return arrays.Rolling(words).windows(min(size, max(1, len(words)))) if len(words) else words


@dataclass
class Items:
    ids: list[int]
    words: list[np.ndarray]

    def __post_init__(self):
        self.size = np.array([len(w) for w in self.words])
        self.shingles = [np.unique(shingles(w), return_counts=True) for w in self.words]
        self.total = np.array([counts.sum() for _, counts in self.shingles])
        # The items of each shingle, side by side, with its count in them.
        keys = np.concatenate([keys for keys, _ in self.shingles])
        order = np.argsort(keys, kind="stable")
        self.item = np.repeat(np.arange(len(self.words)), [len(keys) for keys, _ in self.shingles])[order]
        self.count = np.concatenate([counts for _, counts in self.shingles])[order]
        self.known, first = np.unique(keys[order], return_index=True)
        self.first = np.append(first, len(keys))
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.known >> np.uint64(44)] = True

    def find(self, words: np.ndarray, least: float) -> list[dict]:
        """Items in one document with their best window; positions count words."""
        places, numbers = [np.zeros(0, int)], [np.zeros(0, int)]
        for size in {SHINGLE, *self.size[self.size < SHINGLE].tolist()}:
            if len(words) < size:
                continue
            own = arrays.Rolling(words).windows(size)
            maybe = np.flatnonzero(self.filter[own >> np.uint64(44)])
            if len(maybe):
                number = np.minimum(np.searchsorted(self.known, own[maybe]), len(self.known) - 1)
                known = self.known[number] == own[maybe]
                places.append(maybe[known])
                numbers.append(number[known])
        at, number = np.concatenate(places), np.concatenate(numbers)
        if not len(at):
            return []
        common = np.unique(number)
        rows = expand(self.first[common], self.first[common + 1])
        held = np.bincount(self.item[rows], self.count[rows], len(self.ids))
        best = [self.best_window(i, words, at, self.known[number]) for i in np.flatnonzero((held > 0) & (held / self.total >= least)).tolist()]
        return [found for found in best if found["similarity"] >= least]

    def best_window(self, item: int, words: np.ndarray, at: np.ndarray, value: np.ndarray) -> dict:
        """The first of the best windows that put a shingle of the document where the item has it."""
        own = shingles(self.words[item])
        order = np.argsort(own, kind="stable")
        low, high = (np.searchsorted(own[order], value, side) for side in ("left", "right"))
        found = high > low
        place = order[expand(low[found], high[found])]
        starts = np.unique(np.maximum(0, np.repeat(at[found], (high - low)[found]) - place))
        best = {"similarity": 0.0}
        for start in starts.tolist():
            end = min(len(words), start + int(self.size[item]))
            share = self.share(item, words[start:end])
            if share > best["similarity"]:
                best = {"item_id": self.ids[item], "start": start, "end": end, "similarity": share}
            if share == 1:
                break
        return best

    def share(self, item: int, window: np.ndarray) -> float:
        keys, counts = self.shingles[item]
        own, own_counts = np.unique(shingles(window, min(SHINGLE, int(self.size[item]))), return_counts=True)
        _, mine, theirs = np.intersect1d(keys, own, assume_unique=True, return_indices=True)
        return float(np.minimum(counts[mine], own_counts[theirs]).sum() / counts.sum())


LEAKS = "array<struct<item_id:long,start:long,end:long,similarity:double>>"
LEAKS_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("similarity", pa.float64())]))


def leaks_in(text: Column, ids: list[int], texts: list[str], least: float) -> Column:
    made: list[Items] = []

    @F.arrow_udf(LEAKS)
    def search(column: pa.Array) -> pa.Array:
        if not made:
            data, offsets = arrays.text_bytes(pa.array(texts, pa.string()))
            words, first = word_hashes(data, offsets)
            made.append(Items(ids, np.split(words, first[1:-1])))
        data, offsets = arrays.text_bytes(column)
        found = []
        for low, high in arrays.slices(offsets):
            words, first = word_hashes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            found += [made[0].find(words[a:b], least) for a, b in zip(first, first[1:])]
        return pa.array(found, LEAKS_ARROW)

    # Spark may run a deterministic function once more to filter before it uses the result.
    return search.asNondeterministic()(text)


def find_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id", item_text: str = "text", least: float = 0.8, into: str = "leaks", items_a_pass: int = ITEMS_A_PASS) -> DataFrame:
    """Add ``into``: the items of which a text holds at least the share ``least``, each with the
    best window (``start`` and ``end`` in words) and its ``similarity``.

    Words are separated by ASCII white space and compared in lower case. An item of fewer than five
    words is one shingle. Items without words or id are ignored; a null or empty text has no leaks.
    A column named ``into`` is replaced; all other columns and all rows stay. The items travel
    with the job, at most ``items_a_pass`` in each of as many passes as they need.
    """
    items = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).dropna().where(r"text rlike '[^ \\t-\\r]'")
    out = docs.withColumn(into, F.array().cast(LEAKS))
    batch: list = []
    for row in items.orderBy("id", "text").toLocalIterator():
        batch.append(row)
        if len(batch) == items_a_pass:
            out, batch = add_pass(out, batch, text_column, into, least), []
    return add_pass(out, batch, text_column, into, least) if batch else out


def add_pass(docs: DataFrame, batch: list, text_column: str, into: str, least: float) -> DataFrame:
    found = leaks_in(F.col(text_column), [r.id for r in batch], [r.text for r in batch], least)
    return docs.withColumn(into, F.concat(into, found))


def drop_leaked(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """Keep the documents that hold no item, with their own columns."""
    found = find_leaks(docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")), items)
    return found.where(F.size("leaks") == 0).select("row.*")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, with the place and the similarity."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id", F.inline("leaks"))
