"""Groups of near copies by ProbMinHash.

Every five-word shingle of a text is a Poisson process whose rate is the shingle's weight (how often
it occurs). Each arrival falls into one of 64 registers, and a register keeps the shingle that came
first; a shingle stops once its next arrival is later than every register's first. Two texts agree
in a register with the probability of their probability-Jaccard similarity. Bands of registers
propose pairs, and the similarity of the whole texts confirms them.

A band first compares its members with a few of them only. Where that leaves several groups, as
among pages of one template, the members are looked up again by their rarest shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.llm.leaks import word_hashes
from tessera.session import ensure_checkpoint_dir

SHINGLE, REGISTERS, BAND = 5, 64, 4
EMPTY = np.uint64(2**64 - 1)
#: Bits of a shingle under which its occurrences are counted.
SLOT_BITS = 20


def weighted_shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, text and count. A shorter text is one shingle."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    rolling = arrays.Rolling(words)
    size = np.minimum(np.diff(first), SHINGLE)
    at = np.arange(len(words))
    whole = at + size[doc] <= first[1:][doc]
    at, doc = at[whole], doc[whole]
    value = rolling.between(at, at + size[doc])
    own, place, count = np.unique(value ^ arrays.mix(doc.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return value[place], doc[place], count


def signatures(value: np.ndarray, doc: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """The winning shingle (32 bits) of every register; rows of texts without shingles are EMPTY."""
    registers = np.full(n_docs * REGISTERS, EMPTY)
    time, state = np.zeros(len(value), np.float32), value
    while len(value):
        state = arrays.mix(state + np.uint64(0x9E3779B97F4A7C15))
        chance = ((state >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-24)
        time = time - np.log(chance) / weight.astype(np.float32)
        # Positive floats sort like their bits, so one number holds the time and the shingle.
        entry = time.view(np.uint32).astype(np.uint64) << np.uint64(32) | value >> np.uint64(32)
        np.minimum.at(registers, doc * REGISTERS + (state & np.uint64(REGISTERS - 1)).astype(np.int64), entry)
        latest = (registers.reshape(-1, REGISTERS).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        more = time.view(np.uint32) < latest[doc]
        value, doc, weight, time, state = value[more], doc[more], weight[more], time[more], state[more]
    return np.where(registers == EMPTY, EMPTY, registers & np.uint64(2**32 - 1)).reshape(-1, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of registers, different from band to band."""
    bands = signature.reshape(len(signature), -1, BAND)
    key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(BAND):
        key = arrays.mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return key


def similarity(a: np.ndarray, a_count: np.ndarray, b: np.ndarray, b_count: np.ndarray) -> float:
    """Probability Jaccard of two sets of counted shingles (ascending hashes)."""
    _, mine, theirs = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if (a_count == 1).all() and (b_count == 1).all():
        return len(mine) / max(1, len(a) + len(b) - len(mine))
    x, y = a_count[mine].astype(float), b_count[theirs].astype(float)
    only_a, only_b = a_count.sum() - x.sum(), b_count.sum() - y.sum()
    # For each common shingle: one over the sum of max(x_j / x_i, y_j / y_i) over all shingles j.
    ratio, group = np.unique(x / y, return_inverse=True)
    x_sum, y_sum = np.bincount(group, x, len(ratio)), np.bincount(group, y, len(ratio))
    above = only_a + x_sum[::-1].cumsum()[::-1]
    below = only_b + y_sum.cumsum() - y_sum
    return float((1 / (above[group] / x + below[group] / y)).sum()) if len(x) else 0.0


def sliced_shingles(column: pa.Array):
    """The weighted shingles of a column's texts, a bounded slice of them at a time, and the number of texts."""
    data, offsets = arrays.text_bytes(column)
    for low, high in arrays.slices(offsets):
        yield weighted_shingles(*word_hashes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])), high - low


def ends_of(sizes: list[np.ndarray]) -> pa.Array:
    """Where the list of each text ends, from the lengths of the lists."""
    return pa.array(np.concatenate(([0], np.cumsum(np.concatenate(sizes or [np.zeros(0, int)])))), pa.int32())


def bands_of(text):
    @F.arrow_udf("array<long>")
    def bands(column: pa.Array) -> pa.Array:
        data, offsets = arrays.text_bytes(column)
        parts, sizes = [np.zeros(0, np.uint64)], []
        for low, high in arrays.slices(offsets):
            words, first = word_hashes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            keys = band_keys(signatures(*weighted_shingles(words, first), high - low))
            filled = np.diff(first) > 0
            parts.append(keys[filled].ravel())
            sizes.append(filled * keys.shape[1])
        ends = np.concatenate(([0], np.cumsum(np.concatenate(sizes or [np.zeros(0, int)]))))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).view(np.int64)))

    return bands(text)


def similarity_of(left, right):
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        known: dict[str, tuple] = {}

        def counted(text: str) -> tuple:
            if text not in known:
                if len(known) > 50:
                    known.clear()
                value, _, count = weighted_shingles(*word_hashes(*arrays.text_bytes(pa.array([text]))))
                order = np.argsort(value)
                known[text] = value[order], count[order]
            return known[text]

        return pa.array([similarity(*counted(x.as_py()), *counted(y.as_py())) for x, y in zip(a, b, strict=True)], pa.float64())

    return compare(left, right)


def slots_of(text):
    """The slot of each distinct shingle of a text."""
    @F.arrow_udf("array<int>")
    def slots(column: pa.Array) -> pa.Array:
        found, sizes = [np.zeros(0, np.int32)], []
        for (value, doc, _), n in sliced_shingles(column):
            found.append((value[np.argsort(doc, kind="stable")] >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
            sizes.append(np.bincount(doc, minlength=n))
        return pa.ListArray.from_arrays(ends_of(sizes), pa.array(np.concatenate(found)))

    return slots(text)


def rarest_first(value: np.ndarray, doc: np.ndarray, weight: np.ndarray, seen: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest shingles of each text: hash, text and ``odds``, the weight of all rarer shingles of
    the text over the weight of the others. Shingles with odds above ``most`` are left out.

    Two texts have no shingle in common before the rarest common one, so their similarity is at most
    1 / (1 + its odds in one + its odds in the other).
    """
    order = np.lexsort((value, seen[value >> np.uint64(64 - SLOT_BITS)], doc))
    value, doc, weight = value[order], doc[order], weight[order]
    before = np.cumsum(weight) - weight
    first = np.searchsorted(doc, doc)
    before = before - before[first]
    odds = before / (np.bincount(doc, weight)[doc] - before) if len(doc) else np.zeros(0)
    kept = odds <= most
    return value[kept], doc[kept], odds[kept]


def rarest_of(text, seen: np.ndarray, most: float):
    @F.arrow_udf("array<struct<shingle:long,odds:double>>")
    def rarest(column: pa.Array) -> pa.Array:
        values, chances, sizes = [np.zeros(0, np.uint64)], [np.zeros(0)], []
        for shingles, n in sliced_shingles(column):
            value, doc, odds = rarest_first(*shingles, seen, most)
            values.append(value)
            chances.append(odds)
            sizes.append(np.bincount(doc, minlength=n))
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(values).view(np.int64)), pa.array(np.concatenate(chances))], ["shingle", "odds"])
        return pa.ListArray.from_arrays(ends_of(sizes), rows)

    return rarest(text)


def confirmed(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The ``a``-``b`` pairs whose texts have at least the similarity ``least``."""
    left = texts.select(F.col("doc").alias("a"), F.col("text").alias("a_text"))
    right = texts.select(F.col("doc").alias("b"), F.col("text").alias("b_text"))
    return pairs.join(right, "b").join(left, "a").where(similarity_of("a_text", "b_text") >= least).select("a", "b")


def links_between_groups(banded: DataFrame, links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between members of a band that ``links`` leave in different groups."""
    roots = components(links).withColumnRenamed("node", "doc")
    members = banded.join(roots, "doc", "left").select("band", "doc", F.coalesce("root", "doc").alias("root"))
    bands = members.groupBy("band", "root").count().groupBy("band").agg(F.sum("count").alias("size"), F.count("*").alias("groups"), F.max_by("root", "count").alias("main"))
    # Up to three members have all been compared. Of two groups, at least one is not the main one.
    split = members.join(bands.where("size > 3 and groups > 1"), "band").groupBy("doc", "root").agg(F.max(F.col("root") != F.col("main")).alias("apart"))
    texts = texts.join(split, "doc").checkpoint()

    seen = np.zeros(1 << SLOT_BITS, np.int64)
    counts = texts.select(F.explode(slots_of("text")).alias("slot")).groupBy("slot").count().where("count > 1").toArrow()
    seen[counts["slot"].to_numpy()] = counts["count"].to_numpy()
    most = 1 / least - 1 + 1e-9
    rare = texts.select("doc", "root", "apart", F.inline(rarest_of("text", seen, most))).checkpoint()
    one = rare.where("apart").select("shingle", F.col("doc").alias("a"), F.col("root").alias("a_root"), F.col("odds").alias("a_odds"))
    other = rare.select("shingle", F.col("doc").alias("b"), F.col("root").alias("b_root"), F.col("odds").alias("b_odds"))
    # The odds of a pair add up to ``most`` at best, so one of them is at most half of it.
    near = (F.col("a_root") != F.col("b_root")) & (F.col("a_odds") + F.col("b_odds") <= most)
    pairs = one.where(F.col("a_odds") <= most / 2).join(other, "shingle").where(near).union(one.join(other.where(F.col("b_odds") <= most / 2), "shingle").where(near))
    return confirmed(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), texts, least)


def components(links: DataFrame) -> DataFrame:
    """The least node (``root``) that each linked node (``node``) reaches over ``a``-``b`` links.

    Nodes take over the least root among their neighbours and then that root's own root, until
    nothing changes. Each round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        offered = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = roots.join(offered, "node").select("node", "root", F.least("root", "near").alias("near"))
        jumps = roots.select(F.col("node").alias("near"), F.col("root").alias("far"))
        moved = nearer.join(jumps, "near", "left").select("node", F.least("near", "far").alias("root"), (F.least("near", "far") < F.col("root")).alias("moved")).checkpoint()
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.8) -> DataFrame:
    """The group of each document: ``id_column``, ``group_id`` (least id of the group) and
    ``exact_of`` (least id with the same text).

    Documents are in one group if links of similarity ``least`` or more join them. Words are
    separated by ASCII white space and compared in lower case. A text without words, null included,
    is alone. Rows without an id get null in both columns; extra columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    wordy = rows.where(F.col("doc").isNotNull() & F.regexp_like("text", F.lit(r"[^ \t-\r]")))
    # Two hashes of the text stand for it.
    same = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")]
    members = wordy.select("doc", *same)
    firsts = members.groupBy("h1", "h2").agg(F.min("doc").alias("first")).checkpoint()

    texts = wordy.join(firsts.select(F.col("first").alias("doc")).distinct(), "doc", "left_semi").repartition(partitions, "doc")
    banded = texts.select("doc", F.length("text").alias("length"), F.explode(bands_of("text")).alias("band")).checkpoint()
    # Each band compares its members with its first, last and shortest one, not with each other. Pages
    # that share no more than a template resemble the shortest one if they resemble any.
    hubs = banded.groupBy("band").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.min(F.struct("length", "doc")).alias("short")).where("low < high")
    pairs = banded.join(hubs, "band").select(F.col("doc").alias("a"), F.explode(F.array("low", "high", "short.doc")).alias("b")).where("a != b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = confirmed(pairs, texts, least).checkpoint()
    links = links.union(links_between_groups(banded, links, texts, least))

    roots = components(links)
    groups = firsts.join(roots.withColumnRenamed("node", "first"), "first", "left").select("h1", "h2", F.col("first").alias("exact_of"), F.coalesce("root", "first").alias("group_id"))
    found = rows.select("doc", *same).join(groups, ["h1", "h2"], "left")
    return found.select(F.col("doc").alias(id_column), F.when(F.col("doc").isNotNull(), F.coalesce("group_id", "doc")).alias("group_id"), F.when(F.col("doc").isNotNull(), F.coalesce("exact_of", "doc")).alias("exact_of"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the least id of each group of near copies, with its own columns.
    Rows without an id stay; of rows that share an id, all stay or go together."""
    gone = group_copies(docs, id_column, text_column).where(F.col("group_id") < F.col(id_column)).select(id_column).distinct()
    return docs.join(gone, id_column, "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return group_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
