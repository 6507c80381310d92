"""Phrases whose words occur together more often than the words alone would suggest.

The score of a phrase compares its count with those of the parts on either side of its weakest cut.
An extension can't occur more often than the phrase it extends, so counts of pairs bound the scores
of all phrases of three words that hold them. The search grows the most promising pairs first and
lowers its limit until no phrase outside can still reach a language's list.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import BYTE_VALUES, Rolling, mix, slices, text_bytes
from tessera.session import shared_dir

SCALE = 1_000_000
#: The sieve has a fixed size, whatever it holds. A full one lets more phrases through to be counted.
SIEVE_SLOTS = 1 << 19
WORD, BLANK, BREAK = 0, 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = BLANK
KIND[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: What a pair allows: phrases that begin or end with it, or any that hold it.
BEGINS, ENDS, HOLDS = (np.uint64(0x9E3779B97F4A7C15 * k % 2**64) for k in (1, 3, 5))


class Words:
    """The words of some texts: ``ids`` tells equal words of one language, ``hashes`` nearly does."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: pa.Array):
        data, offsets = LOWER[data], offsets - offsets[0]
        kind = KIND[data]
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = kind == WORD
        inner = np.zeros(len(data) + 1, bool)
        inner[offsets] = True
        start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | inner[:-1]))
        end = np.flatnonzero(solid[1:-1] & (~solid[2:] | inner[1:])) + 1
        text = np.searchsorted(offsets, start, "right") - 1
        self.piece = np.cumsum(kind == BREAK)[start] + text
        places = np.concatenate(([0], np.cumsum(end - start)))
        words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(places), pa.py_buffer(data[solid[1:-1]])).dictionary_encode()
        code = pc.dictionary_encode(langs)
        both = code.indices.to_numpy()[text].astype(np.int64) * (len(words.dictionary) + 1) + words.indices.to_numpy()
        known, self.ids = np.unique(both, return_inverse=True)
        lang, word = np.divmod(known, len(words.dictionary) + 1)
        self.langs, self.words = code.dictionary.take(pa.array(lang)), words.dictionary.take(pa.array(word))
        salt = np.array([hash_text(x) for x in code.dictionary.to_pylist()], np.uint64)
        self.hashes = mix(Rolling(BYTE_VALUES[data]).between(start, end) + salt[code.indices.to_numpy()[text]]) if len(start) else np.zeros(0, np.uint64)

    def together(self, size: int) -> np.ndarray:
        """Where ``size`` words of one piece follow each other."""
        n = max(0, len(self.piece) - size + 1)
        return self.piece[:n] == self.piece[size - 1:]

    def pairs(self) -> np.ndarray:
        return mix(self.hashes[:-1] * np.uint64(3) + self.hashes[1:])


def hash_text(text: str) -> int:
    data = BYTE_VALUES[np.frombuffer(text.encode(), np.uint8)]
    return int(Rolling(data).between(np.array([0]), np.array([len(data)]))[0])


def read_words(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for low, high in slices(offsets):
            yield Words(data[offsets[low]:offsets[high]], offsets[low:high + 1], batch["lang"].slice(low, high - low))


def count_phrases(docs: DataFrame, size: int, sieve=None) -> DataFrame:
    """``lang``, ``phrase`` and its count ``n``, for phrases of ``size`` words that the sieve allows.

    Each task adds up the phrases of a slice of its texts before they are exchanged.
    """

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in read_words(batches):
            at = w.together(size)
            if size == 2:
                frequent = allowed(sieve.value, w.hashes)
                at &= frequent[:-1] & frequent[1:]
            elif size == 3 and len(at):
                pairs = w.pairs()
                begins, ends, holds = (allowed(sieve.value, pairs ^ role) for role in (BEGINS, ENDS, HOLDS))
                at &= begins[:-1] & ends[1:] | holds[:-1] | holds[1:]
            at = np.flatnonzero(at)
            known = w.ids[at]
            for k in range(1, size):
                # Number the phrases so far, then join them with the next word.
                known = np.unique(known, return_inverse=True)[1] * len(w.words) + w.ids[at + k]
            _, one, n = np.unique(known, return_index=True, return_counts=True)
            parts = [w.words.take(pa.array(w.ids[at[one] + k])) for k in range(size)]
            phrase = parts[0] if size == 1 else pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
            lang = w.langs.take(pa.array(w.ids[at[one]]))
            yield pa.RecordBatch.from_arrays([lang.cast(pa.string()), phrase.cast(pa.string()), pa.array(n)], ["lang", "phrase", "n"])

    return docs.mapInArrow(partial, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def allowed(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the sieve may hold each hash; it never misses one that it holds."""
    return bits[(hashes >> np.uint64(6)) % np.uint64(SIEVE_SLOTS)] >> (hashes & np.uint64(63)) & np.uint64(1) == 1


def make_sieve(phrases: DataFrame):
    """Broadcast bits for the rows of ``lang``, ``phrase`` (one or two words) and ``role``."""

    def bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["phrase"])
            w = Words(data, offsets, batch["lang"])
            hashes = w.hashes
            if len(hashes) > len(batch):  # two words each
                hashes = w.pairs()[::2]
            hashes = hashes ^ batch["role"].to_numpy().view(np.uint64)
            slots, place = np.unique((hashes >> np.uint64(6)) % np.uint64(SIEVE_SLOTS), return_inverse=True)
            out = np.zeros(len(slots), np.uint64)
            np.bitwise_or.at(out, place, np.uint64(1) << (hashes & np.uint64(63)))
            yield pa.RecordBatch.from_arrays([pa.array(slots.view(np.int64)), pa.array(out.view(np.int64))], ["slot", "bits"])

    # At most SIEVE_SLOTS rows of two numbers.
    rows = phrases.mapInArrow(bits, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    sieve = np.zeros(SIEVE_SLOTS, np.uint64)
    sieve[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(sieve)


def ratio(a: str, left: str, right: str) -> Column:
    """floor(SCALE * a * a / (left * right)), exact for counts of up to 15 digits."""
    return F.expr(f"cast(cast({a} as decimal(16,0)) * {a} * {SCALE} div (cast({left} as decimal(16,0)) * {right}) as long)")


def score_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Score pairs of words and bound the scores of longer phrases that begin or end with them."""
    part = lambda name, n: words.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    pairs = pairs.select("lang", "phrase", F.substring_index("phrase", " ", 1).alias("first"), F.substring_index("phrase", " ", -1).alias("last"), F.col("n").alias("a"))
    pairs = pairs.join(part("first", "l"), ["lang", "first"]).join(part("last", "r"), ["lang", "last"])
    return pairs.select("lang", "phrase", "a", "l", "r", ratio("a", "l", "r").alias("score"), F.expr(f"a * {SCALE} div l").alias("begins"), F.expr(f"a * {SCALE} div r").alias("ends"))


def score_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score phrases of three words at the cut where they hold together least."""
    head = pairs.select("lang", F.col("phrase").alias("head"), F.col("l").alias("n_first"), F.col("a").alias("n_head"))
    tail = pairs.select("lang", F.col("phrase").alias("tail"), F.col("r").alias("n_last"), F.col("a").alias("n_tail"))
    triples = triples.select("lang", "phrase", F.substring_index("phrase", " ", 2).alias("head"), F.substring_index("phrase", " ", -2).alias("tail"), F.col("n").alias("a"))
    cuts = F.array_sort(F.array(
        F.struct(ratio("a", "n_first", "n_tail").alias("score"), F.lit(1).alias("k"), F.col("n_first").alias("l"), F.col("n_tail").alias("r")),
        F.struct(ratio("a", "n_head", "n_last").alias("score"), F.lit(2).alias("k"), F.col("n_head").alias("l"), F.col("n_last").alias("r"))))
    found = triples.join(head, ["lang", "head"]).join(tail, ["lang", "tail"]).withColumn("cut", cuts[0])
    return found.select("lang", "phrase", "head", "tail", "a", "cut.l", "cut.r", "cut.score")


def score_limits(pairs: DataFrame, wanted: int) -> DataFrame:
    """For each language, a score that about ``wanted`` pairs reach, or 0 if it has fewer."""
    levels = pairs.groupBy("lang", F.floor(F.log1p("score") * 40).alias("level")).agg(F.count("*").alias("n"), F.min("score").alias("least"))
    so_far = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("level")))
    return levels.withColumn("so_far", so_far).groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("so_far") >= wanted, F.col("least"))), F.lit(0)).alias("limit"))


def without_parts(pairs: DataFrame, triples: DataFrame, share: int) -> DataFrame:
    """Leave out pairs that occur inside one longer phrase in ``share`` percent of all cases."""
    part = lambda name: triples.select("lang", F.col(name).alias("phrase"), "a")
    longer = part("head").unionByName(part("tail")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return pairs.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))


def first_ranks(rows: DataFrame, count: int) -> DataFrame:
    """The first ``count`` phrases of each language. Hashed parts of a language are cut to ``count``
    first, so that no task sorts all of it."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    kept = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= count)
    return kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= count)


def mine_phrases(docs: DataFrame, count: int = 2000, least: int = 10, share: int = 50, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``count`` best phrases of two or three words of each language.

    Words are lower-cased (A-Z only); punctuation and line ends part phrases. Only phrases that occur
    ``least`` times count, and pairs found mostly inside one longer phrase are left out. Returns
    ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, the number
    ``n`` of words in the language, and ``score``. Equal scores go by count, then by phrase.

    Rows without a language count as ``und``; null and empty texts hold no words; repeated rows count
    each time. A language without frequent phrases, and an empty table, give no rows.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/phrases-{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    words = stored(count_phrases(texts, 1), "words")
    frequent = words.where(F.col("n") >= least)
    sieve = make_sieve(frequent.select("lang", "phrase", F.lit(0).cast("long").alias("role")))
    pairs = stored(score_pairs(count_phrases(texts, 2, sieve).where(F.col("n") >= least), frequent), "pairs")

    found, unsettled, wanted = [], pairs, 2 * count
    while not unsettled.isEmpty():
        name = f"{wanted}"
        limits = stored(score_limits(unsettled, wanted), f"limits-{name}")
        likely = unsettled.join(limits, "lang")
        roles = [F.when(F.col(c) >= F.col("limit"), F.lit(int(role.view(np.int64)))) for c, role in (("begins", BEGINS), ("ends", ENDS), ("score", HOLDS))]
        sieve = make_sieve(likely.select("lang", "phrase", F.explode(F.array_compact(F.array(*roles))).alias("role")))
        triples = stored(score_triples(count_phrases(texts, 3, sieve).where(F.col("n") >= least), pairs), f"triples-{name}")
        columns = ["lang", "phrase", "a", "l", "r", "score"]
        both = without_parts(unsettled, triples, share).select(columns).unionByName(triples.select(columns))
        best = stored(both.join(limits, "lang").where(F.col("score") >= F.col("limit")), f"best-{name}")
        settled = limits.join(best.groupBy("lang").agg(F.count("*").alias("size")), "lang", "left").where((F.col("limit") == 0) | (F.col("size") >= count)).select("lang")
        found.append(best.join(settled, "lang", "left_semi").drop("limit"))
        unsettled, wanted = unsettled.join(settled, "lang", "left_anti"), wanted * 4
    if not found:
        found = [pairs.select("lang", "phrase", "a", "l", "r", "score")]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return first_ranks(rows, count).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    found = mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("rank", F.col("rank").cast("long"))
