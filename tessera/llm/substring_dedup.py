"""Removal of word passages that an earlier document already holds, with a count-min prefilter.

First pass: every pack of documents sketches the names of its word windows (see
``tessera.llm.repeats``) in two rows of counters; the sketches are merged by adding counters, range
by range, so that no machine holds the whole sketch. A merged counter is never below the true
count, so a passage that occurs twice is never missed. Second pass: only windows whose name is
estimated to repeat are grouped exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays, repeats
from tessera.llm.repeats import Pack

WINDOW = 9
#: Bytes of text for each counter of a sketch row: about five counters for each name.
BYTES_A_COUNTER = 32


def counters(names: np.ndarray, row: int, width: int) -> np.ndarray:
    """The counter of each name in a row of the sketch, spread over the range of 64-bit keys."""
    spread = np.uint64(2**64 // width)
    return arrays.mix(names + np.uint64(row + 1) * np.uint64(0x9E3779B97F4A7C15)) // spread * spread


def decide(kind: int, keys: list[np.ndarray], extra: list[np.ndarray]) -> list[np.ndarray]:
    if kind == WINDOW:
        return repeats.least_owner(keys, extra)
    places, merged = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(merged, np.concatenate(extra).astype(np.float64), len(places))
    return np.split(total[merged] > 1, np.cumsum([len(x) for x in keys])[:-1])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50, anchor: int = 8, rows: int = 2, pack_bytes: int = repeats.PACK_BYTES) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts in a document
    with a smaller id.

    Words are separated by ASCII white space and compared unchanged. Returns one row per input
    row: ``id_column``, ``n_words``, ``kept`` (binary UTF-8, remaining words joined by a space) and
    ``removed`` (maximal runs, start and end in words). A null text has no words; a row without an
    id ranks after all others; rows with equal ids don't remove each other's text. Other columns
    are left out. An empty table gives an empty result.
    """
    if not 1 < anchor < length:
        raise ValueError("anchor must lie between 1 and length")
    packed = repeats.deal(docs, id_column, text_column, pack_bytes)
    buckets, width = packed.buckets, packed.total_bytes // BYTES_A_COUNTER + 1024

    def read(table: pa.Table):
        pack = Pack.of(table, words=True)
        return pack, repeats.find_runs(pack, length, anchor)

    def sketch(table: pa.Table) -> pa.Table:
        _, runs = read(table)
        asked = []
        for row in range(rows):
            places, counts = np.unique(counters(runs.name, row, width), return_counts=True)
            asked += repeats.questions(row, table["pack"][0].as_py(), places, counts.astype(np.uint64), buckets)
        return repeats.rows_table(asked, repeats.QUESTION_ARROW)

    def candidates(table: pa.Table, replies: pa.Table):
        pack, runs = read(table)
        chosen = np.ones(len(runs.name), bool)
        for row in range(rows):
            places, place = np.unique(counters(runs.name, row, width), return_inverse=True)
            chosen &= repeats.answers(replies, row, places, buckets)[place]
        position, hashes = repeats.window_hashes(pack, runs, chosen, length)
        doc = np.repeat(pack.ids[runs.doc[chosen]], (runs.last - runs.start + 1)[chosen])
        return pack, position, doc, repeats.first_of(hashes, doc)

    def ask_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        *_, (keys, owners, _) = candidates(table, replies)
        return repeats.rows_table(list(repeats.questions(WINDOW, table["pack"][0].as_py(), keys, owners, buckets)), repeats.QUESTION_ARROW)

    def finish(table: pa.Table, replies: pa.Table) -> pa.Table:
        pack, position, doc, (keys, owners, place) = candidates(table, replies)
        earlier = repeats.answers(replies, WINDOW, keys, buckets)[place] | (owners[place] < doc.astype(np.uint64))
        return repeats.keep_rest(pack, repeats.covered(len(pack.units), position[earlier], length))

    estimated = repeats.collect_answers(packed.ask(sketch), decide)
    windows = repeats.collect_answers(packed.ask_again(estimated, ask_windows), decide)
    kept = packed.ask_again(estimated.unionByName(windows), finish, repeats.KEPT)
    return kept.select(F.nullif("doc", F.lit(repeats.LAST)).alias(id_column), F.col("n_units").alias("n_words"), "kept", "removed")


def removed_passages(spark, data_dir: str) -> DataFrame:
    """Digest of what is left of each document after removing passages of 50 words seen earlier."""
    out = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return out.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
