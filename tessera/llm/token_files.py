"""Token-id files: documents in id order, coded by ``tessera.llm.range_coder``.

A file set is a Parquet folder. Each row is a frame: ``shard`` and ``frame`` give its place in the
order of all documents, ``doc_ids`` and ``sizes`` tell which ids belong to which document, and
``data`` holds the coded ids of all of them.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import range_coder
from tessera.llm.bpe import Remembered, byte_letters, list_of, read_definition
from tessera.session import shared_dir

#: Ids that a frame holds before it is closed; a document is never split.
FRAME_IDS = 1_000_000

FRAMES = pa.schema([("shard", pa.int64()), ("frame", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("data", pa.binary())])
FRAMES_TYPE = "shard long, frame long, n_ids long, doc_ids array<long>, sizes array<long>, data binary"


class WordEncoder:
    """Ids of a text from the ``tokenizers`` library, asked once for each distinct word.

    It holds for byte-level tokenizers that lower-case texts, take a run of letters or of marks as
    one word, and drop white space. Plain words go straight to the library's model, which spares
    its normalizer and splitter; everything else goes through all of them.
    """

    LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
    #: Marks that neither begin a contraction nor an added token.
    MARKS = r'''!"#$%&()*+,-./:;=?@[\]^_`{|}~'''

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.words, self.plain = Remembered(self.ask, 100_000), Remembered(self.ask_model, 300_000)

    def ask(self, word: str) -> bytes:
        letters = word.rstrip(self.MARKS)
        if letters.isascii() and letters.isalpha() or self.LETTERS.fullmatch(letters):
            marks = word[len(letters):]
            return self.plain[letters.lower()] + (self.plain[marks] if marks else b"")
        return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes() if word else b""

    def ask_model(self, word: str) -> bytes:
        spelt = word if word.isascii() else "".join(map(self.letters.__getitem__, word.encode()))
        return array("I", [token.id for token in self.model.tokenize(spelt)]).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[int, WordEncoder] = {}


def write_token_files(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 2, folder: str | None = None, name: str = "word_bpe_49k.json", frame_ids: int = FRAME_IDS) -> None:
    """Encode all texts, end each with ``end_id`` and write the ids to ``path`` in ascending order of
    the documents' ids.

    A null or empty text is the end id alone. Rows without an id come first, rows with equal ids in
    any order. Other columns are not written. ``folder`` holds the tokenizer file and defaults to
    the environment's ``TOKENIZER_DIR``.
    """
    definition = read_definition(folder, name)
    end = np.array([end_id], "<u4").tobytes()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition)
        encoder = _encoders[key] if key in _encoders else _encoders.setdefault(key, WordEncoder(definition))
        shard, number = TaskContext.get().partitionId(), 0
        doc_ids, coded, size = [], [], 0

        def close() -> pa.RecordBatch:
            row = {"shard": shard, "frame": number, "n_ids": size, "doc_ids": doc_ids, "sizes": [len(x) // 4 for x in coded], "data": range_coder.encode(np.frombuffer(b"".join(coded), "<u4"))}
            return pa.RecordBatch.from_pylist([row], schema=FRAMES)

        for batch in batches:
            # One text at a time becomes a Python string.
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                doc_ids.append(doc.as_py())
                coded.append(ids)
                size += len(ids) // 4
                if size >= frame_ids:
                    yield close()
                    doc_ids, coded, size, number = [], [], 0, number + 1
        if doc_ids:
            yield close()

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange(partitions, "doc").sortWithinPartitions("doc")
    ordered.mapInArrow(frames, FRAMES_TYPE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: ``doc_id``, ``start`` (ids of all documents before it) and
    ``token_ids``. A damaged file raises an error."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                [row] = batch.slice(at, 1).to_pylist()
                sizes = np.array(row["sizes"])
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + np.cumsum(sizes) - sizes), list_of(pa.int32(), range_coder.decode(row["data"]), sizes)], ["doc_id", "start", "token_ids"])

    frames = spark.read.parquet(path)
    # Ids before each shard: one row for each shard. Then ids before each frame of a shard.
    shards = frames.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(earlier(Window.orderBy("shard"))), F.lit(0)).alias("before_shard"))
    places = frames.select("shard", "frame", F.coalesce(F.sum("n_ids").over(earlier(Window.partitionBy("shard").orderBy("frame"))), F.lit(0)).alias("before_frame"))
    places = places.join(shards, "shard").select("shard", "frame", (F.col("before_shard") + F.col("before_frame")).alias("before"))
    return frames.join(places, ["shard", "frame"]).select("doc_ids", "sizes", "data", "before").mapInArrow(documents, "doc_id long, start long, token_ids array<int>")


def crc_of(ids: Column) -> Column:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def sums(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy(zero_copy_only=False).astype("<i4", copy=False).view("<u4")
        at = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(int)
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])], pa.int64())

    return sums(ids)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token-id files and report each one's place and checksum as read back."""
    path = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select("doc_id", "start", F.size("token_ids").cast("long").alias("n_tokens"), crc_of(F.col("token_ids")).alias("ids_crc32"))
