"""Byte-level BPE encoding and decoding.

The encoder finds the longest vocabulary entry at each position with an Aho-Corasick automaton and
takes it if it is compatible with the token before, that is, if merging would have left the
boundary between the two. Otherwise it tries shorter entries, or steps back over the last token.
Every position is given up at most once, so the time is linear and the ids are exactly those of
the merge rules. Decoding copies the bytes of all tokens at once through a table of offsets.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import slices
from tessera.llm.repeats import expand

#: The split into words that byte-level vocabularies are made for.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: White space and the text up to the next one. No word goes on from other characters into white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Words that a task remembers lately; as many older ones are kept besides.
REMEMBERED = 120_000
#: Texts encoded at a time, which bounds the memory besides the result.
ROWS = 256


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Compatible(dict):
    """Whether merging leaves the boundary between two tokens (left << 32 | right)."""

    def __init__(self, decide, size: int = 250_000):
        super().__init__()
        self.decide, self.size = decide, size

    def __missing__(self, pair: int) -> bool:
        if len(self) >= self.size:
            self.clear()
        known = self[pair] = self.decide(pair >> 32, pair & 0xFFFFFFFF)
        return known


class Vocabulary:
    """Tokens, merge ranks and added tokens of a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        import ahocorasick

        stored = json.loads(definition)
        letters = byte_letters()
        spelt = lambda token: bytes(letters[c] for c in token)
        model = stored["model"]
        self.ids = {spelt(token): i for token, i in model["vocab"].items()}
        self.added = {x["content"]: x["id"] for x in stored.get("added_tokens", [])}
        self.size = {i: len(token) for token, i in self.ids.items()}
        self.rank = dict.fromkeys(self.size, -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(spelt, pair.split(" ") if isinstance(pair, str) else pair)
            merged = self.ids[left + right]
            self.merges[self.ids[left], self.ids[right]] = rank
            if merged not in self.parts:
                self.parts[merged], self.rank[merged] = (self.ids[left], self.ids[right]), rank
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = {i: next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None) for token, i in self.ids.items()}
        table = {i: token for token, i in self.ids.items()} | {i: text.encode() for text, i in self.added.items()}
        listed = [table.get(i, b"") for i in range(max(table) + 1)]
        self.bytes = np.frombuffer(b"".join(listed), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(x) for x in listed])))
        self.fits = Compatible(self.boundary_stays)

    def boundary_stays(self, left: int, right: int) -> bool:
        # Undo the merges that made the two tokens, latest first. The pieces that then meet at the
        # boundary were neighbours until ``until``; a merge of lower rank would have joined them.
        until = len(self.merges)
        while True:
            if self.merges.get((left, right), until) < until:
                return False
            if self.rank[left] > self.rank[right]:
                until, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                # Of equal merges the left one comes first.
                until, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True

    def encode_word(self, word: str) -> bytes:
        """Ids of a word (little-endian, 32 bits each)."""
        spelt = word.encode()
        if (whole := self.ids.get(spelt)) is not None:
            return array("i", (whole,)).tobytes()
        text = spelt.decode("latin-1")
        size, shorter, fits, search = self.size, self.shorter, self.fits, self.automaton.iter_long
        ids: list[int] = []
        given_up = set()
        at, token = 0, next(search(text))[1]
        while at < len(text):
            while token is not None and (ids and not fits[ids[-1] << 32 | token] or given_up and at + size[token] in given_up):
                token = shorter[token]
            if token is not None:
                ids.append(token)
                at += size[token]
                # Every byte is a token, so the first match begins here.
                token = next(search(text, at))[1] if at < len(text) else None
            elif ids:
                given_up.add(at)
                last = ids.pop()
                at -= size[last]
                token = shorter[last]
            else:
                raise ValueError("the vocabulary lacks a byte of the text")
        return array("i", ids).tobytes()


class Remembered(dict):
    """Ids of words seen before; missing ones are encoded. Words that don't come back are forgotten."""

    def __init__(self, encode, size: int = REMEMBERED):
        super().__init__()
        self.encode, self.size, self.older = encode, size, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) < 64:
            self[word] = ids
        return ids


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known = Remembered(self.split)
        self.added = re.compile("(" + "|".join(re.escape(x) for x in sorted(vocabulary.added, key=len, reverse=True)) + ")") if vocabulary.added else None

    def split(self, text: str) -> bytes:
        if text.removeprefix(" ").isalpha():  # letters after at most one space are a single word
            return self.vocabulary.encode_word(text)
        words = WORDS.findall(text)
        # A word on its own is not split further, so chunks and words are remembered together.
        return self.vocabulary.encode_word(text) if len(words) == 1 else b"".join(map(self.known.__getitem__, words))

    def encode(self, text: str) -> bytes:
        if self.added and self.added.search(text):
            return b"".join(np.array([self.vocabulary.added[x]], "<i4").tobytes() if i % 2 else self.encode_plain(x) for i, x in enumerate(self.added.split(text)))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, CHUNKS.findall(text)))


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The encoder of a definition, made once in each Python process."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = Encoder(Vocabulary(definition))
    return _encoders[key]


def read_definition(folder: str | None, name: str) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def list_of(kind: pa.DataType, values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values, kind))


def encode(text: Column, definition: str) -> Column:
    """Token ids of each text; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        own, parts = encoder(definition), [list_of(pa.int32(), np.zeros(0, "<i4"), [])]
        for at in range(0, len(texts), ROWS):
            ids = [own.encode(x) if x else b"" for x in texts.slice(at, ROWS).to_pylist()]
            parts.append(list_of(pa.int32(), np.frombuffer(b"".join(ids), "<i4"), [len(x) // 4 for x in ids]))
        return pa.concat_arrays(parts)

    # Otherwise Spark would encode once for the ids and once more for what is made from them.
    return encoded.asNondeterministic()(text)


def decode(ids: Column, definition: str) -> Column:
    """The text of each list of ids; bytes that aren't UTF-8 become U+FFFD, a null list is empty."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        own = encoder(definition).vocabulary
        lists = lists.fill_null([]) if lists.null_count else lists
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        at = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
        parts = [pa.array([], pa.string())]
        for low, high in slices(at):
            token = flat[at[low]:at[high]]
            start, end = own.offsets[token], own.offsets[token + 1]
            data = own.bytes[expand(start, end)].tobytes()
            cut = np.concatenate(([0], np.cumsum(end - start)))[at[low:high + 1] - at[low]].tolist()
            parts.append(pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(cut, cut[1:])], pa.string()))
        return pa.concat_arrays(parts)

    return decoded(ids)


def tokenize(docs: DataFrame, text_column: str = "text", folder: str | None = None, name: str = "byte_bpe_50k.json") -> DataFrame:
    """Add ``token_ids`` and ``decoded_text`` (the text made from the ids again) to the rows.

    ``folder`` holds the tokenizer file and defaults to the environment's ``TOKENIZER_DIR``; the
    file is read here and travels with the job. Existing columns of these names are replaced.
    """
    definition = read_definition(folder, name)
    return docs.withColumn("token_ids", encode(F.col(text_column), definition)).withColumn("decoded_text", decode(F.col("token_ids"), definition))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the ids of each document, and digest of the decoded text."""
    out = tokenize(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return out.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
