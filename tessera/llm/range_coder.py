"""Lossless coding of token ids with an adaptive mix of contexts.

Ids are coded in blocks that don't depend on each other; all blocks of a frame advance together, one
id per step. The last two ids (order 2) and the last one (order 1) each predict the id that followed
them before. How often each prediction was right lately sets its share of the coding range; the
rest belongs to the frame's id counts (order 0). A 64-bit range coder turns the shares into words of
32 bits.

A frame is: magic and version; number of ids and ids per block; the distinct ids with their shares;
for each block its number of words and a CRC-32 over its ids and words; then the words of all
blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDS\x01"
BLOCK = 512
CONTEXTS = 256
#: Bits of the class shares, and of the id shares of a frame with up to 32,768 distinct ids.
CLASS_BITS, ID_BITS = np.uint64(12), 16
LEAST, MOST = 64, 1500
WORD = np.uint64(32)
LOW = np.uint64(2**32 - 1)


class Mixer:
    """What every block expects next, learned from its own ids only."""

    def __init__(self, blocks: int):
        self.row = np.arange(blocks) * CONTEXTS
        self.by_two, self.by_one = np.zeros((2, blocks * CONTEXTS), np.int64)
        self.shares = np.full((2, blocks), 256, np.int64)
        self.guess = np.zeros((2, blocks), np.int64)
        self.last = self.before = np.zeros(blocks, np.int64)

    def expect(self) -> tuple[np.ndarray, np.ndarray]:
        """The predictions of order 2 and order 1, and the shares of their classes."""
        self.two = self.row + ((self.last * 31 + self.before * 17) & (CONTEXTS - 1))
        self.one = self.row + (self.last & (CONTEXTS - 1))
        self.by_two.take(self.two, out=self.guess[0], mode="clip")
        self.by_one.take(self.one, out=self.guess[1], mode="clip")
        return self.guess, self.shares

    def learn(self, ids: np.ndarray) -> None:
        self.shares += ((self.guess == ids) * (MOST - LEAST) + LEAST - self.shares) >> 4
        self.by_two[self.two] = ids
        self.by_one[self.one] = ids
        self.last, self.before = ids, self.last


def id_shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct ids, shares of at least one that sum to a power of two, and its exponent."""
    if ids.max() < 1 << 20:  # counting is faster than sorting
        counts = np.bincount(ids)
        distinct = np.flatnonzero(counts)
        count = counts[distinct]
    else:
        distinct, count = np.unique(ids, return_counts=True)
    bits = max(ID_BITS, int(len(distinct)).bit_length() + 1)
    spare = (1 << bits) - len(distinct)
    share = 1 + count * spare // count.sum()
    share[np.argmax(share)] += (1 << bits) - share.sum()
    return distinct, share, bits


def settle(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks whose range has become small give off their top word; a range that straddles two top
    words is first cut at the border."""
    out = size <= LOW
    straddles = out & ((low >> WORD) != ((low + size - np.uint64(1)) >> WORD))
    size = np.where(straddles, (~low + np.uint64(1)) & LOW, size)
    return out, np.where(out, low << WORD, low), np.where(out, size << WORD, size)


def checksums(ids: np.ndarray, words: np.ndarray, sizes: np.ndarray, block: int) -> np.ndarray:
    ids, end = ids.astype("<u4"), np.cumsum(sizes, dtype=np.int64)
    return np.array([zlib.crc32(words[b - size:b], zlib.crc32(ids[i * block:(i + 1) * block])) for i, (size, b) in enumerate(zip(sizes.tolist(), end.tolist(), strict=True))], "<u4")


def encode(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """A frame with all the ids (0 to 2**31 - 1)."""
    ids = np.asarray(ids, np.int64)
    if not len(ids):
        return MAGIC + struct.pack("<QIIB", 0, block, 0, 0)
    distinct, share, bits = id_shares(ids)
    first = np.cumsum(share) - share
    blocks = -(-len(ids) // block)
    padded = np.full(blocks * block, distinct[0])
    padded[:len(ids)] = ids
    steps = padded.reshape(blocks, block).T.copy()
    if distinct[-1] < 1 << 20:
        places = np.zeros(distinct[-1] + 1, np.int32)
        places[distinct] = np.arange(len(distinct))
        place = places[steps]
    else:
        place = np.searchsorted(distinct, steps)
    id_first, id_share = first.astype(np.uint32)[place], share.astype(np.uint32)[place]
    mixer = Mixer(blocks)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    words, given = np.zeros((block + 2, blocks), np.uint32), np.zeros((block + 2, blocks), bool)
    for step, own in enumerate(steps):
        guess, shares = mixer.expect()
        by_two, by_one = own == guess[0], own == guess[1]
        part = size >> CLASS_BITS
        plain = ~(by_two | by_one)
        both = shares[0] + shares[1]
        start = np.where(plain, both, np.where(by_two, 0, shares[0])).astype(np.uint64)
        width = np.where(plain, 4096 - both, np.where(by_two, shares[0], shares[1])).astype(np.uint64)
        low += part * start
        size = part * width
        part = size >> np.uint64(bits)
        low += part * id_first[step] * plain
        size = np.where(plain, part * id_share[step], size)
        words[step] = low >> WORD
        given[step], low, size = settle(low, size)
        mixer.learn(own)
    words[block], words[block + 1], given[block:] = low >> WORD, low & LOW, True
    sizes = given.sum(axis=0).astype("<u4")
    coded = words.T[given.T].astype("<u4")
    sums = checksums(ids, coded, sizes, block)
    table = zlib.compress(np.diff(distinct, prepend=0).astype("<u4").tobytes() + share.astype("<u4").tobytes(), 1)
    head = MAGIC + struct.pack("<QIIB", len(ids), block, len(table), bits)
    return b"".join((head, table, sizes.tobytes(), sums.tobytes(), coded.tobytes()))


def decode(frame: bytes) -> np.ndarray:
    """The ids of a frame. Raises ValueError if the frame is damaged."""
    if frame[:len(MAGIC)] != MAGIC:
        raise ValueError("not a frame of token ids")
    total, block, table_size, bits = struct.unpack_from("<QIIB", frame, len(MAGIC))
    at = len(MAGIC) + struct.calcsize("<QIIB")
    if not total:
        return np.zeros(0, np.int64)
    blocks = -(-total // block)
    try:
        table = np.frombuffer(zlib.decompress(frame[at:at + table_size]), "<u4").astype(np.int64).reshape(2, -1)
        at += table_size
        sizes, sums = np.frombuffer(frame, "<u4", 2 * blocks, at).reshape(2, -1)
        words = np.frombuffer(frame, "<u4", offset=at + 8 * blocks).astype(np.uint64)
    except (zlib.error, ValueError) as error:
        raise ValueError("the frame is damaged") from error
    if sizes.sum() != len(words):
        raise ValueError("the frame is damaged")
    distinct, share = np.cumsum(table[0]), table[1]
    first = np.cumsum(share) - share
    owner = np.repeat(np.arange(len(share)), share)
    words = np.append(words, np.zeros(2, np.uint64))  # a damaged block may read on
    mixer = Mixer(blocks)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    place = np.cumsum(sizes, dtype=np.int64) - sizes
    code = words[place] << WORD | words[place + 1]
    place += 2
    steps = np.zeros((block, blocks), np.int64)
    for step in range(block):
        guess, shares = mixer.expect()
        part = size >> CLASS_BITS
        value = np.minimum((code - low) // part, 4095).astype(np.int64)
        both = shares[0] + shares[1]
        by_two, plain = value < shares[0], value >= both
        start = np.where(by_two, 0, np.where(plain, both, shares[0])).astype(np.uint64)
        width = np.where(by_two, shares[0], np.where(plain, 4096 - both, shares[1])).astype(np.uint64)
        low = low + part * start
        size = part * width
        part = size >> np.uint64(bits)
        slot = np.minimum((code - low) // part, len(owner) - 1).astype(np.int64)
        found = owner[slot]
        low = np.where(plain, low + part * first[found].astype(np.uint64), low)
        size = np.where(plain, part * share[found].astype(np.uint64), size)
        own = np.where(plain, distinct[found], np.where(by_two, guess[0], guess[1]))
        out, low, size = settle(low, size)
        code = np.where(out, code << WORD | words[np.minimum(place, len(words) - 1)], code)
        place += out
        steps[step] = own
        mixer.learn(own)
    ids = steps.T.ravel()[:total]
    if (checksums(ids, words[:-2].astype("<u4"), sizes, block) != sums).any():
        raise ValueError("a block fails its checksum")
    return ids
