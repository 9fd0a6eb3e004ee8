"""Compression of token ids: predictions from the last ids, mixed, drive a range coder.

Ids are cut into blocks that are coded side by side, one id of every block at a
time, so that each step is a few array operations.  A block starts with nothing
learned and can be read without the others.

Three predictions are mixed into one distribution for every id:

- order 0: how frequent each id is among all ids coded together (written in front),
- order 1: the id that last followed the same id in this block,
- order 2: the id that last followed the same two ids in this block.

The weights of the last two follow how often they were right in this block.  Ids are
numbered by their place in the sorted table of ids that occur; all coding is arithmetic on
integers, so that reader and writer agree on any machine.  Distributions have 28 bits and
fit 32-bit integers, of which a core handles twice as many at a time; intervals have 64.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1024  # ids
TOGETHER = 4096  # about how many blocks are coded side by side: a step costs much the same for fewer
SHARES = 18  # bits of the order-0 frequencies: as many different ids can be coded together
WEIGHTS = 10  # bits of the mixing weights
SLOTS = 9  # bits of a block's table of contexts
HALF = np.uint64(2**32)
HEADER = struct.Struct("<QII")


def u64(values) -> np.ndarray:
    return np.asarray(values, np.uint64)


class Shares:
    """Order 0: every id's share of ``2 ** SHARES``, and where it starts."""

    def __init__(self, share: np.ndarray):
        self.share = share.astype(np.int32)
        self.start = (np.cumsum(share) - share).astype(np.int32)
        self.at = np.repeat(np.arange(len(share), dtype=np.int32), share)

    @classmethod
    def counted(cls, counts: np.ndarray) -> Shares:
        if len(counts) > 2**SHARES:
            raise ValueError(f"more than {2**SHARES} different ids in one file")
        share = 1 + counts * (2**SHARES - len(counts)) // counts.sum()
        share[np.argmax(share)] += 2**SHARES - share.sum()
        return cls(share)


class Followers:
    """For ``n`` blocks: the id that last followed each context, and how far to trust it."""

    def __init__(self, n: int):
        self.slots = np.zeros(n << SLOTS, np.int32)  # the follower, and in the last two bits its hits in a row
        self.block = np.arange(n)  # a slot of all blocks stands in a row, so that those of frequent contexts stay in the cache
        self.trust = np.full(n * 4, 2 ** (WEIGHTS - 2), np.int32)
        self.row = np.arange(n, dtype=np.int32) * 4

    def predict(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The follower of each block's context, a 32-bit hash, and its weight."""
        self.slot = (context >> (32 - SLOTS)).astype(np.int64) * len(self.block) + self.block
        found = self.slots.take(self.slot, mode="clip")
        self.hits = found & 3
        self.judge = (self.row + self.hits).astype(np.int64)
        self.guess = found >> 2
        self.weight = self.trust.take(self.judge, mode="clip")
        return self.guess, self.weight

    def check(self, seen: np.ndarray) -> np.ndarray:
        """1 where the guess was right, else 0."""
        self.right = (self.guess == seen).astype(np.int32)
        return self.right

    def learn(self, ahead: np.ndarray) -> None:
        """Take in the ids last checked; ``ahead`` is each of them times four, plus one."""
        self.slots[self.slot] = ahead + self.right * np.minimum(self.hits, 2)
        self.trust[self.judge] = self.weight - (self.weight >> 4) + self.right * ((2**WEIGHTS >> 4) - 2)


class Mix:
    """The distribution of the next id of each of ``n`` blocks."""

    def __init__(self, n: int, shares: Shares):
        self.shares = shares
        self.one, self.two = Followers(n), Followers(n)
        self.last = self.before = np.zeros(n, np.uint32)

    def predict(self) -> None:
        context = self.last * 0x9E3779B1
        self.guess2, weight2 = self.two.predict(context + self.before * 0x85EBCA77)
        self.guess1, trusted1 = self.one.predict(context)
        rest = 2**WEIGHTS - weight2
        weight1 = (rest * trusted1) >> WEIGHTS
        self.weight0 = rest - weight1
        self.mass1, self.mass2 = weight1 << SHARES, weight2 << SHARES

    def place(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's part of the distribution starts, and its size."""
        # A difference shifted by 31 bits has all bits set if it is negative, else none.
        start = (self.weight0 * self.shares.start.take(ids, mode="clip")
                 + (self.mass1 & (self.guess1 - ids >> 31)) + (self.mass2 & (self.guess2 - ids >> 31)))
        size = self.weight0 * self.shares.share.take(ids, mode="clip") + self.mass1 * self.one.check(ids) + self.mass2 * self.two.check(ids)
        return start.astype(np.uint64), size.astype(np.uint64)

    def find(self, spot: np.ndarray) -> np.ndarray:
        """The id whose part holds ``spot``: without the mass of the guesses it is in the order-0 table."""
        lower = self.mass1 ^ ((self.mass1 ^ self.mass2) & (self.guess2 - self.guess1 >> 31))
        for guess, mass in ((np.minimum(self.guess1, self.guess2), lower),
                            (np.maximum(self.guess1, self.guess2), self.mass1 + self.mass2 - lower)):
            begin = self.weight0 * self.shares.start.take(guess, mode="clip")
            spot = np.maximum(np.minimum(spot, begin), spot - mass)
        # Of numbers this small, the floating-point quotient has the right whole part.
        return self.shares.at.take((spot / self.weight0).astype(np.int64), mode="clip")

    def learn(self, ids: np.ndarray) -> None:
        ahead = (ids << 2) + 1
        self.one.learn(ahead)
        self.two.learn(ahead)
        self.before, self.last = self.last, ids.view(np.uint32)


def narrowed(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intervals below 32 bits end where the upper half of their numbers would change; which those are."""
    small = width < HALF
    return np.where(small, np.minimum(width, HALF - (low & (HALF - u64(1)))), width), small


def written(ids: np.ndarray, shares: Shares) -> tuple[np.ndarray, np.ndarray]:
    """Code the rows of ``ids``, a block each; returns all their 32-bit words and how many each has."""
    n, length = ids.shape
    mix, low, width = Mix(n, shares), np.zeros(n, np.uint64), np.full(n, 2**64 - 1, np.uint64)
    words, put = np.zeros((length + 2, n), np.uint32), np.ones((length + 2, n), bool)
    for step, now in enumerate(np.ascontiguousarray(ids.T)):
        mix.predict()
        start, size = mix.place(now)
        part = width >> u64(SHARES + WEIGHTS)
        low += part * start
        width, small = narrowed(low, part * size)
        words[step], put[step] = low >> u64(32), small
        shift = small.astype(np.uint64) << u64(5)
        low, width = low << shift, width << shift
        mix.learn(now)
    words[length], words[length + 1] = low >> u64(32), low & (HALF - u64(1))
    return np.ascontiguousarray(words.T)[np.ascontiguousarray(put.T)], put.sum(0)


def read(words: np.ndarray, counts: np.ndarray, length: int, shares: Shares) -> np.ndarray:
    """The ids of blocks that ``written`` coded, a row each."""
    n = len(counts)
    words, next_word = np.append(u64(words), u64(0)), np.cumsum(counts) - counts
    mix, low, width = Mix(n, shares), np.zeros(n, np.uint64), np.full(n, 2**64 - 1, np.uint64)
    ahead = (words[next_word] << u64(32)) + words[next_word + 1]  # of ``low``
    next_word += 2
    ids = np.empty((length, n), np.int32)
    for step in range(length):
        mix.predict()
        part = width >> u64(SHARES + WEIGHTS)
        now = mix.find(np.minimum(ahead // part, u64(2 ** (SHARES + WEIGHTS) - 1)).astype(np.int32))
        start, size = mix.place(now)
        low += part * start
        ahead -= part * start
        width, small = narrowed(low, part * size)
        shift = small.astype(np.uint64) << u64(5)
        low, width, ahead = low << shift, width << shift, (ahead << shift) + words.take(next_word, mode="clip") * small
        next_word += small
        mix.learn(now)
        ids[step] = now
    return ids.T


def groups(blocks: int) -> list[slice]:
    """Blocks to code side by side: groups of like size, as a small one takes as many steps as a large one."""
    ends = np.linspace(0, blocks, max(1, round(blocks / TOGETHER)) + 1).astype(int).tolist()
    return [slice(*some) for some in zip(ends, ends[1:])]


def packed(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned 32-bit) in the compressed form that ``unpacked`` reads.

    A header has the number of ids, of different ids and of blocks; a table their
    values and shares, and each block's words and CRC-32; the blocks' words follow.
    """
    if not len(ids):
        return HEADER.pack(0, 0, 0)
    counts = np.bincount(ids)
    values = np.flatnonzero(counts)
    shares = Shares.counted(counts[values])
    number = np.zeros(len(counts), np.int32)
    number[values] = np.arange(len(values))
    blocks = -(-len(ids) // BLOCK)
    padded = np.append(ids, np.full(blocks * BLOCK - len(ids), ids[-1], ids.dtype)).reshape(blocks, BLOCK)
    coded = [written(number[padded[some]], shares) for some in groups(blocks)]
    sums = [zlib.crc32(block.astype("<u4").tobytes()) for block in padded]
    table = np.concatenate([values, shares.share, *(n for _, n in coded), sums]).astype("<u4").tobytes()
    table = zlib.compress(table)
    return b"".join([HEADER.pack(len(ids), len(values), blocks), len(table).to_bytes(8, "little"), table,
                     *(words.astype("<u4").tobytes() for words, _ in coded)])


def unpacked(data: bytes) -> np.ndarray:
    """The ids in ``data``; raises ValueError where a block's checksum does not match."""
    total, different, blocks = HEADER.unpack_from(data)
    if not total:
        return np.empty(0, np.uint32)
    at = HEADER.size + 8
    end = at + int.from_bytes(data[HEADER.size : at], "little")
    table = np.frombuffer(zlib.decompress(data[at:end]), "<u4").astype(np.int64)
    values, share, counts, sums = np.split(table, np.cumsum([different, different, blocks]))
    shares, words = Shares(share), np.frombuffer(data, "<u4", offset=end)
    ids = np.empty((blocks, BLOCK), np.uint32)
    ends = np.cumsum([0, *counts])
    for some in groups(blocks):
        ids[some] = values[read(words[ends[some.start] : ends[some.stop]], counts[some], BLOCK, shares)]
    for k, block in enumerate(ids):
        if zlib.crc32(block.astype("<u4").tobytes()) != sums[k]:
            raise ValueError(f"block {k} is damaged")
    return ids.reshape(-1)[:total]
