"""Benchmark passages in documents, found by Wu-Manber search over words.

Every run of ``window`` words of a benchmark item is a pattern.  A table gives,
for each block of two words, how far it stands from the end of the patterns that
hold it: the search jumps that far, and past nearly a whole pattern where the
block is in none.  Where a pattern may end, its last block names a bucket of
patterns, the first word picks among them, and a direct comparison confirms.
Items shorter than a window are patterns of their own length, with their own
tables.  The documents are read once for each ``BLOCK_BYTES`` of benchmark text,
so the tables that tasks hold stay small however large the benchmark is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.common import saved, small_batches, utf8

BLOCK_BYTES = 16 * 2**20
WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
FOUND = "struct<n_words: long, spans: array<struct<first: long, past: long>>, items: array<string>>"
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))),
                        ("items", pa.list_(pa.string()))])


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, A-Z lower-cased."""
    return text.translate(WORDS).split()


class Patterns:
    """The tables for all patterns of ``length`` words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[bytes, dict[tuple, set[str]]]] = defaultdict(lambda: defaultdict(dict))

    def add(self, pattern: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.buckets[pattern[-self.block :]][pattern[0]].setdefault(pattern, set()).add(item)

    def search(self, text: list[bytes]) -> Iterable[tuple[int, int, set[str]]]:
        """Each occurrence: first word, the word past it, and the items that have it."""
        length, block, past = self.length, self.block, self.length
        beyond, shift = length - block + 1, self.shift.get
        while past <= len(text):
            end = tuple(text[past - block : past])
            step = shift(end, beyond)
            if step:
                past += step
                continue
            likely = self.buckets[end].get(text[past - length])
            if likely and (items := likely.get(tuple(text[past - length : past]))):
                yield past - length, past, items
            past += 1


def patterns(items: Iterable[tuple[str | None, str | None]], window: int) -> list[Patterns]:
    """Search tables for ``(id, text)`` items, by the length of their patterns."""
    by_length: dict[int, Patterns] = {}
    for item, text in items:
        found = words((text or "").encode())
        if length := min(window, len(found)):
            table = by_length.setdefault(length, Patterns(length))
            for at in range(len(found) - length + 1):
                table.add(tuple(found[at : at + length]), item)
    for table in by_length.values():
        table.buckets = {k: dict(v) for k, v in table.buckets.items()}
    return [by_length[k] for k in sorted(by_length)]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, past in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], past)
        else:
            out.append((first, past))
    return out


def searched(tables: list[Patterns]):
    """A column function: text and what earlier tables found in it, to all that is found."""
    @F.arrow_udf(FOUND)
    def of(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, earlier in zip(utf8(texts), before.to_pylist()):
            split = words(text)
            spans = [(s["first"], s["past"]) for s in earlier["spans"]] if earlier else []
            items = set(earlier["items"]) if earlier else set()
            for table in tables:
                for first, past, found in table.search(split):
                    items |= found
                    if spans and spans[-1][0] <= first <= spans[-1][1]:
                        spans[-1] = spans[-1][0], max(past, spans[-1][1])
                    else:
                        spans.append((first, past))
            rows.append({"n_words": len(split), "items": sorted(items - {None}),
                         "spans": [{"first": a, "past": b} for a, b in merged(spans)]})
        return pa.array(rows, FOUND_TYPE)

    return of


def contamination(documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with a column ``found``: words, spans of words in benchmark passages, and items.

    ``found`` has ``n_words``, ``spans`` (disjoint, in order; first word and the
    word past the last) and ``items`` (ids as text, sorted as text).  A column of
    that name is replaced; all others stay as they are.  NULL texts have no words.
    An item without words is never found; one without an id marks words but is not
    listed; items with equal ids are one.  An empty benchmark finds nothing.
    """
    small_batches(documents)
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    rows = documents.withColumn("found", F.lit(None).cast(FOUND))
    for k in range(blocks):
        if k:
            rows = saved(rows, "contamination")  # one block's tables at a time in a task's memory
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toLocalIterator()
        rows = rows.withColumn("found", searched(patterns(part, window))(F.col(f"`{text_col}`"), F.col("found")))
    return rows


def words_hit(found: str = "found"):
    """The number of words inside benchmark passages."""
    return F.aggregate(F.col(found)["spans"], F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])
