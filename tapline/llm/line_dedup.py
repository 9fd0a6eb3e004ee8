"""Lines that repeat an earlier line of the corpus, or nearly so, within one edit.

Two lines are one edit apart exactly if deleting a character from one or both
leaves the same text.  So every line is entered under the hash of each such
variant, lines that share one meet, and their edit distance is checked.  Equal
lines are first merged into one.  A line whose halves occur in no other line of
about its length cannot have a close relative, as one edit leaves a half intact;
such lines, nearly all in prose, need no variants.  Short lines, which one edit can
turn into another word, only count as repeats if they are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.common import saved
from tapline.operators.matching import may_match

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_315_423_911, 982_451_653)


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """``base**i % prime`` for i below ``n``."""
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * (int(out[-1]) * base % prime) % prime])
    return out[:n]


def variants(line: str) -> np.ndarray:
    """62-bit hashes of ``line`` itself and then without each of its characters."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
    whole = np.zeros(len(codes) + 1, np.int64)
    for prime, base in zip(PRIMES, BASES):
        sums = np.concatenate([[0], np.cumsum(codes * powers(base, prime, len(codes)) % prime)])
        after = (sums[-1] - sums[1:]) % prime * pow(base, -1, prime) % prime  # moves up by one place
        whole = whole << 31 | np.concatenate([sums[-1:] % prime, (sums[:-1] + after) % prime])
    return whole


def lines_of(documents: DataFrame, shortest: int) -> DataFrame:
    """``(id, at, line)`` for the lines of at least ``shortest`` characters; ``documents`` has ``id`` and ``text``."""
    return (documents.where(F.col("id").isNotNull()).select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .where(F.char_length("line") >= shortest))


def halves(line: Column) -> list[Column]:
    """Four keys, of which two lines one edit apart share at least one.

    With the length of the shorter line, they share its first or its second half.
    """
    keys = []
    for shorter in F.char_length(line) - 1, F.char_length(line):
        first = F.floor(shorter / 2).cast("int")
        keys += [F.xxhash64(F.lit(0), shorter, F.substring(line, F.lit(1), first)),
                 F.xxhash64(F.lit(1), shorter, F.right(line, shorter - first))]
    return keys


def close_lines(lines: DataFrame) -> DataFrame:
    """``(id, at)`` of the lines within one edit of an earlier one; all ``lines`` differ."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, at, line in zip(*(c.to_pylist() for c in batch.columns)):
                found = variants(line)
                n = len(found)
                yield pa.record_batch([pa.array(found), pa.array(np.arange(-1, n - 1)), pa.array(np.full(n, doc)),
                                       pa.array(np.full(n, at, np.int32))], ["variant", "cut", "id", "at"])

    place = F.struct("id", "at")
    shared = Window.partitionBy("variant")
    # With the same cut the lines differ in that character; a whole line equals others with one more.
    partner = F.when(F.col("cut") < 0, F.min(place).over(shared)).otherwise(F.least(
        F.min(place).over(Window.partitionBy("variant", "cut")), F.min(F.when(F.col("cut") < 0, place)).over(shared)))
    pairs = (lines.select("id", "at", "line").mapInArrow(emit, "variant long, cut long, id long, at int")
             .withColumn("partner", partner).where(F.col("partner") < place).select("id", "at", "partner").distinct())
    earlier = lines.select(F.struct("id", "at").alias("partner"), F.col("line").alias("before"))
    return (pairs.join(lines, ["id", "at"]).join(earlier, "partner")
            .where(F.levenshtein("line", "before", 1) >= 0).select("id", "at").distinct())


def repeated_lines(documents: DataFrame, shortest: int = 20) -> DataFrame:
    """``(id, removed)``: for each document with such lines, the numbers of those that repeat earlier ones.

    ``documents`` has ``id`` (long) and ``text``.  Earlier is a smaller id, or a smaller
    number in the same document.
    """
    same = F.xxhash64("line"), F.xxhash64(F.lit(0), "line")
    long = F.char_length("line") >= shortest
    hashed = saved(lines_of(documents, 1).where(long | F.col("line").rlike(r"\S")).select(
        "id", "at", *(h.alias(f"h{k}") for k, h in enumerate(same)),
        *(F.when(long, h).alias(f"half{k}") for k, h in enumerate(halves(F.col("line"))))), "lines")
    halved = [f"half{k}" for k in range(4)]
    distinct = saved(hashed.groupBy("h0", "h1").agg(
        F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n"), *(F.first(h).alias(h) for h in halved)), "distinct-lines")
    half = distinct.where("half0 is not null").select("h0", "h1", "first", F.explode(F.array(*halved)).alias("half"))
    shared = saved(half.groupBy("half").agg(F.min("h0").alias("low"), F.max("h0").alias("high")).where("low != high").select("half"), "halves")
    near = saved(half.join(shared, "half").select("h0", "h1", "first").distinct(), "line-candidates")
    texts = may_match(lines_of(documents, shortest).withColumns({"h0": same[0], "h1": same[1]}), F.col("h0"), near.select("h0"))
    here = (texts["h0"] == near["h0"]) & (texts["h1"] == near["h1"]) & (texts["id"] == near["first.id"]) & (texts["at"] == near["first.at"])
    close = close_lines(saved(texts.join(near, here).select("id", "at", "line").distinct(), "line-texts"))
    gone = close.select(F.struct("id", "at").alias("first"), F.lit(True).alias("close"))
    again = saved(distinct.join(gone, "first", "left").where("n > 1 or close").select("h0", "h1", "first", "close"), "repeated-lines")
    return (hashed.join(again, ["h0", "h1"]).where(F.col("close") | (F.struct("id", "at") != F.col("first")))
            .groupBy("id").agg(F.collect_set("at").alias("removed")))


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 20) -> DataFrame:
    """``documents`` with the text less its repeated lines, and the columns ``n_lines`` and ``n_removed``.

    A line goes if an earlier line of any document equals it or, from ``shortest``
    characters on, is one character longer, shorter or different.  Shorter blank
    lines stay.  The rest keeps its order.  Columns called like the new ones are replaced.  A NULL
    text stays NULL and has no lines.  Rows without an id stay whole and count for
    no other; rows that repeat an id lose the same lines.
    """
    rows = documents.drop("n_lines", "n_removed")
    text, key = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    removed = repeated_lines(rows.select(key.cast("long").alias("id"), text.alias("text")), shortest).select(
        F.col("id").alias("_id"), F.col("removed").alias("_removed"))
    lines = F.split(text, "\n")
    left = F.filter(lines, lambda _, at: ~F.array_contains("_removed", at))
    # What is removed grows with the documents, so it is merged with them and never broadcast.
    return rows.join(removed.hint("merge"), key.cast("long") == F.col("_id"), "left").withColumns({
        text_col: F.when(F.col("_removed").isNull(), text).otherwise(F.array_join(left, "\n")),
        "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.size("_removed"), F.lit(0)).cast("long")}).drop("_id", "_removed")
