"""Exact duplicates by polynomial fingerprints that are confirmed chunk by chunk.

A text's UTF-8 bytes are read as the coefficients of a polynomial, evaluated at
a fixed point modulo two primes.  The hash of two joined pieces is the first
one's plus the second one's shifted by the length of the first, so the chunks of
a huge document are hashed side by side and then combined.  Texts whose
fingerprints are equal are compared for real: their chunks stream through a
``min`` and ``max`` per chunk position, which agree only if all chunks are the same.
Copies held by one task are reduced there, so a group with a third of all rows
crosses the network as one row per task and chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tapline.llm.common import saved, small_batches, utf8
from tapline.operators.matching import may_match

CHUNK = 8192  # 8 bits of a byte, 31 of a power and 13 of a chunk's length fit a double's 53
SLAB = 256  # chunks hashed at once
PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (911_382_323, 1_972_663_111)
COMPARED_BYTES = 65_536  # piece of text compared at a time


def _powers() -> np.ndarray:
    table = np.ones((CHUNK, len(PRIMES)))
    for k, (prime, base) in enumerate(zip(PRIMES, BASES)):
        for i in range(1, CHUNK):
            table[i, k] = int(table[i - 1, k]) * base % prime
    return table


POWERS = _powers()


def chunk_hashes(data: bytes) -> list[tuple[int, ...]]:
    """The hash of each chunk of at most 256 chunks, in one matrix product."""
    codes = np.frombuffer(data, np.uint8)
    if len(codes) > CHUNK:
        codes = np.pad(codes, (0, -len(codes) % CHUNK)).reshape(-1, CHUNK)
    sums = np.atleast_2d(codes.astype(np.float64) @ POWERS[: codes.shape[-1]])
    return [tuple(int(x) % p for x, p in zip(row, PRIMES)) for row in sums]


def joined(first: tuple[int, ...], length: int, second: tuple[int, ...]) -> tuple[int, ...]:
    """The hash of two joined pieces, the first of which has ``length`` bytes."""
    return tuple((a + pow(base, length, p) * b) % p for a, b, p, base in zip(first, second, PRIMES, BASES))


def fingerprint(data: bytes) -> int:
    """62 bits over the whole text; texts of different lengths may share them."""
    whole, size = (0,) * len(PRIMES), CHUNK * SLAB
    for at in range(0, len(data), size):
        for k, piece in enumerate(chunk_hashes(data[at : at + size])):
            whole = joined(whole, at + k * CHUNK, piece)
    return whole[0] << 31 | whole[1]


@F.arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t) for t in utf8(texts)], pa.int64())


def colliding(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """The fingerprints, of those ``repeated``, under which different texts were found.

    ``documents`` has ``text``, ``n_bytes`` and ``fingerprint``.
    """
    last = F.greatest(F.lit(0), F.floor((F.col("n_bytes") - 1) / COMPARED_BYTES))
    pieces = F.transform(F.sequence(F.lit(0).cast("long"), last.cast("long")), lambda i: F.substring(
        F.col("text").cast("binary"), (i * COMPARED_BYTES + 1).cast("int"), F.lit(COMPARED_BYTES)))
    return (may_match(documents, F.col("fingerprint"), repeated.select("fingerprint"))
            .select("n_bytes", "fingerprint", pieces.alias("pieces"))
            .select("n_bytes", "fingerprint", F.posexplode("pieces").alias("at", "piece"))
            .groupBy("n_bytes", "fingerprint", "at").agg((F.min("piece") != F.max("piece")).alias("differ"))
            .where("differ").select("n_bytes", "fingerprint"))


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hashed=fingerprints) -> DataFrame:
    """Per row of ``documents``: which document of its group of equal texts stays.

    Returns the id under its own name, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``; other columns are not read.
    Texts are equal when their bytes are.  A NULL text counts as empty.  Rows that
    repeat an id are documents of their own; those with the largest id all count
    as kept.  A NULL id is kept only where its group has no other.  An empty table
    gives an empty result.
    """
    small_batches(documents)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = documents.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    rows = rows.withColumns({"n_bytes": F.octet_length("text").cast("long"), "fingerprint": hashed("text")})
    prints = saved(rows.select("id", "n_bytes", "fingerprint", F.sha2("text", 256).alias("text_sha256")), "fingerprints")

    def groups(by: list[str]) -> DataFrame:
        sizes = prints.groupBy(*by).agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        return saved(sizes.where("group_size > 1"), "copies")

    by = ["n_bytes", "fingerprint"]
    found = groups(by)
    if not colliding(rows, found).isEmpty():
        by.append("text_sha256")
        found = groups(by)
    return prints.join(found, by, "left").select(
        F.col("id").alias(id_col), F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce("keep_id", "id").eqNullSafe(F.col("id")).alias("kept"), "text_sha256")
