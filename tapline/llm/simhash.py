"""Near duplicates by SimHash, found with a table of distances to reference fingerprints.

Each distinct fingerprint's Hamming distances to a fixed set of references are
worked out once.  By the triangle inequality two fingerprints can differ by at
most ``max_bits`` only if none of these distances differs by more, so one look at
the table discards nearly all pairs; the rest are verified bit by bit.  Pairs are
looked at inside buckets alone: the 64 bits are cut into blocks, and two
fingerprints that differ in ``max_bits`` bits agree on all but that many blocks,
so they meet in the bucket of the blocks they share.  A bucket holds distinct
fingerprints that agree on most bits, at most 2**22 with the defaults, however
many documents there are; it returns the links of its groups, not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tapline.llm.common import saved, small_batches, utf8
from tapline.operators.graph import connected_components

SEED = 42
REFERENCES = np.array([xxhash.xxh64_intdigest(b"reference %d" % k) for k in range(16)], np.uint64)


def simhash(text: bytes, shingle: int) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; 0 without words.

    Shingles are runs of ``shingle`` words after lower-casing A-Z, joined by a
    space and hashed with XXH64; a shorter text is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), "<u8", n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        some = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def simhashes(shingle: int):
    """A column function: text to fingerprint, as a signed long."""
    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, shingle) for t in utf8(texts)], np.uint64).view(np.int64))

    return of


def linked(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of its group's first one; links chain."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    first, group = table[:, 0], np.full(len(prints), -1)
    for start in range(len(prints)):
        if group[start] >= 0:
            continue
        group[start], todo = start, [start]
        while todo:
            i = todo.pop()
            low, high = np.searchsorted(first, [first[i] - max_bits, first[i] + max_bits + 1])
            near = low + np.flatnonzero(group[low:high] < 0)
            near = near[np.abs(table[near] - table[i]).max(axis=1, initial=0) <= max_bits]
            near = near[np.bitwise_count(prints[near] ^ prints[i]) <= max_bits]
            group[near] = start
            todo.extend(near.tolist())
    out = np.empty(len(prints), np.int64)
    out[order] = order[group]
    return out


def bucket_masks(max_bits: int, blocks: int) -> list[int]:
    """The bits that each choice of all blocks but ``max_bits`` covers, as signed longs."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Edges ``(a, b)`` that join all distinct ``fingerprint`` within ``max_bits`` of each other."""
    def bucket(k: int, mask: int) -> Column:
        return F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))

    buckets = F.array(*(bucket(k, m) for k, m in enumerate(bucket_masks(max_bits, blocks))))
    members = (prints.select(F.explode(buckets).alias("bucket"), "fingerprint").groupBy("bucket")
               .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1).select("prints"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy()
            ends = np.cumsum(batch.column(0).value_lengths().to_numpy())
            root = np.arange(len(values))
            for low, high in zip([0, *ends[:-1]], ends):
                root[low:high] = low + linked(values[low:high].view(np.uint64), max_bits)
            moved = np.flatnonzero(root != np.arange(len(values)))
            yield pa.record_batch([pa.array(values[moved]), pa.array(values[root[moved]])], ["a", "b"])

    return members.mapInArrow(edges, "a long, b long")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle: int = 3, max_bits: int = 2, blocks: int = 6) -> DataFrame:
    """Per row of ``documents``: its fingerprint and the group of near copies it belongs to.

    Returns the id under its own name, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that chains of links of at most ``max_bits``
    differing bits reach.  Other columns are not read.  Texts without words, NULL
    ones too, have fingerprint zero and are linked like any other.  Rows that
    repeat an id are judged one by one.  Rows with a NULL id get their group's
    id, NULL if it holds no other.  An empty table gives an empty result.
    """
    small_batches(documents)
    prints = saved(documents.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                                    simhashes(shingle)(F.col(f"`{text_col}`")).alias("fingerprint")), "simhashes")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct-simhashes")
    groups = connected_components(links(distinct, max_bits, blocks))
    named = (distinct.join(groups, distinct["fingerprint"] == groups["id"], "left")
             .select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")))
    ids = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = saved(named.join(ids, "component").select("fingerprint", "component_id"), "near-copies")
    return prints.join(found, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
