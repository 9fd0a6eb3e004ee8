"""Vector codes: each part of a vector as the index of its nearest codebook entry.

Codebooks are refined over all vectors by rounds of assignment and averaging.  Each
task arranges its vectors' parts in trees, once, with the bounds, count and sum of
every node; the entries are arranged likewise in every round.  Both trees are then
walked down together: an entry node that lies further from a node of parts than
another entry node's furthest corner is out.  Where a single entry is left, the
whole node is its, by the sum that the node holds; the parts in leaves that stay
undecided are compared with the entries left.

Components are whole numbers, so that results do not depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.common import saved
from tapline.llm.vectors import dimensions, matrix, scaled, usable

LEAF = 32  # least parts in a leaf; fewer only where there are no more


class Tree:
    """Points halved at the median of their widest side, until a half would be smaller than ``leaf``.

    The nodes of a level are numbered from left to right, so that node ``k`` has the
    children ``2k`` and ``2k + 1``.  ``order`` lists the points from left to right.
    """

    def __init__(self, points: np.ndarray, leaf: int, order: np.ndarray | None = None):
        self.depth = max(0, int(np.log2(len(points) / leaf)))
        self.cuts = [np.array([0, len(points)])]  # where each level's nodes start, and the end of the last
        for _ in range(self.depth):
            last = self.cuts[-1]
            self.cuts.append(np.sort(np.append(last, (last[1:] + last[:-1]) // 2)))
        self.order = self.sorted(points) if order is None else order
        self.points = points[self.order]
        # Of each node of a level: its least and largest components, and the sum of its points.
        self.nodes = [[f.reduceat(self.points, cuts[:-1]) for f in (np.minimum, np.maximum, np.add)] for cuts in self.cuts]

    def sorted(self, points: np.ndarray) -> np.ndarray:
        order = np.arange(len(points))
        for cuts, halves in zip(self.cuts, self.cuts[1:]):
            for a, middle, b in zip(cuts, halves[1::2], cuts[1:]):
                some = points[order[a:b]]
                order[a:b] = order[a:b][np.argpartition(some[:, np.argmax(np.ptp(some, 0))], middle - a)]
        return order


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its length."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, np.diff(starts, append=len(values))


def near_enough(parts: Tree, level: int, node: np.ndarray, book: Tree, below: int, other: np.ndarray) -> np.ndarray:
    """Which pairs of nodes are no further apart than the furthest corners of the node's best pair."""
    (low, high, _), (near, far, _) = parts.nodes[level], book.nodes[below]
    one, two = high[node] - near[other], far[other] - low[node]
    least = (np.minimum(np.minimum(one, two), 0) ** 2).sum(1)
    most = (np.maximum(one, two) ** 2).sum(1)
    starts, lengths = runs(node)
    return least <= np.repeat(np.minimum.reduceat(most, starts), lengths)


def assign(parts: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to every point of ``parts``, the first of equals, and each entry's sum and count."""
    different, first = np.unique(entries, axis=0, return_index=True)
    book = Tree(different, 1)
    index = first[book.order]
    found = np.empty(len(parts.points), np.int64)
    sums, counts = np.zeros(entries.shape), np.zeros(len(entries), np.int64)
    node = other = np.zeros(1, np.int64)  # the pairs of nodes still open, in order of ``node``
    level = below = 0
    while True:
        keep = near_enough(parts, level, node, book, below, other)
        node, other = node[keep], other[keep]
        cuts, places = parts.cuts[level], book.cuts[below]
        starts, lengths = runs(node)
        alone = np.repeat(lengths == 1, lengths) & (np.diff(places)[other] == 1)
        for a, entry in zip(node[alone], index[places[other[alone]]]):
            found[cuts[a] : cuts[a + 1]] = entry
            sums[entry] += parts.nodes[level][2][a]
            counts[entry] += cuts[a + 1] - cuts[a]
        node, other = node[~alone], other[~alone]
        wide, deep = 1 + (level < parts.depth), 1 + (below < book.depth)
        if wide == deep == 1:
            break
        level, below = level + wide - 1, below + deep - 1
        node = (node[:, None, None] * wide + np.arange(wide)[:, None] + np.zeros(deep, np.int64)).ravel()
        other = (other[:, None, None] * deep + np.zeros((wide, 1), np.int64) + np.arange(deep)).ravel()
        order = np.argsort(node, kind="stable")
        node, other = node[order], other[order]
    starts, lengths = runs(node)
    for start, length in zip(starts, lengths):
        a = node[start]
        left = np.sort(np.concatenate([index[places[b] : places[b + 1]] for b in other[start : start + length]]))
        some, chosen = parts.points[cuts[a] : cuts[a + 1]], entries[left]
        nearest = left[np.argmin((chosen**2).sum(1) - 2 * some @ chosen.T, axis=1)]
        found[cuts[a] : cuts[a + 1]] = nearest
        np.add.at(sums, nearest, some)
        counts += np.bincount(nearest, minlength=len(entries))
    by_row = np.empty_like(found)
    by_row[parts.order] = found
    return by_row, sums, counts


def arranged(rows: DataFrame, parts: int) -> DataFrame:
    """The rows' ``id`` and ``vector`` in batches, with the order of each part's tree; saved."""
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch["vector"], size)
                orders = [Tree(part, LEAF).order.astype("<i4") for part in np.split(points, parts, axis=1)]
                yield pa.record_batch([
                    pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["id"]),
                    pa.array([points.astype("<i4").tobytes()]), pa.array([np.concatenate(orders).tobytes()])], ["ids", "points", "orders"])

    size = dimensions(rows)
    if size % parts:
        raise ValueError(f"{size} components cannot be cut into {parts} equal parts")
    kind = rows.schema["id"].dataType.simpleString()
    return saved(rows.mapInArrow(arrange, f"ids array<{kind}>, points binary, orders binary"), "vector-trees")


def trees(batch: dict, parts: int) -> list[Tree]:
    """The tree of each part in a row of ``arranged``."""
    orders = np.frombuffer(batch["orders"], "<i4").reshape(parts, -1)
    points = np.frombuffer(batch["points"], "<i4").astype(np.float64).reshape(orders.shape[1], -1)
    return [Tree(part, LEAF, order) for part, order in zip(np.split(points, parts, axis=1), orders)]


def refined(batches: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` (part, entry, component) with every entry that is some part's nearest as the floor of their mean."""
    parts, entries, size = books.shape

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape), np.zeros(books.shape[:2], np.int64)
        for row in (r for batch in rows for r in batch.to_pylist()):
            for k, tree in enumerate(trees(row, parts)):
                _, some, n = assign(tree, books[k])
                sums[k] += some
                counts[k] += n
        part, entry = np.nonzero(counts)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                               pa.array(list(sums[part, entry].astype(np.int64)), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    means = batches.select("points", "orders").mapInArrow(add, "part long, entry long, n long, sums array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(size))).alias("sums"))
    books = books.copy()
    for row in means.collect():  # a row for each entry of the codebooks
        books[row.part, row.entry] = np.array(row.sums) // row.n
    return books


def learned(rows: DataFrame, parts: int, entries: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """The vectors of ``rows`` as ``arranged``, and a codebook for each part.

    Codebooks start as the parts of the vectors with the smallest ids.
    """
    batches = arranged(rows, parts)
    first = [r.vector for r in rows.orderBy("id", "vector").limit(entries).collect()]
    size = len(first[0]) // parts if first else 0
    books = np.array(first, np.float64).reshape(len(first), parts, size).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = refined(batches, books)
    return batches, books


def encoded(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = 256,
            rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``id``, the index of the nearest entry for each part (``code``) and the squared ``error``; and the codebooks.

    Components count as floor(``scale`` * x), in the error and the codebooks too.
    Rows without a vector, or with a NULL or non-finite component, are left out; rows
    that repeat an id get a code each.  With fewer vectors than ``entries`` the
    codebooks are that much smaller.  Vectors of different lengths, and components too
    large for exact sums, raise ValueError.  The id may be of any type, a struct
    of several columns too.
    """
    vector = F.col(f"`{vector_col}`")
    rows = vectors.where(usable(vector)).select(F.col(f"`{id_col}`").alias("id"), scaled(vector, scale).alias("vector"))
    batches, books = learned(rows, parts, entries, rounds)

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for ids, row in zip(batch["ids"], batch.select(["points", "orders"]).to_pylist()):
                codes, errors = [], 0
                for tree, book in zip(trees(row, parts), books):
                    codes.append(assign(tree, book)[0])
                    errors = errors + ((tree.points - book[codes[-1][tree.order]]) ** 2).sum(1)[np.argsort(tree.order)]
                yield pa.record_batch([ids.values, pa.array(list(np.array(codes).T), pa.list_(pa.int64())), pa.array(errors.astype(np.int64))],
                                      ["id", "code", "error"])

    kind = rows.schema["id"].dataType.simpleString()
    return batches.mapInArrow(encode, f"id {kind}, code array<long>, error long"), books.astype(np.int64)
