"""Hard negatives: for anchor vectors, other labels' vectors that score almost as high as a positive.

Scores are inner products.  Vectors are kept in buckets of similar length, with a
sorted list of the values at each coordinate.  A score that has to be reached, and
the length of a bucket's longest vector, say how small the angle to an anchor must
be; that leaves a range of values at each coordinate.  The rows inside the ranges of
the anchor's largest coordinates are compared exactly, all others cannot reach the
score.

Anchors meet buckets in blocks of rows, and every block adds its best few to an
anchor's result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.common import saved, small_batches
from tapline.llm.vectors import dimensions, matrix, scaled, usable

BUCKET = 2048  # most vectors in a bucket
BLOCK = 2**15  # about the most in a block of buckets
ANCHORS = 512  # most in a block of anchors
FOCUS = 3  # coordinates of an anchor whose ranges are intersected
SLACK = 1e-9  # of rounding, by which ranges are widened
NO_SCORE = -np.inf


class Bucket:
    """Vectors of similar length with their ids and labels, and each coordinate's rows in order of its value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, order: np.ndarray | None = None):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        units = vectors / np.maximum(lengths, SLACK)[:, None]
        self.order = np.argsort(units, axis=0, kind="stable") if order is None else order
        self.values = np.take_along_axis(units, self.order, 0)

    def ranges(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Whether each anchor can score ``least`` here, its focus coordinates, and the stretch of each one's list that may.

        A unit vector at an angle of at most ``a`` to the anchor, which is at an angle
        of ``b`` to an axis, is at one from ``b - a`` to ``b + a`` to that axis.
        """
        lengths = np.maximum(np.linalg.norm(anchors, axis=1), SLACK)
        needed = least / (lengths * max(self.longest, SLACK))
        focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
        axis = np.arccos(np.clip(np.take_along_axis(anchors, focus, 1) / lengths[:, None], -1, 1))
        # A score of zero or less can be reached by short vectors at any angle.
        angle = np.where(needed > 0, np.arccos(np.clip(needed, -1, 1)), np.pi)[:, None]
        low, high = np.cos(np.minimum(axis + angle, np.pi)) - SLACK, np.cos(np.maximum(axis - angle, 0)) + SLACK
        start, end = np.empty(focus.shape, np.int64), np.empty(focus.shape, np.int64)
        for at in np.unique(focus):
            here = focus == at
            start[here] = np.searchsorted(self.values[:, at], low[here], "left")
            end[here] = np.searchsorted(self.values[:, at], high[here], "right")
        return needed <= 1 + SLACK, focus, start, end

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Exact scores by anchor and row; ``NO_SCORE`` where ``least`` is out of reach."""
        found = np.full((len(anchors), len(self.ids)), NO_SCORE)
        reached, focus, start, end = self.ranges(anchors, least)
        whole = reached & (end - start == len(self.ids)).all(1)
        found[whole] = anchors[whole] @ self.vectors.T
        for k in np.flatnonzero(reached & ~whole):
            inside = np.zeros(len(self.ids), np.int8)
            for at, a, b in zip(focus[k], start[k], end[k]):
                inside[self.order[a:b, at]] += 1
            rows = np.flatnonzero(inside == focus.shape[1])
            found[k, rows] = self.vectors[rows] @ anchors[k]
        return found


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of each row's ``most`` highest scores, equal ones by smaller id; ``NO_SCORE`` is left out."""
    some = min(most, scores.shape[1])
    bound = -np.partition(-scores, some - 1, axis=1)[:, some - 1]
    row, place = np.nonzero((scores >= bound[:, None]) & (scores > NO_SCORE))
    order = np.lexsort((ids[place], -scores[row, place], row))
    row, place = row[order], place[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < most], place[rank < most]


def bucketed(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``id, label, vector`` as numbered blocks of buckets, longest vectors first; and how many blocks there are."""
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(list(batches))  # of about BLOCK rows
        if not len(table):
            return
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        vectors = matrix(table["vector"].combine_chunks(), size)
        orders = [Bucket(ids[k : k + BUCKET], labels[k : k + BUCKET], vectors[k : k + BUCKET]).order for k in range(0, len(ids), BUCKET)]
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([BUCKET], pa.int32()), *(pa.array([a.tobytes()]) for a in (
            ids.astype("<i8"), labels.astype("<i8"), vectors.astype("<i4"), np.concatenate(orders).astype("<i2")))],
            ["block", "bucket", "ids", "labels", "vectors", "orders"])

    count = rows.count()
    blocks = max(1, -(-count // BLOCK), min(rows.sparkSession.sparkContext.defaultParallelism, -(-count // BUCKET)))
    length = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    spread = rows.withColumn("length", length).repartitionByRange(blocks, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    return saved(spread.select("id", "label", "vector").mapInArrow(
        arrange, "block int, bucket int, ids binary, labels binary, vectors binary, orders binary"), "vector-buckets"), blocks


def buckets(row: dict, size: int) -> Iterator[Bucket]:
    ids, labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
    vectors, orders = (np.frombuffer(row[c], t).reshape(-1, size) for c, t in (("vectors", "<i4"), ("orders", "<i2")))
    for k in range(0, len(ids), row["bucket"]):
        some = slice(k, k + row["bucket"])
        yield Bucket(ids[some], labels[some], vectors[some].astype(np.float64), orders[some])


def meet(index: DataFrame, blocks: int, anchors: DataFrame, size: int, search: Callable, kind: str) -> DataFrame:
    """``search(buckets, ids, labels, vectors, anchors)`` for every block of the index and every group of anchors.

    Every anchor has to meet every row once.  A group of anchors is copied to each
    block; neither side is gathered anywhere.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                group = row["anchors"]
                ids, labels = (np.array([a[c] for a in group], np.int64) for c in ("id", "label"))
                found = search(buckets(row, size), ids, labels, np.array([a["vector"] for a in group], np.float64), group)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in map(np.concatenate, zip(*found))], kind.replace(" long", "").split(", "))

    group = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-anchors.count() // ANCHORS))))
    groups = anchors.groupBy(group.alias("group")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    pairs = saved(groups, "anchors").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(index, "block")
    return pairs.drop("group", "block").mapInArrow(run, kind)


def first(rows: DataFrame, by: list[str], score: str, partner: str, most: int) -> DataFrame:
    """The ``most`` rows with the highest ``score`` for each ``by``, equal ones by smaller ``partner``, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), partner)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, band: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` whose score is in the ``band``.

    Positives have the anchor's label, negatives another; the band is in percent of
    the positive's score.  Components count as floor(``scale`` * x).  Rows without a
    label or vector, or with a NULL or non-finite component, take no part; an id that
    repeats counts once, with its smallest label and vector.  An anchor without a
    positive, and a positive without such negatives, has no rows.
    """
    small_batches(vectors)
    label, vector = F.col(f"`{label_col}`"), F.col(f"`{vector_col}`")
    rows = vectors.where(label.isNotNull() & usable(vector)).select(
        F.col(f"`{id_col}`").alias("id"), F.struct(label.cast("long").alias("label"), scaled(vector, scale).alias("vector")).alias("row"),
        is_anchor.alias("is_anchor"))
    rows = saved(rows.groupBy("id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select(
        "id", "row.label", "row.vector", "is_anchor"), "labelled-vectors")
    size = dimensions(rows)
    index, blocks = bucketed(rows, size)
    anchors = rows.where("is_anchor").select("id", "label", "vector")

    def same_label(found: Iterator[Bucket], ids, labels, points, group):
        top = np.full((len(ids), positives), NO_SCORE)
        for bucket in found:
            scores = bucket.scores(points, top.min(1))
            scores[(labels[:, None] != bucket.labels) | (ids[:, None] == bucket.ids)] = NO_SCORE
            anchor, place = best(scores, bucket.ids, positives)
            top = np.partition(np.hstack([top, scores]), -positives, axis=1)[:, -positives:]
            yield ids[anchor], bucket.ids[place], scores[anchor, place]

    pairs = meet(index, blocks, anchors, size, same_label, "id long, positive_id long, positive_score long")
    known = saved(first(pairs, ["id"], "positive_score", "positive_id", positives).groupBy("id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    def other_label(found: Iterator[Bucket], ids, labels, points, group):
        known = np.full((2, len(ids), positives), NO_SCORE)
        for k, anchor in enumerate(group):
            for n, pair in enumerate(anchor["positives"]):
                known[:, k, n] = pair["positive_id"], pair["positive_score"]
        least = np.where(known[1] > NO_SCORE, known[1] * band[0] / 100, np.inf).min(1)
        for bucket in found:
            scores = bucket.scores(points, least)
            scores[labels[:, None] == bucket.labels] = NO_SCORE
            for positive, score in known.transpose(2, 0, 1):
                low, high = (score[:, None] * share for share in band)
                inside = np.where((low <= 100 * scores) & (100 * scores <= high), scores, NO_SCORE)
                anchor, place = best(inside, bucket.ids, negatives)
                yield ids[anchor], positive[anchor], score[anchor], bucket.ids[place], scores[anchor, place]

    kind = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    pairs = meet(index, blocks, anchors.join(known, "id"), size, other_label, kind)
    return first(pairs, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
