"""Connected components of a graph of any size, by alternating star operations.

Each round makes two passes over the edges.  The *large star* links every larger
neighbour of a node to the smallest one around it; the *small star* does the same
for the smaller neighbours.  Edges turn into stars centred on the smallest id of
their component, in a number of rounds that grows with the logarithm of the
longest path.  A node with very many neighbours is reduced by partial
aggregation and its edges are joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.sources.storage import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: their number and two sums of hashes."""
    h = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h), F.sum(F.hash("a", "b").cast("long"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id that an edge links to another one.

    ``edges`` has two columns of one comparable type, in any order and with any
    repeats; edges with a NULL end and loops link nothing.  The component is its
    smallest id.  Rounds go on until the edges no longer change.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    stars = reliable_checkpoint(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                                .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before, now = None, _state(stars)
    while now[0] and now != before:
        stars = reliable_checkpoint(_small_star(_large_star(stars)))
        before, now = now, _state(stars)
    centres = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(centres)
