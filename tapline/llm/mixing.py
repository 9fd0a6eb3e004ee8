"""Mixing sources to target weights by repeating documents.

Each source gets a target of words from its weight.  A source's repetition rate
is its target over its size; every document is taken as many whole times as the
rate has, and once more with the probability of its fraction.  The draw is a hash
of the document's id, so that reruns agree and no document needs to know another.
One long document more or less can throw a small source far off, so every source
is drawn with several seeds and keeps the one that comes nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.common import saved

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32  # tried for each source


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``(source, source_size)`` with each source's ``target``, which add up to all sizes.

    Sources take ``weights`` in turn, by code point with NULL last.  A target
    stops at ``most`` times its source's size, and what is over goes to the others
    by weight.  Sources are met in the order in which they fill up as the share
    per unit of weight grows: the first that the remaining share does not fill
    ends the search.  One row per source passes through one task here.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights)).cast("int"))
    room = sizes.withColumn("weight", weight).withColumn("room", most * F.col("source_size"))
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    level = F.min_by("share", F.when(F.col("share") * F.col("weight") <= F.col("room"), F.col("place"))).over(everything)
    return (room.withColumns({"share": share, "place": F.row_number().over(filling)}).withColumn("level", level)
            .select("source", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target")))


def _targets(documents: DataFrame, id_col: str, text_col: str, source_col: str, weights, most, seed) -> tuple[DataFrame, DataFrame]:
    """``(id, source, size)`` of every document, and every source's size, target and seed."""
    sized = saved(documents.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sources, weights, most), "targets")
    return sized, saved(_seeded(sized, targets, most, range(seed, seed + SEEDS)), "seeded-targets")


def _seeded(sized: DataFrame, targets: DataFrame, most: float, seeds: Sequence[int]) -> DataFrame:
    """``targets`` with the ``seed`` whose draws come nearest to them; ties go to the first."""
    taken = [F.sum(sized["size"] * _copies(targets, sized["id"], most, F.lit(s))).alias(f"taken{s}") for s in seeds]
    found = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).groupBy(
        targets["source"], "source_size", "target").agg(*taken)
    off = F.array(*(F.struct(F.abs(F.col(f"taken{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed")) for s in seeds))
    return found.select("source", "source_size", "target", F.array_min(off)["seed"].alias("seed"))


def _copies(targets: DataFrame, key: Column, most: float, seed: Column) -> Column:
    """How often a document is taken: the whole part of its source's rate, and one more by chance."""
    rate = F.least(F.lit(float(most)), F.coalesce(F.try_divide(targets["target"], targets["source_size"]), F.lit(0.0)))
    draw = F.pmod(F.xxhash64(seed, key), F.lit(2**53)) / 2**53
    return F.floor(rate) + (draw < rate % 1).cast("long")


def mixed(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
          weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 0) -> DataFrame:
    """Per row of ``documents``: how often the mix takes it.

    Returns the id under its own name, ``size`` (words), ``source_size``,
    ``target`` (its source's) and ``copies``; other columns are not read.  NULL
    and empty texts have no words.  A NULL source is a source.  Rows that repeat
    an id are drawn alike.  An empty table gives an empty result.
    """
    sized, targets = _targets(documents, id_col, text_col, source_col, weights, most, seed)
    return sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        F.col("id").alias(id_col), "size", "source_size", "target", _copies(targets, F.col("id"), most, targets["seed"]).alias("copies"))


def repeated(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
             weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 0) -> DataFrame:
    """The mix itself: whole rows of ``documents``, each as many times as ``mixed`` says."""
    _, targets = _targets(documents, id_col, text_col, source_col, weights, most, seed)
    copies = _copies(targets, documents[f"`{id_col}`"], most, targets["seed"])
    taken = documents.join(targets, documents[f"`{source_col}`"].eqNullSafe(targets["source"])).select(
        *(documents[f"`{c}`"] for c in documents.columns), F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("_copy"))
    return taken.drop("_copy")
