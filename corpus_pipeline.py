"""From raw documents to a training mix.

Each stage takes ``(spark, documents, tables_folder)`` and returns what it keeps,
with the columns of ``documents``; ``run`` saves every stage's result before the
next one reads it.  Documents without an id cannot be told apart, so the stages
that drop documents by id keep them.  Of rows that repeat an id and its text one
stays; where the texts differ, the rows go only if all of them are to go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import decontaminate, exact_dedup, mixing, quality, simhash
from tapline.llm.common import saved
from tapline.llm.labelled import held_out
from tapline.sources.tables import read_table


def good_quality(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly good."""
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id"), 3, 1))
    score = quality.scored(documents, labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    return documents.withColumn("_score", score).where("_score >= 0.5").select(documents.columns)


def _without(documents: DataFrame, found: DataFrame, dropped: Column) -> DataFrame:
    """``documents`` less the ids whose rows in ``found`` are all ``dropped``."""
    gone = found.groupBy("doc_id").agg(F.every(dropped).alias("gone")).where("gone").select("doc_id")
    return documents.join(saved(gone, "dropped"), "doc_id", "left_anti").select(documents.columns)


def one_of_each(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    found = saved(exact_dedup.exact_duplicates(documents), "copies-found")
    left = _without(documents, found, ~F.col("kept"))
    again = saved(found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if again.isEmpty():
        return left
    once = left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(again, "doc_id", "left_anti").select(documents.columns).unionByName(once.select(documents.columns))


def one_of_near_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near copies."""
    found = simhash.near_duplicates(documents, shingle=3, max_bits=2)
    return _without(documents, found, F.col("doc_id") != F.col("component_id"))


def without_benchmark(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.contamination(documents, read_table(spark, root, "benchmark"), window=10)
    return found.where(F.size("found.spans") == 0).select(documents.columns)


def weighted_mix(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that their sources come near their target weights."""
    return mixing.repeated(documents, weights=(5, 2, 1), most=3.0)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", one_of_each),
    ("SimHash near-dedup", one_of_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("mixing to target weights", weighted_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix made of the ``documents`` table in ``root``."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, root), name.replace(" ", "-"))
    return documents
