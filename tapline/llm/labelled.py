"""Bounded samples of labelled documents, from which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.common import saved, small_batches


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for documents whose labels are kept for testing: CRC-32 of the id as text, modulo ``parts``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(parts)) == part


def sample(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, most: dict[int, int]) -> DataFrame:
    """``(id, text, label)`` of at most ``most[label]`` documents of each label, picked by a hash of their id.

    ``labels`` has ``id`` and ``label``; rows without either count for nothing.
    """
    small_batches(documents)
    picked = None
    for label, n in most.items():
        rows = labels.where((F.col("label") == label) & F.col("id").isNotNull()).distinct()
        rows = rows.orderBy(F.xxhash64("id"), "id").limit(n)
        picked = rows if picked is None else picked.union(rows)
    # No more rows than ``most`` adds up to, each a few bytes.
    rows = documents.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    return saved(rows.join(F.broadcast(saved(picked, "labelled-ids")), "id"), "labelled")
