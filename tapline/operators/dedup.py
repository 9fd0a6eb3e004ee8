"""Keeping one row per key.

Deduplication is an aggregation, not a window: each key keeps the minimum of a
struct whose leading fields are the sort key.  Spark aggregates that struct
partially on the map side, so a key that holds a large share of the rows (all
NULL ids of a day collapse into one key) is reduced inside every task before
the shuffle instead of being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline import schemas

SNAPSHOT_ORDER = ["page_number", "landed_at"] + [f for f in schemas.RECORD_FIELDS if f != "id"]

def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    nulls_last: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct ``keys``: the row that sorts first by ``order``.

    ``order`` lists column names compared ascending; those also named in
    ``nulls_last`` put NULL after every value (others put NULL first).  The
    columns of ``df`` that are neither keys nor in ``order`` are carried along
    and break any remaining tie, so the survivor never depends on partitioning.
    NULL keys form one group, as in ``GROUP BY``.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    parts: list[Column] = []
    for name in order:
        if name in nulls_last:
            parts.append(F.col(name).isNull().alias(f"__null_{name}"))
        parts.append(F.col(name))
    parts.extend(F.col(c) for c in rest)
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def snapshot_gold_rows(snapshots: DataFrame) -> DataFrame:
    """The records a day load keeps: one per ``(source_date, id)``.

    The survivor has the lowest ``page_number``, then the earliest
    ``landed_at``, then the smallest remaining fields in table order with NULLs
    last.  All NULL ids of a day count as one id, so at most one row with a NULL
    id survives per day.
    """
    return keep_first(
        snapshots,
        keys=["source_date", "id"],
        order=SNAPSHOT_ORDER,
        nulls_last=schemas.VALUE_FIELDS,
    )


def snapshot_gold_ranges(snapshots: DataFrame) -> DataFrame:
    """:func:`snapshot_gold_rows` in ranges of date and id, ready to be written by date without another shuffle.

    Rows without an id, all one key of their date, are reduced before they meet.
    """
    nameless = snapshot_gold_rows(snapshots.where(F.col("id").isNull()))
    rows = snapshots.where(F.col("id").isNotNull()).union(nameless)
    return snapshot_gold_rows(rows.repartitionByRange("source_date", "id"))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``keys``; with ``order_by`` the first in that order.

    Without an order the survivor is whichever row Spark meets first, as a plain
    ``dropDuplicates`` gives; pass an order for repeatable output.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    return keep_first(df, keys, order_by)
