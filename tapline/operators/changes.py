"""Day-over-day changes of the directory.

Snapshot dates are the distinct dates of the table, in order; "the previous
date" of a snapshot is the one before it in that list, whatever the calendar
gap.  All comparisons run on gold rows (one per id and date) without NULL ids.

Each gold row is annotated once: a window per id gives the date and values of
the same id's previous and next listing, and a join with the table of snapshot
dates (one row per date) gives the previous and next snapshot dates.  Every
report below is a filter or an aggregation of that one annotated table, so it
costs one shuffle on id.  A window group is one brewery's history, at most one
row per snapshot date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline import schemas
from tapline.functions import count_true, same_value


def snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """``source_date, prev_date, next_date, idx`` for each distinct snapshot date.

    The window sees one row per date, so its single partition is as small as the
    calendar of snapshots.
    """
    dates = snapshots.select("source_date").where(F.col("source_date").isNotNull()).distinct()
    w = Window.orderBy("source_date")
    return dates.select(
        "source_date",
        F.lag("source_date").over(w).alias("prev_date"),
        F.lead("source_date").over(w).alias("next_date"),
        F.row_number().over(w).alias("idx"),
    )


def values_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f).alias(f) for f in schemas.VALUE_FIELDS]).alias(f"{prefix}values")


def values_differ(a: str, b: str) -> Column:
    """Any of the 15 value fields differs between struct columns ``a`` and ``b``.

    NULLs are equal to each other and text is compared exactly.
    """
    out = F.lit(False)
    for f in schemas.VALUE_FIELDS:
        out = out | ~same_value(F.col(f"{a}.{f}"), F.col(f"{b}.{f}"))
    return out


def annotated(gold_raw: DataFrame, dates: DataFrame) -> DataFrame:
    """Gold rows with NULL ids dropped, each with its neighbours in time.

    Adds ``prev_date``/``next_date`` (snapshot dates around the row's date),
    ``prev_seen``/``next_seen`` (dates of the same id's previous and next
    listing), ``values`` and ``prev_values``.
    """
    rows = gold_raw.where(F.col("id").isNotNull()).select("source_date", "id", values_struct())
    w = Window.partitionBy("id").orderBy("source_date")
    rows = rows.select(
        "*",
        F.lag("source_date").over(w).alias("prev_seen"),
        F.lead("source_date").over(w).alias("next_seen"),
        F.lag("values").over(w).alias("prev_values"),
    )
    return rows.join(dates.select("source_date", "prev_date", "next_date"), "source_date")


def _on_previous() -> Column:
    return F.col("prev_seen").isNotNull() & (F.col("prev_seen") == F.col("prev_date"))


def _added() -> Column:
    return F.col("prev_date").isNotNull() & ~F.coalesce(_on_previous(), F.lit(False))


def _removed_next() -> Column:
    return F.col("next_date").isNotNull() & (
        F.col("next_seen").isNull() | (F.col("next_seen") != F.col("next_date"))
    )


def new_breweries(ann: DataFrame) -> DataFrame:
    """Ids listed on a date but not on the previous snapshot date."""
    return ann.where(_added()).select(
        "source_date",
        "id",
        F.col("values.name").alias("name"),
        F.col("values.brewery_type").alias("brewery_type"),
        F.col("values.state").alias("state"),
        F.col("prev_seen").isNotNull().alias("returning"),
    )


def dropped_breweries(ann: DataFrame) -> DataFrame:
    """Ids listed on the previous snapshot date and missing from a date."""
    return ann.where(_removed_next()).select(
        F.col("next_date").alias("source_date"),
        "id",
        F.col("values.name").alias("name"),
        F.col("values.brewery_type").alias("brewery_type"),
        F.col("values.state").alias("state"),
    )


def type_changes(ann: DataFrame) -> DataFrame:
    """Ids whose type differs from the previous snapshot date's."""
    changed = _on_previous() & ~same_value(F.col("values.brewery_type"), F.col("prev_values.brewery_type"))
    return ann.where(changed).select(
        "source_date",
        "id",
        F.col("prev_values.brewery_type").alias("previous_type"),
        F.col("values.brewery_type").alias("new_type"),
    )


def daily_change_summary(ann: DataFrame, dates: DataFrame) -> DataFrame:
    """Per snapshot date but the first: listed, added, removed, changed, unchanged."""
    on_prev = F.coalesce(_on_previous(), F.lit(False))
    differ = values_differ("values", "prev_values")
    here = ann.groupBy("source_date").agg(
        F.count(F.lit(1)).alias("listed"),
        count_true(_added()).alias("added"),
        count_true(on_prev & differ).alias("changed"),
        count_true(on_prev & ~differ).alias("unchanged"),
    )
    gone = (
        ann.where(_removed_next())
        .groupBy(F.col("next_date").alias("source_date"))
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    base = dates.where(F.col("prev_date").isNotNull()).select("source_date")
    out = base.join(here, "source_date", "left").join(gone, "source_date", "left")
    cols = ["listed", "added", "removed", "changed", "unchanged"]
    return out.select("source_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def snapshot_diff(gold_raw: DataFrame, d1: _dt.date, d2: _dt.date) -> DataFrame:
    """Compare two dates id by id: added, removed, changed or unchanged.

    Both dates' rows are grouped by id, so the comparison needs one
    aggregation and no join.  ``changed_fields`` lists differing fields in
    table order, empty unless changed.
    """
    rows = gold_raw.where(F.col("id").isNotNull() & F.col("source_date").isin(d1, d2))
    v = values_struct()
    paired = rows.groupBy("id").agg(
        F.max(F.when(F.col("source_date") == F.lit(d1), v)).alias("a"),
        F.max(F.when(F.col("source_date") == F.lit(d2), v)).alias("b"),
        F.max((F.col("source_date") == F.lit(d1)).cast("int")).alias("on_a"),
        F.max((F.col("source_date") == F.lit(d2)).cast("int")).alias("on_b"),
    )
    both = (F.col("on_a") == 1) & (F.col("on_b") == 1)
    flags = [
        F.when(both & ~same_value(F.col(f"a.{f}"), F.col(f"b.{f}")), F.lit(f)) for f in schemas.VALUE_FIELDS
    ]
    fields = F.filter(F.array(*flags), lambda x: x.isNotNull())
    change = (
        F.when(F.col("on_a") == 0, F.lit("added"))
        .when(F.col("on_b") == 0, F.lit("removed"))
        .when(F.size(fields) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return paired.select("id", change.alias("change"), fields.alias("changed_fields"))


def brewery_presence(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Per id: first and last date seen, dates listed, gaps, and listed on the latest date.

    A gap is a maximal run of snapshot dates between the first and last sighting
    on which the id is absent; consecutive sightings more than one snapshot
    apart bound exactly one gap.
    """
    seen = snapshots.where(F.col("id").isNotNull()).select("id", "source_date").distinct()
    seen = seen.join(dates.select("source_date", "idx"), "source_date")
    w = Window.partitionBy("id").orderBy("idx")
    step = F.col("idx") - F.lag("idx").over(w)
    marked = seen.withColumn("__gap", F.coalesce((step > 1).cast("int"), F.lit(0)))
    latest = dates.agg(F.max("source_date")).scalar()
    per_id = marked.groupBy("id").agg(
        F.min("source_date").alias("first_seen_date"),
        F.max("source_date").alias("last_seen_date"),
        F.count(F.lit(1)).alias("dates_listed"),
        F.sum("__gap").cast("long").alias("gaps"),
    )
    return per_id.withColumn("listed_now", F.col("last_seen_date") == latest)
