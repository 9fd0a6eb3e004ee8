"""Kept tables of brewery history: the current directory and type-2 history.

Both tables can be built in one pass over all gold rows, and both can be
maintained by merging one new snapshot date at a time.  Merging is written so
that re-merging the latest date changes nothing, and merging the dates one by
one in date order gives the same table as the one-pass build.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.changes import values_differ, values_struct

CURRENT_FIELDS = (
    ["id"] + schemas.VALUE_FIELDS + ["first_seen_date", "last_seen_date", "listed_now"]
)
HISTORY_FIELDS = ["id", "version", "valid_from", "valid_to"] + schemas.VALUE_FIELDS + ["is_current"]


def _known_ids(gold_raw: DataFrame) -> DataFrame:
    return gold_raw.where(F.col("id").isNotNull())


# --- current directory ---


def _current_state(rows: DataFrame) -> DataFrame:
    """Reduce rows ``(id, seen_first, seen_last, values)`` to one row per id.

    The values come from the latest sighting.  ``min``/``max`` make the reduction
    associative and idempotent, which is what lets merges equal the bulk build.
    """
    return rows.groupBy("id").agg(
        F.min("seen_first").alias("first_seen_date"),
        F.max(F.struct(F.col("seen_last").alias("d"), F.col("values").alias("v"))).alias("latest"),
    )


def _current_table(state: DataFrame, latest: Column) -> DataFrame:
    return state.select(
        "id",
        *[F.col(f"latest.v.{f}").alias(f) for f in schemas.VALUE_FIELDS],
        "first_seen_date",
        F.col("latest.d").alias("last_seen_date"),
        (F.col("latest.d") == latest).alias("listed_now"),
    )


def current_directory(gold_raw: DataFrame, latest_date: Column | None = None) -> DataFrame:
    """One row per id: latest listed values, first and last date seen, listed now."""
    rows = _known_ids(gold_raw).select(
        "id",
        F.col("source_date").alias("seen_first"),
        F.col("source_date").alias("seen_last"),
        values_struct(),
    )
    latest = latest_date if latest_date is not None else gold_raw.agg(F.max("source_date")).scalar()
    return _current_table(_current_state(rows), latest)


def merge_current(current: DataFrame, day_rows: DataFrame, date: _dt.date) -> DataFrame:
    """Merge one date's gold rows into a current-directory table.

    Known ids get the day's values when the day is their latest sighting; new
    ids are inserted.  ``listed_now`` is re-derived against the newest date in
    the merged table.  The only join is on ``id``: with the table bucketed by
    id, only the day's rows are shuffled.
    """
    cur = current.select("id", "first_seen_date", "last_seen_date", values_struct().alias("cv"))
    day = _known_ids(day_rows).where(F.col("source_date") == F.lit(date)).select(
        "id", values_struct().alias("dv")
    )
    joined = cur.join(day, "id", "full_outer")
    on_day = F.col("dv").isNotNull()
    known = F.col("last_seen_date").isNotNull()
    take_day = on_day & (~known | (F.lit(date) >= F.col("last_seen_date")))
    newest = F.greatest(F.lit(date), current.agg(F.max("last_seen_date")).scalar())
    last_seen = F.when(take_day, F.lit(date)).otherwise(F.col("last_seen_date"))
    values = F.when(take_day, F.col("dv")).otherwise(F.col("cv"))
    return joined.select(
        "id",
        *[values[f].alias(f) for f in schemas.VALUE_FIELDS],
        F.least(F.col("first_seen_date"), F.when(on_day, F.lit(date))).alias("first_seen_date"),
        last_seen.alias("last_seen_date"),
        (last_seen == newest).alias("listed_now"),
    )


# --- type-2 history ---


def history_from(ann: DataFrame, latest: Column) -> DataFrame:
    """Versions of every id from annotated gold rows (see :func:`changes.annotated`).

    A version starts at an id's first row, after an absence on the previous
    snapshot date, or when any value field changed.  Versions are numbered per
    id by a running count of starts; the window sees one id's rows.
    """
    on_prev = F.col("prev_seen").isNotNull() & (F.col("prev_seen") == F.col("prev_date"))
    starts = ~F.coalesce(on_prev, F.lit(False)) | values_differ("values", "prev_values")
    w = Window.partitionBy("id").orderBy("source_date").rowsBetween(Window.unboundedPreceding, 0)
    numbered = ann.withColumn("version", F.sum(starts.cast("int")).over(w).cast("int"))
    versions = numbered.groupBy("id", "version").agg(
        F.min(F.struct("source_date", "values")).alias("first"),
        F.max("source_date").alias("valid_to"),
    )
    return versions.select(
        "id",
        "version",
        F.col("first.source_date").alias("valid_from"),
        "valid_to",
        *[F.col(f"first.values.{f}").alias(f) for f in schemas.VALUE_FIELDS],
        (F.col("valid_to") == latest).alias("is_current"),
    )


def merge_history(
    history: DataFrame,
    day_rows: DataFrame,
    date: _dt.date,
    previous: _dt.date | None,
    following: _dt.date | None = None,
) -> DataFrame:
    """Merge snapshot date ``date`` into a type-2 history table.

    ``previous`` and ``following`` are the merged snapshot dates just before and after
    it, None where there is none.  Dates may come in any order, and again: what the
    table says of ``date`` is taken out, versions that ran through it end before it and
    start anew after it, and a version of the day's values joins them where these are
    equal.  So the table is always what :func:`history_from` gives for the dates merged.

    The only join and grouping are on ``id``: with the table bucketed by id, only the
    day's rows are shuffled.
    """
    merged_to = history.agg(F.max("valid_to")).first()[0]
    if following is None and merged_to is not None and merged_to > date:
        raise ValueError(f"{date} lies before {merged_to}; name the merged date that follows it")
    day = _known_ids(day_rows).where(F.col("source_date") == F.lit(date)).select("id", values_struct().alias("now"))
    kept = history.groupBy("id").agg(F.collect_list(F.struct("valid_from", "valid_to", values_struct())).alias("versions"))

    def around(v: Column) -> Column:
        """The parts of a version before and after the date."""
        parts = []
        if previous:
            parts.append(F.when(v["valid_from"] <= F.lit(previous), F.struct(
                v["valid_from"], F.least(v["valid_to"], F.lit(previous)).alias("valid_to"), v["values"])))
        if following:
            parts.append(F.when(v["valid_to"] >= F.lit(following), F.struct(
                F.greatest(v["valid_from"], F.lit(following)).alias("valid_from"), v["valid_to"], v["values"])))
        return F.array_compact(F.array(*parts)) if parts else F.filter(F.array(v), lambda _: F.lit(False))

    split = kept.join(day, "id", "full_outer").select(
        "id", "now", F.coalesce(F.flatten(F.transform("versions", around)), F.array()).alias("parts"))
    listed, same = F.col("now").isNotNull(), lambda v: v["values"].eqNullSafe(F.col("now"))
    ends = lambda v: same(v) & (v["valid_to"] == F.lit(previous))
    begins = lambda v: same(v) & (v["valid_from"] == F.lit(following))
    joined = F.struct(
        F.coalesce(F.get(F.filter("parts", ends), F.lit(0))["valid_from"], F.lit(date)).alias("valid_from"),
        F.coalesce(F.get(F.filter("parts", begins), F.lit(0))["valid_to"], F.lit(date)).alias("valid_to"),
        F.col("now").alias("values"))
    others = F.filter("parts", lambda v: ~F.coalesce(ends(v) | begins(v), F.lit(False)))
    versions = F.when(listed, F.array_append(others, joined)).otherwise(F.col("parts"))
    newest = F.greatest(F.lit(date), F.lit(merged_to))
    return split.select("id", F.posexplode(F.array_sort(versions)).alias("place", "v")).select(
        "id",
        (F.col("place") + 1).alias("version"),
        "v.valid_from",
        "v.valid_to",
        *[F.col(f"v.values.{f}").alias(f) for f in schemas.VALUE_FIELDS],
        (F.col("v.valid_to") == newest).alias("is_current"),
    )
