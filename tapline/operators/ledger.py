"""Extraction completeness from page status reports.

A run is the latest initialisation of a run date.  Its *current events* are the
reports of that date at or after the run's ``created_at``, each ``seq`` once,
ordered by ``(event_time, seq)`` whatever order they arrived in.  A page's status
is its latest current event; the run is complete when the number of completed
pages equals the planned total.  The count can include a page above the plan,
which then stands in for a missing one, and a run with no pages never completes.

Runs hold one row per run date, so joins against them are broadcast by the
planner's own size check.  Per-page windows see only one page's reports; the
per-run running count is a chunked prefix sum (see :func:`completed_counts`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline import schemas
from tapline.functions import count_true, utc_date
from tapline.sources.storage import reliable_checkpoint

COMPLETED = "completed"
FAILED = "failed"


def current_runs(runs: DataFrame) -> DataFrame:
    """The latest initialisation of each run date: ``run_date, total_records, total_pages, created_at``."""
    latest = runs.groupBy("run_date").agg(
        F.max(F.struct("created_at", "total_records", "total_pages")).alias("r")
    )
    return latest.select("run_date", "r.total_records", "r.total_pages", "r.created_at")


def current_run_events(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Reports of the current initialisation of a known run date, each ``seq`` once."""
    cur = current_runs(runs).select("run_date", "created_at")
    kept = events.join(cur, "run_date").where(F.col("event_time") >= F.col("created_at"))
    return kept.select("seq", "run_date", "page_number", "status", "event_time").dropDuplicates(["seq"])


def _page_window() -> Window:
    return Window.partitionBy("run_date", "page_number").orderBy("event_time", "seq")


def _last(col: str) -> Column:
    """Value of ``col`` on the latest event by ``(event_time, seq)``."""
    return F.max(F.struct("event_time", "seq", col))[col]


def page_status(current: DataFrame) -> DataFrame:
    """Per page: last status, first report time, time of the last status change, reports."""
    prev = F.lag("status").over(_page_window())
    marked = current.withColumn(
        "__changed_at", F.when(prev.isNotNull() & (prev != F.col("status")), F.col("event_time"))
    )
    return marked.groupBy("run_date", "page_number").agg(
        _last("status").alias("status"),
        F.min("event_time").alias("first_reported_at"),
        F.max("__changed_at").alias("status_changed_at"),
        F.count(F.lit(1)).alias("reports"),
    )


def last_status(current: DataFrame) -> DataFrame:
    """Per page: the status of its latest current event."""
    return current.groupBy("run_date", "page_number").agg(_last("status").alias("status"))


def run_progress(current: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: pages planned, reported, completed now, and whether it is complete."""
    per_run = last_status(current).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("pages_reported"),
        count_true(F.col("status") == COMPLETED).alias("pages_completed"),
    )
    out = current_runs(runs).join(per_run, "run_date", "left")
    reported = F.coalesce(F.col("pages_reported"), F.lit(0)).cast("long")
    completed = F.coalesce(F.col("pages_completed"), F.lit(0)).cast("long")
    return out.select(
        "run_date",
        "total_pages",
        reported.alias("pages_reported"),
        completed.alias("pages_completed"),
        ((F.col("total_pages") > 0) & (completed == F.col("total_pages"))).alias("is_complete"),
    )


def completed_counts(current: DataFrame) -> DataFrame:
    """Status transitions of current events with the completed-page count just after each.

    An event adds 1 when its page turns completed and subtracts 1 when a
    completed page falls back; repeated statuses change nothing and are dropped.
    The count is a running sum per run in ``(event_time, seq)`` order, computed
    as a chunked prefix sum so that no run's history sits in one task:
    transitions are range-partitioned on ``(run_date, event_time, seq)`` (a
    large run spans many chunks), summed within each chunk, and each chunk adds
    the totals of the run's earlier chunks.  Chunks are checkpointed so their
    numbering is fixed for both uses.
    """
    prev = F.lag("status").over(_page_window())
    is_done = F.col("status") == COMPLETED
    was_done = F.coalesce(prev == COMPLETED, F.lit(False))
    delta = F.when(is_done & ~was_done, 1).when(~is_done & was_done, -1).otherwise(0)
    moves = current.withColumn("__delta", delta).where(F.col("__delta") != 0)
    chunks = reliable_checkpoint(
        moves.repartitionByRange("run_date", "event_time", "seq").withColumn("__chunk", F.spark_partition_id())
    )
    within = (
        Window.partitionBy("run_date", "__chunk")
        .orderBy("event_time", "seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = chunks.groupBy("run_date", "__chunk").agg(F.sum("__delta").alias("__total"))
    earlier = Window.partitionBy("run_date").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "run_date", "__chunk", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset")
    )
    local = chunks.withColumn("__local", F.sum("__delta").over(within))
    return local.join(offsets, ["run_date", "__chunk"]).withColumn(
        "completed_pages", F.col("__local") + F.col("__offset")
    ).drop("__local", "__offset", "__chunk")


def first_completion(current: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, the first event after which every planned page is completed."""
    cur = current_runs(runs).select("run_date", "total_pages")
    counted = completed_counts(current).join(cur, "run_date")
    hits = counted.where((F.col("total_pages") > 0) & (F.col("completed_pages") == F.col("total_pages")))
    first = hits.groupBy("run_date").agg(
        F.min(F.struct("event_time", "seq", "page_number", "total_pages")).alias("f")
    )
    return first.select(
        "run_date",
        F.col("f.event_time").alias("completed_at"),
        F.col("f.seq").alias("completing_seq"),
        F.col("f.page_number").alias("completing_page"),
        F.col("f.total_pages").alias("total_pages"),
    )


def run_duration(current: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: time from initialisation to first completion, and whether it crossed midnight."""
    done = first_completion(current, runs).select("run_date", "completed_at")
    out = current_runs(runs).join(done, "run_date", "left")
    secs = (F.unix_micros("completed_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    crossed = F.coalesce(utc_date("completed_at") > F.col("run_date"), F.lit(False))
    return out.select(
        "run_date", "created_at", "completed_at", secs.alias("seconds_to_complete"), crossed.alias("crossed_midnight")
    )


def planned_pages(runs: DataFrame) -> DataFrame:
    """Pages 1..total_pages of each current run."""
    cur = current_runs(runs).where(F.col("total_pages") > 0)
    return cur.select(
        "run_date", F.explode(F.sequence(F.lit(1).cast("long"), F.col("total_pages"))).alias("page_number")
    )


def missing_pages(current: DataFrame, runs: DataFrame) -> DataFrame:
    """Planned pages not completed now: ``failed`` or ``unreported``."""
    last = last_status(current)
    joined = planned_pages(runs).join(last, ["run_date", "page_number"], "left")
    return joined.where(F.col("status").isNull() | (F.col("status") != COMPLETED)).select(
        "run_date",
        "page_number",
        F.when(F.col("status").isNull(), F.lit("unreported")).otherwise(F.lit(FAILED)).alias("state"),
    )


def page_failure_summary(current: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: failed reports, pages ever failed, failed now, recovered, and fallbacks."""
    order = F.struct("event_time", "seq")
    per_page = current.groupBy("run_date", "page_number").agg(
        count_true(F.col("status") == FAILED).alias("failed_reports"),
        _last("status").alias("status"),
        F.min(F.when(F.col("status") == COMPLETED, order)).alias("first_done"),
        F.max(F.when(F.col("status") == FAILED, order)).alias("last_failed"),
    )
    per_run = per_page.groupBy("run_date").agg(
        F.sum("failed_reports").alias("failed_reports"),
        count_true(F.col("failed_reports") > 0).alias("pages_ever_failed"),
        count_true(F.col("status") == FAILED).alias("pages_failed_now"),
        count_true((F.col("failed_reports") > 0) & (F.col("status") == COMPLETED)).alias("pages_recovered"),
        count_true(F.col("first_done") < F.col("last_failed")).alias("fallbacks"),
    )
    out = current_runs(runs).select("run_date").join(per_run, "run_date", "left")
    cols = ["failed_reports", "pages_ever_failed", "pages_failed_now", "pages_recovered", "fallbacks"]
    return out.select("run_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def orphan_page_events(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Reports the completion logic ignores: ``no_run``, ``replaced_run`` or ``out_of_range``."""
    cur = current_runs(runs).select("run_date", "total_pages", "created_at")
    ev = events.dropDuplicates(["seq"]).join(cur, "run_date", "left")
    reason = (
        F.when(F.col("created_at").isNull(), F.lit("no_run"))
        .when(F.col("event_time") < F.col("created_at"), F.lit("replaced_run"))
        .when(
            (F.col("page_number") < 1) | (F.col("page_number") > F.col("total_pages")),
            F.lit("out_of_range"),
        )
    )
    return ev.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "seq", "run_date", "page_number", "status", "event_time", "reason"
    )


def page_plan(runs: DataFrame, per_page: int = schemas.PAGE_SIZE) -> DataFrame:
    """Pages 1..ceil(total_records / per_page) of each date's current run; none for 0."""
    cur = current_runs(runs).where(F.col("total_records") > 0)
    pages = F.ceil(F.col("total_records") / F.lit(per_page)).cast("long")
    return cur.select(
        "run_date",
        F.explode(F.sequence(F.lit(1).cast("long"), pages)).alias("page_number"),
        "total_records",
    )


def pages_needed(total_records: int, per_page: int = schemas.PAGE_SIZE) -> int:
    """Number of pages for a record total, as the planner computes it."""
    return max(0, math.ceil(total_records / per_page))
