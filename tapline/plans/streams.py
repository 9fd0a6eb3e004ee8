"""Streaming jobs run to the end of their input and read back as tables.

Each run streams the report files of a tables folder once
(``availableNow``) with a fresh checkpoint on the shared store; a job that
keeps running would call the same functions with ``once=False`` and a fixed
checkpoint, and restarting it resumes from that checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline import schemas
from tapline.operators import ledger
from tapline.sources import stores, tables
from tapline.sources.storage import fresh_folder
from tapline.streaming import decisions, landing, triggers
from tapline.streaming import ledger as stream


def _followed(spark: SparkSession, root: str, label: str) -> str:
    """A new folder whose ``reports`` hold all page reports of ``root``, taken in as a stream."""
    base = fresh_folder(spark, label)
    events = stream.event_stream(spark, tables.stream_path(root, "page_events"))
    stream.follow(events, f"{base}/reports", f"{base}/checkpoint").awaitTermination()
    return base


def page_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each page's current status, from the log that the stream of reports keeps."""
    reports = stream.kept_reports(spark, f"{_followed(spark, root, 'page_status_stream')}/reports")
    return ledger.page_status(ledger.current_run_events(reports, tables.extraction_runs(spark, root)))


def run_progress_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every run's completion progress, from the log that the stream of reports keeps."""
    runs = tables.extraction_runs(spark, root)
    reports = stream.kept_reports(spark, f"{_followed(spark, root, 'run_progress_stream')}/reports")
    return ledger.run_progress(ledger.current_run_events(reports, runs), runs)


def snapshot_completion_stream(spark: SparkSession, root: str) -> DataFrame:
    """One 'snapshot complete' row per run, the first time all its pages are completed."""
    base = _followed(spark, root, "completion_stream")
    stream.settle(spark, f"{base}/reports", tables.extraction_runs(spark, root), f"{base}/completions")
    return stream.completions(spark, f"{base}/completions")


def landed_pages_stream_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed page files as a stream into a fresh silver store and return it."""
    base = fresh_folder(spark, "landing_stream")
    pages = landing.page_stream(spark, tables.stream_path(root, "landed_pages"))
    landing.start(spark, pages, base, f"{base}/checkpoint").awaitTermination()
    return stores.read_silver(spark, f"{base}/silver")


def completed_runs_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Load each run date into gold as soon as the report stream shows it complete.

    Returns the gold rows written by those loads, for the dates that have
    landed page files.
    """
    pages = tables.landed_pages(spark, root)
    base = _followed(spark, root, "completed_to_gold")
    table = f"gold_{base.rsplit('/', 1)[-1]}"
    stores.make_folder(spark, f"{base}/gold", schemas.GOLD_SCHEMA)
    stores.create_gold_table(spark, table, f"{base}/gold")
    stream.settle(spark, f"{base}/reports", tables.extraction_runs(spark, root), f"{base}/completions")
    triggers.load_completed_days(
        spark, stream.completions(spark, f"{base}/completions"), pages, f"{base}/silver", table, f"{base}/loads",
        quarantine_root=f"{base}/quarantine",
    )
    spark.catalog.refreshTable(table)
    return stores.read_gold_path(spark, f"{base}/gold")


def completion_decisions_stream(spark: SparkSession, root: str) -> DataFrame:
    """What every page report changes in its run's ledger, and whether it starts the day load.

    The input has an end, so a tick far ahead of it makes the last reports final.
    """
    base = fresh_folder(spark, "completion_decisions")
    decisions.tick(spark, f"{base}/ticks", "2200-01-01 00:00:00")
    events = stream.event_stream(spark, tables.stream_path(root, "page_events")).union(stream.event_stream(spark, f"{base}/ticks"))
    decisions.start(events, tables.extraction_runs(spark, root), f"{base}/decisions", f"{base}/checkpoint").awaitTermination()
    return decisions.decisions(spark, f"{base}/decisions")


# Each report once, with what it changes in the pages of its initialisation.
COMPLETION_DECISIONS_SQL = """
WITH ev AS (SELECT DISTINCT e.seq, e.run_date, e.page_number, e.status, e.event_time,
    (SELECT max(created_at) FROM extraction_runs r WHERE r.run_date = e.run_date AND r.created_at <= e.event_time) AS created
  FROM page_events e),
marked AS (SELECT *, lag(status) OVER (PARTITION BY run_date, created, page_number ORDER BY event_time, seq) AS before FROM ev),
counted AS (SELECT *, sum(CAST(status = 'completed' AS INT) - CAST(coalesce(before = 'completed', false) AS INT))
    OVER (PARTITION BY run_date, created ORDER BY event_time, seq) AS completed FROM marked),
full_at AS (SELECT c.*, r.total_pages > 0 AND completed = r.total_pages AS is_full
  FROM counted c LEFT JOIN (SELECT DISTINCT run_date, created_at, total_pages FROM extraction_runs) r
    ON r.run_date = c.run_date AND r.created_at = c.created)
SELECT seq, run_date, timezone('UTC', created) AS run_created_at,
  CASE WHEN created IS NULL THEN 'ignored' WHEN before IS NULL THEN 'new' WHEN before <> status THEN 'changed' ELSE 'repeated' END AS effect,
  CASE WHEN created IS NOT NULL THEN CAST(completed AS BIGINT) END AS pages_completed,
  coalesce(is_full AND row_number() OVER (PARTITION BY run_date, created, is_full ORDER BY event_time, seq) = 1, false) AS starts_load
FROM full_at
"""
