"""Extraction ledger reports over ``page_events`` and ``extraction_runs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.operators import ledger
from tapline.sources import tables
from tapline.sources.storage import ensure_checkpoint_dir


def _inputs(spark: SparkSession, root: str):
    return tables.page_events(spark, root), tables.extraction_runs(spark, root)


def _current(spark: SparkSession, root: str):
    events, runs = _inputs(spark, root)
    return ledger.current_run_events(events, runs), runs


def current_run_events(spark: SparkSession, root: str) -> DataFrame:
    """Reports of the current initialisation of each known run date, each once."""
    return _current(spark, root)[0]


def page_status(spark: SparkSession, root: str) -> DataFrame:
    """Per page of each current run: status, first report and last change."""
    return ledger.page_status(_current(spark, root)[0])


def run_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per current run: pages planned, reported, completed, and completeness now."""
    current, runs = _current(spark, root)
    return ledger.run_progress(current, runs)


def first_completion(spark: SparkSession, root: str) -> DataFrame:
    """Per current run, the first report at which every planned page was completed."""
    ensure_checkpoint_dir(spark)
    current, runs = _current(spark, root)
    return ledger.first_completion(current, runs)


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Planned pages of every current run that are not completed now."""
    current, runs = _current(spark, root)
    return ledger.missing_pages(current, runs)


def page_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per current run: failures, fallbacks and recoveries."""
    current, runs = _current(spark, root)
    return ledger.page_failure_summary(current, runs)


def run_duration(spark: SparkSession, root: str) -> DataFrame:
    """Per current run: time from initialisation to first completion."""
    ensure_checkpoint_dir(spark)
    current, runs = _current(spark, root)
    return ledger.run_duration(current, runs)


def orphan_page_events(spark: SparkSession, root: str) -> DataFrame:
    """Reports that belong to no run, a replaced run, or a page outside the plan."""
    events, runs = _inputs(spark, root)
    return ledger.orphan_page_events(events, runs)


def page_plan(spark: SparkSession, root: str) -> DataFrame:
    """Page numbers to fetch for each date's current run, 200 records a page."""
    return ledger.page_plan(tables.extraction_runs(spark, root))


# --- SQL for checking (DuckDB) ---

# The latest initialisation of each run date, and its events each seq once.
_CURRENT = """
runs_cur AS (SELECT run_date, arg_max(total_records, created_at) AS total_records,
  arg_max(total_pages, created_at) AS total_pages, max(created_at) AS created_at
  FROM extraction_runs GROUP BY run_date),
ev AS (SELECT DISTINCT e.seq, e.run_date, e.page_number, e.status, e.event_time
  FROM page_events e JOIN runs_cur r ON e.run_date = r.run_date AND e.event_time >= r.created_at),
last AS (SELECT run_date, page_number, status FROM ev
  QUALIFY row_number() OVER (PARTITION BY run_date, page_number ORDER BY event_time DESC, seq DESC) = 1)
"""

# For every event, each page's latest status at that moment, recomputed from
# scratch, and the first event whose completed count equals the plan.
_FIRST_DONE = """
pairs AS (SELECT a.run_date, a.seq AS at_seq, a.event_time AS at_time, a.page_number AS at_page,
    b.page_number AS page, b.status, b.event_time, b.seq
  FROM ev a JOIN ev b ON a.run_date = b.run_date
   AND (b.event_time < a.event_time OR (b.event_time = a.event_time AND b.seq <= a.seq))),
latest AS (SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY at_seq, page ORDER BY event_time DESC, seq DESC) = 1),
cnt AS (SELECT run_date, at_seq, at_time, at_page, count(*) FILTER (WHERE status = 'completed') AS done
  FROM latest GROUP BY ALL),
first_done AS (SELECT cnt.run_date, at_time AS completed_at, at_seq AS completing_seq,
    at_page AS completing_page, r.total_pages
  FROM cnt JOIN runs_cur r USING (run_date) WHERE r.total_pages > 0 AND done = r.total_pages
  QUALIFY row_number() OVER (PARTITION BY cnt.run_date ORDER BY at_time, at_seq) = 1)
"""

# Current events of each run.
CURRENT_RUN_EVENTS_SQL = f"WITH {_CURRENT} SELECT seq, run_date, page_number, status, timezone('UTC', event_time) AS event_time FROM ev"

# Per page: last status, first report, last change, reports.
PAGE_STATUS_SQL = f"""
WITH {_CURRENT},
x AS (SELECT *, lag(status) OVER (PARTITION BY run_date, page_number ORDER BY event_time, seq) AS prev FROM ev)
SELECT x.run_date, x.page_number, any_value(l.status) AS status,
  timezone('UTC', min(x.event_time)) AS first_reported_at,
  timezone('UTC', max(x.event_time) FILTER (WHERE x.prev IS NOT NULL AND x.prev <> x.status)) AS status_changed_at,
  count(*) AS reports
FROM x JOIN last l USING (run_date, page_number) GROUP BY x.run_date, x.page_number
"""

# Per run: planned, reported, completed, complete.
RUN_PROGRESS_SQL = f"""
WITH {_CURRENT},
p AS (SELECT run_date, count(*) AS pages_reported, count(*) FILTER (WHERE status = 'completed') AS pages_completed
  FROM last GROUP BY run_date)
SELECT r.run_date, r.total_pages, coalesce(p.pages_reported, 0) AS pages_reported,
  coalesce(p.pages_completed, 0) AS pages_completed,
  r.total_pages > 0 AND coalesce(p.pages_completed, 0) = r.total_pages AS is_complete
FROM runs_cur r LEFT JOIN p USING (run_date)
"""

# First moment each run had all planned pages completed.
FIRST_COMPLETION_SQL = f"""WITH {_CURRENT}, {_FIRST_DONE}
SELECT run_date, timezone('UTC', completed_at) AS completed_at, completing_seq, completing_page, total_pages
FROM first_done"""

# Time from initialisation to first completion.
RUN_DURATION_SQL = f"""
WITH {_CURRENT}, {_FIRST_DONE}
SELECT r.run_date, timezone('UTC', r.created_at) AS created_at, timezone('UTC', f.completed_at) AS completed_at,
  (epoch_us(f.completed_at) - epoch_us(r.created_at))::DOUBLE / 1000000 AS seconds_to_complete,
  coalesce(CAST(timezone('UTC', f.completed_at) AS DATE) > r.run_date, false) AS crossed_midnight
FROM runs_cur r LEFT JOIN first_done f USING (run_date)
"""

# Planned pages not completed now.
MISSING_PAGES_SQL = f"""
WITH {_CURRENT},
planned AS (SELECT run_date, unnest(range(1, total_pages + 1)) AS page_number FROM runs_cur WHERE total_pages > 0)
SELECT p.run_date, p.page_number, CASE WHEN l.status IS NULL THEN 'unreported' ELSE 'failed' END AS state
FROM planned p LEFT JOIN last l USING (run_date, page_number)
WHERE l.status IS NULL OR l.status <> 'completed'
"""

# Per run: failed reports, pages ever failed, failed now, recovered, fallbacks.
PAGE_FAILURE_SUMMARY_SQL = f"""
WITH {_CURRENT},
x AS (SELECT *, max(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) OVER (
    PARTITION BY run_date, page_number ORDER BY event_time, seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS done_before FROM ev),
pp AS (SELECT x.run_date, x.page_number, count(*) FILTER (WHERE x.status = 'failed') AS fr,
    bool_or(x.status = 'failed' AND coalesce(x.done_before, 0) = 1) AS fell_back, any_value(l.status) AS st
  FROM x JOIN last l USING (run_date, page_number) GROUP BY x.run_date, x.page_number),
pr AS (SELECT run_date, sum(fr) AS failed_reports, count(*) FILTER (WHERE fr > 0) AS pages_ever_failed,
    count(*) FILTER (WHERE st = 'failed') AS pages_failed_now,
    count(*) FILTER (WHERE fr > 0 AND st = 'completed') AS pages_recovered,
    count(*) FILTER (WHERE fell_back) AS fallbacks
  FROM pp GROUP BY run_date)
SELECT r.run_date, CAST(coalesce(failed_reports, 0) AS BIGINT) AS failed_reports,
  coalesce(pages_ever_failed, 0) AS pages_ever_failed, coalesce(pages_failed_now, 0) AS pages_failed_now,
  coalesce(pages_recovered, 0) AS pages_recovered, coalesce(fallbacks, 0) AS fallbacks
FROM runs_cur r LEFT JOIN pr USING (run_date)
"""

# Reports with no run, of a replaced run, or outside the plan.
ORPHAN_PAGE_EVENTS_SQL = f"""
WITH {_CURRENT},
e AS (SELECT DISTINCT seq, run_date, page_number, status, event_time FROM page_events),
o AS (SELECT e.*, CASE WHEN r.run_date IS NULL THEN 'no_run'
    WHEN e.event_time < r.created_at THEN 'replaced_run'
    WHEN e.page_number < 1 OR e.page_number > r.total_pages THEN 'out_of_range' END AS reason
  FROM e LEFT JOIN runs_cur r USING (run_date))
SELECT seq, run_date, page_number, status, timezone('UTC', event_time) AS event_time, reason
FROM o WHERE reason IS NOT NULL
"""

# Pages 1..ceil(total_records / 200) of each date's current run.
PAGE_PLAN_SQL = f"""
WITH {_CURRENT}
SELECT run_date, unnest(range(1, CAST(ceil(total_records / 200.0) AS BIGINT) + 1)) AS page_number, total_records
FROM runs_cur WHERE total_records > 0
"""
