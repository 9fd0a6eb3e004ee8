"""Completeness rules of the extraction ledger on hand-built reports."""

import datetime as _dt

from tapline.operators import ledger
from tests.rows import event, events_df, run, runs_df


def _runs(spark):
    return runs_df(
        spark,
        [
            run("2026-03-01", 400, 2, "2026-03-01T09:00:00"),
            run("2026-03-02", 400, 2, "2026-03-02T09:00:00"),
            run("2026-03-02", 400, 2, "2026-03-02T12:00:00"),
            run("2026-03-03", 0, 0, "2026-03-03T09:00:00"),
        ],
    )


def test_page_plan_sizes(spark):
    totals = [0, 1, 200, 201, 8408]
    runs = runs_df(spark, [run(f"2026-01-{i + 1:02d}", t, 0, "2026-01-01T00:00:00") for i, t in enumerate(totals)])
    got = {r.run_date.day: r.n for r in ledger.page_plan(runs).groupBy("run_date").count().withColumnRenamed("count", "n").collect()}
    assert got == {2: 1, 3: 1, 4: 2, 5: 43}
    assert [ledger.pages_needed(t) for t in totals] == [0, 1, 1, 2, 43]


def test_last_status_wins_and_change_time(spark):
    ev = events_df(
        spark,
        [
            event(1, "2026-03-01", 1, "failed", "2026-03-01T10:00:00"),
            event(2, "2026-03-01", 1, "completed", "2026-03-01T10:05:00"),
            event(3, "2026-03-01", 1, "completed", "2026-03-01T10:06:00"),
            event(3, "2026-03-01", 1, "completed", "2026-03-01T10:06:00"),
        ],
    )
    cur = ledger.current_run_events(ev, _runs(spark))
    r = ledger.page_status(cur).first()
    assert r.status == "completed" and r.reports == 3
    assert r.status_changed_at == _dt.datetime(2026, 3, 1, 10, 5)
    assert r.first_reported_at == _dt.datetime(2026, 3, 1, 10, 0)


def test_completion_latches_and_fires_once(spark):
    ev = events_df(
        spark,
        [
            event(1, "2026-03-01", 1, "completed", "2026-03-01T10:00:00"),
            event(2, "2026-03-01", 2, "completed", "2026-03-01T10:01:00"),
            event(3, "2026-03-01", 2, "failed", "2026-03-01T10:02:00"),
            event(4, "2026-03-01", 2, "completed", "2026-03-01T10:03:00"),
        ],
    )
    runs = _runs(spark)
    cur = ledger.current_run_events(ev, runs)
    rows = ledger.first_completion(cur, runs).collect()
    assert [(r.completing_seq, r.completing_page) for r in rows] == [(2, 2)]
    prog = {r.run_date.day: r for r in ledger.run_progress(cur, runs).collect()}
    assert prog[1].is_complete and not prog[2].is_complete and not prog[3].is_complete
    assert (prog[3].pages_reported, prog[3].pages_completed) == (0, 0)


def test_reinitialised_run_and_unknown_date(spark):
    ev = events_df(
        spark,
        [
            event(1, "2026-03-02", 1, "completed", "2026-03-02T10:00:00"),
            event(2, "2026-03-02", 2, "completed", "2026-03-02T10:01:00"),
            event(3, "2026-03-02", 1, "completed", "2026-03-02T12:10:00"),
            event(4, "2026-03-02", 3, "completed", "2026-03-02T12:11:00"),
            event(5, "2026-03-09", 1, "completed", "2026-03-09T12:11:00"),
        ],
    )
    runs = _runs(spark)
    cur = ledger.current_run_events(ev, runs)
    assert sorted(r.seq for r in cur.collect()) == [3, 4]
    done = ledger.first_completion(cur, runs).collect()
    # Page 3 lies outside the plan of 2 pages but still counts toward it.
    assert [(r.run_date.day, r.completing_seq) for r in done] == [(2, 4)]
    orphans = {r.seq: r.reason for r in ledger.orphan_page_events(ev, runs).collect()}
    assert orphans == {1: "replaced_run", 2: "replaced_run", 4: "out_of_range", 5: "no_run"}
    missing = {(r.run_date.day, r.page_number): r.state for r in ledger.missing_pages(cur, runs).collect()}
    assert missing == {(1, 1): "unreported", (1, 2): "unreported", (2, 2): "unreported"}


def test_zero_page_run_never_completes(spark):
    ev = events_df(spark, [event(1, "2026-03-03", 1, "completed", "2026-03-03T10:00:00")])
    runs = _runs(spark)
    cur = ledger.current_run_events(ev, runs)
    assert ledger.first_completion(cur, runs).count() == 0
    dur = {r.run_date.day: r for r in ledger.run_duration(cur, runs).collect()}
    assert dur[3].completed_at is None and dur[3].crossed_midnight is False


def test_failure_summary_counts_fallbacks_and_recoveries(spark):
    ev = events_df(
        spark,
        [
            event(1, "2026-03-01", 1, "completed", "2026-03-01T10:00:00"),
            event(2, "2026-03-01", 1, "failed", "2026-03-01T10:01:00"),
            event(3, "2026-03-01", 2, "failed", "2026-03-01T10:02:00"),
            event(4, "2026-03-01", 2, "completed", "2026-03-01T10:03:00"),
        ],
    )
    runs = _runs(spark)
    got = {r.run_date.day: r for r in ledger.page_failure_summary(ledger.current_run_events(ev, runs), runs).collect()}
    r = got[1]
    assert (r.failed_reports, r.pages_ever_failed, r.pages_failed_now, r.pages_recovered, r.fallbacks) == (2, 2, 1, 1, 1)
    assert got[3].failed_reports == 0


def test_equal_times_are_ordered_by_seq(spark):
    ev = events_df(
        spark,
        [
            event(7, "2026-03-01", 1, "completed", "2026-03-01T10:00:00"),
            event(6, "2026-03-01", 1, "failed", "2026-03-01T10:00:00"),
        ],
    )
    cur = ledger.current_run_events(ev, _runs(spark))
    assert ledger.page_status(cur).first().status == "completed"
