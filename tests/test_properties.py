"""Property checks against plain Python on random small inputs."""

import datetime as _dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapline import schemas
from tapline.functions import percentage
from tapline.operators.dedup import snapshot_gold_rows
from tests.rows import snapshot, snapshots_df


def half_up(n: int, d: int) -> float:
    q = Fraction(100 * n, d)
    return float((q * 100 + Fraction(1, 2)).__floor__()) / 100


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_percentage_is_exact_half_up(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(percentage("n", "d")).collect()]
    assert got == [half_up(n, d) for n, d in pairs]


_names = st.sampled_from([None, "", " ", "a", "b", "Ä"])
_row = st.tuples(
    st.sampled_from(["2026-03-30", "2026-03-31"]),
    st.integers(1, 3),
    st.sampled_from(["2026-03-31T12:00:00", "2026-03-31T12:00:01"]),
    st.sampled_from([None, "x", "y"]),
    _names,
    st.sampled_from([None, "micro", "Micro"]),
    st.sampled_from([None, 0.0, 1.5]),
)


def _python_survivors(rows):
    def key(r):
        page, landed = r[1], r[2]
        vals = r[3:]
        parts = [page, landed]
        for f, v in zip(schemas.RECORD_FIELDS, vals, strict=True):
            if f == "id":
                continue
            parts += [v is None, v if v is not None else ""]
        return parts

    best = {}
    for r in rows:
        k = (r[0], r[3])
        if k not in best or key(r) < key(best[k]):
            best[k] = r
    return sorted(best.values(), key=repr)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_row, min_size=1, max_size=25))
def test_dedup_matches_a_python_sort(spark, raw):
    rows = [
        snapshot(d, p, landed, id=i, name=n, brewery_type=t, latitude=lat) for d, p, landed, i, n, t, lat in raw
    ]
    got = sorted((tuple(r) for r in snapshot_gold_rows(snapshots_df(spark, rows)).collect()), key=repr)
    norm = [
        (r[0], r[1], r[2].replace(tzinfo=None), *r[3:]) for r in _python_survivors(rows)
    ]
    got = [(r[0], r[1], r[2], *r[3:]) for r in got]
    assert sorted(got, key=repr) == sorted(norm, key=repr)
    assert all(isinstance(r[0], _dt.date) for r in got)


_status = st.sampled_from(["completed", "failed"])
_report = st.tuples(st.sampled_from(["2026-03-01", "2026-03-02"]), st.integers(1, 4), _status, st.integers(0, 40))


def _python_first_completion(reports, totals):
    """First (time, seq) per run after which `total` distinct pages are completed."""
    out = {}
    by_run = {}
    for seq, (run_date, page, status, minute) in enumerate(reports):
        by_run.setdefault(run_date, []).append((minute, seq, page, status))
    for run_date, evs in by_run.items():
        status_of, total = {}, totals[run_date]
        for minute, seq, page, status in sorted(evs):
            status_of[page] = status
            if total > 0 and sum(1 for s in status_of.values() if s == "completed") == total:
                out[run_date] = (minute, seq, page)
                break
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_report, min_size=1, max_size=60))
def test_first_completion_matches_brute_force_across_chunks(spark, reports):
    from tapline.operators import ledger
    from tests.rows import event, events_df, run, runs_df

    totals = {"2026-03-01": 3, "2026-03-02": 2}
    runs = runs_df(spark, [run(d, 200 * t, t, f"{d}T00:00:00") for d, t in totals.items()])
    rows = [
        event(seq, d, page, status, f"{d}T10:{minute:02d}:00") for seq, (d, page, status, minute) in enumerate(reports)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        events = events_df(spark, rows).repartition(5)
        got = {
            r.run_date.isoformat(): (r.completed_at.minute, r.completing_seq, r.completing_page)
            for r in ledger.first_completion(ledger.current_run_events(events, runs), runs).collect()
        }
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == _python_first_completion(reports, totals)


_day_row = st.tuples(
    st.sampled_from(["2026-03-01", "2026-03-02", "2026-03-04", "2026-03-05"]),
    st.sampled_from([None, "a", "b", "c", "d"]),
    st.sampled_from([None, "micro", "closed"]),
)


def _python_change_summary(rows):
    dates = sorted({d for d, _, _ in rows})
    # The day's kept row per id: repeated ids here differ only by type, and the
    # smallest type (NULLs last) wins, as in the day load.
    kept = {}
    for d, i, t in rows:
        if i is None:
            continue
        cur = kept.get((d, i), "unset")
        if cur == "unset" or (t is not None and (cur is None or t < cur)):
            kept[(d, i)] = t
    out = {}
    for prev, d in zip(dates, dates[1:]):
        now = {i: t for (dd, i), t in kept.items() if dd == d}
        before = {i: t for (dd, i), t in kept.items() if dd == prev}
        both = set(now) & set(before)
        changed = sum(1 for i in both if now[i] != before[i])
        out[d] = (len(now), len(set(now) - set(before)), len(set(before) - set(now)), changed, len(both) - changed)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_day_row, min_size=1, max_size=30))
def test_change_summary_matches_python(spark, raw):
    from tapline.operators import changes

    rows = [snapshot(d, 1, id=i, brewery_type=t) for d, i, t in raw]
    snaps = snapshots_df(spark, rows)
    dates = changes.snapshot_dates(snaps)
    ann = changes.annotated(snapshot_gold_rows(snaps), dates)
    got = {
        r.source_date.isoformat(): (r.listed, r.added, r.removed, r.changed, r.unchanged)
        for r in changes.daily_change_summary(ann, dates).collect()
    }
    assert got == _python_change_summary(raw)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_day_row, min_size=1, max_size=30))
def test_history_merges_equal_bulk_on_random_days(spark, raw):
    from pyspark.sql import functions as F

    from tapline.operators import changes, history

    rows = [snapshot(d, 1, id=i, brewery_type=t) for d, i, t in raw]
    snaps = snapshots_df(spark, rows)
    gold = snapshot_gold_rows(snaps)
    dates = changes.snapshot_dates(snaps)
    days = [r.source_date for r in dates.orderBy("source_date").collect()]

    def rows_of(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    hist = history.history_from(changes.annotated(gold.where(F.col("source_date") == days[0]), dates), F.lit(days[0]))
    cur = history.current_directory(gold.where(F.col("source_date") == days[0]), F.lit(days[0]))
    for prev, d in zip(days, days[1:]):
        hist = history.merge_history(hist, gold, d, prev).checkpoint(eager=True)
        cur = history.merge_current(cur, gold, d).checkpoint(eager=True)
    latest = F.lit(days[-1])
    assert rows_of(hist) == rows_of(history.history_from(changes.annotated(gold, dates), latest))
    assert rows_of(cur) == rows_of(history.current_directory(gold, latest))
    if len(days) > 1:
        again = history.merge_history(hist, gold, days[-1], days[-2])
        assert rows_of(again) == rows_of(hist)
