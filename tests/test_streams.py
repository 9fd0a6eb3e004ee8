"""Streams equal their batch answers however reports are split, across a restart."""

import os
import shutil
import uuid

from pyspark.sql import functions as F

from tapline.operators import ledger
from tapline.sources import tables
from tapline.streaming import ledger as stream
from tests.compare import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files, rows spread by ``order``."""
    numbered = df.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    for i in range(parts):
        numbered.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/part{i}")


def _stage(scratch, label):
    return os.path.join(scratch, f"{label}-{uuid.uuid4().hex}")


def _run_twice(spark, scratch, make_query, src_all, split_parts=4, order=("seq",)):
    """Run a stream over the first half of the files, stop, add the rest, restart."""
    base = _stage(scratch, "stream")
    staged = f"{base}/staged"
    _split(spark, src_all, staged, split_parts, list(order))
    live = f"{base}/in"
    os.makedirs(live)
    names = sorted(os.listdir(staged))
    half = len(names) // 2
    for n in names[:half]:
        shutil.copytree(f"{staged}/{n}", f"{live}/{n}")
    make_query(live, base).awaitTermination()
    for n in names[half:]:
        shutil.copytree(f"{staged}/{n}", f"{live}/{n}")
    make_query(live, base).awaitTermination()
    return base


def test_ledger_stream_equals_batch_however_reports_arrive(spark, scratch):
    root = data_dir("odd")
    events, runs = tables.page_events(spark, root), tables.extraction_runs(spark, root)
    redelivered = events.unionByName(events.where("seq % 7 = 0"))

    def q(live, base):
        return stream.follow(stream.event_stream(spark, f"{live}/*", max_files_per_trigger=1), f"{base}/log", f"{base}/ck")

    base = _run_twice(spark, scratch, q, redelivered, order=("seq", "status"))
    got, want = (ledger.current_run_events(e, runs) for e in (stream.kept_reports(spark, f"{base}/log"), events))
    assert _rows(ledger.page_status(got)) == _rows(ledger.page_status(want))
    assert _rows(ledger.run_progress(got, runs)) == _rows(ledger.run_progress(want, runs))
    for _ in range(2):  # settling again adds nothing
        stream.settle(spark, f"{base}/log", runs, f"{base}/done")
        assert _rows(stream.completions(spark, f"{base}/done")) == _rows(ledger.first_completion(want, runs))


def test_completions_wait_for_late_reports_and_unknown_runs(spark, scratch):
    from tests.rows import event, events_df, run, runs_df

    base = _stage(scratch, "late")
    first_run = run("2026-03-01", 400, 2, "2026-03-01T09:00:00")
    second_run = run("2026-03-02", 200, 1, "2026-03-01T09:00:00")
    arrivals = [
        [event(1, "2026-03-01", 1, "completed", "2026-03-01T10:00:00"),
         event(2, "2026-03-01", 2, "completed", "2026-03-01T10:01:00")],
        # Arrives later, but happened before report 2: page 1 was not complete then.
        [event(3, "2026-03-01", 1, "failed", "2026-03-01T10:00:30"),
         event(4, "2026-03-01", 1, "completed", "2026-03-01T10:02:00")],
        [event(5, "2026-03-02", 1, "completed", "2026-03-01T10:30:00")],
    ]

    def settled(runs, lateness):
        stream.settle(spark, f"{base}/log", runs_df(spark, runs), f"{base}/done", lateness)
        return sorted((r.run_date.day, r.completing_seq) for r in stream.completions(spark, f"{base}/done").collect())

    seen = []
    for k, rows in enumerate(arrivals):
        events_df(spark, rows).coalesce(1).write.parquet(f"{base}/in/{k}")
        stream.follow(stream.event_stream(spark, f"{base}/in/*"), f"{base}/log", f"{base}/ck").awaitTermination()
        seen.append(settled([first_run], "5 minutes"))
    assert seen == [[], [], [(1, 4)]]
    assert settled([first_run, second_run], None) == [(1, 4), (2, 5)]  # the run was added after its report
    # The first day is started again: its old reports no longer count.
    anew = run("2026-03-01", 400, 2, "2026-03-01T12:00:00")
    runs = runs_df(spark, [first_run, anew, second_run])
    progress = ledger.run_progress(ledger.current_run_events(stream.kept_reports(spark, f"{base}/log"), runs), runs)
    assert {r.run_date.day: r.pages_reported for r in progress.collect()} == {1: 0, 2: 1}


def _folder_tables(spark, root, pages, events, runs):
    """The tables that the streams read, each a folder of two Parquet files."""
    from tests.rows import events_df, pages_df, runs_df

    for name, df in {"landed_pages": pages_df(spark, pages), "page_events": events_df(spark, events), "extraction_runs": runs_df(spark, runs)}.items():
        df.repartition(2).write.parquet(f"{root}/{name}.parquet")


def test_pages_of_a_table_in_several_files_reach_silver(spark, scratch):
    from tapline.plans import streams
    from tests.rows import page

    root = _stage(scratch, "folder-tables")
    _folder_tables(spark, root, [page(f"2026-03-31/page_{k}.json", f'[{{"id": "{k}"}}]') for k in (1, 2, 3)], [], [])
    assert sorted(r.id_brewery for r in streams.landed_pages_stream_to_silver(spark, root).collect()) == ["1", "2", "3"]
    root = _stage(scratch, "folder-tables")
    _folder_tables(spark, root, [page("2026-03-31/page_1.json", "cut [")], [], [])
    assert streams.landed_pages_stream_to_silver(spark, root).where("id_brewery is not null").count() == 0


def test_reports_of_a_table_in_several_files_complete_runs(spark, scratch):
    from tapline.plans import streams
    from tests.rows import event, page, run

    events = [event(k, "2026-03-31", k, "completed", f"2026-03-31T10:0{k}:00") for k in (1, 2)]
    for planned, want in ((2, ["a"]), (3, [])):  # a run that lacks a page leaves gold empty
        root = _stage(scratch, "folder-tables")
        _folder_tables(spark, root, [page("2026-03-31/page_1.json", '[{"id": "a"}]')], events, [run("2026-03-31", 400, planned, "2026-03-31T09:00:00")])
        assert [r.id_brewery for r in streams.completed_runs_to_gold(spark, root).collect()] == want
        assert streams.page_status_stream(spark, root).count() == 2
