"""Day loads: round trips, re-runs, empty days and untouched neighbours."""

import datetime as _dt
import json
import os
import uuid

import pytest
from tapline.sources import tables
from tests.rows import page, pages_df

CLOCK = _dt.datetime(2026, 4, 1, 6, 0, tzinfo=_dt.timezone.utc)


def _page(records):
    return json.dumps(records, indent=2)


def _day_pages(spark, day, records_by_page):
    return pages_df(spark, [page(f"{day}/page_{n}.json", _page(r)) for n, r in records_by_page.items()])


def _fresh(scratch, label):
    return os.path.join(scratch, f"{label}-{uuid.uuid4().hex}")


def test_reconcile_gold_statuses(spark):
    from tapline.operators.audits import reconcile_gold
    from tests.rows import snapshot, snapshots_df

    snaps = snapshots_df(
        spark,
        [snapshot("2026-03-01", id="a"), snapshot("2026-03-01", id="a"), snapshot("2026-03-01", id="b"),
         snapshot("2026-03-02", id="a"), snapshot("2026-03-02", id="b"),
         snapshot("2026-03-03", id="a"), snapshot("2026-03-04", id=None)],
    )
    gold = spark.createDataFrame(
        [(_dt.date(2026, 3, 1), "a"), (_dt.date(2026, 3, 1), "b"), (_dt.date(2026, 3, 2), "a"), (_dt.date(2026, 3, 9), "z")],
        "source_date date, id_brewery string",
    )
    files = spark.createDataFrame(
        [(_dt.date(2026, 3, 1), 1, 10), (_dt.date(2026, 3, 2), 1, 10), (_dt.date(2026, 3, 3), 1, 5), (_dt.date(2026, 3, 9), 1, 7)],
        "source_date date, files long, bytes long",
    )
    got = {r.source_date.day: (r.expected_rows, r.gold_rows, r.status) for r in reconcile_gold(snaps, gold, files).collect()}
    assert got == {1: (2, 2, "ok"), 2: (2, 1, "mismatch"), 3: (1, 0, "empty"), 4: (1, 0, "missing"), 9: (0, 1, "extra")}
