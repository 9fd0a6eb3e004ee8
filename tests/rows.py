"""Small hand-built inputs for the tests; every value in them is made up."""

from __future__ import annotations

import datetime as _dt

from tapline import schemas

NOON = _dt.time(12, 0)


def snapshot(source_date: str, page: int = 1, landed: str | None = None, **fields):
    """One brewery_snapshots row; unspecified record fields are NULL."""
    d = _dt.date.fromisoformat(source_date)
    ts = _dt.datetime.fromisoformat(landed) if landed else _dt.datetime.combine(d, NOON)
    ts = ts.replace(tzinfo=_dt.timezone.utc)
    rec = {f: None for f in schemas.RECORD_FIELDS}
    rec.update(fields)
    return (d, page, ts, *[rec[f] for f in schemas.RECORD_FIELDS])


def snapshots_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SNAPSHOT_SCHEMA)


def event(seq: int, run_date: str, page: int, status: str, at: str):
    return (
        seq,
        _dt.date.fromisoformat(run_date),
        page,
        status,
        _dt.datetime.fromisoformat(at).replace(tzinfo=_dt.timezone.utc),
    )


def run(run_date: str, total_records: int, total_pages: int, created: str):
    return (
        _dt.date.fromisoformat(run_date),
        total_records,
        total_pages,
        _dt.datetime.fromisoformat(created).replace(tzinfo=_dt.timezone.utc),
    )


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PAGE_EVENT_SCHEMA)


def runs_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RUN_SCHEMA)


def page(path: str, content: str, modified: str = "2026-03-31T12:00:00"):
    ts = _dt.datetime.fromisoformat(modified).replace(tzinfo=_dt.timezone.utc)
    return (path, ts, len(content.encode("utf-8")), content)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_PAGE_SCHEMA)
