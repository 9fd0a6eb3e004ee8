"""Reports over a few made-up rows, with every expected row written by hand."""

import datetime as _dt
import os
import uuid

import pytest

from tapline.plans import acceptance, catalog, changes, landing, quality, views
from tests.rows import event, events_df, page, pages_df, run, runs_df, snapshot, snapshots_df

D1, D2, D3, D4 = (_dt.date(2026, 3, d) for d in (1, 2, 3, 4))
ALE = {"id": "a", "name": "Ale", "state": "Ohio", "country": "US", "city": "X", "phone": "1", "latitude": 1.0, "longitude": 2.0}
BOCK = {"id": "b", "name": "Bock", "brewery_type": "nano", "state": "Iowa", "country": "US"}
CASK = {"id": "c", "name": "Cask", "brewery_type": "nano", "state": "Ohio", "country": "US"}


@pytest.fixture(scope="module")
def root(spark, scratch):
    folder = os.path.join(scratch, f"by-hand-{uuid.uuid4().hex}")
    snapshots_df(spark, [
        snapshot("2026-03-01", 1, **ALE, brewery_type="micro"),
        snapshot("2026-03-01", 1, **ALE, brewery_type="micro"),
        snapshot("2026-03-01", 2, **{**ALE, "phone": "2"}, brewery_type="micro"),
        snapshot("2026-03-01", 2, **BOCK),
        snapshot("2026-03-01", 2),
        snapshot("2026-03-01", 3, name=""),
        snapshot("2026-03-02", 1, **ALE, brewery_type="brewpub"),
        snapshot("2026-03-02", 2, "2026-03-03T01:00:00", **CASK),
        snapshot("2026-03-03", 1, **BOCK),
        snapshot("2026-03-03", 1, **CASK),
    ]).write.parquet(f"{folder}/brewery_snapshots.parquet")
    runs_df(spark, [run(f"2026-03-0{d}", 200, 1, f"2026-03-0{d}T09:00:00") for d in (1, 2, 3, 4)]).write.parquet(
        f"{folder}/extraction_runs.parquet")
    events_df(spark, [event(d, f"2026-03-0{d}", 1, "failed" if d == 2 else "completed", f"2026-03-0{d}T10:00:00")
                      for d in (1, 2, 3, 4)]).write.parquet(f"{folder}/page_events.parquet")
    pages_df(spark, [
        page("2026-02-01/page_1.json", "[]", "2026-02-01T12:00:00"),
        page("2026-03-01/page_1.json", "[]", "2026-03-01T08:00:00"),
        page("2026-03-04/page_1.json", "[]", "2026-03-04T12:00:00"),
    ]).write.parquet(f"{folder}/landed_pages.parquet")
    return folder


EXPECTED = {
    views.agg_by_country: ("name_country total_breweries countries_count states_count", [("US", 6, 1, 2), (None, 1, 0, 0)]),
    views.agg_by_city: ("name_city total_breweries phone_percentage", [("X", 2, 100.0), (None, 5, 0.0)]),
    views.agg_by_type_per_day: ("source_date type_brewery total_breweries", [
        (D1, "micro", 1), (D1, "nano", 1), (D1, None, 1), (D2, "brewpub", 1), (D2, "nano", 1), (D3, "nano", 2)]),
    views.daily_coverage: ("*", [(D1, 3, 33.33, 33.33, 0.0, 33.33), (D2, 2, 50.0, 50.0, 0.0, 50.0), (D3, 2, 0.0, 0.0, 0.0, 0.0)]),
    quality.load_check: ("*", [(2, 2, True)]),
    quality.table_row_count: ("*", [(7, 3)]),
    quality.daily_quality_report: ("* -quality_score", [
        (D1, 3, 2, 2, 2, 1, 1, 1, 1, False, True), (D2, 2, 2, 2, 1, 0, 0, 0, 0, True, False), (D3, 2, 2, 1, 2, 0, 0, 0, 0, True, False)]),
    quality.top_states_each_day: ("*", [(D1, 1, "Iowa", 1), (D1, 2, "Ohio", 1), (D2, 1, "Ohio", 2), (D3, 1, "Iowa", 1), (D3, 2, "Ohio", 1)]),
    quality.load_audit_by_day: ("*", [(D1, 6, 3, 3, 1), (D2, 2, 2, 0, 0), (D3, 2, 2, 0, 0)]),
    quality.null_id_report: ("*", [(D1, 6, 2, 1), (D2, 2, 0, 0), (D3, 2, 0, 0)]),
    quality.repeated_ids_by_day: ("*", [(D1, "a", 3, 2, 1, 2)]),
    quality.late_landings: ("* -landed_at", [(D2, 2, 1, 1)]),
    quality.conflicting_duplicates: ("*", [(D1, "a", 3, 2, ["phone"])]),
    landing.stale_page_files: ("source_date page_number reason", [(_dt.date(2026, 2, 1), 1, "no_run"), (D1, 1, "before_run")]),
    changes.new_breweries_by_day: ("*", [(D2, "c", "Cask", "nano", "Ohio", False), (D3, "b", "Bock", "nano", "Iowa", True)]),
    changes.dropped_breweries_by_day: ("*", [(D2, "b", "Bock", "nano", "Iowa"), (D3, "a", "Ale", "brewpub", "Ohio")]),
    changes.type_changes: ("*", [(D2, "a", "micro", "brewpub")]),
    changes.snapshot_diff: ("*", [("a", "removed", []), ("b", "added", []), ("c", "unchanged", [])]),
    changes.brewery_presence: ("*", [("a", D1, D2, 2, 0, False), ("b", D1, D3, 2, 1, True), ("c", D2, D3, 2, 0, True)]),
    quality.coordinate_anomalies: ("*", [(D1, 3, 0, 0, 0, 0), (D2, 2, 0, 0, 0, 0), (D3, 2, 0, 0, 0, 0)]),
    acceptance.run_acceptance: ("* -quality_score", [
        (D1, True, 1, 3, "quality", False), (D2, False, 0, 2, "extraction", False),
        (D3, True, 0, 2, "files", False), (D4, True, 1, 0, "load", False)]),
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report(spark, root, report):
    columns, rows = EXPECTED[report]
    found = report(spark, root)
    if columns.startswith("*"):
        found = found.drop(*columns.replace("* -", "").split())
    else:
        found = found.select(*columns.split())
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)


def test_lasting_reports_are_read_by_another_session(spark, root):
    written = catalog.lasting_report_views(spark, root)
    assert {(r.report, r.group_value, r.total_breweries, r.coordinates_percentage) for r in written.collect()} == {
        ("by_type", "micro", 1, 100.0), ("by_type", "brewpub", 1, 100.0), ("by_type", "nano", 4, 0.0), ("by_type", None, 1, 0.0),
        ("by_state", "Ohio", 4, 50.0), ("by_state", "Iowa", 2, 0.0), ("by_state", None, 1, 0.0)}
    later = spark.newSession()
    for view, group in ((catalog.BY_TYPE_VIEW, "by_type"), (catalog.BY_STATE_VIEW, "by_state")):
        assert later.table(view).count() == written.where(f"report = '{group}'").count()


def test_cleanliness_reports(spark, scratch):
    folder = os.path.join(scratch, f"unclean-{uuid.uuid4().hex}")
    snapshots_df(spark, [
        snapshot("2026-03-01", id="a", state="ohio ", state_province="Ohio", brewery_type="Micro", latitude=1.0),
        snapshot("2026-03-01", id="b", state="Iowa", state_province="Ohio", brewery_type=" micro", latitude=0.0, longitude=0.0),
        snapshot("2026-03-01", id="c", state_province="Ohio", brewery_type="nano", latitude=-120.0, longitude=40.0),
        snapshot("2026-03-01", id="d", state="Ohio", state_province="Ohio", brewery_type="Micro", latitude=10.0, longitude=181.0),
    ]).write.parquet(f"{folder}/brewery_snapshots.parquet")
    assert sorted(map(tuple, quality.state_mismatch_report(spark, folder).collect())) == [
        (D1, "case_or_space", 1), (D1, "different", 1), (D1, "missing_state", 1)]
    assert [tuple(r) for r in quality.coordinate_anomalies(spark, folder).collect()] == [(D1, 4, 1, 1, 2, 1)]
    assert sorted(map(tuple, quality.type_variants(spark, folder).collect())) == [("micro", " micro", 1, 2), ("micro", "Micro", 2, 2)]
