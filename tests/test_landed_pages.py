"""Reading landed page files: valid arrays, drift and quarantine."""

import datetime as _dt
import json

from tapline.operators import landing
from tapline.sources import landed
from tests.rows import pages_df, page

# Made-up page contents for the tests.
GOOD = json.dumps(
    [
        {"id": "a", "name": "Brauhaus Ölberg", "longitude": 1.5, "latitude": "2.25", "phone": "", "tags": ["x"]},
        {"id": "b", "name": " padded ", "postal_code": "01234", "longitude": None},
    ],
    indent=2,
    ensure_ascii=False,
)


def _pages(spark):
    return pages_df(
        spark,
        [
            page("2026-03-31/page_1.json", GOOD),
            page("2026-03-31/2026-03-31_page_1.json", GOOD),
            page("2026-03-31/page_2.json", "[]"),
            page("2026-03-31/page_3.json", GOOD[: len(GOOD) // 2]),
            page("2026-03-31/page_4.json", '{"id": "x"}'),
            page("2026-03-31/page_5.json", '[{"id": "y"}] trailing'),
            page("2026-03-30/page_1.json", ""),
        ],
    )


def test_records_from_complete_arrays_only(spark):
    recs = landed.page_records(_pages(spark)).collect()
    assert len(recs) == 4
    first = [r for r in recs if r.path == "2026-03-31/page_1.json" and r.position == 0][0]
    assert first.name == "Brauhaus Ölberg" and first.longitude == 1.5 and first.latitude == 2.25
    assert first.phone == "" and first.source_date == _dt.date(2026, 3, 31) and first.page_number == 1
    second = [r for r in recs if r.path == "2026-03-31/page_1.json" and r.position == 1][0]
    assert second.name == " padded " and second.postal_code == "01234" and second.longitude is None


def test_quarantine_lists_every_invalid_file(spark):
    bad = sorted(r.path for r in landed.invalid_pages(_pages(spark)).collect())
    assert bad == [
        "2026-03-30/page_1.json",
        "2026-03-31/page_3.json",
        "2026-03-31/page_4.json",
        "2026-03-31/page_5.json",
    ]


def test_schema_drift_counts(spark):
    got = {r.path: tuple(r)[1:] for r in landed.schema_drift(_pages(spark)).collect()}
    assert got["2026-03-31/page_1.json"] == (2, 1, 2, 1)
    assert got["2026-03-31/page_2.json"] == (0, 0, 0, 0)


def test_duplicates_and_manifest(spark):
    dups = landing.duplicate_page_files(_pages(spark)).collect()
    assert [(r.page_number, r.files, r.same_content) for r in dups] == [(1, 2, True)]
    man = {r.source_date.day: (r.files, r.passed) for r in landing.bronze_manifest(_pages(spark)).collect()}
    assert man == {30: (1, True), 31: (6, True)}


def test_read_page_files_from_folder(spark, scratch):
    import os

    folder = os.path.join(scratch, "pages_folder")
    os.makedirs(os.path.join(folder, "2026-03-31"), exist_ok=True)
    with open(os.path.join(folder, "2026-03-31", "2026-03-31_page_7.json"), "w", encoding="utf-8") as f:
        f.write(GOOD)
    df = landed.read_page_files(spark, folder)
    r = landed.page_records(df).collect()
    assert len(r) == 2 and r[0].page_number == 7 and r[0].path == "2026-03-31/2026-03-31_page_7.json"


def test_read_day_files_lists_one_folder(spark, scratch):
    import os
    import uuid

    folder = os.path.join(scratch, f"days-{uuid.uuid4().hex}")
    for day in ("2026-03-30", "2026-03-31"):
        os.makedirs(os.path.join(folder, day))
        with open(os.path.join(folder, day, "page_1.json"), "w", encoding="utf-8") as f:
            f.write(GOOD)
    df = landed.read_day_files(spark, folder, _dt.date(2026, 3, 31))
    assert [r.path for r in df.select("path").collect()] == ["2026-03-31/page_1.json"]
