"""Every landed file is loaded in full or set aside.  The contents are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tapline.operators.landing import parse_mode_report
from tapline.sources import landed

CONTENTS = {
    '[{"id":"a"},{"id":"b"}]': ["a", "b"],
    ' \n[ ] ': [],
    '[{"id":"a"},5]': ["a", None],
    '[{"id":"a","tags":["x",{"y":1}]}]': ["a"],
    '[{"id":"a"}]\n[{"id":"b"}]': None,
    '[{"id":"a"}],[{"id":"b"}]': None,
    '[{"id":"a"}] x]': None,
    '[{"id":"a"}]]': None,
    '[{"id":"a"}]] garbage': None,
    '[{"id":"a"}]],[[{"id":"b"}': None,
    '[{"id":"a"}],': None,
    '[{"longitude":NaN}]': None,
    "[{'id':'a'}]": None,
    '{"id":"a"}': None,
    '[{"id":"a"},{"id":': None,
    "": None,
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(f"2026-03-31/page_{k}.json", text) for k, text in enumerate(CONTENTS)]
    return spark.createDataFrame(rows, "path string, content string")


def test_valid_files_are_loaded_in_full(pages):
    rows = landed.page_records(pages).orderBy("page_number", "position").collect()
    found = {k: [r.id for r in rows if r.page_number == k] for k in range(len(CONTENTS))}
    assert found == {k: ids or [] for k, ids in enumerate(CONTENTS.values())}


def test_others_are_set_aside(pages):
    bad = {r.content for r in landed.invalid_pages(pages).select("content").collect()}
    assert bad == {text for text, ids in CONTENTS.items() if ids is None}
    assert landed.invalid_pages(pages.select("path", F.lit(None).cast("string").alias("content"))).count() == len(CONTENTS)


RECORDS = [
    '[{"id":"a","longitude":"-7.5","latitude":2},{"id":"a","longitude":null},{}]',
    '[{"id":"b","longitude":"west","latitude":3},{"id":"c","latitude":true},7,null,["d"],"{}",{"id":"e","id":"f"}]',
    "[]",
    '[{"id":"g"}]]',
]


@pytest.fixture(scope="module")
def mixed(spark):
    return spark.createDataFrame([(f"2026-03-3{k % 2}/page_{k}.json", text) for k, text in enumerate(RECORDS)], "path string, content string")


def test_parse_modes(mixed):
    checked = landed.checked_records(mixed)
    rows = {(r.page_number, r.position): (r.id, r.longitude, r.latitude) for r in landed.in_mode(checked, "permissive").collect()}
    good = {(0, 0): ("a", -7.5, 2.0), (0, 1): ("a", None, None), (0, 2): (None, None, None), (1, 6): ("f", None, None)}
    nothing = (None, None, None)
    assert rows == good | {(1, 0): ("b", None, 3.0), (1, 1): ("c", None, None), (3, None): nothing} | {(1, k): nothing for k in (2, 3, 4, 5)}
    dropped = {(r.page_number, r.position): (r.id, r.longitude, r.latitude) for r in landed.in_mode(checked, "drop").collect()}
    assert dropped == good
    with pytest.raises(ValueError, match="does not fit"):
        landed.in_mode(checked, "fail")
    assert landed.in_mode(landed.checked_records(mixed.where("path like '%page_0%'")), "fail").count() == 3
    with pytest.raises(ValueError, match="none of"):
        landed.in_mode(checked, "lenient")


def test_parse_mode_report(mixed):
    rows = {(r.source_date.day, r.mode): tuple(r)[2:] for r in parse_mode_report(mixed).collect()}
    assert rows == {
        (30, "permissive"): (0, 0, False, 3, 2), (30, "drop"): (0, 0, False, 3, 2), (30, "fail"): (0, 0, False, 3, 2),
        (31, "permissive"): (1, 6, False, 8, 4), (31, "drop"): (1, 6, False, 1, 1), (31, "fail"): (1, 6, True, 0, 0)}
