"""Cleaning, restored listings and day summaries, on made-up rows."""

import datetime as _dt
import uuid

from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators import cleaning
from tapline.operators.dedup import snapshot_gold_ranges, snapshot_gold_rows
from tapline.plans import turnover
from tests.rows import snapshot, snapshots_df

NAN = float("nan")


def test_cleaning_names_what_it_corrects(spark):
    rows = [
        snapshot("2026-03-01", id="a", name="  Ale　House \n", brewery_type=" Micro ", state="ohio", state_province="Ohio ", phone=" "),
        snapshot("2026-03-01", id="b", name="B", state="Utah", state_province="Ohio", longitude=40.0, latitude=-100.0),
        snapshot("2026-03-01", id="c", name="C", longitude=0.0, latitude=0.0),
        snapshot("2026-03-01", id="d", name="D", longitude=NAN, latitude=10.0),
        snapshot("2026-03-01", id="e", name="E", longitude=5.0),
        snapshot("2026-03-01", id="f", name="F", longitude=10.0, latitude=20.0, state_province="Bern"),
        snapshot("2026-03-01", id=" g ", longitude=200.0, latitude=300.0),
    ]
    clean = cleaning.cleaned(snapshots_df(spark, rows))
    got = {r.id: r for r in clean.collect()}
    assert (got["a"].name, got["a"].brewery_type, got["a"].state, got["a"].phone) == ("Ale　House", "micro", "Ohio", None)
    assert got["a"].corrected_fields == ["name", "brewery_type", "state_province", "phone", "state"]
    assert (got["b"].state, got["b"].latitude, got["b"].longitude, got["b"].corrected_fields) == ("Utah", 40.0, -100.0, ["longitude", "latitude"])
    assert [got[k].corrected_fields for k in "cdef"] == [["longitude", "latitude"], ["longitude", "latitude"], ["longitude"], ["state"]]
    assert all(got[k].longitude is None and got[k].latitude is None for k in ["c", "d", "e", " g "])
    again = cleaning.cleaned(clean)
    assert again.where(F.size("corrected_fields") > 0).count() == 0
    fields = ["id", *schemas.VALUE_FIELDS]
    assert again.select(fields).exceptAll(clean.select(fields)).count() == 0


def test_only_single_gaps_are_restored(spark):
    days = [f"2026-03-0{k}" for k in (1, 2, 4, 5, 6)]  # no snapshot on the 3rd
    listed = {"always": "12456", "gap": "1256", "long": "156", "late": "56", "early": "12", "two gaps": "146"}
    rows = [snapshot(d, id=name, name=f"{name} {d}") for name, on in listed.items() for d in days if d[-1] in on]
    rows.append(snapshot("2026-03-04", id=None, name="gap 2026-03-02"))
    snaps = snapshots_df(spark, rows)
    found = cleaning.missed_listings(snaps)
    assert {(r.source_date.day, r.id, r.name, r.landed_without_id) for r in found.collect()} == {
        (4, "gap", "gap 2026-03-02", True), (2, "two gaps", "two gaps 2026-03-01", False), (5, "two gaps", "two gaps 2026-03-04", False)}
    restored = found.select("source_date", F.lit(1).cast("long").alias("page_number"), F.lit(_dt.datetime(2026, 3, 9)).alias("landed_at"), *schemas.RECORD_FIELDS)
    assert cleaning.missed_listings(snaps.union(restored)).count() == 0


def test_summaries_change_with_their_own_date_only(spark, scratch):
    folder = f"{scratch}/summaries-{uuid.uuid4().hex}"
    rows = [snapshot(d, id=i) for d, ids in {"2026-03-01": ["", "b"], "2026-03-02": ["b", "c"], "2026-03-16": ["c", None]}.items() for i in ids]
    turnover.summarize_days(snapshots_df(spark, rows), folder)

    def weeks():
        return {(r.from_week.day, r.to_week.day): tuple(r)[2:] for r in turnover.turnover_between_weeks(spark, folder).collect()}

    assert weeks() == {(23, 2): (1, 1, 1), (23, 16): (0, 1, 2), (2, 16): (1, 0, 1)}
    changed = snapshots_df(spark, [snapshot("2026-03-02", id="x"), snapshot("2026-03-16", id="y")])
    turnover.summarize_days(changed, folder, [_dt.date(2026, 3, 2)])
    assert weeks() == {(23, 2): (0, 1, 2), (23, 16): (0, 1, 2), (2, 16): (0, 1, 1)}


def test_large_weeks_stay_within_three_percent(spark, scratch):
    folder = f"{scratch}/summaries-{uuid.uuid4().hex}"
    ids = spark.range(400_000).select(F.explode(F.array(F.lit("2026-03-02"), F.lit("2026-03-09"))).alias("d"), "id")
    rows = ids.where("(d = '2026-03-02' and id < 300000) or (d = '2026-03-09' and id >= 100000)").select(
        F.to_date("d").alias("source_date"), F.sha1(F.col("id").cast("string")).alias("id"))
    turnover.summarize_days(rows, folder)
    row = turnover.turnover_between_weeks(spark, folder).first()
    assert all(abs(n - true) < 0.03 * 400_000 for n, true in zip(tuple(row)[2:], (200_000, 100_000, 100_000)))


def test_repaired_snapshots_are_shuffled_once(spark, scratch):
    rows = [snapshot(d, page, id=i, name=f"{page}") for d in ("2026-03-01", "2026-03-02") for page in (2, 1) for i in ("a", "b", None)]
    snaps = snapshots_df(spark, rows)
    ranges = snapshot_gold_ranges(snaps)
    assert sorted(map(repr, ranges.collect())) == sorted(map(repr, snapshot_gold_rows(snaps).collect()))
    plan = ranges._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The rows with ids pass one exchange, by range; the other reduces those without an id.
    assert plan.count("Exchange rangepartitioning") == 1 and plan.count("Exchange hashpartitioning") <= 1
