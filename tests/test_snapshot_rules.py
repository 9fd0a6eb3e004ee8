"""Deduplication, enrichment and report rules on hand-built snapshot rows."""

import datetime as _dt

import pytest

from tapline.functions import parse_strict_date, percentage
from tapline.operators import measures, reports
from tapline.operators.dedup import snapshot_gold_rows
from tapline.operators.enrich import coverage_rows, full_address, standardize_columns
from tests.rows import snapshot, snapshots_df

D = _dt.date(2026, 3, 31)


def gold(spark, rows):
    return coverage_rows(snapshot_gold_rows(snapshots_df(spark, rows)))


def test_one_row_per_id_per_day_and_brewery_days(spark):
    rows = [
        snapshot("2026-03-30", 1, id="a", brewery_type="micro"),
        snapshot("2026-03-30", 2, id="a", brewery_type="micro"),
        snapshot("2026-03-31", 1, id="a", brewery_type="micro"),
    ]
    out = measures.agg_by_type(gold(spark, rows), loaded_col="landed_at").collect()
    assert [(r.type_brewery, r.total_breweries) for r in out] == [("micro", 2)]


def test_null_ids_collapse_to_one_row(spark):
    rows = [snapshot("2026-03-31", p, name=f"n{p}") for p in (3, 1, 2)]
    out = snapshot_gold_rows(snapshots_df(spark, rows)).collect()
    assert len(out) == 1 and out[0].name == "n1"


def test_survivor_order_page_then_landing_then_fields_nulls_last(spark):
    rows = [
        snapshot("2026-03-31", 2, id="a", name="zz"),
        snapshot("2026-03-31", 1, "2026-03-31T13:00:00", id="a", name="b"),
        snapshot("2026-03-31", 1, "2026-03-31T12:30:00", id="a", name=None, phone="1"),
        snapshot("2026-03-31", 1, "2026-03-31T12:30:00", id="a", name="c"),
    ]
    out = snapshot_gold_rows(snapshots_df(spark, rows)).collect()
    assert [(r.page_number, r.name) for r in out] == [(1, "c")]


def test_full_address_skips_nulls_keeps_empty_strings(spark):
    df = spark.createDataFrame(
        [("a", None, "", "c", None, None), (None, None, None, None, None, None)],
        "address_line_1 string, address_line_2 string, address_line_3 string, "
        "name_city string, name_state string, value_postal_code string",
    )
    assert [r[0] for r in df.select(full_address()).collect()] == ["a, , c", ""]


def test_flags_test_nullness_only(spark):
    rows = [
        snapshot("2026-03-31", id="1", latitude=10.0),
        snapshot("2026-03-31", id="2", latitude=0.0, longitude=0.0),
        snapshot("2026-03-31", id="3", latitude=999.0, longitude=999.0, phone=""),
    ]
    got = {r.id_brewery: (r.has_coordinates, r.has_contact_info) for r in gold(spark, rows).collect()}
    assert got == {"1": (False, False), "2": (True, False), "3": (True, True)}


def test_blank_name_is_not_missing(spark):
    rows = [snapshot("2026-03-31", id=str(i), name=n) for i, n in enumerate([None, "", " "])]
    assert reports.null_profile(gold(spark, rows), D).first().null_names == 2


@pytest.mark.parametrize(
    "issues,expected_score,passed", [(1, 0.9, True), (2, 0.8, False)]
)
def test_quality_score_threshold(spark, issues, expected_score, passed):
    rows = [snapshot("2026-03-31", id=str(i), name=None if i < issues else "x") for i in range(10)]
    r = reports.quality_score(gold(spark, rows), D).first()
    assert r.quality_score == pytest.approx(expected_score) and r.passed is passed


def test_empty_day_scores_zero_fails_and_does_not_warn(spark):
    rows = [snapshot("2026-03-30", id="a", name="x")]
    g = gold(spark, rows)
    score = reports.quality_score(g, D).first()
    assert (score.total_records, score.quality_score, score.passed) == (0, 0.0, False)
    warn = reports.quality_warning(g, D).first()
    assert warn.warning is False
    stats = reports.snapshot_stats(g, D).first()
    assert (stats.total_records, stats.passed) == (0, False)
    prof = reports.null_profile(g, D).first()
    assert prof.min_processed_date is None and prof.total_records == 0


def test_row_missing_id_and_name_counts_twice(spark):
    r = reports.quality_score(gold(spark, [snapshot("2026-03-31")]), D).first()
    assert r.quality_score == -1.0


def test_exactly_a_tenth_does_not_warn(spark):
    rows = [snapshot("2026-03-31", id=str(i), name="" if i == 0 else "x") for i in range(10)]
    assert reports.quality_warning(gold(spark, rows), D).first().warning is False


def test_lookback_keeps_eight_dates_and_later(spark):
    dates = ["2026-03-23", "2026-03-24", "2026-03-31", "2026-04-01"]
    rows = [snapshot(d, id="a") for d in dates]
    got = [r.process_date.isoformat() for r in reports.processing_history(gold(spark, rows), D).collect()]
    assert got == ["2026-04-01", "2026-03-31", "2026-03-24"]


def test_null_state_is_its_own_group(spark):
    rows = [snapshot("2026-03-31", id="a", state=None), snapshot("2026-03-31", id="b", state="X")]
    out = {r.name_state: r.states_count for r in measures.agg_by_state(gold(spark, rows), None).collect()}
    assert out == {None: 0, "X": 1}


def test_percentage_rounds_half_up(spark):
    rows = [snapshot("2026-03-31", id=str(i), phone="1" if i == 0 else None) for i in range(32)]
    out = measures.agg_by_type(gold(spark, rows), None).first()
    assert out.phone_percentage == 3.13
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0)], "n long, d long")
    got = [r[0] for r in df.select(percentage("n", "d")).collect()]
    assert got == [12.5, 33.33, 66.67, None]


def test_top_states_ties_broken_by_name(spark):
    rows = [snapshot("2026-03-31", id=f"s{i}", state=f"S{i:02d}") for i in range(11)]
    got = [r.state for r in reports.top_states(gold(spark, rows), D).collect()]
    assert got == [f"S{i:02d}" for i in range(10)]


def test_type_distribution_leaves_null_types_out(spark):
    rows = [
        snapshot("2026-03-31", id="1", brewery_type="micro"),
        snapshot("2026-03-31", id="2", brewery_type="micro"),
        snapshot("2026-03-31", id="3", brewery_type="Micro"),
        snapshot("2026-03-31", id="4", brewery_type=None),
    ]
    got = [(r.brewery_type, r["count"], r.percentage) for r in reports.type_distribution(gold(spark, rows), D).collect()]
    assert got == [("micro", 2, 66.67), ("Micro", 1, 33.33)]


@pytest.mark.parametrize("bad", ["2025-8-2", "2025-02-30", "20250802", "", "2025-08-02T00:00"])
def test_strict_date_arguments(bad):
    with pytest.raises(ValueError):
        parse_strict_date(bad)


def test_rollup_levels(spark):
    rows = [
        snapshot("2026-03-31", id="1", state="A", brewery_type="micro"),
        snapshot("2026-03-31", id="2", state="A", brewery_type=None),
        snapshot("2026-03-31", id="3", state=None, brewery_type="micro"),
    ]
    got = sorted(
        (r.level, r.name_state or "-", r.type_brewery or "-", r.total_breweries)
        for r in measures.state_type_rollup(gold(spark, rows)).collect()
    )
    assert got == [
        (0, "-", "-", 3),
        (1, "-", "-", 1),
        (1, "A", "-", 2),
        (2, "-", "micro", 1),
        (2, "A", "-", 1),
        (2, "A", "micro", 1),
    ]


def test_standardize_keeps_order_and_values(spark):
    df = snapshots_df(spark, [snapshot("2026-03-31", id=" a ", name="Ünï")])
    out = standardize_columns(df).select("id_brewery", "name_brewery").first()
    assert tuple(out) == (" a ", "Ünï")


def test_results_do_not_depend_on_partitioning(spark):
    rows = [snapshot("2026-03-31", p % 3 + 1, id=str(p % 7), name=f"n{p}") for p in range(60)]
    df = snapshots_df(spark, rows)
    one = sorted(map(tuple, snapshot_gold_rows(df.coalesce(1)).collect()))
    many = sorted(map(tuple, snapshot_gold_rows(df.repartition(7)).collect()))
    assert one == many


def test_row_count_audit_of_dedup(spark):
    from tapline.operators.audits import row_count_audit

    rows = [snapshot("2026-03-31", p, id="a") for p in (1, 2)] + [snapshot("2026-03-31", id="b")]
    df = snapshots_df(spark, rows)
    r = row_count_audit(df, snapshot_gold_rows(df)).first()
    assert (r.rows_before, r.rows_after, r.rows_removed) == (3, 2, 1)


def test_utc_date_ignores_the_session_zone(spark):
    from tapline.functions import utc_date

    df = spark.createDataFrame([(_dt.datetime(2026, 3, 31, 23, 30, tzinfo=_dt.timezone.utc),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        assert df.select(utc_date("t")).first()[0] == _dt.date(2026, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_dedup_by_key_with_and_without_order(spark):
    from tapline.operators.dedup import dedup_by_key

    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 5, "z")], "k string, o int, v string")
    assert dedup_by_key(df, ["k"]).count() == 2
    got = sorted(tuple(r) for r in dedup_by_key(df, ["k"], ["o"]).collect())
    assert got == [("a", 1, "y"), ("b", 5, "z")]
