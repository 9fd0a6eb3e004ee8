"""Plan shapes: filters reach the scan, dedup aggregates partially, no Python on the hot path."""

import datetime as _dt
import uuid

from tapline.operators import reports
from tapline.plans import common, quality, views
from tapline.sources import tables
from tests.compare import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_is_pushed_to_the_scan(spark):
    gold = common.gold_coverage(spark, data_dir("sf0.001"))
    text = plan_text(reports.load_check(gold, _dt.date(2026, 3, 31)))
    assert "PushedFilters: [IsNotNull(source_date), EqualTo(source_date,2026-03-31)]" in text


def test_dedup_aggregates_before_the_shuffle(spark):
    text = plan_text(views.agg_by_type(spark, data_dir("sf0.001")))
    assert "partial_min" in text


def test_reports_run_without_python(spark):
    root = data_dir("sf0.001")
    for fn in (views.agg_by_state, quality.daily_quality_report, quality.conflicting_duplicates):
        text = plan_text(fn(spark, root))
        assert "Python" not in text and "ArrowEval" not in text


def test_column_pruning_on_audits(spark):
    text = plan_text(quality.null_id_report(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<source_date:date,id:string>" in text
