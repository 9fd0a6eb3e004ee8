"""Every query with checking SQL returns what DuckDB returns for that SQL."""

import pytest

from tapline.plans import changes, landing, ledger, quality, repairs, streams, turnover, views
from tests.compare import assert_same, data_dir

CASES = {
    "agg_by_type": (views.agg_by_type, views.AGG_BY_TYPE_SQL),
    "agg_by_state": (views.agg_by_state, views.AGG_BY_STATE_SQL),
    "agg_by_country": (views.agg_by_country, views.AGG_BY_COUNTRY_SQL),
    "agg_by_city": (views.agg_by_city, views.AGG_BY_CITY_SQL),
    "agg_by_type_per_day": (views.agg_by_type_per_day, views.AGG_BY_TYPE_PER_DAY_SQL),
    "agg_by_state_and_type": (views.agg_by_state_and_type, views.AGG_BY_STATE_AND_TYPE_SQL),
    "daily_coverage": (views.daily_coverage, views.DAILY_COVERAGE_SQL),
    "load_check": (quality.load_check, quality.LOAD_CHECK_SQL),
    "snapshot_stats": (quality.snapshot_stats, quality.SNAPSHOT_STATS_SQL),
    "null_profile": (quality.null_profile, quality.NULL_PROFILE_SQL),
    "quality_score": (quality.quality_score, quality.QUALITY_SCORE_SQL),
    "quality_warning": (quality.quality_warning, quality.QUALITY_WARNING_SQL),
    "type_distribution": (quality.type_distribution, quality.TYPE_DISTRIBUTION_SQL),
    "top_states": (quality.top_states, quality.TOP_STATES_SQL),
    "processing_history": (quality.processing_history, quality.PROCESSING_HISTORY_SQL),
    "daily_quality_report": (quality.daily_quality_report, quality.DAILY_QUALITY_REPORT_SQL),
    "top_states_each_day": (quality.top_states_each_day, quality.TOP_STATES_EACH_DAY_SQL),
    "table_row_count": (quality.table_row_count, quality.TABLE_ROW_COUNT_SQL),
    "load_audit_by_day": (quality.load_audit_by_day, quality.LOAD_AUDIT_BY_DAY_SQL),
    "null_id_report": (quality.null_id_report, quality.NULL_ID_REPORT_SQL),
    "repeated_ids_by_day": (quality.repeated_ids_by_day, quality.REPEATED_IDS_BY_DAY_SQL),
    "late_landings": (quality.late_landings, quality.LATE_LANDINGS_SQL),
    "conflicting_duplicates": (quality.conflicting_duplicates, quality.CONFLICTING_DUPLICATES_SQL),
    "current_run_events": (ledger.current_run_events, ledger.CURRENT_RUN_EVENTS_SQL),
    "page_status": (ledger.page_status, ledger.PAGE_STATUS_SQL),
    "run_progress": (ledger.run_progress, ledger.RUN_PROGRESS_SQL),
    "first_completion": (ledger.first_completion, ledger.FIRST_COMPLETION_SQL),
    "missing_pages": (ledger.missing_pages, ledger.MISSING_PAGES_SQL),
    "page_failure_summary": (ledger.page_failure_summary, ledger.PAGE_FAILURE_SUMMARY_SQL),
    "run_duration": (ledger.run_duration, ledger.RUN_DURATION_SQL),
    "orphan_page_events": (ledger.orphan_page_events, ledger.ORPHAN_PAGE_EVENTS_SQL),
    "page_plan": (ledger.page_plan, ledger.PAGE_PLAN_SQL),
    "bronze_records": (landing.bronze_records, landing.BRONZE_RECORDS_SQL),
    "bronze_manifest": (landing.bronze_manifest, landing.BRONZE_MANIFEST_SQL),
    "bronze_schema_drift": (landing.bronze_schema_drift, landing.BRONZE_SCHEMA_DRIFT_SQL),
    "duplicate_page_files": (landing.duplicate_page_files, landing.DUPLICATE_PAGE_FILES_SQL),
    "stale_page_files": (landing.stale_page_files, landing.STALE_PAGE_FILES_SQL),
    "page_parse_modes": (landing.page_parse_modes, landing.PAGE_PARSE_MODES_SQL),
    "new_breweries_by_day": (changes.new_breweries_by_day, changes.NEW_BREWERIES_BY_DAY_SQL),
    "dropped_breweries_by_day": (changes.dropped_breweries_by_day, changes.DROPPED_BREWERIES_BY_DAY_SQL),
    "type_changes": (changes.type_changes, changes.TYPE_CHANGES_SQL),
    "daily_change_summary": (changes.daily_change_summary, changes.DAILY_CHANGE_SUMMARY_SQL),
    "snapshot_diff": (changes.snapshot_diff, changes.SNAPSHOT_DIFF_SQL),
    "brewery_presence": (changes.brewery_presence, changes.BREWERY_PRESENCE_SQL),
    "current_directory": (changes.current_directory, changes.CURRENT_DIRECTORY_SQL),
    "brewery_history_scd2": (changes.brewery_history_scd2, changes.BREWERY_HISTORY_SCD2_SQL),
    "contact_clusters": (changes.contact_clusters, changes.CONTACT_CLUSTERS_SQL),
    "page_status_stream": (streams.page_status_stream, ledger.PAGE_STATUS_SQL),
    "run_progress_stream": (streams.run_progress_stream, ledger.RUN_PROGRESS_SQL),
    "snapshot_completion_stream": (streams.snapshot_completion_stream, ledger.FIRST_COMPLETION_SQL),
    "completion_decisions_stream": (streams.completion_decisions_stream, streams.COMPLETION_DECISIONS_SQL),
    "clean_directory_history": (repairs.clean_directory_history, repairs.CLEAN_DIRECTORY_HISTORY_SQL),
    "missed_listings_repair": (repairs.missed_listings_repair, repairs.MISSED_LISTINGS_REPAIR_SQL),
    "approx_turnover_between_weeks": (turnover.approx_turnover_between_weeks, turnover.TURNOVER_BETWEEN_WEEKS_SQL),
    "state_mismatch_report": (quality.state_mismatch_report, quality.STATE_MISMATCH_REPORT_SQL),
    "coordinate_anomalies": (quality.coordinate_anomalies, quality.COORDINATE_ANOMALIES_SQL),
    "type_variants": (quality.type_variants, quality.TYPE_VARIANTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_its_sql(spark, name, scale):
    fn, sql = CASES[name]
    root = data_dir(scale)
    assert_same(fn(spark, root), root, sql)
