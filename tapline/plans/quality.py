"""Validation reports: one-date checks, every-date suites and load audits.

One-date reports take a ``date`` (strict ``yyyy-MM-dd``) and default to the
latest snapshot date.  They read gold rows, the per-day deduplicated records.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tapline import schemas
from tapline.operators import audits, cleanliness, reports
from tapline.plans.common import GOLD_ROWS_SQL, LATEST_DATE_SQL, gold_coverage, pct_sql, resolve_date
from tapline.sources import tables


def _gold_and_date(spark: SparkSession, root: str, date):
    gold = gold_coverage(spark, root)
    return gold, resolve_date(tables.snapshots(spark, root), date)


def load_check(spark: SparkSession, root: str, date: str | _dt.date | None = None) -> DataFrame:
    """Rows and distinct breweries of one date in gold, passing when it has rows."""
    gold, d = _gold_and_date(spark, root, date)
    return reports.load_check(gold, d)


def snapshot_stats(spark: SparkSession, root: str, date: str | _dt.date | None = None) -> DataFrame:
    """Rows, distinct breweries, types and states of one date."""
    gold, d = _gold_and_date(spark, root, date)
    return reports.snapshot_stats(gold, d)


def null_profile(spark: SparkSession, root: str, date: str | _dt.date | None = None) -> DataFrame:
    """Missing ids, names, types and states of one date."""
    gold, d = _gold_and_date(spark, root, date)
    return reports.null_profile(gold, d)


def quality_score(
    spark: SparkSession, root: str, date: str | _dt.date | None = None, threshold: float = 0.9
) -> DataFrame:
    """Quality score of one date, passing at ``threshold`` or more."""
    gold, d = _gold_and_date(spark, root, date)
    return reports.quality_score(gold, d, threshold)


def quality_warning(
    spark: SparkSession, root: str, date: str | _dt.date | None = None, ratio: float = 0.1
) -> DataFrame:
    """Warning flag of one date when missing ids and names exceed ``ratio``."""
    gold, d = _gold_and_date(spark, root, date)
    return reports.quality_warning(gold, d, ratio)


def type_distribution(spark: SparkSession, root: str, date: str | _dt.date | None = None) -> DataFrame:
    """Share of each known type on one date."""
    gold, d = _gold_and_date(spark, root, date)
    return reports.type_distribution(gold, d)


def top_states(spark: SparkSession, root: str, date: str | _dt.date | None = None, k: int = 10) -> DataFrame:
    """The ``k`` states with the most breweries on one date."""
    gold, d = _gold_and_date(spark, root, date)
    return reports.top_states(gold, d, k)


def processing_history(
    spark: SparkSession, root: str, date: str | _dt.date | None = None, days: int = 7
) -> DataFrame:
    """Rows and distinct breweries per date from a week before ``date`` on."""
    gold, d = _gold_and_date(spark, root, date)
    return reports.processing_history(gold, d, days)


def daily_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The validation suite for every snapshot date."""
    return reports.daily_quality_report(gold_coverage(spark, root))


def top_states_each_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` largest states of every date, ranked."""
    return reports.top_states_each_day(gold_coverage(spark, root), k)


def table_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows over all dates, and the number of dates.

    Counting gold rows needs only the distinct (date, id) keys, not the choice of
    survivor, so this is one hash aggregation.
    """
    keys = audits.day_keys(tables.snapshots(spark, root))
    return reports.table_row_count(keys)


def load_audit_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per date: rows landed, kept, duplicates removed and exact repeats."""
    return audits.load_audit_by_day(tables.snapshots(spark, root))


def null_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Per date: NULL-id rows landed and kept."""
    return audits.null_id_report(tables.snapshots(spark, root))


def repeated_ids_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per date, ids listed more than once."""
    return audits.repeated_ids_by_day(tables.snapshots(spark, root))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Pages that landed on a later UTC day than their run date."""
    return audits.late_landings(tables.snapshots(spark, root))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed twice on one date with differing values."""
    return audits.conflicting_duplicates(tables.snapshots(spark, root), schemas.RECORD_FIELDS)


# --- SQL for checking (DuckDB) ---

_GOLD_DAY = f"gold AS ({GOLD_ROWS_SQL}), day AS (SELECT * FROM gold WHERE source_date = {LATEST_DATE_SQL})"
_MISSING_NAME = "(name IS NULL OR name = '')"

# Row count, distinct breweries and pass flag of the latest date.
LOAD_CHECK_SQL = f"""
WITH {_GOLD_DAY}
SELECT count(*) AS record_count, count(DISTINCT id) AS unique_breweries, count(*) > 0 AS passed FROM day
"""

# Basic statistics of the latest date.
SNAPSHOT_STATS_SQL = f"""
WITH {_GOLD_DAY}
SELECT count(*) AS total_records, count(DISTINCT id) AS unique_breweries,
  count(DISTINCT brewery_type) AS brewery_types, count(DISTINCT state) AS states_count,
  count(*) > 0 AS passed FROM day
"""

# Missing-value counts of the latest date.
NULL_PROFILE_SQL = f"""
WITH {_GOLD_DAY}
SELECT count(*) AS total_records, count(*) FILTER (WHERE id IS NULL) AS null_ids,
  count(*) FILTER (WHERE {_MISSING_NAME}) AS null_names,
  count(*) FILTER (WHERE brewery_type IS NULL) AS null_types,
  count(*) FILTER (WHERE state IS NULL) AS null_states,
  min(source_date) AS min_processed_date, max(source_date) AS max_processed_date FROM day
"""

# Quality score of the latest date at threshold 0.9.
QUALITY_SCORE_SQL = f"""
WITH {_GOLD_DAY},
a AS (SELECT count(*) AS total_records, count(*) FILTER (WHERE id IS NULL) AS null_ids,
  count(*) FILTER (WHERE {_MISSING_NAME}) AS null_names FROM day),
s AS (SELECT *, CASE WHEN total_records > 0
  THEN 1.0::DOUBLE - (null_ids + null_names)::DOUBLE / total_records ELSE 0.0::DOUBLE END AS quality_score FROM a)
SELECT total_records, null_ids, null_names, quality_score, quality_score >= 0.9 AS passed FROM s
"""

# Warning of the latest date at ratio 0.1.
QUALITY_WARNING_SQL = f"""
WITH {_GOLD_DAY},
a AS (SELECT count(*) AS total_records,
  count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE {_MISSING_NAME}) AS issues FROM day)
SELECT total_records, issues, issues > 0.1::DOUBLE * total_records AS warning FROM a
"""

# Share of each known type on the latest date.
TYPE_DISTRIBUTION_SQL = f"""
WITH {_GOLD_DAY},
c AS (SELECT brewery_type, count(*) AS count FROM day WHERE brewery_type IS NOT NULL GROUP BY brewery_type),
t AS (SELECT *, sum(count) OVER () AS known FROM c)
SELECT brewery_type, count, {pct_sql('count', 'known')} AS percentage FROM t
ORDER BY count DESC, brewery_type
"""

# Ten largest states on the latest date.
TOP_STATES_SQL = f"""
WITH {_GOLD_DAY}
SELECT state, count(*) AS count FROM day WHERE state IS NOT NULL GROUP BY state
ORDER BY count DESC, state LIMIT 10
"""

# Rows and distinct breweries per date from a week before the latest date on.
PROCESSING_HISTORY_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL})
SELECT source_date AS process_date, count(*) AS record_count, count(DISTINCT id) AS unique_breweries
FROM gold WHERE source_date >= {LATEST_DATE_SQL} - INTERVAL 7 DAY
GROUP BY source_date ORDER BY process_date DESC
"""

# The validation suite for every date.
DAILY_QUALITY_REPORT_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL}),
a AS (SELECT source_date, count(*) AS total_records, count(DISTINCT id) AS unique_breweries,
  count(DISTINCT brewery_type) AS brewery_types, count(DISTINCT state) AS states_count,
  count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE {_MISSING_NAME}) AS null_names,
  count(*) FILTER (WHERE brewery_type IS NULL) AS null_types, count(*) FILTER (WHERE state IS NULL) AS null_states
  FROM gold GROUP BY source_date),
s AS (SELECT *, CASE WHEN total_records > 0
  THEN 1.0::DOUBLE - (null_ids + null_names)::DOUBLE / total_records ELSE 0.0::DOUBLE END AS quality_score FROM a)
SELECT source_date, total_records, unique_breweries, brewery_types, states_count, null_ids, null_names,
  null_types, null_states, quality_score, quality_score >= 0.9 AS quality_passed,
  null_ids + null_names > 0.1::DOUBLE * total_records AS quality_warning FROM s
"""

# The ten largest states of every date with their rank.
TOP_STATES_EACH_DAY_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL}),
c AS (SELECT source_date, state, count(*) AS count FROM gold WHERE state IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source_date ORDER BY count DESC, state) AS INTEGER) AS rank FROM c)
SELECT source_date, rank, state, count FROM r WHERE rank <= 10
"""

# Gold rows over all dates and the number of dates.
TABLE_ROW_COUNT_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL})
SELECT count(*) AS total_rows, count(DISTINCT source_date) AS dates FROM gold
"""

# Per date: rows landed, kept, duplicates removed and exact repeats.
LOAD_AUDIT_BY_DAY_SQL = """
WITH a AS (SELECT source_date, count(*) AS rows_loaded,
    count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS rows_kept
  FROM brewery_snapshots GROUP BY source_date),
d AS (SELECT source_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM brewery_snapshots) GROUP BY source_date)
SELECT a.source_date, rows_loaded, rows_kept, rows_loaded - rows_kept AS duplicates_removed,
  rows_loaded - distinct_rows AS exact_repeats
FROM a JOIN d USING (source_date)
"""

# Per date: rows, NULL-id rows landed and NULL-id rows kept.
NULL_ID_REPORT_SQL = """
SELECT source_date, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS raw_null_id_rows,
  CAST(CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END AS BIGINT) AS kept_null_id_rows
FROM brewery_snapshots GROUP BY source_date
"""

# Per date, ids with two or more rows and their pages.
REPEATED_IDS_BY_DAY_SQL = """
SELECT source_date, id, count(*) AS copies, count(DISTINCT page_number) AS pages,
  min(page_number) AS first_page, max(page_number) AS last_page
FROM brewery_snapshots WHERE id IS NOT NULL GROUP BY source_date, id HAVING count(*) >= 2
"""

# Pages whose latest landing is on a later UTC date than the run date.
LATE_LANDINGS_SQL = """
WITH p AS (SELECT source_date, page_number, max(landed_at) AS landed_at, count(*) AS rows
  FROM brewery_snapshots GROUP BY 1, 2)
SELECT source_date, page_number, timezone('UTC', landed_at) AS landed_at,
  CAST(CAST(timezone('UTC', landed_at) AS DATE) - source_date AS INTEGER) AS days_late, rows
FROM p WHERE CAST(timezone('UTC', landed_at) AS DATE) > source_date
"""

_FIELDS_SQL = ", ".join(schemas.VALUE_FIELDS)
_DIFF_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT {f}) + max(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{f}' END"
    for f in sorted(schemas.VALUE_FIELDS)
)

# Ids listed twice on one date with differing record values, and which fields differ.
CONFLICTING_DUPLICATES_SQL = f"""
WITH r AS (SELECT * FROM brewery_snapshots WHERE id IS NOT NULL),
v AS (SELECT source_date, id, count(*) AS versions FROM
  (SELECT DISTINCT source_date, id, {_FIELDS_SQL} FROM r) GROUP BY source_date, id)
SELECT r.source_date, r.id, count(*) AS copies, any_value(v.versions) AS versions,
  list_filter([{_DIFF_SQL}], lambda x: x IS NOT NULL) AS changed_fields
FROM r JOIN v USING (source_date, id)
GROUP BY r.source_date, r.id HAVING any_value(v.versions) >= 2
"""


def state_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per date: rows whose state text disagrees with the state/province field."""
    return cleanliness.state_mismatches(gold_coverage(spark, root))


def coordinate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per date: half-missing, (0, 0), out-of-range and swapped-looking coordinates."""
    return cleanliness.coordinate_anomalies(gold_coverage(spark, root))


def type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Brewery types stored in several spellings."""
    return cleanliness.type_variants(gold_coverage(spark, root))


# Per date and kind: rows whose state disagrees with state_province.
STATE_MISMATCH_REPORT_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL}),
k AS (SELECT source_date, CASE
    WHEN state IS NULL AND state_province IS NOT NULL THEN 'missing_state'
    WHEN state IS NOT NULL AND state_province IS NOT NULL AND state <> state_province
      AND lower(trim(state)) = lower(trim(state_province)) THEN 'case_or_space'
    WHEN state IS NOT NULL AND state_province IS NOT NULL AND state <> state_province THEN 'different'
  END AS kind FROM gold)
SELECT source_date, kind, count(*) AS rows FROM k WHERE kind IS NOT NULL GROUP BY ALL
"""

# Per date: implausible coordinates.
COORDINATE_ANOMALIES_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL})
SELECT source_date, count(*) AS rows,
  count(*) FILTER (WHERE (latitude IS NULL) <> (longitude IS NULL)) AS half_missing,
  count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_zero,
  count(*) FILTER (WHERE abs(latitude) > 90 OR abs(longitude) > 180) AS out_of_range,
  count(*) FILTER (WHERE abs(latitude) > 90 AND abs(latitude) <= 180 AND abs(longitude) <= 90) AS looks_swapped
FROM gold GROUP BY source_date
"""

# Types stored in more than one spelling.
TYPE_VARIANTS_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL}),
c AS (SELECT lower(trim(brewery_type)) AS normalized_type, brewery_type, count(*) AS rows
  FROM gold WHERE brewery_type IS NOT NULL GROUP BY ALL),
s AS (SELECT normalized_type, count(*) AS spellings FROM c GROUP BY normalized_type)
SELECT c.normalized_type, c.brewery_type, c.rows, s.spellings FROM c JOIN s USING (normalized_type)
WHERE s.spellings > 1
"""
