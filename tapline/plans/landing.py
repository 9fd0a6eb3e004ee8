"""Reports over the landed page files of recent runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline import schemas
from tapline.operators import landing
from tapline.sources import landed, tables


def bronze_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every valid landed page, with its file, date, page and position."""
    return landed.page_records(tables.landed_pages(spark, root))


def bronze_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes landed per run date, passing when a date has a file."""
    return landing.bronze_manifest(tables.landed_pages(spark, root))


def bronze_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per valid file: records with unknown fields, missing fields or quoted coordinates."""
    return landed.schema_drift(tables.landed_pages(spark, root))


def duplicate_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Pages of a run date landed under more than one file name."""
    return landing.duplicate_page_files(tables.landed_pages(spark, root))


def stale_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Files older than their date's current initialisation, or of a date with no run."""
    return landing.stale_page_files(tables.landed_pages(spark, root), tables.extraction_runs(spark, root))


def page_parse_modes(spark: SparkSession, root: str) -> DataFrame:
    """What a load of each landed day would read and keep in each parse mode."""
    return landing.parse_mode_report(tables.landed_pages(spark, root))


# --- SQL for checking (DuckDB) ---

# Run date and page number of every landed file, and whether it is one JSON array.
FILES_SQL = r"""
files AS (SELECT *,
    CAST(regexp_extract(path, '(\d{4}-\d{2}-\d{2})/(?:\d{4}-\d{2}-\d{2}_)?page_(\d+)\.json$', 1) AS DATE) AS source_date,
    CAST(regexp_extract(path, '(\d{4}-\d{2}-\d{2})/(?:\d{4}-\d{2}-\d{2}_)?page_(\d+)\.json$', 2) AS BIGINT) AS page_number,
    CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' ELSE false END AS valid
  FROM landed_pages),
elems AS (SELECT path, source_date, page_number,
    unnest(CASE WHEN valid THEN json_extract(content, '$[*]') END) AS e,
    unnest(CASE WHEN valid THEN range(CAST(json_array_length(content) AS BIGINT)) END) AS position
  FROM files WHERE valid)
"""

_FIELDS_SQL = ", ".join(
    f"TRY_CAST(e->>'{f}' AS DOUBLE) AS {f}" if f in schemas.COORDINATE_FIELDS else f"e->>'{f}' AS {f}"
    for f in schemas.RECORD_FIELDS
)
_KNOWN = "[" + ", ".join(f"'{f}'" for f in schemas.RECORD_FIELDS) + "]"

# One row per record of every valid page.
BRONZE_RECORDS_SQL = f"""
WITH {FILES_SQL}
SELECT path, source_date, page_number, CAST(position AS INTEGER) AS position, {_FIELDS_SQL} FROM elems
"""

# Files and bytes per run date.
BRONZE_MANIFEST_SQL = f"""
WITH {FILES_SQL}
SELECT source_date, count(*) AS files, CAST(sum(length) AS BIGINT) AS total_bytes, count(*) >= 1 AS passed
FROM files WHERE source_date IS NOT NULL GROUP BY source_date
"""

# Per valid file: records deviating from the 16-field schema.
BRONZE_SCHEMA_DRIFT_SQL = f"""
WITH {FILES_SQL},
flags AS (SELECT path,
    len(list_filter(json_keys(e), lambda k: NOT list_contains({_KNOWN}, k))) > 0 AS unknown,
    len(list_filter({_KNOWN}, lambda k: NOT list_contains(json_keys(e), k))) > 0 AS missing,
    coalesce(json_type(e, '$.longitude') = 'VARCHAR', false)
      OR coalesce(json_type(e, '$.latitude') = 'VARCHAR', false) AS quoted
  FROM elems)
SELECT f.path, count(fl.path) AS records,
  count(fl.path) FILTER (WHERE fl.unknown) AS unknown_field_records,
  count(fl.path) FILTER (WHERE fl.missing) AS missing_field_records,
  count(fl.path) FILTER (WHERE fl.quoted) AS quoted_coordinate_records
FROM files f LEFT JOIN flags fl USING (path) WHERE f.valid GROUP BY f.path
"""

# Pages landed under more than one file name.
DUPLICATE_PAGE_FILES_SQL = f"""
WITH {FILES_SQL}
SELECT source_date, page_number, count(*) AS files, count(DISTINCT content) = 1 AS same_content,
  timezone('UTC', max(modified_at)) AS latest_modified_at
FROM files GROUP BY source_date, page_number HAVING count(*) > 1
"""

# Files from before the current initialisation of their date, or with no run.
STALE_PAGE_FILES_SQL = f"""
WITH {FILES_SQL},
runs_cur AS (SELECT run_date, max(created_at) AS created_at FROM extraction_runs GROUP BY run_date),
s AS (SELECT f.path, f.source_date, f.page_number, f.modified_at,
    CASE WHEN r.run_date IS NULL THEN 'no_run' WHEN f.modified_at < r.created_at THEN 'before_run' END AS reason
  FROM files f LEFT JOIN runs_cur r ON r.run_date = f.source_date)
SELECT path, source_date, page_number, timezone('UTC', modified_at) AS modified_at, reason
FROM s WHERE reason IS NOT NULL
"""

# Landed files that are not one complete JSON array.
CORRUPT_PAGE_QUARANTINE_SQL = f"""
WITH {FILES_SQL}
SELECT path, source_date, page_number, length, timezone('UTC', modified_at) AS modified_at
FROM files WHERE NOT valid
"""

_MISFIT = " OR ".join(
    f"NOT coalesce(json_type(e, '$.{f}') IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(e, '$.{f}') = 'VARCHAR'"
    f" AND regexp_full_match(e->>'{f}', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')), true)"
    for f in schemas.COORDINATE_FIELDS)

# Per run date and parse mode: broken files, bad records, and the records a load reads and keeps.
PAGE_PARSE_MODES_SQL = f"""
WITH {FILES_SQL},
recs AS (SELECT source_date, coalesce(e->>'id', '') || CASE WHEN e->>'id' IS NULL THEN 'none' ELSE '=' END AS id, false AS broken,
    json_type(e) <> 'OBJECT' OR {_MISFIT} AS bad FROM elems
  UNION ALL SELECT source_date, 'none', true, false FROM files WHERE NOT valid),
days AS (SELECT f.source_date, count(*) FILTER (WHERE broken) AS broken_files, count(*) FILTER (WHERE bad) AS bad_records,
    count(id) AS n_all, count(DISTINCT id) AS kept_all, count(*) FILTER (WHERE NOT broken AND NOT bad) AS n_good,
    count(DISTINCT id) FILTER (WHERE NOT broken AND NOT bad) AS kept_good
  FROM (SELECT DISTINCT source_date FROM files WHERE source_date IS NOT NULL) f LEFT JOIN recs USING (source_date) GROUP BY 1),
marked AS (SELECT *, mode = 'fail' AND broken_files + bad_records > 0 AS failed
  FROM days, (VALUES ('permissive'), ('drop'), ('fail')) m(mode))
SELECT source_date, mode, broken_files, bad_records, failed,
  CASE WHEN failed THEN 0 WHEN mode = 'permissive' THEN n_all ELSE n_good END AS rows_loaded,
  CASE WHEN failed THEN 0 WHEN mode = 'permissive' THEN kept_all ELSE kept_good END AS rows_kept
FROM marked
"""
