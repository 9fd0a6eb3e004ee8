"""Change reports and the kept history tables, over every snapshot."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.functions import parse_strict_date
from tapline.operators import changes, clusters, history, nearest
from tapline.operators.dedup import snapshot_gold_rows
from tapline.plans.common import GOLD_ROWS_SQL, LATEST_DATE_SQL
from tapline.sources import stores, tables
from tapline.sources.storage import ensure_checkpoint_dir, fresh_folder


def _annotated(spark: SparkSession, root: str):
    snaps = tables.snapshots(spark, root)
    dates = changes.snapshot_dates(snaps)
    return changes.annotated(snapshot_gold_rows(snaps), dates), dates


def new_breweries_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed on a date but not on the snapshot date before it."""
    return changes.new_breweries(_annotated(spark, root)[0])


def dropped_breweries_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed on the previous snapshot date and missing from a date."""
    return changes.dropped_breweries(_annotated(spark, root)[0])


def type_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose type changed between consecutive snapshot dates."""
    return changes.type_changes(_annotated(spark, root)[0])


def daily_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date: listed, added, removed, changed, unchanged."""
    ann, dates = _annotated(spark, root)
    return changes.daily_change_summary(ann, dates)


def snapshot_diff(
    spark: SparkSession,
    root: str,
    d1: str | _dt.date | None = None,
    d2: str | _dt.date | None = None,
) -> DataFrame:
    """Compare two snapshot dates id by id; by default the latest with the one before."""
    snaps = tables.snapshots(spark, root)
    if d2 is None:
        d2 = snaps.agg(F.max("source_date")).first()[0]
    d2 = parse_strict_date(d2)
    if d1 is None:
        d1 = snaps.where(F.col("source_date") < F.lit(d2)).agg(F.max("source_date")).first()[0]
    d1 = parse_strict_date(d1) if d1 is not None else d2
    return changes.snapshot_diff(snapshot_gold_rows(snaps), d1, d2)


def brewery_presence(spark: SparkSession, root: str) -> DataFrame:
    """Per id: first and last date seen, dates listed and gaps."""
    snaps = tables.snapshots(spark, root)
    return changes.brewery_presence(snaps, changes.snapshot_dates(snaps))


def _table_name(path: str, label: str) -> str:
    return f"{label}_{path.rsplit('/', 1)[-1]}"


def _buckets(spark: SparkSession, buckets: int | None) -> int:
    """Bucket count of the kept tables: by default the session's shuffle partitions,
    so the day side of a merge is shuffled straight into matching buckets."""
    return buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))


def _latest_two(snaps: DataFrame) -> tuple[_dt.date, _dt.date | None]:
    row = changes.snapshot_dates(snaps).orderBy(F.desc("source_date")).select("source_date", "prev_date").first()
    if row is None:
        raise ValueError("no snapshot dates")
    return row[0], row[1]


def current_directory(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Build the current-directory table, then merge the latest date into it.

    The table is kept bucketed by id.  Dates before the latest are merged in
    one bulk pass; the latest date goes through the same day merge a daily job
    runs, which shuffles only the day's rows.
    """
    snaps = tables.snapshots(spark, root)
    gold = snapshot_gold_rows(snaps)
    latest, previous = _latest_two(snaps)
    path = fresh_folder(spark, "current_directory")
    table = _table_name(path, "current_directory")
    n = _buckets(spark, buckets)
    before = gold.where(F.col("source_date") < F.lit(latest))
    bulk = history.current_directory(before, F.lit(previous)).repartition(n, "id")
    stores.save_by_id(bulk, table, path, n)
    merged = history.merge_current(spark.table(table), gold, latest)
    stores.save_by_id(merged, table, path, n)
    return spark.table(table).select(*history.CURRENT_FIELDS)


def brewery_history_scd2(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Build the type-2 history table (bucketed by id), then merge the latest date into it."""
    snaps = tables.snapshots(spark, root)
    gold = snapshot_gold_rows(snaps)
    dates = changes.snapshot_dates(snaps)
    latest, previous = _latest_two(snaps)
    path = fresh_folder(spark, "brewery_history")
    table = _table_name(path, "brewery_history")
    n = _buckets(spark, buckets)
    before = changes.annotated(gold.where(F.col("source_date") < F.lit(latest)), dates)
    bulk = history.history_from(before, F.lit(previous)).repartition(n, "id")
    stores.save_by_id(bulk, table, path, n)
    merged = history.merge_history(spark.table(table), gold, latest, previous)
    stores.save_by_id(merged, table, path, n)
    return spark.table(table).select(*history.HISTORY_FIELDS)


def contact_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Ids linked through a shared website or phone, directly or through others."""
    ensure_checkpoint_dir(spark)
    return clusters.contact_clusters(tables.snapshots(spark, root))


def nearest_brewery(spark: SparkSession, root: str) -> DataFrame:
    """For every brewery of the latest snapshot with usable coordinates, the nearest other one."""
    snaps = tables.snapshots(spark, root)
    latest = snaps.where(F.col("source_date") == snaps.agg(F.max("source_date")).scalar())
    return nearest.nearest_other(snapshot_gold_rows(latest))


# --- SQL for checking (DuckDB) ---

_G = f"""gold AS ({GOLD_ROWS_SQL}),
g AS (SELECT * FROM gold WHERE id IS NOT NULL),
dates AS (SELECT source_date, lag(source_date) OVER (ORDER BY source_date) AS prev_date,
    lead(source_date) OVER (ORDER BY source_date) AS next_date
  FROM (SELECT DISTINCT source_date FROM brewery_snapshots))"""

_DIFF = " OR ".join(f"c.{f} IS DISTINCT FROM p.{f}" for f in schemas.VALUE_FIELDS)

# Ids listed on a date and not on the previous snapshot date.
NEW_BREWERIES_BY_DAY_SQL = f"""
WITH {_G}
SELECT c.source_date, c.id, c.name, c.brewery_type, c.state,
  EXISTS (SELECT 1 FROM g e WHERE e.id = c.id AND e.source_date < c.source_date) AS returning
FROM g c JOIN dates d USING (source_date)
WHERE d.prev_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM g p WHERE p.id = c.id AND p.source_date = d.prev_date)
"""

# Ids on the previous snapshot date missing from a date.
DROPPED_BREWERIES_BY_DAY_SQL = f"""
WITH {_G}
SELECT d.next_date AS source_date, p.id, p.name, p.brewery_type, p.state
FROM g p JOIN dates d USING (source_date)
WHERE d.next_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM g n WHERE n.id = p.id AND n.source_date = d.next_date)
"""

# Type changes between consecutive snapshot dates.
TYPE_CHANGES_SQL = f"""
WITH {_G}
SELECT c.source_date, c.id, p.brewery_type AS previous_type, c.brewery_type AS new_type
FROM g c JOIN dates d USING (source_date) JOIN g p ON p.id = c.id AND p.source_date = d.prev_date
WHERE c.brewery_type IS DISTINCT FROM p.brewery_type
"""

# Listed, added, removed, changed and unchanged per snapshot date.
DAILY_CHANGE_SUMMARY_SQL = f"""
WITH {_G},
cur AS (SELECT c.source_date, p.id IS NOT NULL AS on_prev, p.id IS NOT NULL AND ({_DIFF}) AS changed
  FROM g c JOIN dates d USING (source_date) LEFT JOIN g p ON p.id = c.id AND p.source_date = d.prev_date),
agg AS (SELECT source_date, count(*) AS listed, count(*) FILTER (WHERE NOT on_prev) AS added,
  count(*) FILTER (WHERE changed) AS changed, count(*) FILTER (WHERE on_prev AND NOT changed) AS unchanged
  FROM cur GROUP BY source_date),
rem AS (SELECT d.next_date AS source_date, count(*) AS removed FROM g p JOIN dates d USING (source_date)
  WHERE d.next_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM g n WHERE n.id = p.id AND n.source_date = d.next_date)
  GROUP BY d.next_date)
SELECT d.source_date, coalesce(agg.listed, 0) AS listed, coalesce(agg.added, 0) AS added,
  coalesce(rem.removed, 0) AS removed, coalesce(agg.changed, 0) AS changed,
  coalesce(agg.unchanged, 0) AS unchanged
FROM dates d LEFT JOIN agg USING (source_date) LEFT JOIN rem USING (source_date)
WHERE d.prev_date IS NOT NULL
"""

_FLAGS = ", ".join(
    f"CASE WHEN a.id IS NOT NULL AND b.id IS NOT NULL AND a.{f} IS DISTINCT FROM b.{f} THEN '{f}' END"
    for f in schemas.VALUE_FIELDS
)

# The latest snapshot date compared id by id with the one before it.
SNAPSHOT_DIFF_SQL = f"""
WITH {_G},
d2 AS (SELECT {LATEST_DATE_SQL} AS d),
d1 AS (SELECT coalesce(max(source_date), (SELECT d FROM d2)) AS d FROM brewery_snapshots
  WHERE source_date < (SELECT d FROM d2)),
a AS (SELECT * FROM g WHERE source_date = (SELECT d FROM d1)),
b AS (SELECT * FROM g WHERE source_date = (SELECT d FROM d2)),
j AS (SELECT coalesce(a.id, b.id) AS id, a.id IS NULL AS added, b.id IS NULL AS removed,
  list_filter([{_FLAGS}], lambda x: x IS NOT NULL) AS changed_fields
  FROM a FULL JOIN b ON a.id = b.id)
SELECT id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed'
  WHEN len(changed_fields) > 0 THEN 'changed' ELSE 'unchanged' END AS change, changed_fields
FROM j
"""

# Per id: first and last sighting, dates listed, gaps (runs of absent snapshot
# dates found one by one), and listed on the latest date.
BREWERY_PRESENCE_SQL = f"""
WITH {_G},
p AS (SELECT DISTINCT id, source_date FROM brewery_snapshots WHERE id IS NOT NULL),
span AS (SELECT id, min(source_date) AS f, max(source_date) AS l, count(*) AS n FROM p GROUP BY id),
absent AS (SELECT s.id, d.source_date, d.prev_date FROM span s JOIN dates d
  ON d.source_date > s.f AND d.source_date < s.l
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.id = s.id AND p.source_date = d.source_date)),
starts AS (SELECT id, count(*) AS gaps FROM absent a
  WHERE EXISTS (SELECT 1 FROM p WHERE p.id = a.id AND p.source_date = a.prev_date) GROUP BY id)
SELECT s.id, s.f AS first_seen_date, s.l AS last_seen_date, s.n AS dates_listed,
  coalesce(starts.gaps, 0) AS gaps, s.l = {LATEST_DATE_SQL} AS listed_now
FROM span s LEFT JOIN starts USING (id)
"""

_VALUES = ", ".join(schemas.VALUE_FIELDS)

# Latest listed values of every id with its first and last sighting.
CURRENT_DIRECTORY_SQL = f"""
WITH {_G},
l AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_date DESC) = 1),
s AS (SELECT id, min(source_date) AS f, max(source_date) AS m FROM g GROUP BY id)
SELECT l.id, {", ".join("l." + f for f in schemas.VALUE_FIELDS)}, s.f AS first_seen_date,
  s.m AS last_seen_date, s.m = {LATEST_DATE_SQL} AS listed_now
FROM l JOIN s USING (id)
"""

_LAG_DIFF = " OR ".join(f"lag({f}) OVER w IS DISTINCT FROM {f}" for f in schemas.VALUE_FIELDS)

# One row per stretch of snapshot dates over which an id's values stayed the same.
BREWERY_HISTORY_SCD2_SQL = f"""
WITH {_G},
x AS (SELECT g.*, d.prev_date, lag(source_date) OVER w AS prev_seen, ({_LAG_DIFF}) AS diff
  FROM g JOIN dates d USING (source_date) WINDOW w AS (PARTITION BY id ORDER BY source_date)),
y AS (SELECT *, CASE WHEN prev_seen IS NULL OR prev_seen <> prev_date OR diff THEN 1 ELSE 0 END AS start FROM x),
z AS (SELECT *, sum(start) OVER (PARTITION BY id ORDER BY source_date) AS version FROM y)
SELECT id, CAST(version AS INTEGER) AS version, min(source_date) AS valid_from, max(source_date) AS valid_to,
  {", ".join(f"arg_min({f}, source_date) AS {f}" for f in schemas.VALUE_FIELDS)},
  max(source_date) = {LATEST_DATE_SQL} AS is_current
FROM z GROUP BY id, version
"""


# Components by brute-force reachability over ids sharing a website or phone.
CONTACT_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT id, 'w:' || website_url AS k FROM brewery_snapshots
    WHERE id IS NOT NULL AND website_url IS NOT NULL AND website_url <> ''
  UNION
  SELECT DISTINCT id, 'p:' || phone AS k FROM brewery_snapshots
    WHERE id IS NOT NULL AND phone IS NOT NULL AND phone <> ''),
pairs AS (SELECT DISTINCT a.id AS a, b.id AS b FROM e a JOIN e b USING (k)),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a),
comp AS (SELECT a AS id, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY a)
SELECT id, cluster_id, cluster_size FROM comp WHERE cluster_size >= 2
"""
