"""Days without the pages of replaced runs.

When a day's extraction is started anew, page files of the run before may stay in
its folder and bring old records into every later load.  The cleanup takes such
files out of the day, keeps them apart, and reloads silver and gold of that day.

Landed pages are kept as a catalog table with one partition per run date.  A
cleaned day is written to a new folder, and the partition is pointed at it once the
day is reloaded: nothing is deleted, and a cleanup that stops midway starts over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.enrich import enrich
from tapline.operators.ledger import current_runs
from tapline.plans.landing import BRONZE_RECORDS_SQL, FILES_SQL
from tapline.plans.loads import daily_snapshot, new_gold_table, silver_rows_by_date
from tapline.sources import landed, stores, tables
from tapline.sources.storage import fresh_folder

PAGE_FIELDS = schemas.LANDED_PAGE_SCHEMA.names
REPORT = "source_date date, files bigint, stale_files bigint, rows_before bigint, rows_after bigint"


def keep_pages(pages: DataFrame, table: str, location: str) -> None:
    """Make the page files of all run dates the catalog table ``table``, partitioned by ``source_date``."""
    dated = landed.with_page_meta(pages).where(F.col("source_date").isNotNull())
    (dated.select(*PAGE_FIELDS, "source_date").repartitionByRange("source_date", "path")
     .write.partitionBy("source_date").option("path", location).saveAsTable(table))


def load_all_days(spark: SparkSession, pages: DataFrame, silver_root: str, gold_table: str) -> None:
    """Load every run date of ``pages`` into silver and gold, each in one write."""
    rows = silver_rows_by_date(landed.page_records(pages).where(F.col("source_date").isNotNull()))
    rows.write.partitionBy("source_date").parquet(silver_root)
    stores.overwrite_gold(spark, enrich(stores.read_silver(spark, silver_root)), gold_table)


def with_staleness(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``stale``: written before the current run of its date was created; false where there is no run."""
    created = current_runs(runs).select(F.col("run_date").alias("source_date"), "created_at")
    stale = F.coalesce(F.col("modified_at") < F.col("created_at"), F.lit(False))
    return pages.join(created, "source_date", "left").withColumn("stale", stale).drop("created_at")


def _rows_by_date(spark: SparkSession, silver_root: str) -> dict:
    return dict(map(tuple, stores.read_silver(spark, silver_root).groupBy("source_date").count().collect()))


def clean_stale_pages(
    spark: SparkSession, table: str, runs: DataFrame, silver_root: str, gold_table: str, apart_root: str
) -> DataFrame:
    """Move stale pages of ``table`` to a new folder under ``apart_root`` and reload the days that had any.

    Returns, per run date with files: all and stale files, and silver rows before
    and after.  Days without stale files are not touched.
    """
    marked = with_staleness(spark.table(table), runs)
    counts = marked.groupBy("source_date").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("stale").alias("stale_files")
    ).collect()  # one row per date
    before = _rows_by_date(spark, silver_root)
    for day in sorted(r.source_date for r in counts if r.stale_files):
        pages = marked.where(F.col("source_date") == F.lit(day))
        folder = f"{apart_root}/{day}/{uuid.uuid4().hex}"
        pages.select(*PAGE_FIELDS, "stale").write.partitionBy("stale").parquet(folder)
        current = f"{folder}/stale=false"
        if any(r.source_date == day and r.files == r.stale_files for r in counts):
            spark.createDataFrame([], schemas.LANDED_PAGE_SCHEMA).write.parquet(current)
        kept = spark.read.schema(schemas.LANDED_PAGE_SCHEMA).parquet(current)
        daily_snapshot(spark, kept, silver_root, gold_table, day)
        spark.sql(f"ALTER TABLE {table} PARTITION (source_date = DATE'{day}') SET LOCATION '{current}'")
    spark.catalog.refreshTable(table)
    after = _rows_by_date(spark, silver_root)
    return spark.createDataFrame(
        [(*r, before.get(r.source_date, 0), after.get(r.source_date, 0)) for r in counts], REPORT)


def stale_page_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed pages into fresh stores, clean out those of replaced runs, and report each date."""
    location, silver_root = fresh_folder(spark, "pages"), fresh_folder(spark, "silver")
    gold_table, _ = new_gold_table(spark, "gold")
    table = f"pages_{location.rsplit('/', 1)[-1]}"
    keep_pages(tables.landed_pages(spark, root), table, location)
    load_all_days(spark, spark.table(table).select(*PAGE_FIELDS), silver_root, gold_table)
    return clean_stale_pages(
        spark, table, tables.extraction_runs(spark, root), silver_root, gold_table, fresh_folder(spark, "cleaned-pages"))


# --- SQL for checking (DuckDB) ---

# Files and distinct ids (NULL as one) of each run date, with and without files older than its current run.
STALE_PAGE_CLEANUP_SQL = f"""
WITH {FILES_SQL},
runs_cur AS (SELECT run_date, max(created_at) AS created_at FROM extraction_runs GROUP BY run_date),
marked AS (SELECT path, f.source_date, coalesce(f.modified_at < r.created_at, false) AS stale
  FROM files f LEFT JOIN runs_cur r ON r.run_date = f.source_date WHERE f.source_date IS NOT NULL),
loaded AS (SELECT m.source_date,
    count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS rows_before,
    count(DISTINCT id) FILTER (WHERE NOT stale) + max(CASE WHEN id IS NULL AND NOT stale THEN 1 ELSE 0 END) AS rows_after
  FROM marked m JOIN ({BRONZE_RECORDS_SQL}) r USING (path) GROUP BY m.source_date)
SELECT m.source_date, count(*) AS files, count(*) FILTER (WHERE stale) AS stale_files,
  CAST(coalesce(any_value(rows_before), 0) AS BIGINT) AS rows_before,
  CAST(coalesce(any_value(rows_after), 0) AS BIGINT) AS rows_after
FROM marked m LEFT JOIN loaded USING (source_date) GROUP BY m.source_date
"""
