"""Loading a day as soon as its extraction completes.

Completions are settled at most once per run, so a call has a handful of days to
load: landed pages to silver, then silver to gold.  A day load replaces its day, so
one that is repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.plans import loads
from tapline.sources import landed

LOAD_LOG_SCHEMA = (
    "run_date date, completed_at timestamp, rows_loaded long, rows_kept long, gold_rows long, null_ids long"
)


def completed_days(spark: SparkSession, log_path: str) -> DataFrame:
    """The load log: one row per completed run whose day was loaded."""
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(log_path)


def load_completed_days(
    spark: SparkSession,
    completions: DataFrame,
    pages: DataFrame,
    silver_root: str,
    table: str,
    log_path: str,
    quarantine_root: str | None = None,
    clock=None,
) -> None:
    """Run the day job for every completed run that has landed pages and is not in the load log.

    ``completions`` are rows of completed runs; ``pages`` the landed page rows (a
    table or a folder read).  A completed run without files waits for a later call.
    """
    spark.createDataFrame([], LOAD_LOG_SCHEMA).write.mode("ignore").parquet(log_path)
    landed_dates = pages.select(landed.run_date_of(F.col("path")).alias("run_date")).distinct()
    waiting = (completions.select("run_date", "completed_at").join(landed_dates, "run_date")
               .join(completed_days(spark, log_path), ["run_date", "completed_at"], "left_anti"))
    reports = []
    for run in waiting.orderBy("run_date").collect():  # at most one row per run date
        silver, gold = loads.daily_snapshot(spark, pages, silver_root, table, run.run_date, quarantine_root, clock)
        reports.append((*run, silver.rows_loaded, silver.rows_kept, gold.rows_kept, gold.null_ids))
    if reports:
        spark.createDataFrame(reports, LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
