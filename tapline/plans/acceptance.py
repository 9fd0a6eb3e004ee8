"""Whether each day made it all the way: extracted, landed, loaded and good enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import landing, ledger, reports
from tapline.plans.common import gold_coverage
from tapline.sources import tables


def run_acceptance(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Per run date: the result of every stage, and the first that failed.

    A date is accepted when its extraction completed, its files landed, gold has
    rows for it, and their quality score is ``threshold`` or more.
    """
    runs = tables.extraction_runs(spark, root)
    completed = ledger.first_completion(ledger.current_run_events(tables.page_events(spark, root), runs), runs)
    files = landing.bronze_manifest(tables.landed_pages(spark, root)).select(F.col("source_date").alias("run_date"), "files")
    quality = reports.daily_quality_report(gold_coverage(spark, root), threshold).select(
        F.col("source_date").alias("run_date"), "total_records", "quality_score")
    stages = (ledger.current_runs(runs).select("run_date")
              .join(completed.select("run_date", F.lit(True).alias("completed")), "run_date", "left")
              .join(files, "run_date", "left").join(quality, "run_date", "left"))
    out = stages.select(
        "run_date", F.coalesce("completed", F.lit(False)).alias("extraction_completed"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("total_records", F.lit(0)).cast("long").alias("record_count"),
        F.coalesce("quality_score", F.lit(0.0)).alias("quality_score"))
    failed = (F.when(~F.col("extraction_completed"), "extraction").when(F.col("files") == 0, "files")
              .when(F.col("record_count") == 0, "load").when(F.col("quality_score") < threshold, "quality"))
    return out.withColumn("failed_stage", failed).withColumn("accepted", F.col("failed_stage").isNull())
