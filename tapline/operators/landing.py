"""Reports over landed page files: manifests, duplicates and stale files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.operators.ledger import current_runs
from tapline.sources.landed import PARSE_MODES, checked_records, with_page_meta


def bronze_manifest(pages: DataFrame) -> DataFrame:
    """Per run date: files landed (stale ones included), bytes, and a pass flag."""
    meta = with_page_meta(pages).where(F.col("source_date").isNotNull())
    agg = meta.groupBy("source_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("total_bytes")
    )
    return agg.withColumn("passed", F.col("files") >= 1)


def duplicate_page_files(pages: DataFrame) -> DataFrame:
    """Pages of a run date landed more than once, and whether the copies are equal.

    Copies are equal when the smallest and largest content of the group are the
    same string, a byte-for-byte comparison that needs no hashing.
    """
    meta = with_page_meta(pages)
    # Only the text of pages with several files is read and moved.
    repeated = (
        meta.groupBy("source_date", "page_number").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") > 1)
        .select(F.col("source_date").alias("d"), F.col("page_number").alias("p"))
    )
    same_page = F.col("source_date").eqNullSafe(F.col("d")) & F.col("page_number").eqNullSafe(F.col("p"))
    return meta.join(repeated, same_page).groupBy("source_date", "page_number").agg(
        F.count(F.lit(1)).alias("files"),
        (F.min("content") == F.max("content")).alias("same_content"),
        F.max("modified_at").alias("latest_modified_at"),
    )


def stale_page_files(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Files older than their run date's current initialisation, or with no run at all."""
    meta = with_page_meta(pages).select("path", "source_date", "page_number", "modified_at")
    cur = current_runs(runs).select(F.col("run_date").alias("source_date"), "created_at")
    joined = meta.join(cur, "source_date", "left")
    reason = F.when(F.col("created_at").isNull(), F.lit("no_run")).when(
        F.col("modified_at") < F.col("created_at"), F.lit("before_run")
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "path", "source_date", "page_number", "modified_at", "reason"
    )


def parse_mode_report(pages: DataFrame) -> DataFrame:
    """Per run date and parse mode: input that does not fit, and the records that a load would read and keep.

    Records are counted per id first, so that no date is gathered in one place; all
    NULL ids count as one.
    """
    rows = checked_records(pages).where(F.col("source_date").isNotNull())
    wrong = F.col("broken") | F.col("bad")
    per_id = rows.groupBy("source_date", "id").agg(
        F.count_if("broken").alias("broken"), F.count_if("bad").alias("bad"),
        F.count_if(F.col("position").isNotNull() | wrong).alias("all"),
        F.count_if(F.col("position").isNotNull() & ~wrong).alias("good"))
    days = per_id.groupBy("source_date").agg(
        F.sum("broken").alias("broken_files"), F.sum("bad").alias("bad_records"),
        *(F.struct(F.sum(c).alias("loaded"), F.count_if(F.col(c) > 0).alias("kept")).alias(c) for c in ("all", "good")))
    some = (F.col("broken_files") + F.col("bad_records")) > 0
    none = F.struct(F.lit(0).cast("long").alias("loaded"), F.lit(0).cast("long").alias("kept"))
    rows_in = {"permissive": F.col("all"), "drop": F.col("good"), "fail": F.when(some, none).otherwise(F.col("good"))}
    modes = F.explode(F.array(*(F.struct(F.lit(m).alias("mode"), rows_in[m].alias("rows")) for m in PARSE_MODES)))
    return days.select("*", modes.alias("m")).select(
        "source_date", "m.mode", "broken_files", "bad_records", ((F.col("m.mode") == "fail") & some).alias("failed"),
        F.col("m.rows.loaded").alias("rows_loaded"), F.col("m.rows.kept").alias("rows_kept"))
