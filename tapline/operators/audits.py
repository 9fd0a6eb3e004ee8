"""Load audits over landed snapshot rows, before deduplication.

These count what a day load will do without running it: rows landed, rows a
per-id deduplication keeps, exact repeats and NULL ids.  Counting the kept rows
only needs the distinct ``(source_date, id)`` pairs, a plain hash aggregation,
not the full choice of survivor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions import count_true, utc_date


def row_count_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before and after a step (deduplication, enrichment) and the difference.

    Both counts come from one job, as scalar subqueries of a single select.
    """
    spark = before.sparkSession
    b = before.agg(F.count(F.lit(1))).scalar()
    a = after.agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        b.alias("rows_before"), a.alias("rows_after"), (b - a).alias("rows_removed")
    )


def day_keys(snapshots: DataFrame) -> DataFrame:
    """One row per ``(source_date, id)`` with its row count; NULL ids form one key."""
    return snapshots.groupBy("source_date", "id").agg(F.count(F.lit(1)).alias("copies"))


def load_audit_by_day(snapshots: DataFrame) -> DataFrame:
    """Rows loaded, kept, duplicates removed and exact repeats per date."""
    kept = day_keys(snapshots).groupBy("source_date").agg(
        F.sum("copies").alias("rows_loaded"), F.count(F.lit(1)).alias("rows_kept")
    )
    distinct_rows = (
        snapshots.groupBy(*snapshots.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("source_date")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return kept.join(distinct_rows, "source_date").select(
        "source_date",
        "rows_loaded",
        "rows_kept",
        (F.col("rows_loaded") - F.col("rows_kept")).alias("duplicates_removed"),
        (F.col("rows_loaded") - F.col("distinct_rows")).alias("exact_repeats"),
    )


def null_id_report(snapshots: DataFrame) -> DataFrame:
    """Per date: rows, rows with a NULL id, and how many of those survive (0 or 1)."""
    agg = snapshots.groupBy("source_date").agg(
        F.count(F.lit(1)).alias("rows"),
        count_true(F.col("id").isNull()).alias("raw_null_id_rows"),
    )
    return agg.withColumn(
        "kept_null_id_rows", F.when(F.col("raw_null_id_rows") > 0, 1).otherwise(0).cast("long")
    )


def repeated_ids_by_day(snapshots: DataFrame) -> DataFrame:
    """Per date, non-NULL ids with two or more rows and the pages they sit on."""
    return (
        snapshots.where(F.col("id").isNotNull())
        .groupBy("source_date", "id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("page_number").alias("pages"),
            F.min("page_number").alias("first_page"),
            F.max("page_number").alias("last_page"),
        )
        .where(F.col("copies") >= 2)
    )


def late_landings(snapshots: DataFrame) -> DataFrame:
    """Pages whose latest landing falls on a later UTC date than their run date."""
    pages = snapshots.groupBy("source_date", "page_number").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    )
    landed_day = utc_date("landed_at")
    return pages.where(landed_day > F.col("source_date")).select(
        "source_date",
        "page_number",
        "landed_at",
        F.datediff(landed_day, F.col("source_date")).cast("int").alias("days_late"),
        "rows",
    )


def conflicting_duplicates(snapshots: DataFrame, fields: list[str]) -> DataFrame:
    """Per (date, id) with two or more distinct versions of ``fields``.

    ``changed_fields`` names, sorted, the fields whose values differ among the
    rows.  A field differs when its smallest and largest values differ, or when
    some rows hold a value and others NULL; both come from one aggregation over
    the distinct versions, so no rows are collected.
    """
    value_fields = [c for c in fields if c != "id"]
    rows = snapshots.where(F.col("id").isNotNull())
    versions = rows.groupBy("source_date", "id", *value_fields).agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")]
    for c in value_fields:
        aggs += [
            F.min(c).alias(f"__lo_{c}"),
            F.max(c).alias(f"__hi_{c}"),
            F.count(c).alias(f"__k_{c}"),
        ]
    grouped = versions.groupBy("source_date", "id").agg(*aggs).where(F.col("versions") >= 2)

    def differs(c: str):
        some_null = (F.col(f"__k_{c}") > 0) & (F.col(f"__k_{c}") < F.col("versions"))
        return (F.col(f"__lo_{c}") != F.col(f"__hi_{c}")) | some_null

    flags = [F.when(differs(c), F.lit(c)) for c in sorted(value_fields)]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return grouped.select("source_date", "id", "copies", "versions", changed.alias("changed_fields"))


def gold_files(spark, location: str) -> DataFrame:
    """Data files of a gold table folder: ``source_date``, ``files``, ``bytes`` per partition.

    Only the file listing is read (``binaryFile`` without its content column).
    """
    listed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(location)
        .select("path", "length")
    )
    day = F.try_to_date(F.regexp_extract(F.col("path"), r"source_date=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    return listed.groupBy(day.alias("source_date")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")
    )


def reconcile_gold(snapshots: DataFrame, gold: DataFrame, files: DataFrame) -> DataFrame:
    """Per date: rows the snapshots call for, rows and files in gold, and a status.

    ``expected_rows`` is the number of distinct (date, id) keys landed, NULL ids
    as one.  ``status`` is ``ok`` when gold holds exactly that many rows,
    ``missing`` when gold has no files for the date, ``empty`` when its files
    hold no rows, ``extra`` when gold has a date the snapshots lack, and
    ``mismatch`` otherwise.
    """
    expected = day_keys(snapshots).groupBy("source_date").agg(F.count(F.lit(1)).alias("expected_rows"))
    loaded = gold.groupBy("source_date").agg(F.count(F.lit(1)).alias("gold_rows"))
    out = expected.join(loaded, "source_date", "full_outer").join(files, "source_date", "full_outer")
    exp = F.coalesce(F.col("expected_rows"), F.lit(0)).cast("long")
    got = F.coalesce(F.col("gold_rows"), F.lit(0)).cast("long")
    nfiles = F.coalesce(F.col("files"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("expected_rows").isNull(), F.lit("extra"))
        .when(nfiles == 0, F.lit("missing"))
        .when(got == 0, F.lit("empty"))
        .when(got == exp, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return out.select(
        "source_date",
        exp.alias("expected_rows"),
        got.alias("gold_rows"),
        nfiles.alias("files"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
        status.alias("status"),
    )
