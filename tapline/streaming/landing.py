"""Landed page files ingested as a file stream into the silver store.

The best record of every run date and id is kept in a table of its own.  A
micro-batch adds its records to the kept ones of the dates it touches, keeps the
lowest page and then the earliest position per id, and rebuilds those dates in
silver; what earlier batches read is not read again.  A date's silver rows do not
depend on how its files were split into batches.  Every batch writes kept records to
a folder of its own, so a retried one starts from the same rows, and a restart from
the checkpoint neither loses nor repeats files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.dedup import keep_first
from tapline.plans.loads import silver_rows_by_date
from tapline.sources import landed, stores


def page_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None):
    """Page rows ``(path, modified_at, length, content)`` arriving as Parquet files."""
    reader = spark.readStream.schema(schemas.LANDED_PAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


KEPT_FIELDS = ["source_date", "id", "page_number", "position", *schemas.VALUE_FIELDS]
KEPT_SCHEMA = (
    "id string, page_number bigint, position int, "
    + ", ".join(f"{f} {'double' if f in schemas.COORDINATE_FIELDS else 'string'}" for f in schemas.VALUE_FIELDS)
    + ", batch_id bigint, source_date date"
)


def kept_before(spark: SparkSession, kept: str, batch_id: int, dates: list) -> DataFrame:
    """The kept records of ``dates`` as the last batch before ``batch_id`` left them."""
    spark.createDataFrame([], KEPT_SCHEMA).write.mode("ignore").partitionBy("batch_id", "source_date").parquet(kept)
    reader = spark.read.schema(KEPT_SCHEMA).option("basePath", kept)
    last = reader.parquet(kept).where(F.col("source_date").isin(dates) & (F.col("batch_id") < batch_id)).groupBy("source_date").agg(
        F.max("batch_id").alias("batch_id")).collect()  # a row for each of the dates
    found = [f"{kept}/batch_id={r.batch_id}/source_date={r.source_date}" for r in last]
    return (reader.parquet(*found) if found else spark.createDataFrame([], KEPT_SCHEMA)).select(*KEPT_FIELDS)


def ingest_batch(spark: SparkSession, pages: DataFrame, batch_id: int, base: str, clock=None) -> None:
    """Process one micro-batch of page rows into ``base``'s kept records, quarantine and silver.

    A batch's run dates are few (one per folder it landed in) and are the only values
    brought to the driver.
    """
    pages = pages.persist()
    try:
        bad = landed.invalid_pages(pages).select("path", "source_date", "page_number", "length", "modified_at")
        bad.write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}")
        dates = [r[0] for r in landed.with_page_meta(pages).select("source_date").distinct().collect() if r[0] is not None]
        if not dates:
            return
        kept = f"{base}/kept"
        records = landed.page_records(pages).where(F.col("source_date").isNotNull()).select(*KEPT_FIELDS)
        best = keep_first(records.union(kept_before(spark, kept, batch_id, dates)), ["source_date", "id"], ["page_number", "position"])
        best.write.mode("overwrite").partitionBy("source_date").parquet(f"{kept}/batch_id={batch_id}")
    finally:
        pages.unpersist()
    now = spark.read.schema(KEPT_SCHEMA).parquet(f"{kept}/batch_id={batch_id}").select(*KEPT_FIELDS)
    (
        silver_rows_by_date(now, clock).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("source_date")
        .parquet(f"{base}/silver")
    )


def start(spark: SparkSession, pages: DataFrame, base: str, checkpoint: str, once: bool = True, clock=None):
    """Start the ingest stream of ``pages`` into the stores under ``base``."""
    stores.make_folder(spark, f"{base}/silver", schemas.SILVER_SCHEMA)
    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: ingest_batch(spark, df, batch_id, base, clock)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()
