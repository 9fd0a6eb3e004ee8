"""The extraction ledger, followed as a stream of page status reports.

The stream appends reports to a lasting log and nothing else, so a batch costs as
much as it holds.  What the log says, such as page status or run progress, is
worked out by the operators of :mod:`tapline.operators.ledger` from all reports
and the runs as they are at that moment.  The answer therefore does not depend on
how reports were split or repeated, nor on whether their run was known yet, and a
run that is started again leaves its old reports behind.

First completions are appended to a table of their own, each once, when no earlier
report of the run can still arrive (:func:`settle`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators import ledger

COMPLETION_SCHEMA = (
    "run_date date, completed_at timestamp, completing_seq bigint, completing_page bigint, total_pages bigint"
)


def event_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Page status reports arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schemas.PAGE_EVENT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def follow(events: DataFrame, log: str, checkpoint: str, after: Callable[[], None] | None = None, once: bool = True):
    """Start appending ``events`` to ``log``; ``after`` is called at the end of every batch.

    Each batch has a folder of its own, split by run date, which a repeated batch
    writes again; a restart with the same ``checkpoint`` goes on where it stopped.
    """
    empty = events.sparkSession.createDataFrame([], schemas.PAGE_EVENT_SCHEMA).withColumn("batch_id", F.lit(0))
    empty.write.mode("ignore").partitionBy("batch_id", "run_date").parquet(log)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("run_date").parquet(f"{log}/batch_id={batch_id}")
        if after:
            after()

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


def kept_reports(spark: SparkSession, log: str) -> DataFrame:
    """All reports of the log, redelivered ones as often as they came."""
    return spark.read.schema(schemas.PAGE_EVENT_SCHEMA).parquet(log).select(*schemas.PAGE_EVENT_SCHEMA.names)


def completions(spark: SparkSession, out: str) -> DataFrame:
    """The completions settled so far; one row per run that completed."""
    return spark.read.schema(COMPLETION_SCHEMA).parquet(out)


def settle(spark: SparkSession, log: str, runs: DataFrame, out: str, lateness: str | None = None) -> None:
    """Append to ``out`` each run's first completion, once it is final and not there yet.

    With ``lateness`` (such as ``"10 minutes"``) a completion is final when the newest
    report is that much younger.  Without it the input has ended, and all are.
    """
    spark.createDataFrame([], COMPLETION_SCHEMA).write.mode("ignore").parquet(out)
    current = ledger.current_runs(runs).select("run_date", "created_at")
    settled = completions(spark, out).join(current, "run_date").where("completed_at >= created_at").select("run_date")
    reports = kept_reports(spark, log)
    pending = ledger.current_run_events(reports.join(settled, "run_date", "left_anti"), runs)
    done = ledger.first_completion(pending, runs)
    if lateness:
        newest = reports.agg(F.max("event_time")).scalar()
        done = done.where(F.col("completed_at") <= newest - F.expr(f"INTERVAL '{lateness}'"))
    done.write.mode("append").parquet(out)
