"""What each page status report changes, decided as reports stream in.

A report belongs to the latest initialisation of its run date that had begun by
then.  Each initialisation has a ledger of its own, kept as streaming state: the last
status of every page, how many are completed, and whether the day load was started.

Reports are held back until none from an earlier time can still arrive, by the
watermark, and then taken in the order of their time and number.  A decision
therefore depends neither on the order of arrival nor on how reports were split into
batches, and is made once: the held reports, the ledgers and the place in the input
are restored together after a stop.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tapline import schemas

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors may not have this package

DECISION_SCHEMA = (
    "seq long, run_date date, run_created_at timestamp, effect string, pages_completed long, starts_load boolean"
)
NONE = -1  # in place of an initialisation, as keys of the state cannot be NULL
COMPLETED = "completed"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Ledger(StatefulProcessor):
    """The pages of one initialisation, and its reports that are not decided yet."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "seq long", "micros long, page_number long, status string, total_pages long")
        self.pages = handle.getMapState("pages", "page_number long", "status string")
        self.progress = handle.getValueState("progress", "completed long, started boolean")

    def wake(self, micros: list[int]) -> None:
        """Come back when the first of these times is final; the watermark counts whole milliseconds."""
        if micros:
            self.handle.registerTimer(-(-min(micros) // 1000))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        seen = []
        for batch in rows:
            batch = batch[batch.status.notna()]  # without ticks, which only move the watermark
            for r in batch.itertuples():  # one that was delivered again takes its own place
                self.waiting.updateValue((int(r.seq),), (int(r.micros), int(r.page_number), r.status, None if pd.isna(r.total_pages) else int(r.total_pages)))
                seen.append(int(r.micros))
        self.wake(seen)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        final = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = [(value[0], seq[0], *value[1:]) for seq, value in self.waiting.iterator()]
        due = sorted(w for w in waiting if w[0] <= final)
        self.wake([w[0] for w in waiting if w[0] > final])
        completed, started = self.progress.get() or (0, False) if self.progress.exists() else (0, False)
        out = []
        for _, seq, page, status, total in due:
            self.waiting.removeKey((seq,))
            if key[1] == NONE:
                out.append((seq, *key, "ignored", None, False))
                continue
            before = self.pages.getValue((page,))[0] if self.pages.containsKey((page,)) else None
            effect = "new" if before is None else "repeated" if before == status else "changed"
            if effect != "repeated":
                self.pages.updateValue((page,), (status,))
                completed += (status == COMPLETED) - (before == COMPLETED)
            starts = not started and total > 0 and completed == total
            started = started or starts
            out.append((seq, *key, effect, completed, starts))
        self.progress.update((completed, started))
        if out:
            yield pd.DataFrame(out, columns=["seq", "run_date", "run", "effect", "pages_completed", "starts_load"]).astype({"pages_completed": "Int64"})

    def close(self) -> None:
        pass


def with_run(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Reports with ``run_created_at`` and ``total_pages`` of their initialisation, NULL where there is none."""
    starts = runs.groupBy("run_date").agg(F.collect_set(F.struct("created_at", "total_pages")).alias("starts"))
    begun = F.array_max(F.filter("starts", lambda s: s["created_at"] <= F.col("event_time")))
    return events.join(starts, "run_date", "left").withColumn("start", begun).select(
        *schemas.PAGE_EVENT_SCHEMA.names, F.col("start.created_at").alias("run_created_at"), F.col("start.total_pages").alias("total_pages"))


def tick(spark: SparkSession, folder: str, at: str) -> None:
    """Let the time ``at`` pass in a stream that reads ``folder``, so that earlier reports are final."""
    row = spark.range(1).select(*(F.lit(at if f.name == "event_time" else None).cast(f.dataType).alias(f.name) for f in schemas.PAGE_EVENT_SCHEMA))
    row.write.mode("append").parquet(folder)


def start(events: DataFrame, runs: DataFrame, out: str, checkpoint: str, lateness: str = "1 day", once: bool = True):
    """Start appending a decision on every report of the stream ``events`` to ``out``.

    A report that arrives more than ``lateness`` after the newest one's time is not
    decided on any more.  Each batch writes a folder of its own, again if repeated.
    """
    spark = events.sparkSession
    rows = with_run(events.withWatermark("event_time", lateness), runs).select(
        "seq", F.coalesce("run_date", F.to_date("event_time")).alias("run_date"), F.coalesce(F.unix_micros("run_created_at"), F.lit(NONE)).alias("run"),
        "page_number", "status", "total_pages", "event_time", F.unix_micros("event_time").alias("micros"))
    decided = rows.groupBy("run_date", "run").transformWithStateInPandas(
        statefulProcessor=Ledger(), outputStructType="seq long, run_date date, run long, effect string, pages_completed long, starts_load boolean",
        outputMode="Append", timeMode="EventTime")
    created = F.when(F.col("run") != NONE, F.timestamp_micros("run")).alias("run_created_at")
    decided = decided.select("seq", "run_date", created, "effect", "pages_completed", "starts_load")

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = decided.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the one that keeps maps and timers; the stream takes it at its start
    try:
        return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def decisions(spark: SparkSession, out: str) -> DataFrame:
    """All decisions so far, one for each report."""
    return spark.read.schema(DECISION_SCHEMA).parquet(out).select(*[c.split()[0] for c in DECISION_SCHEMA.split(", ")])
