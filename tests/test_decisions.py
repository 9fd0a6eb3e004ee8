"""Decisions on streamed reports do not depend on batches, order of arrival or stops."""

import uuid

from pyspark.sql import functions as F

from tapline.plans import streams
from tapline.sources import tables
from tapline.streaming import decisions
from tapline.streaming import ledger as stream
from tests.compare import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_split_shuffled_and_resumed_streams_decide_alike(spark, scratch):
    root, base = data_dir("odd"), f"{scratch}/decisions-{uuid.uuid4().hex}"
    events, runs = tables.page_events(spark, root), tables.extraction_runs(spark, root)
    late = events.orderBy(F.hash("seq", F.lit(5)))  # in no order of time

    def run(part):
        part.coalesce(1).write.mode("append").parquet(f"{base}/in")
        source = stream.event_stream(spark, f"{base}/in", max_files_per_trigger=1)
        decisions.start(source, runs, f"{base}/out", f"{base}/checkpoint", lateness="60 days").awaitTermination()

    run(late.where("pmod(hash(seq), 3) = 0"))
    run(late.where("pmod(hash(seq), 3) = 1"))
    assert decisions.decisions(spark, f"{base}/out").count() == 0  # earlier reports may still arrive
    run(late.where("pmod(hash(seq), 3) = 2 or pmod(hash(seq), 7) = 0"))  # some for the second time
    decisions.tick(spark, f"{base}/in", "2100-01-01 00:00:00")
    run(events.limit(0))
    assert _rows(decisions.decisions(spark, f"{base}/out")) == _rows(streams.completion_decisions_stream(spark, root))
    run(events)  # all of them again, too late to count
    assert decisions.decisions(spark, f"{base}/out").count() == events.select("seq").distinct().count()
