"""Helpers that several corpus operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from tapline.sources.storage import fresh_folder

BATCH_BYTES = 4 * 2**20


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared store and read it back.

    Later steps neither compute it again nor depend on the executors that made
    it, and Spark knows its true size when it picks a join.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_batches(df: DataFrame) -> None:
    """Hand texts to Python tasks a few MB at a time, so that long ones do not add up in memory.

    The setting holds for the session, as the tasks run after an operator returns.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; NULL counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
