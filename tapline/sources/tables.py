"""Reading the named Parquet tables of a folder.

A table folder holds one ``<name>.parquet`` per table.  Schemas are given
explicitly for the project's own tables so a reader never depends on
inference, and timestamps are read as instants (the session zone should be
UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline import schemas

KNOWN_SCHEMAS = {
    "brewery_snapshots": schemas.SNAPSHOT_SCHEMA,
    "landed_pages": schemas.LANDED_PAGE_SCHEMA,
    "extraction_runs": schemas.RUN_SCHEMA,
    "page_events": schemas.PAGE_EVENT_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The table's path for a file stream, which takes a single file only from a pattern, as this is."""
    return f"{table_path(root, name)[:-1]}[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``, with its fixed schema when known."""
    schema = KNOWN_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(root, name))
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.names)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brewery_snapshots")


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_pages")


def extraction_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extraction_runs")


def page_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_events")
