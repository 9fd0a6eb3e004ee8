"""Cleaned and completed copies of the snapshot history, written as tables of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators import cleaning
from tapline.operators.dedup import snapshot_gold_ranges
from tapline.plans.common import GOLD_ROWS_SQL, ORDER_SQL
from tapline.sources import tables
from tapline.sources.storage import fresh_folder


def write_days(rows: DataFrame, folder: str, mode: str = "overwrite") -> DataFrame:
    """Write ``rows``, which are in ranges of dates, to ``folder``, a part for each snapshot date, and read them back."""
    rows.sortWithinPartitions("source_date", "state", "brewery_type").write.mode(mode).partitionBy("source_date").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def clean_directory_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every snapshot with clean values to a table of its own, and return it; gold stays as it is."""
    return write_days(cleaning.cleaned(snapshot_gold_ranges(tables.snapshots(spark, root))), folder or fresh_folder(spark, "clean-history"))


def missed_listings_repair(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every snapshot with the breweries that it alone missed, and return these.

    In the table, ``restored`` marks them; they are added when all others are written.
    The landed records stay as they are.
    """
    snaps, folder = tables.snapshots(spark, root), folder or fresh_folder(spark, "repaired-history")
    listed = write_days(snapshot_gold_ranges(snaps).select(
        "source_date", *schemas.RECORD_FIELDS, F.lit(None).cast("boolean").alias("landed_without_id"), F.lit(False).alias("restored")), folder)
    missed = cleaning.missed_listings(snaps, listed).withColumn("restored", F.lit(True))
    return write_days(missed.repartitionByRange("source_date", "id"), folder, "append").where("restored").drop("restored")


# --- SQL for checking (DuckDB) ---

_SPACE = r"[\s\v\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_TRIMMED = ", ".join(f"nullif(regexp_replace({f}, '^{_SPACE}|{_SPACE}$', '', 'g'), '') AS {f}" for f in cleaning.TEXT_FIELDS)
_USABLE = "coalesce({0} BETWEEN -90 AND 90 AND {1} BETWEEN -180 AND 180 AND NOT ({0} = 0 AND {1} = 0), false)"
_FORWARD, _SWAPPED = _USABLE.format("latitude", "longitude"), _USABLE.format("longitude", "latitude")

# Gold rows of every snapshot with clean values, and the names of the fields that changed.
CLEAN_DIRECTORY_HISTORY_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL}),
trimmed AS (SELECT source_date, id, {_TRIMMED},
    CASE WHEN {_FORWARD} THEN latitude WHEN {_SWAPPED} THEN longitude END AS latitude,
    CASE WHEN {_FORWARD} THEN longitude WHEN {_SWAPPED} THEN latitude END AS longitude FROM gold),
clean AS (SELECT * REPLACE (lower(brewery_type) AS brewery_type,
    CASE WHEN state IS NULL OR lower(state) = lower(state_province) THEN state_province ELSE state END AS state) FROM trimmed)
SELECT c.source_date, c.id, {", ".join(f"c.{f}" for f in schemas.VALUE_FIELDS)},
  list_filter([{", ".join(f"CASE WHEN c.{f} IS DISTINCT FROM g.{f} THEN '{f}' END" for f in schemas.VALUE_FIELDS)}], lambda x: x IS NOT NULL)
    AS corrected_fields
FROM clean c JOIN gold g ON g.source_date = c.source_date AND g.id IS NOT DISTINCT FROM c.id
"""

# Ids without a row on one snapshot date that have one on the dates just before and after.
MISSED_LISTINGS_REPAIR_SQL = f"""
WITH gold AS (SELECT * FROM brewery_snapshots WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_date, id ORDER BY {ORDER_SQL}) = 1),
dates AS (SELECT source_date, lag(source_date) OVER (ORDER BY source_date) AS before, lead(source_date) OVER (ORDER BY source_date) AS after
  FROM (SELECT DISTINCT source_date FROM brewery_snapshots))
SELECT d.source_date, g.id, {", ".join(f"g.{f}" for f in schemas.VALUE_FIELDS)},
  EXISTS (SELECT 1 FROM brewery_snapshots s WHERE s.source_date = d.source_date AND s.id IS NULL
    AND {" AND ".join(f"s.{f} IS NOT DISTINCT FROM g.{f}" for f in schemas.VALUE_FIELDS)}) AS landed_without_id
FROM dates d JOIN gold g ON g.source_date = d.before JOIN gold n ON n.source_date = d.after AND n.id = g.id
WHERE NOT EXISTS (SELECT 1 FROM gold x WHERE x.source_date = d.source_date AND x.id = g.id)
"""
