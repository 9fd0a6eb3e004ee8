"""Shared inputs of the plans and the SQL they are checked against."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.functions import parse_strict_date
from tapline.operators.dedup import snapshot_gold_rows
from tapline.operators.enrich import coverage_rows
from tapline.sources import tables


def gold_raw(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated snapshot rows under raw field names."""
    return snapshot_gold_rows(tables.snapshots(spark, root))


def gold_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated snapshot rows under standard names, with the two flags."""
    return coverage_rows(gold_raw(spark, root))


def latest_date(df: DataFrame, col: str = "source_date") -> _dt.date | None:
    """The largest value of a date column: one scalar, computed by Spark."""
    return df.agg(F.max(col)).first()[0]


def resolve_date(df: DataFrame, date: str | _dt.date | None, col: str = "source_date") -> _dt.date:
    """A strict date argument, or the latest date of ``df`` when none is given."""
    if date is not None:
        return parse_strict_date(date)
    found = latest_date(df.select(col), col)
    if found is None:
        raise ValueError(f"no {col} values to choose a default date from")
    return found


# --- SQL for checking (DuckDB), over the tables registered as views by name ---

ORDER_SQL = ", ".join(["page_number", "landed_at"] + [f"{f} NULLS LAST" for f in schemas.VALUE_FIELDS])

# One row per (source_date, id) of brewery_snapshots, all NULL ids as one id:
# lowest page_number, then earliest landed_at, then smallest fields, NULLs last.
GOLD_ROWS_SQL = f"""
SELECT * FROM brewery_snapshots
QUALIFY row_number() OVER (PARTITION BY source_date, id ORDER BY {ORDER_SQL}) = 1
"""

# The latest snapshot date: the default date of single-date reports.
LATEST_DATE_SQL = "(SELECT max(source_date) FROM brewery_snapshots)"


def pct_sql(part: str, whole: str) -> str:
    """DuckDB text of ``100 * part / whole`` rounded half up to 2 places."""
    return (
        f"CASE WHEN {whole} <> 0 THEN CAST((20000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE)"
        f" / 100 END"
    )
