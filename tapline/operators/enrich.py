"""Renaming, lineage and the six derived gold columns.

Nothing here trims, normalises or drops values: renamed columns keep their
values untouched, and the two flags only test for NULL.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline import schemas
from tapline.functions import utc_date

ADDRESS_PARTS = [
    "address_line_1",
    "address_line_2",
    "address_line_3",
    "name_city",
    "name_state",
    "value_postal_code",
]


def standardize_columns(df: DataFrame, mapping: Mapping[str, str] = schemas.STANDARD_NAMES) -> DataFrame:
    """Rename raw record fields to their standard names, keeping column order."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k != v and k in df.columns})


def clock_columns(clock: _dt.datetime | Column | None = None) -> tuple[Column, Column]:
    """``processing_date`` and ``processing_timestamp`` of a load.

    ``clock`` is the load time: ``None`` uses the query's current time (Spark
    evaluates it once per query), a ``datetime`` or a column pins it, which makes
    re-runs reproducible.
    """
    if clock is None:
        ts = F.current_timestamp()
    elif isinstance(clock, Column):
        ts = clock
    else:
        ts = F.lit(clock).cast("timestamp")
    return utc_date(ts), ts


def add_lineage(
    df: DataFrame,
    source_date: _dt.date | Column | None = None,
    clock: _dt.datetime | Column | None = None,
) -> DataFrame:
    """Append ``processing_date``, ``processing_timestamp`` and ``source_date``.

    ``source_date`` is the snapshot's date, not the clock's: a run that crosses
    midnight keeps its run date.  ``None`` keeps an existing ``source_date``
    column.
    """
    proc_date, proc_ts = clock_columns(clock)
    if source_date is None:
        src = F.col("source_date").cast("date")
    elif isinstance(source_date, Column):
        src = source_date.cast("date")
    else:
        src = F.lit(source_date).cast("date")
    stamped = df.withColumns(
        {"processing_date": proc_date, "processing_timestamp": proc_ts, "source_date": src}
    )
    rest = [c for c in df.columns if c not in ("processing_date", "processing_timestamp", "source_date")]
    return stamped.select(*rest, "processing_date", "processing_timestamp", "source_date")


def full_address() -> Column:
    """Address lines 1-3, city, state and postal code joined by ``", "``.

    NULL parts are skipped, empty strings are kept, and the result is ``''`` when
    every part is NULL.  The country is not part of it.
    """
    return F.concat_ws(", ", *[F.col(c) for c in ADDRESS_PARTS])


def snapshot_date(col: str = "source_date") -> Column:
    """``source_date`` as a date, accepting a date or ``yyyy-MM-dd`` text."""
    c = F.col(col)
    return F.coalesce(c.try_cast("date"), F.try_to_date(c.cast("string"), "yyyy-MM-dd"))


def has_coordinates() -> Column:
    """Latitude and longitude are both present, whatever their values."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def has_contact_info() -> Column:
    """A phone or a website is present; an empty string counts as present."""
    return F.col("phone").isNotNull() | F.col("url_website").isNotNull()


def date_parts(col: str = "source_date") -> list[Column]:
    """``year``, ``month`` and ``day`` of the snapshot date (NULL when it does not parse)."""
    d = snapshot_date(col)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def enrich(silver: DataFrame) -> DataFrame:
    """Silver (19 columns) to gold (25 columns) in one projection."""
    return silver.select(
        *[F.col(c) for c in schemas.STANDARD_FIELDS],
        F.col("processing_date"),
        F.col("processing_timestamp"),
        snapshot_date().alias("source_date"),
        full_address().alias("full_address"),
        *date_parts(),
        has_coordinates().alias("has_coordinates"),
        has_contact_info().alias("has_contact_info"),
    )


def coverage_rows(gold_raw: DataFrame) -> DataFrame:
    """Deduplicated snapshot rows under standard names, with the two flags.

    The input has raw field names plus ``source_date`` and ``landed_at``; this is
    what the analytic views need from gold without a clock.
    """
    df = standardize_columns(gold_raw)
    return df.withColumns(
        {"has_coordinates": has_coordinates(), "has_contact_info": has_contact_info()}
    )
