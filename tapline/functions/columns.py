"""Small column builders: percentages, null-safe comparison, strict dates."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to two places, as a double.

    The rounding is done on integers, ``(20000 * part + whole) div (2 * whole)``,
    so that ties such as 3.125 round up exactly instead of depending on the
    binary value of the quotient.  NULL when ``whole`` is 0.
    """
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    num = part.cast("long") * F.lit(20000) + whole.cast("long")
    den = whole.cast("long") * F.lit(2)
    hundredths = F.when(whole != 0, F.call_function("div", num, den))
    return hundredths / F.lit(100.0)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def count_true(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))


def same_value(a: Column, b: Column) -> Column:
    """Null-safe equality: two NULLs are equal, NULL and a value are not."""
    return a.eqNullSafe(b)


def parse_strict_date(value: str | _dt.date) -> _dt.date:
    """Parse a ``yyyy-MM-dd`` argument, rejecting anything else.

    ``2025-8-2`` and ``2025-02-30`` are both rejected: the first is not padded
    and the second is not a calendar date.
    """
    if isinstance(value, _dt.datetime):
        raise ValueError(f"expected a date, got a timestamp: {value!r}")
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DATE.fullmatch(value):
        raise ValueError(f"date must be yyyy-MM-dd, got {value!r}")
    try:
        return _dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"not a calendar date: {value!r}") from exc
