"""Coverage measures: the by-type and by-state views and their relatives.

A view groups gold rows by one or more dimensions *as stored*: case and
trailing spaces make different groups, and NULL is a group of its own.  Counts
are brewery-days when no date filter is applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions import count_true, percentage

# Distinct-count measures and the gold column each one counts.
DISTINCT_MEASURES = {
    "countries_count": "name_country",
    "states_count": "name_state",
    "cities_count": "name_city",
}

# Coverage measures: (count column, percentage column, condition).
def _coverage() -> list[tuple[str, str, Column]]:
    return [
        ("breweries_with_coordinates", "coordinates_percentage", F.col("has_coordinates")),
        ("breweries_with_contact", "contact_info_percentage", F.col("has_contact_info")),
        ("breweries_with_website", "website_percentage", F.col("url_website").isNotNull()),
        ("breweries_with_phone", "phone_percentage", F.col("phone").isNotNull()),
    ]


def coverage_summary(
    gold: DataFrame,
    by: Sequence[str],
    distinct: Sequence[str] = ("countries_count", "states_count", "cities_count"),
    coverage: Sequence[str] = (
        "breweries_with_coordinates",
        "breweries_with_contact",
        "breweries_with_website",
        "breweries_with_phone",
    ),
    date_range: bool = True,
    loaded_col: str | None = None,
    largest_first: bool = True,
) -> DataFrame:
    """Per group of ``by``: totals, distinct counts and coverage with percentages.

    Output columns, in order: ``by``, ``total_breweries``, the ``distinct``
    counts, each coverage count followed by its percentage, then
    ``latest_data_date`` and ``earliest_data_date`` when ``date_range``, and
    ``last_updated`` (the latest ``loaded_col``) when given.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("total_breweries")]
    aggs += [F.count_distinct(F.col(DISTINCT_MEASURES[m])).alias(m) for m in distinct]
    cov = [c for c in _coverage() if c[0] in coverage]
    aggs += [count_true(cond).alias(n) for n, _, cond in cov]
    if date_range:
        aggs += [
            F.max("source_date").alias("latest_data_date"),
            F.min("source_date").alias("earliest_data_date"),
        ]
    if loaded_col:
        aggs.append(F.max(loaded_col).alias("last_updated"))
    grouped = gold.groupBy(*by).agg(*aggs)
    cols: list[Column] = [F.col(c) for c in by]
    cols += [F.col("total_breweries")] + [F.col(m) for m in distinct]
    for n, p, _ in cov:
        cols += [F.col(n), percentage(n, "total_breweries").alias(p)]
    if date_range:
        cols += [F.col("latest_data_date"), F.col("earliest_data_date")]
    if loaded_col:
        cols.append(F.col("last_updated"))
    out = grouped.select(*cols)
    if largest_first:
        out = out.orderBy(F.desc("total_breweries"), *[F.asc_nulls_first(c) for c in by])
    return out


def agg_by_type(gold: DataFrame, loaded_col: str | None = "processing_timestamp") -> DataFrame:
    """The by-type view over all snapshots."""
    return coverage_summary(gold, ["type_brewery"], loaded_col=loaded_col)


def agg_by_state(gold: DataFrame, loaded_col: str | None = "processing_timestamp") -> DataFrame:
    """The by-state view over all snapshots; ``states_count`` is 1, or 0 for NULL."""
    return coverage_summary(gold, ["name_state"], loaded_col=loaded_col)


def state_type_rollup(gold: DataFrame) -> DataFrame:
    """Counts and coverage per (state, type), per state and in total.

    ``level`` 2, 1 and 0 mark the three grouping levels, so a subtotal row is
    told apart from a NULL state or type without looking at NULLs.
    """
    rolled = gold.rollup("name_state", "type_brewery").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("total_breweries"),
        count_true(F.col("has_coordinates")).alias("breweries_with_coordinates"),
        count_true(F.col("has_contact_info")).alias("breweries_with_contact"),
    )
    level = (F.lit(2) - F.bit_count(F.col("__gid"))).cast("int")
    return rolled.select(
        level.alias("level"),
        "name_state",
        "type_brewery",
        "total_breweries",
        "breweries_with_coordinates",
        "breweries_with_contact",
        percentage("breweries_with_coordinates", "total_breweries").alias("coordinates_percentage"),
        percentage("breweries_with_contact", "total_breweries").alias("contact_info_percentage"),
    )
