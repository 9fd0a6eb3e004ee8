"""The by-type and by-state views and their relatives, over every snapshot.

The views count brewery-days: they have no date filter.  ``last_updated`` is the
latest landing time of a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import measures
from tapline.operators.reports import daily_coverage as _daily_coverage
from tapline.plans.common import GOLD_ROWS_SQL, gold_coverage, pct_sql
from tapline.sources import tables


def agg_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per brewery type: brewery-days, spread and coverage, largest first."""
    return measures.agg_by_type(gold_coverage(spark, root), loaded_col="landed_at")


def agg_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: the by-type measures, largest first."""
    return measures.agg_by_state(gold_coverage(spark, root), loaded_col="landed_at")


def agg_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country: the view's measures, largest first."""
    return measures.coverage_summary(gold_coverage(spark, root), ["name_country"], loaded_col="landed_at")


def agg_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city name (equal names in different states are one city)."""
    return measures.coverage_summary(
        gold_coverage(spark, root),
        ["name_city"],
        distinct=("countries_count", "states_count"),
        largest_first=True,
    )


def agg_by_type_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The by-type measures for each snapshot date separately."""
    return measures.coverage_summary(
        gold_coverage(spark, root),
        ["source_date", "type_brewery"],
        date_range=False,
        largest_first=False,
    )


def agg_by_state_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Counts and coverage per (state, type), per state, and in total."""
    return measures.state_type_rollup(gold_coverage(spark, root))


def daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date: breweries and coverage percentages."""
    return _daily_coverage(gold_coverage(spark, root))


def approx_agg_by_state(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """The by-state view with sketched distinct counts.

    Distinct countries, cities and ids come from HLL sketches (``lg_k`` 14
    gives about 0.8% standard error; small sets are counted exactly by the
    sketch's list mode).  Totals and coverage counts stay exact.
    """
    gold = gold_coverage(spark, root)

    def approx(c: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))

    return gold.groupBy("name_state").agg(
        F.count(F.lit(1)).alias("total_breweries"),
        F.count(F.when(F.col("has_coordinates"), 1)).alias("breweries_with_coordinates"),
        F.count(F.when(F.col("has_contact_info"), 1)).alias("breweries_with_contact"),
        approx("name_country").alias("approx_countries_count"),
        approx("name_city").alias("approx_cities_count"),
        approx("id_brewery").alias("approx_unique_breweries"),
    )


def approx_unique_breweries_per_day(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Sketched distinct ids per snapshot date, plus a NULL-dated row for all dates.

    Each date's sketch is built once; the whole-history figure is the union of
    the daily sketches, so the table is scanned once.  ``lg_k`` 16 gives about
    0.4% standard error.
    """
    snaps = tables.snapshots(spark, root)
    daily = snaps.groupBy("source_date").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(F.col("id"), lg_k).alias("sketch")
    )
    total = daily.agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("sketch").alias("sketch")
    ).select(F.lit(None).cast("date").alias("source_date"), "rows", "sketch")
    both = daily.unionByName(total)
    return both.select(
        "source_date",
        F.col("rows").cast("long").alias("rows"),
        F.hll_sketch_estimate("sketch").alias("approx_unique_breweries"),
    )


def _coverage_sql(dim_select: str, group: str, distinct: list[tuple[str, str]], dates: bool, loaded: bool, order: str | None) -> str:
    distinct_sql = "".join(f", count(DISTINCT {col}) AS {name}" for name, col in distinct)
    inner = f"""
      SELECT {dim_select}, count(*) AS total_breweries{distinct_sql},
        count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS breweries_with_coordinates,
        count(*) FILTER (WHERE phone IS NOT NULL OR website_url IS NOT NULL) AS breweries_with_contact,
        count(website_url) AS breweries_with_website,
        count(phone) AS breweries_with_phone
        {", max(source_date) AS latest_data_date, min(source_date) AS earliest_data_date" if dates else ""}
        {", timezone('UTC', max(landed_at)) AS last_updated" if loaded else ""}
      FROM gold GROUP BY {group}"""
    dims = [d.split(" AS ")[-1].strip() for d in dim_select.split(",")]
    cols = dims + ["total_breweries"] + [n for n, _ in distinct]
    for n, p in [
        ("breweries_with_coordinates", "coordinates_percentage"),
        ("breweries_with_contact", "contact_info_percentage"),
        ("breweries_with_website", "website_percentage"),
        ("breweries_with_phone", "phone_percentage"),
    ]:
        cols += [n, f"{pct_sql(n, 'total_breweries')} AS {p}"]
    if dates:
        cols += ["latest_data_date", "earliest_data_date"]
    if loaded:
        cols += ["last_updated"]
    order_sql = f" ORDER BY {order}" if order else ""
    return f"WITH gold AS ({GOLD_ROWS_SQL}), g AS ({inner}) SELECT {', '.join(cols)} FROM g{order_sql}"


_ALL3 = [("countries_count", "country"), ("states_count", "state"), ("cities_count", "city")]

# Per brewery type over all snapshots: the by-type view.
AGG_BY_TYPE_SQL = _coverage_sql(
    "brewery_type AS type_brewery", "brewery_type", _ALL3, True, True,
    "total_breweries DESC, type_brewery NULLS FIRST",
)
# Per state over all snapshots: the by-state view.
AGG_BY_STATE_SQL = _coverage_sql(
    "state AS name_state", "state", _ALL3, True, True, "total_breweries DESC, name_state NULLS FIRST"
)
# Per country over all snapshots.
AGG_BY_COUNTRY_SQL = _coverage_sql(
    "country AS name_country", "country", _ALL3, True, True,
    "total_breweries DESC, name_country NULLS FIRST",
)
# Per city name over all snapshots.
AGG_BY_CITY_SQL = _coverage_sql(
    "city AS name_city", "city", _ALL3[:2], True, False, "total_breweries DESC, name_city NULLS FIRST"
)
# Per (snapshot date, brewery type).
AGG_BY_TYPE_PER_DAY_SQL = _coverage_sql(
    "source_date AS source_date, brewery_type AS type_brewery", "source_date, brewery_type",
    _ALL3, False, False, None,
)

# Per (state, type), per state and overall, told apart by level.
AGG_BY_STATE_AND_TYPE_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL}),
g AS (
  SELECT CAST(2 - (CASE WHEN grouping(state) = 1 THEN 1 ELSE 0 END)
                 - (CASE WHEN grouping(brewery_type) = 1 THEN 1 ELSE 0 END) AS INTEGER) AS level,
    state AS name_state, brewery_type AS type_brewery, count(*) AS total_breweries,
    count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS breweries_with_coordinates,
    count(*) FILTER (WHERE phone IS NOT NULL OR website_url IS NOT NULL) AS breweries_with_contact
  FROM gold GROUP BY ROLLUP (state, brewery_type))
SELECT level, name_state, type_brewery, total_breweries, breweries_with_coordinates,
  breweries_with_contact,
  {pct_sql('breweries_with_coordinates', 'total_breweries')} AS coordinates_percentage,
  {pct_sql('breweries_with_contact', 'total_breweries')} AS contact_info_percentage
FROM g
"""

# Per snapshot date: rows and coverage percentages.
DAILY_COVERAGE_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL}),
g AS (SELECT source_date, count(*) AS t,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS c,
  count(*) FILTER (WHERE phone IS NOT NULL OR website_url IS NOT NULL) AS i,
  count(website_url) AS w, count(phone) AS p
  FROM gold GROUP BY source_date)
SELECT source_date, t AS total_breweries, {pct_sql('c', 't')} AS coordinates_percentage,
  {pct_sql('i', 't')} AS contact_info_percentage, {pct_sql('w', 't')} AS website_percentage,
  {pct_sql('p', 't')} AS phone_percentage
FROM g
"""
