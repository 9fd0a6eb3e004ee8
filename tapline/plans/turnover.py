"""Breweries kept, joined and left between periods, from a small lasting summary of each snapshot date.

A summary is a theta sketch of the date's ids.  Sketches can be united, intersected
and subtracted, so that any two periods are compared without the snapshots.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.sources import tables
from tapline.sources.storage import fresh_folder

LG_ENTRIES = 16  # sets of up to 65,536 ids are exact; larger ones are off by 0.4 % of both periods' ids in most cases
SUMMARY_SCHEMA = "ids binary, source_date date"


def summarize_days(snapshots: DataFrame, folder: str, dates: list[_dt.date] | None = None) -> None:
    """Write the summaries of all dates in ``snapshots``, or of ``dates`` alone; those of other dates stay."""
    rows = snapshots if dates is None else snapshots.where(F.col("source_date").isin(dates))
    # With a sign in front, as sketches leave out empty text.
    ids = F.theta_sketch_agg(F.concat(F.lit("="), "id"), LG_ENTRIES)
    rows.groupBy("source_date").agg(ids.alias("ids")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "source_date").parquet(folder)


def turnover_between_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """For any two weeks, named by their Mondays: ids in both, in the later one alone and in the earlier one alone."""
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(folder)
    weeks = days.groupBy(F.trunc("source_date", "week").alias("week")).agg(F.theta_union_agg("ids", LG_ENTRIES).alias("ids"))
    one, two = (weeks.select(F.col("week").alias(f"{side}_week"), F.col("ids").alias(side)) for side in ("from", "to"))
    pairs = one.join(two, F.col("from_week") < F.col("to_week"))  # a row for each pair of weeks is what is asked for
    return pairs.select(
        "from_week", "to_week",
        F.theta_sketch_estimate(F.theta_intersection("from", "to")).alias("approx_kept"),
        F.theta_sketch_estimate(F.theta_difference("to", "from")).alias("approx_joined"),
        F.theta_sketch_estimate(F.theta_difference("from", "to")).alias("approx_left"))


def approx_turnover_between_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Summarize every snapshot date, and compare all weeks."""
    folder = fresh_folder(spark, "day-summaries")
    summarize_days(tables.snapshots(spark, root), folder)
    return turnover_between_weeks(spark, folder)


# The same counts from all ids of each week; the sketches are exact for weeks of up to 65,536.
TURNOVER_BETWEEN_WEEKS_SQL = """
WITH w AS (SELECT DISTINCT CAST(date_trunc('week', source_date) AS DATE) AS week, id FROM brewery_snapshots),
weeks AS (SELECT DISTINCT week FROM w), n AS (SELECT week, count(id) AS n FROM w GROUP BY week),
kept AS (SELECT a.week AS f, b.week AS t, count(*) AS kept FROM w a JOIN w b ON a.id = b.id AND a.week < b.week GROUP BY ALL)
SELECT a.week AS from_week, b.week AS to_week, coalesce(kept, 0) AS approx_kept, b.n - coalesce(kept, 0) AS approx_joined,
  a.n - coalesce(kept, 0) AS approx_left
FROM n a JOIN n b ON a.week < b.week LEFT JOIN kept ON f = a.week AND t = b.week
"""
