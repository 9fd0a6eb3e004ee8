"""Validation and distribution reports over gold rows.

Each report takes gold rows (standard column names) and returns a small
DataFrame.  Single-date reports filter on ``source_date`` first, which Spark
pushes down to the scan (and to partition pruning on a partitioned table), and
always return exactly one row, also for an empty day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions import count_true, percentage


def on_date(gold: DataFrame, date: _dt.date, date_col: str = "source_date") -> DataFrame:
    """Rows of one snapshot date."""
    return gold.where(F.col(date_col) == F.lit(date))


def since(gold: DataFrame, date: _dt.date, days: int = 7, date_col: str = "source_date") -> DataFrame:
    """Rows dated ``date - days`` or later, with no upper bound."""
    return gold.where(F.col(date_col) >= F.date_sub(F.lit(date), days))


def known(gold: DataFrame, dimension: str) -> DataFrame:
    """Rows whose ``dimension`` is not NULL, as grouping reports over known values need."""
    return gold.where(F.col(dimension).isNotNull())


def missing_name() -> Column:
    """A name is missing when NULL or exactly ``''``; blanks are not missing."""
    return F.col("name_brewery").isNull() | (F.col("name_brewery") == F.lit(""))


def _stats_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("id_brewery").alias("unique_breweries"),
        F.count_distinct("type_brewery").alias("brewery_types"),
        F.count_distinct("name_state").alias("states_count"),
    ]


def _null_aggs() -> list[Column]:
    return [
        count_true(F.col("id_brewery").isNull()).alias("null_ids"),
        count_true(missing_name()).alias("null_names"),
        count_true(F.col("type_brewery").isNull()).alias("null_types"),
        count_true(F.col("name_state").isNull()).alias("null_states"),
    ]


def score(null_ids: Column, null_names: Column, total: Column) -> Column:
    """``1 - (null_ids + null_names) / total``, or 0 for an empty day.

    A row missing both its id and its name counts twice, so the score can fall
    below zero.
    """
    return F.when(total > 0, F.lit(1.0) - (null_ids + null_names) / total).otherwise(F.lit(0.0))


def snapshot_stats(gold: DataFrame, date: _dt.date, date_col: str = "source_date") -> DataFrame:
    """Rows, distinct breweries, types and states of one day; fails on an empty day."""
    day = on_date(gold, date, date_col)
    return day.agg(*_stats_aggs()).withColumn("passed", F.col("total_records") > 0)


def load_check(gold: DataFrame, date: _dt.date, date_col: str = "source_date") -> DataFrame:
    """Row count and distinct breweries of one day, passing when it has rows."""
    day = on_date(gold, date, date_col)
    return day.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("id_brewery").alias("unique_breweries"),
    ).withColumn("passed", F.col("record_count") > 0)


def null_profile(gold: DataFrame, date: _dt.date, date_col: str = "source_date") -> DataFrame:
    """Missing ids, names, types and states of one day, and the dates seen."""
    day = on_date(gold, date, date_col)
    return day.agg(
        F.count(F.lit(1)).alias("total_records"),
        *_null_aggs(),
        F.min(date_col).alias("min_processed_date"),
        F.max(date_col).alias("max_processed_date"),
    )


def quality_score(
    gold: DataFrame, date: _dt.date, threshold: float = 0.9, date_col: str = "source_date"
) -> DataFrame:
    """Score of one day from missing ids and names; passes at ``threshold`` or more."""
    day = on_date(gold, date, date_col)
    agg = day.agg(
        F.count(F.lit(1)).alias("total_records"),
        count_true(F.col("id_brewery").isNull()).alias("null_ids"),
        count_true(missing_name()).alias("null_names"),
    )
    s = score(F.col("null_ids"), F.col("null_names"), F.col("total_records"))
    return agg.withColumn("quality_score", s).withColumn(
        "passed", F.col("quality_score") >= F.lit(threshold)
    )


def warning(issues: Column, total: Column, ratio: float) -> Column:
    """Missing ids and names exceed ``ratio`` of the rows; exactly the ratio does not."""
    return issues > F.lit(ratio) * total


def quality_warning(
    gold: DataFrame, date: _dt.date, ratio: float = 0.1, date_col: str = "source_date"
) -> DataFrame:
    """A warning, never a failure, when missing ids and names are over ``ratio``."""
    day = on_date(gold, date, date_col)
    agg = day.agg(
        F.count(F.lit(1)).alias("total_records"),
        (count_true(F.col("id_brewery").isNull()) + count_true(missing_name())).alias("issues"),
    )
    return agg.withColumn("warning", warning(F.col("issues"), F.col("total_records"), ratio))


def daily_quality_report(
    gold: DataFrame, threshold: float = 0.9, ratio: float = 0.1, date_col: str = "source_date"
) -> DataFrame:
    """Statistics, missing values, score and warning for every date at once."""
    agg = gold.groupBy(F.col(date_col).alias("source_date")).agg(*_stats_aggs(), *_null_aggs())
    s = score(F.col("null_ids"), F.col("null_names"), F.col("total_records"))
    issues = F.col("null_ids") + F.col("null_names")
    return agg.select(
        "source_date",
        "total_records",
        "unique_breweries",
        "brewery_types",
        "states_count",
        "null_ids",
        "null_names",
        "null_types",
        "null_states",
        s.alias("quality_score"),
        (s >= F.lit(threshold)).alias("quality_passed"),
        warning(issues, F.col("total_records"), ratio).alias("quality_warning"),
    )


def processing_history(
    gold: DataFrame, date: _dt.date, days: int = 7, date_col: str = "source_date"
) -> DataFrame:
    """Rows and distinct breweries per date from ``date - days`` on, newest first."""
    recent = since(gold, date, days, date_col)
    return (
        recent.groupBy(F.col(date_col).alias("process_date"))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct("id_brewery").alias("unique_breweries"),
        )
        .orderBy(F.desc("process_date"))
    )


def type_distribution(gold: DataFrame, date: _dt.date, date_col: str = "source_date") -> DataFrame:
    """Share of each type among one day's rows with a known type, largest first.

    The window that sums the counts sees one row per distinct type, never the
    rows themselves.
    """
    day = known(on_date(gold, date, date_col), "type_brewery")
    counts = day.groupBy(F.col("type_brewery").alias("brewery_type")).agg(
        F.count(F.lit(1)).alias("count")
    )
    typed_rows = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "brewery_type", "count", percentage(F.col("count"), typed_rows).alias("percentage")
    ).orderBy(F.desc("count"), F.asc("brewery_type"))


def top_states(gold: DataFrame, date: _dt.date, k: int = 10, date_col: str = "source_date") -> DataFrame:
    """The ``k`` states with the most rows on one day, ties by state ascending."""
    day = known(on_date(gold, date, date_col), "name_state")
    counts = day.groupBy(F.col("name_state").alias("state")).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("state")).limit(k)


def top_states_each_day(gold: DataFrame, k: int = 10, date_col: str = "source_date") -> DataFrame:
    """The ``k`` largest states of every date with their rank.

    The ranking window is partitioned by date and sees one row per state of that
    date.
    """
    counts = known(gold, "name_state").groupBy(F.col(date_col).alias("source_date"), F.col("name_state").alias("state")).agg(
        F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy("source_date").orderBy(F.desc("count"), F.asc("state"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("source_date", "rank", "state", "count")


def daily_coverage(gold: DataFrame, date_col: str = "source_date") -> DataFrame:
    """Per date: rows and the share with coordinates, contact, website and phone."""
    agg = gold.groupBy(F.col(date_col).alias("source_date")).agg(
        F.count(F.lit(1)).alias("total_breweries"),
        count_true(F.col("has_coordinates")).alias("c"),
        count_true(F.col("has_contact_info")).alias("i"),
        count_true(F.col("url_website").isNotNull()).alias("w"),
        count_true(F.col("phone").isNotNull()).alias("p"),
    )
    t = F.col("total_breweries")
    return agg.select(
        "source_date",
        "total_breweries",
        percentage(F.col("c"), t).alias("coordinates_percentage"),
        percentage(F.col("i"), t).alias("contact_info_percentage"),
        percentage(F.col("w"), t).alias("website_percentage"),
        percentage(F.col("p"), t).alias("phone_percentage"),
    )


def table_row_count(gold: DataFrame, date_col: str = "source_date") -> DataFrame:
    """Rows across all dates (brewery-days) and the number of dates."""
    return gold.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(date_col).alias("dates")
    )
