"""Declaring the gold table and the two lasting reports over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.plans.loads import backfill_gold, snapshot_gold
from tapline.sources import stores, tables
from tapline.sources.storage import fresh_folder

BY_TYPE_VIEW = "breweries_by_type"
BY_STATE_VIEW = "breweries_by_state"

# Percentages round half up to two places, worked out on integers.
REPORT_SQL = """
SELECT {group}, total_breweries, countries_count, states_count, cities_count,
  located AS breweries_with_coordinates, (20000 * located + total_breweries) div (2 * total_breweries) / 100D AS coordinates_percentage,
  reachable AS breweries_with_contact, (20000 * reachable + total_breweries) div (2 * total_breweries) / 100D AS contact_info_percentage,
  websites AS breweries_with_website, (20000 * websites + total_breweries) div (2 * total_breweries) / 100D AS website_percentage,
  phones AS breweries_with_phone, (20000 * phones + total_breweries) div (2 * total_breweries) / 100D AS phone_percentage,
  latest_data_date, earliest_data_date, last_updated
FROM (
  SELECT {group}, count(*) AS total_breweries, count(DISTINCT name_country) AS countries_count,
    count(DISTINCT name_state) AS states_count, count(DISTINCT name_city) AS cities_count,
    count_if(has_coordinates) AS located, count_if(has_contact_info) AS reachable,
    count(url_website) AS websites, count(phone) AS phones,
    max(source_date) AS latest_data_date, min(source_date) AS earliest_data_date, max(processing_timestamp) AS last_updated
  FROM {table} GROUP BY {group})
"""


def declare_gold(spark: SparkSession, table: str, location: str) -> None:
    """Create the gold table (if missing) and declare the by-type and by-state reports.

    The reports are views in the catalog: with a shared one they outlive the session,
    and they follow every later load.  ``last_updated`` is a group's latest
    ``processing_timestamp``.
    """
    stores.create_gold_table(spark, table, location)
    for view, group in ((BY_TYPE_VIEW, "type_brewery"), (BY_STATE_VIEW, "name_state")):
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {REPORT_SQL.format(group=group, table=table)}")


def _fresh_gold(spark: SparkSession) -> tuple[str, str]:
    location = fresh_folder(spark, "gold")
    return f"gold_{location.rsplit('/', 1)[-1]}", location


def gold_catalog_setup(spark: SparkSession, root: str) -> DataFrame:
    """Declare a fresh gold table, load every snapshot into it, and read the by-type report."""
    table, location = _fresh_gold(spark)
    declare_gold(spark, table, location)
    backfill_gold(spark, tables.snapshots(spark, root), table)
    spark.catalog.refreshTable(table)
    return spark.table(BY_TYPE_VIEW)


def lasting_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Declare both reports over a gold table that lacks the latest date, load that date, and read them."""
    table, location = _fresh_gold(spark)
    snapshots = tables.snapshots(spark, root)
    latest = snapshots.agg(F.max("source_date")).first()[0]
    stores.create_gold_table(spark, table, location)
    backfill_gold(spark, snapshots.where(F.col("source_date") < F.lit(latest)), table)
    declare_gold(spark, table, location)
    if latest is not None:
        stores.replace_gold_partition(spark, snapshot_gold(snapshots.where(F.col("source_date") == F.lit(latest))), table, latest)
    spark.catalog.refreshTable(table)
    by_type = spark.table(BY_TYPE_VIEW).withColumnRenamed("type_brewery", "group_value").select(F.lit("by_type").alias("report"), "*")
    by_state = spark.table(BY_STATE_VIEW).withColumnRenamed("name_state", "group_value").select(F.lit("by_state").alias("report"), "*")
    return by_type.unionByName(by_state)
