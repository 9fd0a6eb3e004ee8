"""Sketched distinct counts stay within their stated error of the exact counts."""

from pyspark.sql import functions as F

from tapline.plans import common, views
from tapline.sources import tables
from tests.compare import data_dir


def _close(approx, exact, rel):
    return approx == exact if exact <= 10 else abs(approx - exact) <= rel * exact


def test_unique_breweries_per_day(spark):
    root = data_dir("sf0.1")
    got = {r.source_date: (r.rows, r.approx_unique_breweries) for r in views.approx_unique_breweries_per_day(spark, root).collect()}
    snaps = tables.snapshots(spark, root)
    exact = {
        r.source_date: (r.rows, r.u)
        for r in snaps.groupBy("source_date").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("u")).collect()
    }
    exact[None] = (snaps.count(), snaps.select(F.count_distinct("id")).first()[0])
    assert set(got) == set(exact)
    for d, (rows, u) in exact.items():
        assert got[d][0] == rows and _close(got[d][1], u, 0.02), d


def test_approx_by_state(spark):
    root = data_dir("sf0.1")
    got = {r.name_state: r for r in views.approx_agg_by_state(spark, root).collect()}
    gold = common.gold_coverage(spark, root)
    exact = gold.groupBy("name_state").agg(
        F.count(F.lit(1)).alias("t"),
        F.count_distinct("name_country").alias("c"),
        F.count_distinct("name_city").alias("ci"),
        F.count_distinct("id_brewery").alias("u"),
    )
    for r in exact.collect():
        g = got[r.name_state]
        assert g.total_breweries == r.t
        assert _close(g.approx_countries_count, r.c, 0.05)
        assert _close(g.approx_cities_count, r.ci, 0.05)
        assert _close(g.approx_unique_breweries, r.u, 0.05)
