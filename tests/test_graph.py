"""Star contraction: few rounds on long chains, edges read once, no limit on rounds."""

import pytest
from pyspark.sql import functions as F

from tapline.operators import graph


@pytest.fixture
def rounds(monkeypatch):
    plans = []
    save = graph.reliable_checkpoint
    monkeypatch.setattr(graph, "reliable_checkpoint", lambda df: plans.append(df._jdf.queryExecution().toString()) or save(df))
    return plans


def test_chain_falling_away_from_the_smallest(spark, rounds, scratch):
    n = 500  # 0 - 499 - 498 - ... - 1
    path = scratch + "/chain"
    spark.range(1, n).select(F.col("id").alias("x"), ((F.col("id") + 1) % n).alias("y")).write.parquet(path)
    got = graph.connected_components(spark.read.parquet(path)).collect()
    assert sorted(got) == [(i, 0) for i in range(n)]
    assert len(rounds) <= 20
    assert "parquet" in rounds[0].lower() and not any("parquet" in plan.lower() for plan in rounds[1:])


def test_loops_nulls_and_no_edges(spark):
    edges = spark.createDataFrame([("b", "b"), ("a", None), (None, "c"), ("z", "y"), ("y", "z")], "x string, y string")
    assert sorted(graph.connected_components(edges).collect()) == [("y", "y"), ("z", "y")]
    assert graph.connected_components(edges.limit(0)).collect() == []


def test_hub_with_many_neighbours(spark):
    edges = spark.range(1, 5000).select(F.lit(7000).cast("long").alias("x"), "id").union(spark.createDataFrame([(8000, 8001)], "x long, y long"))
    got = dict(graph.connected_components(edges).collect())
    assert len(got) == 5002 and got[7000] == 1 and got[4999] == 1 and got[8001] == 8000
