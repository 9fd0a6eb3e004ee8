"""Connected components of breweries that share a website or a phone.

Rows tie brewery ids to contact values.  Every id is linked to the smallest id with
the same value, so a phone shared by a third of all rows costs one link per id
instead of a pair for every two.  The distinct ids and values are saved once, and
the rounds of ``operators.graph`` then work on the links alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.operators.graph import connected_components
from tapline.sources.storage import reliable_checkpoint

CONTACT_COLUMNS = {"website_url": "w", "phone": "p"}


def contact_edges(snapshots: DataFrame, columns: dict[str, str] = CONTACT_COLUMNS) -> DataFrame:
    """Distinct ``(id, key)`` edges; ``key`` is a contact value tagged by its kind.

    NULL and empty values link nothing; values are compared exactly.
    """
    parts = []
    for col, tag in columns.items():
        parts.append(
            snapshots.where(
                F.col("id").isNotNull() & F.col(col).isNotNull() & (F.col(col) != F.lit(""))
            ).select("id", F.concat(F.lit(tag + ":"), F.col(col)).alias("key"))
        )
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    return edges.distinct()


def id_links(edges: DataFrame) -> DataFrame:
    """Each id linked to the smallest id that shares a contact value with it."""
    smallest = edges.groupBy("key").agg(F.min("id").alias("first"))
    return edges.join(smallest, "key").where("id != first").select("id", "first").distinct()


def contact_clusters(snapshots: DataFrame) -> DataFrame:
    """One row per id whose component has two or more ids: id, cluster_id, cluster_size."""
    labels = connected_components(id_links(reliable_checkpoint(contact_edges(snapshots))))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select("id", F.col("component").alias("cluster_id"), "cluster_size")
