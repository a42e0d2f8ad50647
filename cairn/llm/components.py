"""Connected components of a link table, by alternating star steps.

Each step moves links towards the smallest reachable id (Kiveris et al.,
"Connected Components in MapReduce and Beyond").  Links are never collected; a
node with very many links is handled by map-side minima and skew-split joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import rekeyed, stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link to another one.

    ``component`` is the smallest id reachable.  Links may repeat, point either
    way or to the node itself; links with a null end are ignored.  Nodes without
    links to others are absent.  Ids are bigints.
    """
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    while not _all_stars(edges):
        # Each larger neighbour of a node now links to the node's smallest neighbour.
        nearest = (
            edges.union(edges.select("low", "high")).toDF("node", "other")
            .groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
        )
        edges = edges.join(nearest, F.col("low") == rekeyed("node")).select("high", F.col("least").alias("low"))
        # Each node and its smaller neighbours now link to the smallest of them.
        nearest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        edges = stored(
            edges.join(nearest, F.col("high") == rekeyed("node"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .where("high != low")
            .union(nearest.select("node", "least"))
            .distinct(),
            "links",
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either links to one smaller node or is linked to, never both."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("linked")).union(
        edges.select("low", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
    return nodes.where("links + linked > 1").agg(F.count("*")).first()[0] == 0
