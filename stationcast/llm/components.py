"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.frames import stored


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges.join(_min_parent_per_node(edges), "node").select(
        node.alias("node"), F.col("lowest").alias("parent")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("node", "1 AS up", "0 AS down").union(
        edges.selectExpr("parent", "0", "1")
    )
    return (
        endpoints.groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Roots have no row of their own. Neighbours are only aggregated or joined, never collected, so there is no limit
    on node degree.
    """
    endpoints = [
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("parent"),
    ]
    edges = stored(edge_list.select(*endpoints).filter("node != parent").distinct())
    while not _is_forest_of_stars(edges):
        edges = stored(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("parent", "root")
