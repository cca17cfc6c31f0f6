"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from tickstrata.sources.storage import materialize


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("other").alias("node"), col("node").alias("other"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = (
        edges.groupBy("node")
        .agg(F.min("other").alias("least"))
        .withColumnRenamed("node", "other")
    )
    return edges.join(min_neighbors, "other", "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("node").agg(F.min("other").alias("least"))
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        edges.join(min_neighbors, "node")
        .select(source.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.withColumn("points", lit(True)).union(
        _reverse_edges(edges).withColumn("points", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("points") & (count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), label each ``node`` with its ``component``: the smallest reachable node.

    That smallest node is omitted from the output. Steps never increase the edge count, edges of high-degree
    nodes are reduced before the shuffle, and each iteration is materialized in the shared folder to
    truncate lineage.
    """
    edges = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize(edges.filter(col("node") != col("other")).distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.withColumnRenamed("other", "component")


def relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``node`` with its component id."""
    return (
        df.join(components, "node", "left")
        .withColumn("node", coalesce("component", "node"))
        .drop("component")
    )
