"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Gives each ``node`` of ``links`` (``a``, ``b``, both long) its ``component``, named by one of its nodes.

    In each round every node merges into its smallest neighbour and the links are redrawn between the merged
    nodes. Nodes are expected to be hashes: then each round leaves a fraction of them, whatever the shape of
    the graph. No task ever holds the neighbours of a node, only their minimum.
    """
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    homes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        merged = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("into")), "merged")
        homes = written(
            homes.join(merged, F.col("component") == F.col("a"), "left")
            .select("node", F.coalesce("into", "component").alias("component")),
            "homes",
        )
        into_b = merged.select(F.col("a").alias("b"), F.col("into").alias("into_b"))
        links = written(
            links.join(merged, "a").join(into_b, "b").where("into <> into_b")
            .select(F.col("into").alias("a"), F.col("into_b").alias("b")).distinct(),
            "links",
        )
    return homes
