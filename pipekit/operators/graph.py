"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipekit.session import work_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest node reachable from every linked node, as (node, component).

    Works by turning the graph into stars: every node hands the smallest node it knows to its larger
    neighbours, then to all smaller ones, until nothing changes. Each step joins the links with one
    minimum for each node, so a node with very many links is never gathered in one place, and the number
    of steps grows with the logarithm of the longest chain. Every step is written to the checkpoint
    folder, which keeps the plan short. Links with a null end are ignored; a link from a node to itself
    makes the node a component of its own.
    """
    spark = links.sparkSession
    path = work_dir(spark, "components")
    nodes = links.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
    step, before = 0, None
    edges = nodes.distinct()
    while True:
        edges.write.parquet(f"{path}/{step}")
        edges = spark.read.parquet(f"{path}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()
        before, step = now, step + 1
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (both.join(least, "node").where("low >= node")
            .select(F.col("low").alias("node"), F.least("least", "node").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.where("node <> low").unionByName(least.toDF("node", "low")).distinct()
