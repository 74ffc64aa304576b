"""Connected components of a large graph by alternating star steps.

Each step points the neighbours of every node at the least node among them, first
for the larger neighbours, then for the smaller ones.  Chains shrink to stars in
a number of rounds that grows with the logarithm of their length; edges that are
stars already need none.  Every round is written to the cluster's shared folder,
so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.session import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _has_chains(edges: DataFrame) -> bool:
    """Whether some node points at several others, or at one and is pointed at itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("target")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("target")))
                                  ).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("target").alias("target"))
    return nodes.agg(F.max((F.col("points") > 1) | ((F.col("points") == 1) & (F.col("target") == 1)))).first()[0] or False


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (a, b; any ordered type): node and component, its least member.

    Edges have no direction; edges with a null end and loops are ignored, and a
    node without any other edge does not appear.
    """
    greater, lesser = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = saved(edges.where("a is not null and b is not null and a <> b").select(greater, lesser).distinct(), "component-edges")
    while _has_chains(edges):
        edges = saved(_small_star(_large_star(edges)), "component-edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
