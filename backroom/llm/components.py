"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.session import job_dir


def components(edges: DataFrame, rounds: int = 40) -> DataFrame:
    """node, root for every node of ``edges`` (a, b: longs); the root is the
    component's smallest node.

    Each round hangs all neighbours of a node below its smallest neighbour,
    first the larger ones and then the smaller ones, until only stars are left.
    A round's edges are written to the shared folder, so that the plan stays
    short and a lost executor costs one round at most."""
    spark, folder = edges.sparkSession, job_dir(edges.sparkSession, "components")
    edges, before = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    for k in range(rounds):
        edges.write.parquet(f"{folder}/{k}")
        edges = spark.read.parquet(f"{folder}/{k}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = large.join(below, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(below).distinct()
    raise RuntimeError(f"components aren't settled after {rounds} rounds")
