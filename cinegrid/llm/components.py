"""Connected components by alternating large-star and small-star steps.

Both steps hang neighbours on the smallest node they can see. They keep the
graph's components and end in one star per component, after a number of rounds
that grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.words import saved

#: Parts into which the edges of each node are dealt, so that a hub's neighbours spread over several tasks.
PARTS = 8


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add to each edge ``(u, v)`` the smallest of ``u`` and its neighbours."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    smallest = smallest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return edges.withColumn("part", F.pmod(F.hash("v"), F.lit(PARTS))).join(smallest, ["u", "part"])


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one."""
    both = edges.union(edges.select("v", "u"))
    return _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    linked = _with_smallest(edges)
    hung = linked.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return hung.where("u > v").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the columns ``u`` and ``v`` (long); direction, repeats, loops
    and nulls do not matter. Returns ``node`` and ``component`` for every node
    with a link to another, that other one's smallest node included.
    """
    edges = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = saved(spark, edges, "components")
    state = None
    while True:
        fingerprint = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if fingerprint == state or not fingerprint[0]:
            break
        state = fingerprint
        edges = saved(spark, small_star(large_star(edges)), "components")
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(edges.select("v", "v").distinct())
