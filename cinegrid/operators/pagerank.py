"""PageRank by power iteration with a bound on every vertex's error."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrid.operators.edges import StoredEdges

#: Rounds from one leap ahead to the next.
LEAP_EVERY = 8


def pagerank(
    vertices: DataFrame, edges: StoredEdges, persist: Callable[[DataFrame, int], DataFrame], damping: float = 0.85, error: float = 0.008
) -> DataFrame:
    """``(id, rank)`` of every vertex in ``vertices`` (``id``); ranks sum to 1.

    A vertex without out-edges shares its rank with all vertices alike. That only
    scales the solution, so the rounds leave it out: they solve ``x(v) = 1 +
    damping * sum(x(u) / out(u))`` and the result is divided by its sum.

    The change of one round bounds what all later rounds can add: if no vertex
    changed by more than ``c``, every ``x`` is within ``c`` times its true value.
    So the rounds end when ``c`` is half of ``error``, and no rank is off by more
    than ``error`` times itself, however small. That holds from any start, so every
    few rounds ``x`` leaps to where its last two changes lead if they shrink with
    the damping; this saves about a quarter of the rounds.
    """
    leap = damping**2 / (1 - damping**2)
    degrees = vertices.join(edges.out_degrees().withColumnRenamed("src", "id"), "id", "left")
    start = [F.lit(1 / (1 - damping)).alias("x"), F.lit(0.0).alias("change"), F.lit(0.0).alias("earlier")]
    state = persist(degrees.select("id", F.coalesce("edges", F.lit(0)).alias("edges"), *start), 0)
    step, change = 0, float("inf")
    while change > error / 2:
        if step and step % LEAP_EVERY == 0:
            state = state.withColumn("x", F.col("x") + leap * (F.col("change") + F.col("earlier")))
        step += 1
        shares = state.where("edges > 0").select(F.col("id").alias("src"), (damping * F.col("x") / F.col("edges")).alias("share"))
        arriving = edges.follow(shares).groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("share"))
        x = 1 + F.coalesce("share", F.lit(0.0))
        after = [x.alias("x"), (x - F.col("x")).alias("change"), F.col("change").alias("earlier")]
        state = persist(state.join(arriving, "id", "left").select("id", "edges", *after), step)
        change = state.agg(F.max(F.abs("change"))).first()[0] or 0.0
    return state.select("id", (F.col("x") / state.agg(F.sum("x")).scalar()).alias("rank"))
