"""How closely a graph's vertices hang together: triangles, cores and strongly
connected components.

Tables of edges meet tables with one row per vertex in plain joins on one end;
adaptive execution splits the edges of a hub among tasks there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrid.operators import graph as gr
from cinegrid.operators.edges import StoredEdges

Persist = Callable[[DataFrame, int], DataFrame]


def links_of(edges: DataFrame) -> DataFrame:
    """Each pair of different ids with an edge between them, once, as ``a < b``."""
    pairs = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    return pairs.distinct()


def both_ways(links: DataFrame) -> DataFrame:
    """Links as the adjacency rows ``(id, adj)`` of an undirected graph."""
    ends = F.array(F.struct(F.col("a").alias("id"), F.array("b").alias("adj")), F.struct(F.col("b").alias("id"), F.array("a").alias("adj")))
    return links.select(F.inline(ends))


def triangle_counts(vertices: DataFrame, links: DataFrame, persist: Persist) -> DataFrame:
    """``(id, degree, triangles, clustering)`` of every vertex; see :func:`links_of`.

    Each link points from its end with fewer links to the other, so no vertex has
    more than about the square root of twice all links going out, hubs included.
    A triangle is then one pair of links out of one vertex that a third closes.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
    degrees = persist(degrees, 0)
    weighed = links
    for end in ("a", "b"):
        weighed = weighed.join(degrees.select(F.col("id").alias(end), F.struct("degree", "id").alias(f"weight_{end}")), end)
    low = F.col("weight_a") < F.col("weight_b")
    out = persist(weighed.select(F.when(low, F.col("a")).otherwise(F.col("b")).alias("v"), F.when(low, F.col("b")).otherwise(F.col("a")).alias("w")), 1)
    pairs = out.withColumnRenamed("w", "a").join(out.withColumnRenamed("w", "b"), "v").where("a < b")
    found = pairs.join(out.select(F.least("v", "w").alias("a"), F.greatest("v", "w").alias("b")), ["a", "b"])
    counts = found.select(F.explode(F.array("v", "a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("triangles"))
    none = F.lit(0).cast("long")
    known = vertices.join(degrees, "id", "left").join(counts, "id", "left").select("id", F.coalesce("degree", none).alias("degree"), F.coalesce("triangles", none).alias("triangles"))
    pairs_of_links = F.col("degree") * (F.col("degree") - 1) / 2
    return known.withColumn("clustering", F.when(F.col("degree") > 1, F.col("triangles") / pairs_of_links))


def core_numbers(vertices: DataFrame, edges: StoredEdges, persist: Persist) -> DataFrame:
    """``(id, core)`` of every vertex; ``edges`` holds each link both ways.

    A vertex's estimate starts at its number of links. In each round it falls to
    the largest ``k`` such that ``k`` neighbours are estimated at ``k`` or more;
    where no estimate falls, all are the core numbers. A round counts neighbours by
    estimate, so no hub's neighbours are gathered.
    """
    degrees = edges.out_degrees().select(F.col("src").alias("id"), F.col("edges").alias("core"))
    state, step = persist(degrees.withColumn("fell", F.lit(True)), 0), 0
    while not state.where("fell").isEmpty():
        step += 1
        sent = edges.follow(state.select(F.col("id").alias("src"), F.col("core").alias("k")))
        by_estimate = sent.groupBy(F.col("dst").alias("id"), "k").agg(F.count("*").alias("n"))
        as_high = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("k")))
        supported = by_estimate.withColumn("n", as_high).groupBy("id").agg(F.max(F.least("k", "n")).alias("k"))
        core = F.least("core", "k")
        state = persist(state.join(supported, "id").select("id", core.alias("core"), (core < F.col("core")).alias("fell")), step)
    return vertices.join(state, "id", "left").select("id", F.coalesce("core", F.lit(0)).alias("core"))


def _trimmed(edges: DataFrame, persist: Persist) -> DataFrame:
    """Edges without those that lie on no cycle because nothing enters their
    source or leaves their target, again and again."""
    size, edges = None, persist(edges, 0)
    while size != (size := edges.count()) and size:
        entered = edges.select(F.col("dst").alias("src")).distinct()
        left = edges.select(F.col("src").alias("dst")).distinct()
        edges = persist(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"), 0)
    return edges


def strongly_connected_components(
    spark: SparkSession, vertices: DataFrame, edges: DataFrame, persist: Persist, new_path: Callable[[], str]
) -> DataFrame:
    """``(id, label)``: the smallest id among the vertices that each one reaches
    and is reached by, along the direction of ``edges`` (``src``, ``dst``).

    Edges on no cycle are trimmed first. Then every vertex takes the smallest id
    that reaches it. An id that keeps its own is the smallest of its component,
    which are the vertices of the same label that reach it; they are found by
    going back along the edges, and leave the graph. The rest starts again.
    """

    def stored(some: DataFrame, source: str, target: str) -> StoredEdges:
        return StoredEdges.save(spark, some.select(F.col(source).alias("id"), F.array(target).alias("adj")), new_path())

    found = []
    edges = _trimmed(edges.where("src != dst").select("src", "dst"), persist)
    while not edges.isEmpty():
        ids = edges.select(F.col("src").alias("id")).distinct()
        labels, _ = gr.propagate(persist(gr.seed_labels(ids), 0), stored(edges, "src", "dst"), None, persist)
        inner = edges
        for end in ("src", "dst"):
            inner = inner.join(labels.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label")), end)
        inner = inner.where("src_label = dst_label")
        smallest = persist(gr.seed_labels(labels.where("id = label").select("id")), 0)
        members, _ = gr.propagate(smallest, stored(inner, "dst", "src"), None, persist)
        found.append(members.select("id", "label"))
        for end in ("src", "dst"):
            edges = edges.join(members.select(F.col("id").alias(end)), end, "left_anti")
        edges = _trimmed(edges.select("src", "dst"), persist)
    if not found:
        return vertices.select("id", F.col("id").alias("label"))
    return vertices.join(reduce(DataFrame.union, found), "id", "left").select("id", F.coalesce("label", "id").alias("label"))
