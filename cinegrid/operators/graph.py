"""Directed graphs from adjacency lines, and minimum-label propagation.

A line ``ID,N1,N2,...`` lists a vertex and its out-neighbours. A vertex may
have several lines; a neighbour with no line of its own is *dangling*.

Propagation runs in edge form: one row per distinct edge, stored by source, and
one row per labelled vertex, never one huge row per hub. After round ``k``
the label of ``v`` is the smallest declared id with a directed path of at
most ``k`` edges to ``v``. Rounds are semi-naive: only vertices whose label
changed in the previous round send offers, which gives the same labels as
resending every label, with far fewer messages once most labels settle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrid.functions.text import parsed_once, split_fields, strip_space
from cinegrid.operators.edges import StoredEdges

# A vertex id: a whole number from 0 to 2^63 - 1.
VERTEX_ID = r"^[0-9]+$"


# ---------------------------------------------------------------- parsing


def classify_graph_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(line_id, line)`` rows.

    The line is trimmed of white space and of one trailing comma. Adds
    ``trailing_comma``, ``id``, ``adj`` (ARRAY<BIGINT>, line order, repeats
    kept) and ``kind``: ``blank``, ``malformed``, ``lone`` (valid, no
    neighbours) or ``adjacency``.
    """
    trimmed = strip_space("line")
    trailing = trimmed.endswith(",")
    body = F.regexp_replace(trimmed, r",\z", "")
    fields = F.transform(split_fields(body), lambda f: F.regexp_replace(f, r"^\s+|\s+\z", ""))
    ids = F.transform(fields, lambda f: F.when(f.rlike(VERTEX_ID), f.try_cast("bigint")))
    # Stacked projections: the neighbour list is parsed once.
    staged = lines.select("*", trailing.alias("trailing_comma"), (body == "").alias("_blank"), ids.alias("_ids"))
    valid = F.forall(F.col("_ids"), lambda x: x.isNotNull())
    kind = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(~valid, F.lit("malformed"))
        .when(F.size(F.col("_ids")) == 1, F.lit("lone"))
        .otherwise(F.lit("adjacency"))
    )
    parsed = staged.select("*", kind.alias("kind"))
    is_valid = F.col("kind").isin("lone", "adjacency")
    return parsed_once(
        parsed.select(
            *[c for c in lines.columns],
            "trailing_comma",
            "kind",
            F.when(is_valid, F.get(F.col("_ids"), 0)).alias("id"),
            F.when(is_valid, F.slice(F.col("_ids"), 2, F.greatest(F.size(F.col("_ids")) - 1, F.lit(0)))).alias("adj"),
        )
    )


def adjacency_scan(lines: DataFrame) -> DataFrame:
    """``(line_id, id, adj)``, one row per valid line."""
    return valid_adjacency(classify_graph_lines(lines))


def valid_adjacency(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind").isin("lone", "adjacency")).select("line_id", "id", "adj")


def graph_quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "malformed").select(
        "line_id", "line", F.lit("malformed").alias("reason")
    )


def edges_of(adjacency: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)``; self-loops kept."""
    return adjacency.select(F.col("id").alias("src"), F.explode("adj").alias("dst")).distinct()


def declared_ids(adjacency: DataFrame) -> DataFrame:
    return adjacency.select("id").distinct()


# ---------------------------------------------------------------- one round


def init_labels(adjacency: DataFrame) -> DataFrame:
    """One row per declared id: ``label = id`` and the distinct neighbours of
    all its lines, ascending."""
    return adjacency.groupBy("id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("adj")))).alias("adj")
    ).select("id", F.col("id").alias("label"), "adj")


def own_labels(adjacency: DataFrame) -> DataFrame:
    """Adjacency lines labelled with their own id. A vertex may have several
    rows, so no hub's neighbours are gathered."""
    return adjacency.select("id", F.col("id").alias("label"), "adj")


def label_candidates(state: DataFrame) -> DataFrame:
    """Distinct ``(id, label)`` offers: each vertex to itself and to each
    out-neighbour."""
    return state.select(F.explode(F.array_union(F.array("id"), F.col("adj"))).alias("id"), "label").distinct()


def min_label(candidates: DataFrame) -> DataFrame:
    """The smallest label offered to each id."""
    return candidates.groupBy("id").agg(F.min("label").alias("label"))


def step_keep_dangling(labels: DataFrame, state: DataFrame) -> DataFrame:
    """Attach adjacency to every labelled id; a dangling id gets an empty list."""
    adj = state.select("id", "adj")
    empty = F.array().cast("array<bigint>")
    return labels.join(adj, "id", "left").select("id", "label", F.coalesce(F.col("adj"), empty).alias("adj"))


def step_drop_dangling(labels: DataFrame, state: DataFrame) -> DataFrame:
    """Attach new labels to declared ids only."""
    return labels.join(state.select("id", "adj"), "id", "inner").select("id", "label", "adj")


def group_sizes(labels: DataFrame) -> DataFrame:
    """Vertices per label; a partial aggregate, so one huge group is cheap."""
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))


# ---------------------------------------------------------------- iteration


def seed_labels(declared: DataFrame) -> DataFrame:
    """Round-0 state: every declared id labelled with itself, marked changed."""
    return declared.select("id", F.col("id").alias("label"), F.lit(True).alias("changed"))


def propagation_round(labels: DataFrame, edges: StoredEdges) -> DataFrame:
    """One synchronous round over ``(id, label, changed)`` state.

    Vertices whose label changed offer it along their out-edges; every
    vertex keeps the smaller of its label and its best offer. A vertex seen
    for the first time (a dangling id) counts as changed.
    """
    senders = labels.where("changed").select(F.col("id").alias("src"), "label")
    offers = edges.follow(senders).groupBy("dst").agg(F.min("label").alias("offer"))
    current = labels.select("id", F.col("label").alias("old"), F.lit(None).cast("bigint").alias("offer"))
    incoming = offers.select(F.col("dst").alias("id"), F.lit(None).cast("bigint").alias("old"), "offer")
    merged = current.unionByName(incoming).groupBy("id").agg(F.min("old").alias("old"), F.min("offer").alias("offer"))
    changed = F.col("old").isNull() | (F.col("offer") < F.col("old"))
    return merged.select("id", F.least("old", "offer").alias("label"), changed.alias("changed"))


def propagate(
    labels: DataFrame,
    edges: StoredEdges,
    rounds: int | None,
    persist: Callable[[DataFrame, int], DataFrame],
    start_round: int = 0,
) -> tuple[DataFrame, int]:
    """Run rounds ``start_round + 1 ..`` until ``rounds`` (or, with
    ``rounds=None``, until a round changes no label).

    ``persist(state, r)`` makes round ``r`` durable and returns it re-read
    (a reliable checkpoint or a saved snapshot), which also cuts the
    lineage so every round plans in constant size. Returns the final state
    and the number of the last round run.
    """
    r = start_round
    while rounds is None or r < rounds:
        r += 1
        labels = persist(propagation_round(labels, edges), r)
        if rounds is None and labels.where("changed").limit(1).count() == 0:
            break
    return labels, r


# ---------------------------------------------------------------- components


def all_vertices(adjacency: DataFrame, edges: DataFrame) -> DataFrame:
    """Every id on a valid line, as id or neighbour."""
    return adjacency.select("id").unionByName(edges.select(F.col("dst").alias("id"))).distinct()


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected pairs ``(a, b)`` with ``a > b``; self-loops dropped."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _first_near(pairs: DataFrame, step: int) -> DataFrame:
    """``(id, near)`` of every vertex in ``pairs``: which of the vertices at most two
    links away comes first in an order that each step draws anew."""

    def placed(vertex: str) -> Column:
        return F.struct(F.xxhash64(vertex, F.lit(step)).alias("place"), F.col(vertex).alias("id"))

    links = _both_ways(pairs)
    first = links.groupBy("a").agg(F.min(placed("b")).alias("first"))
    first = first.select(F.col("a").alias("b"), F.least("first", placed("a")).alias("first"))
    # A neighbour's first one is never behind the vertex itself or its own first one.
    return links.join(first, "b").groupBy(F.col("a").alias("id")).agg(F.min("first")["id"].alias("near"))


def connected_components(
    vertices: DataFrame, edges: DataFrame, persist: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """``(id, label)``: the smallest vertex id of each connected component of
    the undirected graph, by contraction (Bögeholz, Brand and Todor, 2020).

    In each step every vertex is merged into the first one near it in a random
    order, until no edge is left. At most two thirds of the vertices are expected
    to remain, whatever the graph's shape, and few around hubs, so all later steps
    together take little more than the first. Then the merges are followed backwards.
    """
    pairs = persist(_undirected(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))), 0)
    merges: list[DataFrame] = []
    while not pairs.isEmpty():
        merges.append(persist(_first_near(pairs, len(merges)), len(merges)))
        for end in ("a", "b"):
            pairs = pairs.join(merges[-1].withColumnRenamed("id", end), end).drop(end).withColumnRenamed("near", end)
        pairs = persist(_undirected(pairs), len(merges))
    if not merges:
        return vertices.select("id", F.col("id").alias("label"))
    members = merges.pop().withColumnRenamed("near", "root")
    while merges:
        later = members.withColumnRenamed("id", "near")
        merged = merges.pop().join(later, "near", "left")
        members = persist(merged.select("id", F.coalesce("root", "near").alias("root")), len(merges))
    smallest = members.groupBy("root").agg(F.min("id").alias("label"))
    labels = members.join(smallest, "root").select("id", "label")
    return vertices.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


# ---------------------------------------------------------------- reports


def degree_stats(adjacency: DataFrame) -> DataFrame:
    """Per id on a valid line: its lines, distinct out- and in-neighbours.

    One pass over the lines: each line gives a marker row ``(id, null)`` and
    a row per neighbour. Grouping by ``(id, neighbour)`` counts the lines and
    makes the edges distinct; each group then adds to both of its ends, and
    a second partial aggregate sums per id, so a hub costs one row per task.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    offers = adjacency.select("id", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "adj")).alias("nbr"))
    pairs = offers.groupBy("id", "nbr").agg(F.count(F.lit(1)).alias("n"))
    is_line = F.col("nbr").isNull()
    ends = F.when(
        is_line, F.array(F.struct(F.col("id").alias("v"), F.col("n").alias("l"), zero.alias("o"), zero.alias("i")))
    ).otherwise(
        F.array(
            F.struct(F.col("id").alias("v"), zero.alias("l"), one.alias("o"), zero.alias("i")),
            F.struct(F.col("nbr").alias("v"), zero.alias("l"), zero.alias("o"), one.alias("i")),
        )
    )
    flat = pairs.select(F.inline(ends))
    return flat.groupBy(F.col("v").alias("id")).agg(
        F.sum("l").cast("bigint").alias("lines"),
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
    )


def dangling_vertices(adjacency: DataFrame) -> DataFrame:
    """Neighbours with no line of their own, and how many ids list them."""
    edges = edges_of(adjacency)
    dangling = edges.join(declared_ids(adjacency).withColumnRenamed("id", "dst"), "dst", "left_anti")
    return dangling.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("referrers"))


def edge_list(adjacency: DataFrame) -> DataFrame:
    """Distinct directed edges with how often they are listed and whether
    the reverse edge exists."""
    listed = adjacency.select(F.col("id").alias("src"), F.explode("adj").alias("dst")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("listed")
    )
    reverse = listed.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(True).alias("_rev"))
    return listed.join(reverse, ["src", "dst"], "left").select(
        "src", "dst", "listed", F.coalesce(F.col("_rev"), F.lit(False)).alias("reciprocal")
    )


def symmetrize(adjacency: DataFrame) -> DataFrame:
    """Per id on a valid line: the distinct other ids linked to it in either
    direction, ascending; self-loops dropped."""
    edges = edges_of(adjacency)
    pairs = edges.where(F.col("src") != F.col("dst"))
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    adj = both.groupBy(F.col("src").alias("id")).agg(F.array_sort(F.collect_list("dst")).alias("adj"))
    empty = F.array().cast("array<bigint>")
    return all_vertices(adjacency, edges).join(adj, "id", "left").select(
        "id", F.coalesce(F.col("adj"), empty).alias("adj")
    )


def validation_report(lines: DataFrame) -> DataFrame:
    """Lines per kind (blank, malformed, lone, adjacency), with repeated-id
    lines and lines that ended in a comma."""
    classified = classify_graph_lines(lines)
    first = (
        classified.where(F.col("kind").isin("lone", "adjacency"))
        .groupBy("id")
        .agg(F.min("line_id").alias("_first"))
    )
    marked = classified.join(first, "id", "left").select(
        "kind",
        (F.col("_first").isNotNull() & (F.col("line_id") > F.col("_first"))).alias("_repeat"),
        "trailing_comma",
    )
    return marked.groupBy("kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_repeat"), True)).alias("repeat_lines"),
        F.count(F.when(F.col("trailing_comma"), True)).alias("trailing_comma"),
    )
