"""Graph jobs: fixed-round label propagation, snapshots, restarts, fixpoints
and true connected components, plus the queries over ``graph_lines``.

Every round's state is durable - a saved snapshot under ``round=k`` or a
reliable checkpoint in the shared work folder - so a lost executor costs at
most the round in flight, and each round's plan stays the same size.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.operators import graph as gr
from cinegrid.operators import structure as st
from cinegrid.operators.edges import StoredEdges
from cinegrid.operators.pagerank import pagerank
from cinegrid.session import new_run_dir, read_table, work_root
from cinegrid.sources.lines import read_text_lines
from cinegrid.sources.storage import complete_partitions, path_exists, stored
from cinegrid.sources.text_sinks import read_lines, write_key_value_tsv, write_tuples

ROUNDS = 5


# ---------------------------------------------------------------- durable state


def checkpointed(spark: SparkSession):
    """Persist a round with a reliable checkpoint in the shared work folder."""
    work_root(spark)

    def persist(state: DataFrame, _round: int) -> DataFrame:
        return state.checkpoint(eager=True)

    return persist


def _saved_rounds(spark: SparkSession, state_dir: str) -> tuple[dict[int, str], str]:
    """Folder of each completely saved round, and a free folder for more.

    Every start of the job saves its rounds under a folder of its own
    (``labels``, ``labels-2``, ...), so a round that a crash left half written
    is neither read nor in the way.
    """
    rounds: dict[int, str] = {}
    attempt, folder = 1, f"{state_dir}/labels"
    while path_exists(spark, folder):
        rounds |= {int(r): f"{folder}/round={r}" for r in complete_partitions(spark, folder, "round")}
        attempt += 1
        folder = f"{state_dir}/labels-{attempt}"
    return rounds, folder


def snapshots(spark: SparkSession, state_dir: str):
    """Persist each round as a Parquet folder ``round=<r>`` under ``state_dir``."""
    _, folder = _saved_rounds(spark, state_dir)

    def persist(state: DataFrame, r: int) -> DataFrame:
        path = f"{folder}/round={r}"
        state.select("id", "label", "changed").write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    return persist


def load_round(spark: SparkSession, state_dir: str, r: int) -> DataFrame:
    """Reload one saved round; no other round is read."""
    return spark.read.parquet(_saved_rounds(spark, state_dir)[0][r]).select("id", "label", "changed")


def load_all_rounds(spark: SparkSession, state_dir: str) -> DataFrame:
    rounds = [
        spark.read.parquet(path).select(F.lit(r).alias("round"), "id", "label")
        for r, path in sorted(_saved_rounds(spark, state_dir)[0].items())
    ]
    return reduce(DataFrame.union, rounds)


def latest_complete_round(spark: SparkSession, state_dir: str) -> int | None:
    """The highest saved round whose write committed."""
    return max(_saved_rounds(spark, state_dir)[0], default=None)


# ---------------------------------------------------------------- jobs


def read_graph(spark: SparkSession, lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """``(line_id, id, adj)`` of the valid lines, parsed once and saved in the
    work folder. Malformed lines go to ``quarantine_path`` with a reason."""
    classified = gr.classify_graph_lines(lines)
    if quarantine_path is None:
        return stored(spark, gr.valid_adjacency(classified), new_run_dir(spark, "adjacency"))
    text = F.when(F.col("kind") == "malformed", F.col("line")).alias("line")
    compact = stored(spark, classified.select("line_id", text, "kind", "id", "adj"), new_run_dir(spark, "adjacency"))
    gr.graph_quarantine(compact).write.mode("errorifexists").parquet(quarantine_path)
    return gr.valid_adjacency(compact)


def label_propagation(
    spark: SparkSession,
    lines: DataFrame,
    rounds: int | None = ROUNDS,
    dangling: str = "keep",
    state_dir: str | None = None,
) -> tuple[DataFrame, int]:
    """Labels ``(id, label, changed)`` after ``rounds`` rounds along out-edges
    (``rounds=None``: until nothing changes), and the last round run.

    ``dangling='keep'`` labels every id that received an offer;
    ``'drop'`` keeps declared ids only. Dangling ids have no out-edges, so
    they never change another vertex's label and both modes agree on
    declared ids. With ``state_dir`` the edges and every round, 0 included,
    are saved there; otherwise rounds are checkpointed.
    """
    return propagate_labels(spark, read_graph(spark, lines), rounds, dangling, state_dir)


def propagate_labels(
    spark: SparkSession, adjacency: DataFrame, rounds: int | None, dangling: str, state_dir: str | None = None
) -> tuple[DataFrame, int]:
    """:func:`label_propagation` over lines already read by :func:`read_graph`."""
    if dangling not in ("keep", "drop"):
        raise ValueError("dangling must be 'keep' or 'drop'")
    declared = gr.declared_ids(adjacency)
    edges = StoredEdges.save(spark, adjacency, f"{state_dir or new_run_dir(spark, 'propagation')}/edges")
    persist = checkpointed(spark) if state_dir is None else snapshots(spark, state_dir)
    labels = persist(gr.seed_labels(declared), 0)
    labels, last = gr.propagate(labels, edges, rounds, persist)
    if dangling == "drop":
        labels = labels.join(declared, "id", "left_semi")
    return labels, last


def resume_label_propagation(spark: SparkSession, state_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Finish a stopped propagation from its latest complete saved round.

    Reads only the saved edges and that round's labels; rounds already
    saved are never redone.
    """
    start = latest_complete_round(spark, state_dir)
    if start is None:
        raise FileNotFoundError(f"no complete saved round under {state_dir}/labels")
    labels = load_round(spark, state_dir, start)
    edges = StoredEdges(spark, f"{state_dir}/edges")
    labels, _ = gr.propagate(labels, edges, rounds, snapshots(spark, state_dir), start_round=start)
    return labels.select("id", "label")


def run_component_sizes_keep_dangling(
    spark: SparkSession, lines: DataFrame, state_dir: str, output_path: str, quarantine_path: str, rounds: int = ROUNDS
) -> DataFrame:
    """Five rounds with dangling ids kept; saves every round under
    ``state_dir`` and writes ``label<TAB>size`` lines ascending by label."""
    labels, _ = propagate_labels(spark, read_graph(spark, lines, quarantine_path), rounds, "keep", state_dir)
    sizes = gr.group_sizes(labels)
    write_key_value_tsv(sizes, "label", "size", output_path)
    return sizes


def run_component_sizes_drop_dangling(
    spark: SparkSession, lines: DataFrame, output_path: str, quarantine_path: str, rounds: int = ROUNDS
) -> DataFrame:
    """Five rounds over declared ids only; writes ``(label,size)`` lines."""
    labels, _ = propagate_labels(spark, read_graph(spark, lines, quarantine_path), rounds, "drop")
    sizes = gr.group_sizes(labels)
    write_tuples(sizes, "label", "size", output_path)
    return sizes


def component_sizes_job(spark: SparkSession, input_path: str, intermediate_path: str, output_path: str) -> DataFrame:
    """Command-line shape over text files (dangling ids kept)."""
    return run_component_sizes_keep_dangling(
        spark, read_text_lines(spark, input_path), intermediate_path, output_path, output_path.rstrip("/") + "-quarantine"
    )


def component_sizes_drop_dangling_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The same over declared vertices only; it saves no rounds."""
    return run_component_sizes_drop_dangling(
        spark, read_text_lines(spark, input_path), output_path, output_path.rstrip("/") + "-quarantine"
    )


def weakly_connected(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """``(id, label)``: the smallest id of each true connected component,
    direction ignored, over declared and dangling ids."""
    adjacency = read_graph(spark, lines)
    edges = gr.edges_of(adjacency)
    return gr.connected_components(gr.all_vertices(adjacency, edges), edges, checkpointed(spark))


def round_tables(spark: SparkSession, name: str):
    """Persist each table of an iteration as Parquet in the shared work folder."""
    folder, number = new_run_dir(spark, name), count()

    def persist(state: DataFrame, _round: int) -> DataFrame:
        return stored(spark, state, f"{folder}/{next(number)}")

    return persist


def page_ranks(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """``(id, rank)``: the PageRank of every id on a valid line."""
    adjacency = read_graph(spark, lines)
    edges = StoredEdges.save(spark, adjacency, f"{new_run_dir(spark, 'pagerank')}/edges")
    vertices = gr.all_vertices(adjacency, edges.table)
    return pagerank(vertices, edges, round_tables(spark, "pagerank"))


def _undirected(spark: SparkSession, lines: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Every id on a valid line, and the links between different ids."""
    adjacency = read_graph(spark, lines)
    edges = gr.edges_of(adjacency)
    return gr.all_vertices(adjacency, edges), stored(spark, st.links_of(edges), new_run_dir(spark, name))


def triangles(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Triangles around every id; direction, loops and repeats do not matter."""
    return st.triangle_counts(*_undirected(spark, lines, "links"), round_tables(spark, "triangles"))


def cores(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The core number of every id; direction, loops and repeats do not matter."""
    vertices, links = _undirected(spark, lines, "links")
    edges = StoredEdges.save(spark, st.both_ways(links), new_run_dir(spark, "links-by-source"))
    return st.core_numbers(vertices, edges, round_tables(spark, "cores"))


def strongly_connected(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """``(id, label)``: the smallest id of each strongly connected component."""
    adjacency = read_graph(spark, lines)
    edges = gr.edges_of(adjacency)
    return st.strongly_connected_components(
        spark, gr.all_vertices(adjacency, edges), edges, round_tables(spark, "strong"), lambda: new_run_dir(spark, "strong-edges")
    )


# ---------------------------------------------------------------- queries


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_lines").select("line_id", "line")


def _adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.adjacency_scan(_lines(spark, tables_dir))


def _round_one(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    adjacency = _adjacency(spark, tables_dir)
    return gr.min_label(gr.label_candidates(gr.own_labels(adjacency))), gr.init_labels(adjacency)


def run_adjacency_scan(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """``(line_id, id, adj)`` of the valid lines; malformed ones are written to
    ``quarantine_path`` with a reason."""
    classified = gr.classify_graph_lines(lines)
    gr.graph_quarantine(classified).write.mode("errorifexists").parquet(quarantine_path)
    return gr.valid_adjacency(classified)


def adjacency_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_adjacency_scan(_lines(spark, tables_dir), f"{new_run_dir(spark, 'adjacency_scan')}/quarantine")


def graph_init_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.init_labels(_adjacency(spark, tables_dir))


def graph_label_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.label_candidates(gr.own_labels(_adjacency(spark, tables_dir)))


def graph_min_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.min_label(graph_label_candidates(spark, tables_dir))


def graph_step_keep_dangling(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels, state = _round_one(spark, tables_dir)
    return gr.step_keep_dangling(labels, state)


def graph_step_drop_dangling(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels, state = _round_one(spark, tables_dir)
    return gr.step_drop_dangling(labels, state)


def graph_label_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels, _ = label_propagation(spark, _lines(spark, tables_dir), ROUNDS, "keep")
    return labels.select("id", "label")


def graph_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels, _ = label_propagation(spark, _lines(spark, tables_dir), ROUNDS, "keep")
    return gr.group_sizes(labels)


def component_sizes_keep_dangling(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "component_sizes_keep_dangling")
    return run_component_sizes_keep_dangling(
        spark, _lines(spark, tables_dir), f"{run}/state", f"{run}/sizes", f"{run}/quarantine"
    )


def component_sizes_drop_dangling(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "component_sizes_drop_dangling")
    return run_component_sizes_drop_dangling(spark, _lines(spark, tables_dir), f"{run}/sizes", f"{run}/quarantine")


def tuple_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "tuple_sink")
    run_component_sizes_drop_dangling(spark, _lines(spark, tables_dir), f"{run}/sizes", f"{run}/quarantine")
    return read_lines(spark, f"{run}/sizes")


def graph_snapshot_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "graph_snapshot_store")
    label_propagation(spark, _lines(spark, tables_dir), ROUNDS, "keep", f"{run}/state")
    return load_all_rounds(spark, f"{run}/state")


def label_propagation_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save rounds 0 to 2 as a stopped job would, then resume to round 5."""
    run = new_run_dir(spark, "label_propagation_resume")
    label_propagation(spark, _lines(spark, tables_dir), 2, "keep", f"{run}/state")
    return resume_label_propagation(spark, f"{run}/state", ROUNDS)


def directed_label_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels, last = label_propagation(spark, _lines(spark, tables_dir), None, "keep")
    return labels.select("id", "label", F.lit(last - 1).cast("int").alias("rounds"))


def label_change_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "label_change_trace")
    label_propagation(spark, _lines(spark, tables_dir), None, "keep", f"{run}/state")
    saved = spark.read.parquet(f"{run}/state/labels").where(F.col("round") >= 1)
    return saved.groupBy("round").agg(
        F.count(F.when(F.col("changed"), True)).alias("changed"), F.countDistinct("label").alias("groups")
    ).select(F.col("round").cast("int").alias("round"), "changed", "groups")


def weakly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weakly_connected(spark, _lines(spark, tables_dir))


def connected_component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.group_sizes(weakly_connected(spark, _lines(spark, tables_dir)))


def graph_degree_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.degree_stats(_adjacency(spark, tables_dir))


def dangling_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.dangling_vertices(_adjacency(spark, tables_dir))


def graph_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.edge_list(_adjacency(spark, tables_dir))


def graph_symmetrize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.symmetrize(_adjacency(spark, tables_dir))


def graph_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.validation_report(_lines(spark, tables_dir))


def graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_ranks(spark, _lines(spark, tables_dir))


def graph_triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triangles(spark, _lines(spark, tables_dir))


def graph_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cores(spark, _lines(spark, tables_dir))


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strongly_connected(spark, _lines(spark, tables_dir))
