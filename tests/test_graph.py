import os
import random
from collections import defaultdict, deque

import numpy as np
import pytest

from cinegrid.operators import graph as gr
from cinegrid.operators.edges import StoredEdges
from cinegrid.plans import graph as jobs

SMALL_GRAPH = ["3,2,1", "2,4,3", "1,3,4,6", "5,6", "6,5,7,1", "0,8,9", "4,2,1", "8,0", "9,0", "7,6"]


def lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_id bigint, line string")


def labels(spark, texts, rounds=5, dangling="keep"):
    got, _ = jobs.label_propagation(spark, lines(spark, texts), rounds, dangling)
    return {r.id: r.label for r in got.collect()}


def sizes(label_map):
    out = defaultdict(int)
    for v in label_map.values():
        out[v] += 1
    return dict(out)


def brute_labels(texts, rounds):
    """Smallest declared id reaching each vertex within ``rounds`` edges."""
    adj, declared = defaultdict(set), set()
    for t in texts:
        ids = [int(x) for x in t.strip().rstrip(",").split(",") if x.strip()]
        declared.add(ids[0])
        adj[ids[0]].update(ids[1:])
    best = {}
    for u in sorted(declared):
        seen, frontier, depth = {u}, deque([(u, 0)]), {}
        while frontier:
            v, d = frontier.popleft()
            depth[v] = d
            if rounds is not None and d == rounds:
                continue
            for w in adj[v]:
                if w not in seen:
                    seen.add(w)
                    frontier.append((w, d + 1))
        for v in depth:
            best.setdefault(v, u)
    return best


def random_graph(seed, n=40, lines_n=30):
    rnd = random.Random(seed)
    return [",".join(str(x) for x in [rnd.randrange(n)] + [rnd.randrange(n) for _ in range(rnd.randrange(0, 4))]) for _ in range(lines_n)]


def test_small_graph_round_one_and_sizes(spark):
    first = {r.id: r.label for r in gr.min_label(gr.label_candidates(gr.init_labels(gr.adjacency_scan(lines(spark, SMALL_GRAPH))))).collect()}
    assert [first[i] for i in range(10)] == [0, 1, 2, 1, 1, 5, 1, 6, 0, 0]
    assert labels(spark, SMALL_GRAPH, rounds=2) == {i: v for i, v in enumerate([0, 1, 1, 1, 1, 1, 1, 1, 0, 0])}
    assert sizes(labels(spark, SMALL_GRAPH)) == {0: 3, 1: 7}


def test_five_rounds_exactly_on_a_long_path(spark):
    path = [f"{i}," + ",".join(str(j) for j in (i - 1, i + 1) if 0 <= j <= 7) for i in range(8)]
    assert sizes(labels(spark, path)) == {0: 6, 1: 1, 2: 1}
    assert sizes(labels(spark, path, rounds=7)) == {0: 8}


def test_labels_never_travel_against_an_edge(spark):
    assert labels(spark, ["1", "2,1"]) == {1: 1, 2: 2}


def test_dangling_neighbours_kept_or_dropped(spark):
    assert sizes(labels(spark, ["5,1"], dangling="keep")) == {5: 2}
    assert sizes(labels(spark, ["5,1"], dangling="drop")) == {5: 1}


def test_repeated_vertex_lines_merge(spark):
    assert sizes(labels(spark, ["1,2", "1,3", "2", "3"])) == {1: 3}
    state = {r.id: r.adj for r in gr.init_labels(gr.adjacency_scan(lines(spark, ["1,3,2,3", "1,2", "1,1"]))).collect()}
    assert state == {1: [1, 2, 3]}


def test_large_ids_trailing_commas_and_bad_lines(spark):
    assert labels(spark, ["3000000000"]) == {3000000000: 3000000000}
    assert sizes(labels(spark, ["1,2,", "2,1"])) == {1: 2}
    kinds = {r.line_id: r.kind for r in gr.classify_graph_lines(lines(spark, ["n/a", "", " 4 , 5 ,", "7", "1,,2", "-1,2"])).collect()}
    assert kinds == {1: "malformed", 2: "blank", 3: "adjacency", 4: "lone", 5: "malformed", 6: "malformed"}


def test_propagation_matches_breadth_first_search(spark):
    for seed in range(3):
        texts = random_graph(seed)
        assert labels(spark, texts, rounds=3) == brute_labels(texts, 3)


def test_fixpoint_matches_reachability(spark):
    for seed in range(3):
        texts = random_graph(seed)
        got, last = jobs.label_propagation(spark, lines(spark, texts), None)
        assert {r.id: r.label for r in got.collect()} == brute_labels(texts, None)


def test_labels_never_increase(spark):
    texts = random_graph(7)
    previous = None
    for r in range(1, 6):
        current = labels(spark, texts, rounds=r)
        if previous:
            assert all(current[v] <= previous[v] for v in previous)
        previous = current


def brute_components(texts):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t in texts:
        ids = [int(x) for x in t.split(",")]
        find(ids[0])
        for w in ids[1:]:
            a, b = find(ids[0]), find(w)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_connected_components_match_union_find(spark):
    for seed in range(4):
        texts = random_graph(seed, n=60, lines_n=35)
        got = {r.id: r.label for r in jobs.weakly_connected(spark, lines(spark, texts)).collect()}
        assert got == brute_components(texts)


def test_components_ignore_edge_direction(spark):
    forward = {r.id: r.label for r in jobs.weakly_connected(spark, lines(spark, ["1,2", "3,2", "4"])).collect()}
    backward = {r.id: r.label for r in jobs.weakly_connected(spark, lines(spark, ["2,1", "2,3", "4"])).collect()}
    assert forward == backward == {1: 1, 2: 1, 3: 1, 4: 4}


def test_long_chain_components(spark):
    chain = [f"{i},{i + 1}" for i in range(200)]
    got = {r.id: r.label for r in jobs.weakly_connected(spark, lines(spark, chain)).collect()}
    assert set(got.values()) == {0} and len(got) == 201


def test_links_between_components_parts_shrink_with_each_step(spark):
    links = spark.range(300).selectExpr("id as src", "id + 1 as dst")
    left = []

    def persist(table, step):
        table = table.localCheckpoint()
        if table.columns == ["a", "b"]:
            left.append(table.count())
        return table

    labels = gr.connected_components(spark.range(301), links, persist).collect()
    assert len(labels) == 301 and {r.label for r in labels} == {0}
    assert left[0] == 300 and left[-1] == 0 and sum(left) < 2.5 * left[0]


def test_snapshots_and_resume(spark, tmp_dir):
    texts = random_graph(11)
    jobs.label_propagation(spark, lines(spark, texts), 2, "keep", f"{tmp_dir}/state")
    assert jobs.latest_complete_round(spark, f"{tmp_dir}/state") == 2
    resumed = {r.id: r.label for r in jobs.resume_label_propagation(spark, f"{tmp_dir}/state", 5).collect()}
    assert resumed == labels(spark, texts, rounds=5)
    round_one = {r.id: r.label for r in jobs.load_round(spark, f"{tmp_dir}/state", 1).collect()}
    assert round_one == labels(spark, texts, rounds=1)


def test_symmetrize_is_symmetric(spark):
    texts = random_graph(5)
    adj = {r.id: set(r.adj) for r in gr.symmetrize(gr.adjacency_scan(lines(spark, texts))).collect()}
    assert all(v in adj[w] for v, ws in adj.items() for w in ws)
    assert all(v not in ws for v, ws in adj.items())


def test_resume_after_a_crash_in_mid_write(spark, tmp_dir):
    texts = [f"{i},{i + 1}" for i in range(9)]
    state = f"{tmp_dir}/state"
    jobs.label_propagation(spark, lines(spark, texts), 2, "keep", state)
    half = f"{state}/labels/round=3"
    spark.createDataFrame([(1, 999, True)], "id bigint, label bigint, changed boolean").write.parquet(half)
    os.remove(f"{half}/_SUCCESS")
    assert jobs.latest_complete_round(spark, state) == 2
    resumed = {r.id: r.label for r in jobs.resume_label_propagation(spark, state, 5).collect()}
    assert resumed == labels(spark, texts, rounds=5)
    assert {r.round for r in jobs.load_all_rounds(spark, state).collect()} == {0, 1, 2, 3, 4, 5}


def test_scan_writes_malformed_lines_aside(spark, tmp_dir):
    valid = jobs.run_adjacency_scan(lines(spark, ["1,2", "n/a"]), f"{tmp_dir}/bad")
    assert [r.id for r in valid.collect()] == [1]
    assert [(r.line, r.reason) for r in spark.read.parquet(f"{tmp_dir}/bad").collect()] == [("n/a", "malformed")]


def test_drop_dangling_job_reads_text_files(spark, tmp_dir):
    with open(f"{tmp_dir}/graph.txt", "w") as f:
        f.write("3,1\n1,3,9\nbad line\n")
    sizes = jobs.component_sizes_drop_dangling_job(spark, f"{tmp_dir}/graph.txt", f"{tmp_dir}/out")
    assert [tuple(r) for r in sizes.collect()] == [(1, 2)]
    assert [r.value for r in spark.read.text(f"{tmp_dir}/out").collect() if r.value] == ["(1,2)"]


def test_change_trace_counts_changed_labels_until_none_changes(spark, tmp_dir):
    texts = random_graph(3)
    lines(spark, texts).write.parquet(f"{tmp_dir}/traced/graph_lines.parquet")
    got = {r["round"]: (r.changed, r.groups) for r in jobs.label_change_trace(spark, f"{tmp_dir}/traced").collect()}
    want, before, r = {}, brute_labels(texts, 0), 0
    while not want or want[r][0]:
        r += 1
        after = brute_labels(texts, r)
        want[r] = (sum(before.get(v) != label for v, label in after.items()), len(set(after.values())))
        before = after
    assert got == want


def edges_in(texts):
    """Distinct edges and all ids of valid lines."""
    rows = [[int(x) for x in t.strip().rstrip(",").split(",")] for t in texts]
    return {(r[0], w) for r in rows for w in r[1:]}, sorted({v for r in rows for v in r})


def exact_ranks(texts):
    edges, ids = edges_in(texts)
    place, n = {v: k for k, v in enumerate(ids)}, len(ids)
    follow = np.zeros((n, n))
    for v, w in edges:
        follow[place[w], place[v]] = 1
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n)), strict=True))


def test_every_page_rank_is_within_one_percent(spark):
    hub = ["201," + ",".join(str(k) for k in range(202, 260))] + [f"{k},201" for k in range(202, 250)]
    texts = random_graph(2) + hub + ["207,207,208,208", "100,101,102", "103"]
    got = {r.id: r["rank"] for r in jobs.page_ranks(spark, lines(spark, texts)).collect()}
    assert got == pytest.approx(exact_ranks(texts), rel=0.01) and sum(got.values()) == pytest.approx(1)
    assert jobs.page_ranks(spark, lines(spark, ["n/a"])).collect() == []


def test_rounds_leave_stored_edges_in_place(spark, tmp_dir):
    texts = ["1," + ",".join(str(k) for k in range(200)) + ",5,5", "1,300", "2,1", "3"]
    edges = StoredEdges.save(spark, gr.adjacency_scan(lines(spark, texts)), f"{tmp_dir}/edges", edges_per_part=50)
    assert edges.table.where("src = 1").select("part").distinct().count() == 5
    values = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "src bigint, x string")
    assert {tuple(r) for r in edges.follow(values).collect()} == {(1, "a", k) for k in [*range(200), 300]} | {(2, "b", 1)}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = gr.propagation_round(gr.seed_labels(spark.range(9)), edges)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    above, depth = [], None
    for line in reversed(plan.splitlines()):
        indent = len(line) - len(line.lstrip(" :+-"))
        if depth is None and "Bucketed: true" in line and "dst" in line:
            depth = indent
        elif depth is not None and indent < depth:
            depth = indent
            above.append(line)
    assert "Exchange" not in "".join(above[: next(k for k, line in enumerate(above) if "Join" in line)])


def neighbours(texts):
    edges, ids = edges_in(texts)
    near = {v: set() for v in ids}
    for v, w in edges:
        if v != w:
            near[v].add(w)
            near[w].add(v)
    return near


def close_knit():
    """Random edges, a hub, a clique, a chain and ids without links."""
    clique = [f"{v}," + ",".join(str(w) for w in range(200, 207) if w != v) for v in range(200, 205)]
    chain = [f"{v},{v + 1}" for v in range(300, 307)]
    return random_graph(8, n=40, lines_n=70) + ["1," + ",".join(str(k) for k in range(2, 39))] + clique + chain + ["400", "401,401", "206,300"]


def test_triangles_match_brute_force(spark):
    near = neighbours(close_knit())
    got = {r.id: (r.degree, r.triangles, r.clustering) for r in jobs.triangles(spark, lines(spark, close_knit())).collect()}
    for v, ws in near.items():
        closed = sum(b in near[a] for a in ws for b in ws if a < b)
        assert got.pop(v) == (len(ws), closed, closed / (len(ws) * (len(ws) - 1) / 2) if len(ws) > 1 else None)
    assert not got


def test_cores_match_peeling(spark):
    near, want, k = neighbours(close_knit()), {}, 0
    while near:
        weak = [v for v, ws in near.items() if len(ws) <= k]
        k += not weak
        for v in weak:
            want[v] = k
            for w in near.pop(v):
                near[w].discard(v)
    assert {r.id: r.core for r in jobs.cores(spark, lines(spark, close_knit())).collect()} == want


def test_strong_components_match_mutual_reach(spark):
    ring = [f"{v},{v % 7 + 501}" for v in range(501, 508)]
    texts = random_graph(4, n=40, lines_n=60) + ring + ["503,601", "601,602", "602,601,700", "700,701", "801,801"]
    edges, ids = edges_in(texts)
    reach = {v: {v} for v in ids}
    for _ in ids:
        for v, w in edges:
            reach[v] |= reach[w]
    want = {v: min(w for w in reach[v] if v in reach[w]) for v in ids}
    assert len(set(want.values())) < len(ids) - 8
    assert {r.id: r.label for r in jobs.strongly_connected(spark, lines(spark, texts)).collect()} == want
    assert [tuple(r) for r in jobs.strongly_connected(spark, lines(spark, ["4,5"])).orderBy("id").collect()] == [(4, 4), (5, 5)]
