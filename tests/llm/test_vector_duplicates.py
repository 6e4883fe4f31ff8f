"""Near-duplicate vectors against comparing all pairs."""

import numpy as np

from cinegrid.llm.vector_duplicates import vector_duplicates, window_links

SCHEMA = "vec_id long, embedding array<float>, label int, component int, links string"


def table(spark, vectors):
    rows = [(3 * k % 10007, v if v is None or None in v else [float(x) for x in v], 1, 2, "x") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4), {r[0]: r[1] for r in rows}


def all_pairs(vectors):
    ids = sorted(vectors)
    units = np.array([vectors[k] for k in ids], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    group = np.arange(len(ids))
    while True:
        lower = np.where(linked, group, len(ids)).min(axis=1)
        if (lower == group).all():
            return {k: (int(linked[n].sum()) - 1, ids[group[n]]) for n, k in enumerate(ids)}
        group = lower


def clusters(draw):
    """Lone vectors, pairs, exact copies, a chain and two crowds, one loose enough to link only in part."""
    vectors = [*draw.standard_normal((300, 64))]
    for k in range(0, 200, 10):
        vectors.append(vectors[k] + 0.3 * draw.standard_normal(64))
        vectors.append(4 * vectors[k])
    a, b = draw.standard_normal((2, 64))
    vectors += [a * np.cos(t) + b * np.sin(t) for t in np.linspace(0, 1.5, 9)]
    for spread in (0.1, 0.33):
        middle = draw.standard_normal(64)
        vectors += [middle + spread * draw.standard_normal(64) for _ in range(250)]
    return vectors


def test_groups_and_links_match_all_pairs(spark):
    frame, vectors = table(spark, clusters(np.random.default_rng(5)))
    want = all_pairs(vectors)
    for block in (64, 4096):
        got = vector_duplicates(spark, frame, "vec_id", "embedding", window=16, block=block).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_odd_vectors_link_with_nothing(spark):
    one = [1.0, 2.0, 3.0]
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 3.0], [1.0, float("nan"), 3.0], [float("inf"), 2.0, 3.0], [1.0, 2.0]]
    frame, _ = table(spark, [one, *odd, one])
    frame = frame.union(frame.where("vec_id = 0")).union(frame.where("vec_id = 0").selectExpr("cast(null as long)", *frame.columns[1:]))
    got = [tuple(r) for r in vector_duplicates(spark, frame, "vec_id", "embedding").collect()]
    want = [(3 * k, 0, 3 * k, True) for k in range(1, 8)] + [(24, 1, 0, False), (0, 1, 0, True), (0, 1, 0, True), (None, 0, None, True)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert vector_duplicates(spark, frame.limit(0), "vec_id", "embedding").collect() == []


def test_links_of_a_window_keep_all_groups():
    draw = np.random.default_rng(2)
    units = draw.standard_normal((400, 3))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = {(i, j) for i in range(400) for j in range(i + 1, min(400, i + 9)) if units[i] @ units[j] >= 0.9}
    named = set(zip(*(k.tolist() for k in window_links(units, 0.9, 8)), strict=True))
    assert named < linked

    def groups(pairs):
        group = list(range(400))
        for _ in range(400):
            for i, j in pairs:
                group[i] = group[j] = min(group[i], group[j])
        return group

    assert groups(named) == groups(linked)
