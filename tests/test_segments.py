"""Audience segments against plain k-means runs, on made-up users."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cinegrid.operators.segments import _near_totals
from cinegrid.plans.ratings import run_audience_segments

SCHEMA = "user_id int, genre string, ratings long, mean_rating double, preference double"


def plain_kmeans(points, k, draw):
    centres = points[draw.choice(len(points), k, replace=False)]
    while True:
        near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([points[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(k)])
        if np.array_equal(new, centres):
            return ((points - centres[near]) ** 2).sum()
        centres = new


def test_segments_are_as_tight_as_plain_runs(spark, tmp_dir):
    draw = np.random.default_rng(5)
    points = np.round(draw.normal(size=(9, 4))[draw.integers(0, 9, 600)] + draw.normal(scale=0.3, size=(600, 4)), 2)
    points[:200] = 0
    rows = [(u, f"g{g}", 1, 3.0, float(p)) for u, taste in enumerate(points) for g, p in enumerate(taste) if g == 0 or p]
    got = run_audience_segments(spark, spark.createDataFrame(rows, SCHEMA), f"{tmp_dir}/segments").toPandas().sort_values("user_id")
    assert len(got) == 600 and got.segment[got.user_id < 200].nunique() == 1
    sizes = got.segment.value_counts().sort_index()
    assert list(sizes.index) == list(range(1, 9)) and sizes.is_monotonic_decreasing
    means = np.array([points[(got.segment == s).to_numpy()].mean(axis=0) for s in range(1, 9)])
    assert np.allclose(got.distance, np.linalg.norm(points - means[got.segment - 1], axis=1))
    assert (got.distance**2).sum() <= 1.1 * min(plain_kmeans(points, 8, draw) for _ in range(10))
    table = spark.read.parquet(f"{tmp_dir}/segments/segments").where(F.col("segment") == 1).toPandas()
    assert set(table.genre) == {"g0", "g1", "g2", "g3"} and set(table.users) == {sizes[1]}


def test_few_tastes_and_no_users(spark, tmp_dir):
    rows = [(u, "a" if u % 3 else "b", 1, 3.0, 1.0) for u in range(9)]
    got = run_audience_segments(spark, spark.createDataFrame(rows, SCHEMA), f"{tmp_dir}/few").collect()
    assert {(r.segment, r.user_id % 3 == 0, r.distance) for r in got} == {(1, False, 0.0), (2, True, 0.0)}
    assert run_audience_segments(spark, spark.createDataFrame([], SCHEMA), f"{tmp_dir}/none").count() == 0


def test_one_pass_serves_all_runs():
    draw = np.random.default_rng(2)
    points, users, centres = draw.normal(size=(50, 3)), draw.integers(1, 5, 50).astype(float), draw.normal(size=(4, 5, 3))
    table = pd.DataFrame({"taste": list(points), "users": users})
    (got,) = _near_totals(centres)(iter([table[:20], table[20:20], table[20:]]))
    squares = ((points[None, :, None] - centres[:, None]) ** 2).sum(axis=3)
    for run, centre, totals in got.itertuples(index=False):
        near = squares[run].argmin(axis=1) == centre
        want = [users[near].sum(), (users * squares[run, :, centre])[near].sum(), *(users[near] @ points[near])]
        assert np.allclose(totals, want)
    assert len(got) == 20
