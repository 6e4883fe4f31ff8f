import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F
from cinegrid.operators import similarity as sim

CURRENT = "user_id int, movie_id int, rating int"


def brute_force(rows, min_common):
    by_user = {}
    for u, m, r in rows:
        by_user.setdefault(u, {})[m] = r
    pairs = {}
    for ratings in by_user.values():
        for a, b in itertools.combinations(sorted(ratings), 2):
            pairs.setdefault((a, b), []).append((ratings[a], ratings[b]))
    out = {}
    for key, xy in pairs.items():
        if len(xy) < min_common:
            continue
        n = len(xy)
        mx = sum(x for x, _ in xy) / n
        my = sum(y for _, y in xy) / n
        vx = sum((x - mx) ** 2 for x, _ in xy)
        vy = sum((y - my) ** 2 for _, y in xy)
        cov = sum((x - mx) * (y - my) for x, y in xy)
        out[key] = (n, None if vx == 0 or vy == 0 else cov / math.sqrt(vx * vy))
    return out


def random_current(seed, users=60, movies=25):
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        # user 0 rates every movie, as a very active account does
        picked = range(movies) if u == 0 else rnd.sample(range(movies), rnd.randrange(1, movies))
        for m in picked:
            rows.append((u, 100 + m * 7, rnd.randrange(1, 6)))
    # movies 900 and 901 have a single rating value: zero variance
    for u in range(10):
        rows += [(u, 900, 3), (u, 901, 4)]
    return rows


def as_dict(df):
    return {(r.movie_a, r.movie_b): (r.common_users, r.correlation) for r in df.collect()}


def assert_close(got, want):
    assert set(got) == set(want)
    for key, (n, c) in want.items():
        assert got[key][0] == n
        if c is None:
            assert got[key][1] is None
        else:
            assert abs(got[key][1] - c) < 1e-9


def test_correlation_matches_brute_force_for_any_layout(spark):
    rows = random_current(3)
    current = spark.createDataFrame(rows, CURRENT)
    want = brute_force(rows, 5)
    for nb, chunks in [(1, 1), (3, 2), (7, 5)]:
        got = as_dict(sim.pearson(sim.pair_statistics(current, nb, chunks), 5))
        assert_close(got, want)


def test_zero_variance_gives_null(spark):
    rows = random_current(5)
    got = as_dict(sim.pearson(sim.pair_statistics(spark.createDataFrame(rows, CURRENT), 2, 3), 5))
    assert got[(900, 901)] == (10, None)


def test_threshold_and_order_of_pair(spark):
    rows = [(u, 2, u % 5 + 1) for u in range(50)] + [(u, 1, (u * 3) % 5 + 1) for u in range(50)] + [(u, 3, 1) for u in range(49)]
    got = as_dict(sim.movie_pair_correlation(spark.createDataFrame(rows, CURRENT)))
    assert set(got) == {(1, 2)}
    assert_close(got, brute_force(rows, 50))


def test_pairs_over_the_threshold_match_brute_force(spark):
    rows = random_current(9)
    current = spark.createDataFrame(rows, CURRENT)
    for least in (1, 2, 5, 9):
        assert_close(as_dict(sim.movie_pair_correlation(current, least)), brute_force(rows, least))


def test_ratings_are_not_copied_for_every_part_of_the_catalog(spark):
    # 3,000 movies that one user each rated, and two that sixty users did.
    rows = [(u, m, 1 + (u * m) % 5) for u in range(60) for m in (7, 8)] + [(100 + m, 100 + m, 3) for m in range(3000)]
    pairs = sim.movie_pair_correlation(spark.createDataFrame(rows, CURRENT))
    assert set(as_dict(pairs)) == {(7, 8)}
    # Only dense movie blocks would need their ratings in Python.
    assert "InPandas" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_recommendations_query_shape(spark, small_tables):
    from cinegrid.plans import ratings

    df = ratings.movie_recommendations(spark, small_tables, k=3)
    assert df.columns == ["user_id", "rank", "movie_id", "title", "score"]
    current = ratings.current_ratings_upsert(spark, small_tables)
    rated_movies = current.select("movie_id").distinct().count()
    seen = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("s"))
    per_user = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("movie_id").alias("d"))
    # every user gets three movies, or all unseen ones when fewer remain
    expected = F.least(F.lit(3), F.lit(rated_movies) - F.col("s"))
    checked = seen.join(per_user, "user_id", "left").fillna(0, ["n", "d"])
    assert checked.where((F.col("n") != expected) | (F.col("d") != expected)).count() == 0


def test_recommendations_are_judged_by_ratings_the_model_never_saw(spark, tmp_dir):
    import datetime

    from cinegrid.plans import ratings

    rnd = random.Random(5)
    # Two tastes: users like and rate the movies of their own half.
    rows = []
    for u in range(60):
        for n, m in enumerate(rnd.sample(range(0, 20) if u % 2 else range(20, 40), 4 if u < 3 else 12)):
            rows.append((u, m, 5 if m % 3 else 4, datetime.date(2020, 1, 1 + n), 100 * u + n))
    current = spark.createDataFrame(rows, "user_id int, movie_id int, rating int, rated_on date, event_id bigint")
    got = ratings.run_recommendation_quality(spark, current, f"{tmp_dir}/quality").collect()
    last = {u: m for u, m, *_ in rows if u >= 3}
    train = [(u, m) for u, m, *_ in rows if last.get(u) != m]
    counts = {m: sum(n == m for _, n in train) for m in range(40)}
    assert {r.user_id: r.movie_id for r in got} == last
    for r in got:
        unseen = [m for m in counts if counts[m] and (r.user_id, m) not in train]
        assert len(set(r.recommended)) == 10 and set(r.recommended) <= set(unseen)
        assert r.hit == (r.movie_id in r.recommended)
        assert r.popular_hit == (r.movie_id in sorted(unseen, key=lambda m: (-counts[m], m))[:10])
    summary = spark.read.parquet(f"{tmp_dir}/quality/summary").first()
    assert tuple(summary) == (57, sum(r.hit for r in got) / 57, sum(r.popular_hit for r in got) / 57)
    empty = ratings.run_recommendation_quality(spark, current.limit(0), f"{tmp_dir}/none")
    assert empty.collect() == []
