"""Pearson correlation of movie pairs over their common raters.

For movies ``a < b`` the sufficient statistics over users who rated both are
``n, sum x, sum y, sum x^2, sum y^2, sum xy`` (``x`` the rating of ``a``,
``y`` of ``b``). Stacked over all pairs they are Gram products of the sparse
user-by-movie rating matrix ``X`` and its indicator ``I``:
``n = I'I``, ``sum x = X'I``, ``sum xy = X'X`` and so on.

Pairs with many common raters are found by :func:`frequent_pair_statistics`.
:func:`pair_statistics` gives all pairs, however few their raters, which suits
catalogs of a few thousand movies. It computes the products as a block matrix
multiplication instead of a self-join on the user: movies are hashed into ``nb`` blocks and users into
``chunks``; every rating is sent to the ``nb`` block pairs that contain its
movie's block, and one task per ``(chunk, block a, block b)`` multiplies
the dense chunk slices with numpy and emits one row of summed statistics per
movie pair it saw. Per-user pair lists are never materialised, so a very
active user costs one dense row, not the square of their ratings; the
partial sums of all chunks are then added in one grouped aggregate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_STATS_SCHEMA = (
    "movie_a int, movie_b int, n bigint, sum_a bigint, sum_b bigint, sum_aa bigint, sum_bb bigint, sum_ab bigint"
)


def _dense(users: np.ndarray, movies: np.ndarray, ratings: np.ndarray, n_users: int):
    ids, col = np.unique(movies, return_inverse=True)
    x = np.zeros((n_users, len(ids)))
    x[users, col] = ratings
    ind = np.zeros((n_users, len(ids)))
    ind[users, col] = 1.0
    return ids, x, ind


def _block_pair_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """Summed pair statistics of one user chunk over one pair of movie blocks."""
    block_a, block_b = int(pdf["block_a"].iat[0]), int(pdf["block_b"].iat[0])
    _, user_row = np.unique(pdf["user_id"].to_numpy(), return_inverse=True)
    n_users = int(user_row.max()) + 1
    rating = pdf["rating"].to_numpy(dtype=np.float64)
    movie = pdf["movie_id"].to_numpy()
    block = pdf["block"].to_numpy()
    left = block == block_a
    right = block == block_b
    ids_l, xl, il = _dense(user_row[left], movie[left], rating[left], n_users)
    ids_r, xr, ir = _dense(user_row[right], movie[right], rating[right], n_users)
    n = il.T @ ir
    keep = n > 0
    keep &= ids_l[:, None] != ids_r[None, :]
    if block_a == block_b:
        keep &= ids_l[:, None] < ids_r[None, :]
    li, ri = np.nonzero(keep)
    if len(li) == 0:
        return pd.DataFrame({c.split()[0]: pd.Series([], dtype="int64") for c in PAIR_STATS_SCHEMA.split(", ")})
    s_l = (xl.T @ ir)[li, ri]
    s_r = (il.T @ xr)[li, ri]
    ss_l = ((xl * xl).T @ ir)[li, ri]
    ss_r = (il.T @ (xr * xr))[li, ri]
    s_lr = (xl.T @ xr)[li, ri]
    a_is_left = ids_l[li] < ids_r[ri]
    out = {
        "movie_a": np.where(a_is_left, ids_l[li], ids_r[ri]),
        "movie_b": np.where(a_is_left, ids_r[ri], ids_l[li]),
        "n": n[li, ri],
        "sum_a": np.where(a_is_left, s_l, s_r),
        "sum_b": np.where(a_is_left, s_r, s_l),
        "sum_aa": np.where(a_is_left, ss_l, ss_r),
        "sum_bb": np.where(a_is_left, ss_r, ss_l),
        "sum_ab": s_lr,
    }
    return pd.DataFrame({k: np.rint(v).astype("int64") for k, v in out.items()})


def pair_statistics(current: DataFrame, nb: int, chunks: int) -> DataFrame:
    """Summed co-rating statistics of every movie pair with a common rater.

    ``current`` holds one ``(user_id, movie_id, rating)`` per user and movie.
    """
    rated = current.select(
        "user_id",
        "movie_id",
        "rating",
        F.pmod(F.xxhash64("movie_id"), F.lit(nb)).cast("int").alias("block"),
        F.pmod(F.xxhash64("user_id"), F.lit(chunks)).cast("int").alias("chunk"),
    )
    partner = F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("partner")
    routed = rated.select("*", partner).select(
        "user_id",
        "movie_id",
        "rating",
        "block",
        "chunk",
        F.least("block", "partner").alias("block_a"),
        F.greatest("block", "partner").alias("block_b"),
    )
    partial = routed.groupBy("chunk", "block_a", "block_b").applyInPandas(_block_pair_stats, PAIR_STATS_SCHEMA)
    return partial.groupBy("movie_a", "movie_b").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"]]
    )


def pearson(stats: DataFrame, min_common: int = 50) -> DataFrame:
    """Pearson correlation from pair statistics, null for zero variance.

    Numerator and variances are formed exactly in 38-digit decimals from the
    integer sums, so zero variance is detected exactly."""
    d = lambda c: F.col(c).cast("decimal(38,0)")
    cov = d("n") * d("sum_ab") - d("sum_a") * d("sum_b")
    var_a = d("n") * d("sum_aa") - d("sum_a") * d("sum_a")
    var_b = d("n") * d("sum_bb") - d("sum_b") * d("sum_b")
    corr = F.when(
        (var_a > 0) & (var_b > 0),
        cov.cast("double") / (F.sqrt(var_a.cast("double")) * F.sqrt(var_b.cast("double"))),
    )
    return stats.where(F.col("n") >= min_common).select(
        F.col("movie_a").cast("int").alias("movie_a"),
        F.col("movie_b").cast("int").alias("movie_b"),
        F.col("n").alias("common_users"),
        corr.alias("correlation"),
    )


def frequent_pair_statistics(current: DataFrame, min_common: int) -> DataFrame:
    """Co-rating statistics of the movie pairs with ``min_common`` common raters.

    Movies with fewer raters are in no such pair. Each user's other movies are
    listed from the least rated to the most rated, and every movie is sent those
    after it: a movie that many rated has few partners left, so no task gets most
    of the pairs. The pairs are unfolded where they are summed.

    Half of ``min_common`` users, the most active, are left out of the lists, whose
    pairs grow with the square of a user's ratings. A pair that reaches
    ``min_common`` with them has the other half without them, so only such pairs
    are looked up in their ratings.
    """
    raters = current.groupBy("movie_id").agg(F.count("*").alias("raters")).where(F.col("raters") >= min_common)
    rated = current.join(raters, "movie_id")
    active = current.groupBy("user_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "user_id").limit(min_common // 2)
    active = F.broadcast(active.select("user_id"))

    ranked = F.sort_array(F.collect_list(F.struct("raters", "movie_id", "rating"))).alias("ranked")
    lists = rated.join(active, "user_id", "left_anti").groupBy("user_id").agg(ranked).where(F.size("ranked") > 1)
    lists = lists.select(F.col("ranked.movie_id").alias("movies"), F.col("ranked.rating").alias("ratings"))
    each = lists.select("movies", "ratings", F.posexplode("movies").alias("at", "movie")).where("at < size(movies) - 1")
    later = [F.expr(f"slice({name}, at + 2, size({name}))").alias(name) for name in ("movies", "ratings")]
    sent = each.select("movie", F.expr("ratings[at]").alias("x"), *later)
    tasks = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = sent.repartition(tasks, "movie").select("movie", "x", "ratings", F.posexplode("movies").alias("at", "other"))
    pairs = pairs.select("movie", "other", F.col("x").cast("bigint").alias("x"), F.expr("ratings[at]").cast("bigint").alias("y"))
    sums = {"n": F.lit(1), "sum_x": F.col("x"), "sum_y": F.col("y"), "sum_xx": F.expr("x * x"), "sum_yy": F.expr("y * y"), "sum_xy": F.expr("x * y")}
    stats = pairs.groupBy("movie", "other").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    stats = stats.where(F.col("n") >= min_common - min_common // 2)

    by_active = rated.join(active, "user_id", "left_semi").groupBy("movie_id").agg(F.map_from_entries(F.collect_list(F.struct("user_id", "rating"))).alias("by"))
    stats = stats.join(by_active.toDF("movie", "by_x"), "movie", "left").join(by_active.toDF("other", "by_y"), "other", "left")
    both = "transform(array_intersect(map_keys(by_x), map_keys(by_y)), u -> struct(bigint(by_x[u]) as x, bigint(by_y[u]) as y))"
    stats = stats.withColumn("both", F.expr(f"coalesce({both}, array())"))
    more = {"n": "1L", "sum_x": "p.x", "sum_y": "p.y", "sum_xx": "p.x * p.x", "sum_yy": "p.y * p.y", "sum_xy": "p.x * p.y"}
    total = {name: F.expr(f"aggregate(both, {name}, (total, p) -> total + {value})") for name, value in more.items()}
    in_order = F.col("movie") < F.col("other")

    def side(a: F.Column, b: F.Column) -> F.Column:
        return F.when(in_order, a).otherwise(b)

    return stats.select(
        F.least("movie", "other").alias("movie_a"),
        F.greatest("movie", "other").alias("movie_b"),
        total["n"].alias("n"),
        side(total["sum_x"], total["sum_y"]).alias("sum_a"),
        side(total["sum_y"], total["sum_x"]).alias("sum_b"),
        side(total["sum_xx"], total["sum_yy"]).alias("sum_aa"),
        side(total["sum_yy"], total["sum_xx"]).alias("sum_bb"),
        total["sum_xy"].alias("sum_ab"),
    )


def movie_pair_correlation(current: DataFrame, min_common: int = 50) -> DataFrame:
    """Correlation of every movie pair with at least ``min_common`` common raters."""
    return pearson(frequent_pair_statistics(current, min_common), min_common)
