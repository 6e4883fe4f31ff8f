"""Rating prediction with a regularized bias model.

``prediction(u, m) = mu + b_user(u) + b_movie(m)``, clipped to 1..5, where
the offsets are fitted by alternating ridge-regularized means: each step is
one grouped aggregate over the training ratings and one join with the other
side's offsets, so a fit is a handful of shuffles of the training data. A
user or movie absent from training gets offset 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holdout_split(current: DataFrame, min_ratings: int = 5) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: for each user with at least ``min_ratings`` current
    ratings, the one with the latest ``rated_on`` (then greatest
    ``event_id``) is held out. The choice is a partial ``max_by`` aggregate,
    so a very active user is never sorted in one task."""
    last = current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("movie_id", F.struct("rated_on", "event_id")).alias("_held"),
    ).where(F.col("_n") >= min_ratings)
    keyed = current.join(
        last.select("user_id", F.col("_held").alias("movie_id"), F.lit(True).alias("_test")),
        ["user_id", "movie_id"],
        "left",
    )
    test = keyed.where(F.col("_test")).drop("_test")
    train = keyed.where(F.col("_test").isNull()).drop("_test")
    return train, test


def fit_biases(
    train: DataFrame,
    persist: Callable[[DataFrame], DataFrame],
    iterations: int = 5,
    reg_user: float = 5.0,
    reg_movie: float = 5.0,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit ``(mu, user offsets, movie offsets)``; ``mu`` is a one-row frame.
    ``persist`` makes each fitted side durable and cuts the lineage."""
    r = persist(train.select("user_id", "movie_id", F.col("rating").cast("double").alias("r")))
    mu = r.agg(F.avg("r").alias("mu"))
    mu_value = mu.scalar()
    users = r.select("user_id").distinct().withColumn("b_user", F.lit(0.0))
    movies = None
    for _ in range(iterations):
        resid = r.join(users, "user_id", "left").select(
            "movie_id", (F.col("r") - mu_value - F.coalesce("b_user", F.lit(0.0))).alias("e")
        )
        movies = persist(
            resid.groupBy("movie_id").agg((F.sum("e") / (F.count(F.lit(1)) + F.lit(reg_movie))).alias("b_movie"))
        )
        resid = r.join(movies, "movie_id", "left").select(
            "user_id", (F.col("r") - mu_value - F.coalesce("b_movie", F.lit(0.0))).alias("e")
        )
        users = persist(
            resid.groupBy("user_id").agg((F.sum("e") / (F.count(F.lit(1)) + F.lit(reg_user))).alias("b_user"))
        )
    return mu, users, movies


def predict(pairs: DataFrame, mu: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``predicted`` (1 to 5) to ``(user_id, movie_id, ...)`` rows."""
    raw = mu.scalar() + F.coalesce(F.col("b_user"), F.lit(0.0)) + F.coalesce(F.col("b_movie"), F.lit(0.0))
    scored = pairs.join(users, "user_id", "left").join(movies, "movie_id", "left")
    return scored.withColumn("predicted", F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw))).drop("b_user", "b_movie")


def movie_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Each movie's training mean (the global mean for unseen movies)."""
    mu = train.agg(F.avg("rating")).scalar()
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("_m"))
    return test.join(means, "movie_id", "left").withColumn("baseline", F.coalesce(F.col("_m"), mu)).drop("_m")


def rmse(df: DataFrame, predicted: str, actual: str = "rating") -> DataFrame:
    return df.agg(F.sqrt(F.avg((F.col(predicted) - F.col(actual)) ** 2)).alias("rmse"))
