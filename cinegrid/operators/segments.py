"""Audience segments: users grouped by their taste in genres.

A taste is one number per genre, a user's preference or 0. Spark's k-means begins
several runs, which then settle together, so that one pass over the tastes moves the
centres of all of them; users are then given to the nearest one where they are, without a
shuffle, so that equal tastes always share a segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = 8
RUNS = 6
MAX_ITERATIONS = 60
TOLERANCE = 1e-3


def genre_names(profile: DataFrame) -> list[str]:
    """The genres in order: the dimensions of a taste."""
    return [r.genre for r in profile.select("genre").distinct().orderBy("genre").collect()]


def user_tastes(profile: DataFrame, genres: list[str]) -> DataFrame:
    """``(user_id, taste)`` from rows of user, genre and preference."""
    entries = F.map_from_entries(F.collect_list(F.struct("genre", "preference")))
    users = profile.groupBy("user_id").agg(entries.alias("known"))
    # Adding 0 turns a negative zero into the usual one.
    taste = [F.coalesce(F.try_element_at("known", F.lit(g)), F.lit(0.0)) + F.lit(0.0) for g in genres]
    return users.select("user_id", F.array(*taste).alias("taste"))


def _near_totals(centres: np.ndarray):
    """Per run and centre: the number of users nearest to it, the sum of their
    squared distances and the sum of their tastes, as one row of numbers."""

    def add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, k, genres = centres.shape
        totals = np.zeros((runs, k, 2 + genres))
        for part in parts:
            if part.empty:
                continue
            points, users = np.stack(part["taste"].to_numpy()), part["users"].to_numpy()
            lengths = (points**2).sum(axis=1)
            for run, own in enumerate(centres):
                squares = (own**2).sum(axis=1) - 2 * points @ own.T
                near = squares.argmin(axis=1)
                distance = np.maximum(squares[np.arange(len(near)), near] + lengths, 0)
                weights = np.where(near[:, None] == np.arange(k), users[:, None], 0.0)
                totals[run] += np.column_stack([weights.sum(axis=0), weights.T @ distance, weights.T @ points])
        yield pd.DataFrame({"run": np.repeat(np.arange(runs), k), "centre": np.tile(np.arange(k), runs), "totals": list(totals.reshape(runs * k, -1))})

    return add_up


def taste_centres(tastes: DataFrame, k: int = SEGMENTS, runs: int = RUNS) -> np.ndarray:
    """The best ``k`` centres of several k-means runs, or every distinct taste if
    there are no more than ``k``. Equal tastes are counted first and weigh as many."""
    kinds = tastes.groupBy("taste").agg(F.count("*").cast("double").alias("users")).persist()
    few = [r.taste for r in kinds.select("taste").limit(k + 1).collect()]
    if len(few) <= k:
        kinds.unpersist()
        return np.array(few)
    rows = kinds.select(array_to_vector("taste").alias("features"), "users")
    begun = [KMeans(k=k, seed=seed, maxIter=1, weightCol="users").fit(rows).clusterCenters() for seed in range(runs)]
    # Fewer centres than asked for come out where some were alike.
    centres = np.array([[*own, *[own[0]] * (k - len(own))] for own in begun])
    for _ in range(MAX_ITERATIONS):
        near = kinds.mapInPandas(_near_totals(centres), "run int, centre int, totals array<double>")
        summed = near.groupBy("run", "centre").agg(vector_to_array(Summarizer.sum(array_to_vector("totals"))).alias("totals"))
        totals = np.array([r.totals for r in sorted(summed.collect())]).reshape(runs, k, -1)
        users, before = totals[:, :, :1], centres
        centres = np.where(users > 0, totals[:, :, 2:] / np.maximum(users, 1), before)
        if ((centres - before) ** 2).sum(axis=2).max() <= TOLERANCE**2:
            break
    kinds.unpersist()
    # A run that lost a centre is only taken if all did.
    return centres[min(range(runs), key=lambda run: (-(users[run] > 0).sum(), totals[run, :, 1].sum()))]


def nearest_centre(tastes: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``centre``, the number of the nearest of a few ``centres``."""

    @F.pandas_udf("int")
    def nearest(taste: pd.Series) -> pd.Series:
        if taste.empty:
            return pd.Series([], dtype="int32")
        points = np.stack(taste.to_numpy())
        return pd.Series(np.argmin([((points - c) ** 2).sum(axis=1) for c in centres], axis=0).astype("int32"))

    return tastes.withColumn("centre", nearest("taste"))


def describe_segments(grouped: DataFrame) -> DataFrame:
    """One row per segment, numbered by falling size: its users and mean taste."""
    sizes = grouped.groupBy("centre").agg(F.count("*").alias("users"), Summarizer.mean(array_to_vector("taste")).alias("mean"))
    # A handful of rows, one per centre, is put in order.
    number = F.row_number().over(Window.orderBy(F.desc("users"), "centre"))
    return sizes.select("centre", number.alias("segment"), "users", vector_to_array("mean").alias("mean_taste"))


def user_segments(grouped: DataFrame, segments: DataFrame) -> DataFrame:
    """Each user's segment and distance from its mean taste."""
    squares = F.zip_with("taste", "mean_taste", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return grouped.join(F.broadcast(segments), "centre").select("user_id", "segment", distance.alias("distance"))
