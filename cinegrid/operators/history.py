"""Ratings over time: streaks of users, and the earlier ratings and lasting
changes of movies.

Events are first summed per day, so what is put in order for one user or movie is
at most one row per calendar day, however many ratings it has.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegrid.operators.skew import dealt

#: The fewest ratings on either side of a shift, and the least strength of one.
MIN_SIDE = 30
MIN_STRENGTH = 5

SHIFTS_SCHEMA = "movie_id int, first_day date, last_day date, ratings long, mean_rating double, change double"


def daily_ratings(clean: DataFrame) -> DataFrame:
    """One row per user, movie and day: the event ingested last, then of the greatest id.
    Repeated events and earlier results may be among the rows."""
    last = F.max(F.struct("ingested_at", "event_id", "rating")).alias("last")
    days = clean.groupBy("user_id", "movie_id", "rated_on").agg(last)
    return days.select("user_id", "movie_id", "rated_on", "last.rating", "last.event_id", "last.ingested_at")


def with_replacement(days: DataFrame) -> DataFrame:
    """Add ``replaced_on``, the day of the user's next rating of the movie: a
    rating is in force up to the day before."""
    later = F.lead("rated_on").over(Window.partitionBy("user_id", "movie_id").orderBy("rated_on"))
    return days.select("user_id", "movie_id", "rated_on", "rating", "event_id", later.alias("replaced_on"))


def ratings_on(past: DataFrame, day: datetime.date) -> DataFrame:
    """The ratings in force on ``day``, from a history with ``replaced_on``."""
    in_force = (F.col("rated_on") <= F.lit(day)) & (F.col("replaced_on").isNull() | (F.col("replaced_on") > F.lit(day)))
    return past.where(in_force).select("user_id", "movie_id", "rating", "rated_on", "event_id")


def user_rating_streaks(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each user's runs of consecutive days with at least one rating. ``tasks``
    group the events, see :func:`~cinegrid.operators.skew.dealt`."""
    events = dealt(clean.select("user_id", "rated_on"), tasks, "user_id", "rated_on")
    daily = dealt(events.groupBy("user_id", "rated_on").agg(F.count("*").alias("ratings")), tasks, "user_id")
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("rated_on"))
    # Day and number grow together within a run, so their difference names it.
    runs = daily.withColumn("run", F.date_sub("rated_on", number)).groupBy("user_id", "run")
    return runs.agg(
        F.min("rated_on").alias("first_day"), F.max("rated_on").alias("last_day"), F.count("*").alias("days"), F.sum("ratings").alias("ratings")
    ).drop("run")


def movie_mean_before_rating(clean: DataFrame) -> DataFrame:
    """For each event, the number and mean of its movie's ratings on earlier days.

    Running sums over a movie's days are joined back to the events by movie and
    day, so the events of a popular movie are never in one task.
    """
    daily = clean.groupBy("movie_id", "rated_on").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    before = Window.partitionBy("movie_id").orderBy("rated_on").rowsBetween(Window.unboundedPreceding, -1)
    earlier = daily.select("movie_id", "rated_on", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("prior_ratings"), F.sum("total").over(before).alias("total"))
    mean = (F.col("total") / F.col("prior_ratings")).alias("prior_mean")
    known = earlier.select("movie_id", "rated_on", "prior_ratings", F.when(F.col("prior_ratings") > 0, mean).alias("prior_mean"))
    return clean.select("event_id", "movie_id", "rated_on").join(known, ["movie_id", "rated_on"]).select("event_id", "movie_id", "rated_on", "prior_ratings", "prior_mean")


def _best_split(n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> int | None:
    """The day before which a period is split, by its days' sums, or None.

    The squared strength is ``d^2 * n / (n1 * n2 * v)`` in whole numbers, with
    ``d = total2 * n1 - total1 * n2`` and ``v = n * squares - total^2``. Doubles
    find the few strongest days; ties and the threshold are decided exactly.
    """
    count, whole = int(n.sum()), int(total.sum())
    spread = count * int(squares.sum()) - whole * whole
    n1, total1 = n.cumsum()[:-1], total.cumsum()[:-1]
    days = np.flatnonzero((n1 >= MIN_SIDE) & (count - n1 >= MIN_SIDE))
    if not spread or not len(days):
        return None
    left, sums = n1[days].astype(float), total1[days].astype(float)
    rough = (whole * left - count * sums) ** 2 / (left * (count - left))
    best, numerator, denominator = None, 0, 1
    for day in days[rough >= rough.max() * (1 - 1e-9)]:
        a, part = int(n1[day]), int(total1[day])
        above, below = (whole * a - count * part) ** 2 * count, a * (count - a) * spread
        if above * denominator > numerator * below:
            best, numerator, denominator = int(day) + 1, above, below
    return best if numerator >= MIN_STRENGTH**2 * denominator else None


def movie_periods(days: pd.DataFrame) -> pd.DataFrame:
    """The periods between shifts of one movie, from its sums per day."""
    days = days.sort_values("rated_on", ignore_index=True)
    n, total, squares = (days[c].to_numpy(np.int64) for c in ("n", "total", "squares"))
    waiting, periods = [(0, len(days))], []
    while waiting:
        start, stop = waiting.pop()
        split = _best_split(n[start:stop], total[start:stop], squares[start:stop])
        if split is None:
            periods.append((start, stop))
        else:
            waiting += [(start + split, stop), (start, start + split)]
    ratings = np.array([n[a:b].sum() for a, b in periods])
    means = pd.Series([total[a:b].sum() for a, b in periods] / ratings)
    return pd.DataFrame({
        "movie_id": days["movie_id"].iat[0],
        "first_day": [days["rated_on"].iat[a] for a, _ in periods],
        "last_day": [days["rated_on"].iat[b - 1] for _, b in periods],
        "ratings": ratings,
        "mean_rating": means,
        "change": means.diff(),
    })


def movie_rating_shifts(clean: DataFrame) -> DataFrame:
    """The periods between the days on which a movie's mean rating shifted.

    A period is split at the day whose ratings before and after differ most for
    their spread and number, if by :data:`MIN_STRENGTH` standard errors or more
    and with :data:`MIN_SIDE` ratings on both sides; its parts are then examined
    in the same way. ``change`` is the step from the period before.
    """
    daily = clean.groupBy("movie_id", "rated_on").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares")
    )
    periods = daily.groupBy("movie_id").applyInPandas(lambda days: movie_periods(days), SHIFTS_SCHEMA)
    return periods.withColumn("change", F.nanvl("change", F.lit(None).cast("double")))
