"""Analytics over clean rating events, current ratings and the catalog.

Per-movie and per-genre figures aggregate ratings first (partial
aggregates, so a movie with a tenth of all ratings costs one buffer per
task) and join the small per-movie results to the catalog afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegrid.operators.catalog import movie_genres
from cinegrid.operators.skew import dealt


def _mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def per_movie_totals(current: DataFrame) -> DataFrame:
    """``(movie_id, n, total)``: current ratings per movie and their sum."""
    return current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))


def movie_rating_stats(current: DataFrame, movies: DataFrame) -> DataFrame:
    stars = [F.count(F.when(F.col("rating") == k, True)).alias(f"stars_{k}") for k in range(1, 6)]
    per = current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        *stars,
    )
    titles = movies.select("movie_id", F.regexp_replace(F.col("title"), r"^\s+|\s+\z", "").alias("title"))
    return per.join(titles, "movie_id").select(
        "movie_id", "title", "ratings", "mean_rating", "stddev_rating", *[f"stars_{k}" for k in range(1, 6)]
    )


def top_rated_movies(stats: DataFrame, min_ratings: int = 50, top: int = 100) -> DataFrame:
    """The ``top`` best-rated movies with at least ``min_ratings`` ratings.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge, so
    no task sorts all movies.
    """
    order = [F.col("mean_rating").desc(), F.col("ratings").desc(), F.col("movie_id").asc()]
    best = stats.where(F.col("ratings") >= min_ratings).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "movie_id",
        "title",
        "ratings",
        "mean_rating",
    )


def genre_popularity(current: DataFrame, movies: DataFrame) -> DataFrame:
    genres = movie_genres(movies)
    totals = per_movie_totals(current)
    per = genres.join(totals, "movie_id", "left").groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
        F.sum("total").alias("_total"),
    )
    return per.select("genre", "movies", "ratings", _mean("_total", "ratings").alias("mean_rating"))


def release_year_distribution(current: DataFrame, movies: DataFrame) -> DataFrame:
    totals = per_movie_totals(current)
    per = movies.select("movie_id", "release_year").join(totals, "movie_id", "left").groupBy("release_year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
        F.sum("total").alias("_total"),
    )
    return per.select("release_year", "movies", "ratings", _mean("_total", "ratings").alias("mean_rating"))


def popular_movies_by_year(current: DataFrame, movies: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most-rated movies of each release year. The window
    partitions movies (not ratings) by year."""
    totals = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    dated = movies.where(F.col("release_year").isNotNull()).select("movie_id", "release_year")
    w = Window.partitionBy("release_year").orderBy(F.col("ratings").desc(), F.col("movie_id").asc())
    ranked = dated.join(totals, "movie_id").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("release_year", "rank", "movie_id", "ratings")


def most_active_users(clean: DataFrame, top: int = 20) -> DataFrame:
    per = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("movie_id").alias("movies")
    )
    total = clean.select(F.count(F.lit(1))).scalar()
    order = [F.col("events").desc(), F.col("user_id").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "events",
        "movies",
        (F.col("events") / total).alias("share"),
    )


def user_activity_distribution(clean: DataFrame) -> DataFrame:
    per = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings_per_user"))
    return per.groupBy("ratings_per_user").agg(F.count(F.lit(1)).alias("users"))


def monthly_rating_trend(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Ratings, users and movies of each month. ``tasks`` group the events, see
    :func:`~cinegrid.operators.skew.dealt`. A user counts with the first movie of a
    month, so that no event is copied for the distinct counts."""
    rated = clean.select(F.trunc("rated_on", "month").alias("month"), "user_id", "movie_id", "rating")
    pairs = dealt(rated, tasks, "month", "user_id").groupBy("month", "user_id", "movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    first = F.min("movie_id").over(Window.partitionBy("month", "user_id"))
    pairs = pairs.select("month", "movie_id", "n", "total", (F.col("movie_id") == first).cast("long").alias("users"))
    movies = pairs.groupBy("month", "movie_id").agg(*(F.sum(c).alias(c) for c in ("n", "total", "users")))
    return movies.groupBy("month").agg(
        F.sum("n").alias("ratings"),
        F.sum("users").alias("users"),
        F.count("*").alias("movies"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


def device(source: str = "source"):
    """Device name: trimmed and lower-cased; null or empty is 'unknown'."""
    d = F.lower(F.regexp_replace(F.col(source), r"^\s+|\s+\z", ""))
    return F.when(d.isNull() | (d == ""), F.lit("unknown")).otherwise(d)


def source_breakdown(clean: DataFrame) -> DataFrame:
    return clean.groupBy(device().alias("device")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.avg("rating").alias("mean_rating"),
    )


def user_rating_span(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """First and last day, days, ratings and movies of each user. ``tasks`` group
    the events, see :func:`~cinegrid.operators.skew.dealt`. A movie counts on the
    first day the user rated it, so that no event is copied for the distinct counts."""
    rated = dealt(clean.select("user_id", "movie_id", "rated_on"), tasks, "user_id", "movie_id")
    pairs = rated.groupBy("user_id", "movie_id", "rated_on").agg(F.count("*").alias("ratings"))
    first = F.min("rated_on").over(Window.partitionBy("user_id", "movie_id"))
    pairs = pairs.select("user_id", "rated_on", "ratings", (F.col("rated_on") == first).cast("long").alias("movies"))
    days = dealt(pairs, tasks, "user_id", "rated_on").groupBy("user_id", "rated_on").agg(F.sum("ratings").alias("ratings"), F.sum("movies").alias("movies"))
    return dealt(days, tasks, "user_id").groupBy("user_id").agg(
        F.min("rated_on").alias("first_rated_on"),
        F.max("rated_on").alias("last_rated_on"),
        F.count("*").alias("active_days"),
        F.sum("ratings").alias("ratings"),
        F.sum("movies").alias("movies"),
    )


def _month_number(d):
    return F.year(d) * 12 + F.month(d)


def monthly_cohort_retention(clean: DataFrame) -> DataFrame:
    active = clean.select("user_id", F.trunc("rated_on", "month").alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    offset = (_month_number(F.col("month")) - _month_number(F.col("cohort"))).cast("int")
    return active.join(cohorts, "user_id").groupBy("cohort", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("users")
    )


# Lateness buckets: name and exclusive upper bound of the lag in days.
LATENESS_BUCKETS = [("early", 0), ("same_day", 1), ("week", 7), ("month", 30)]


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Events by lag between ``ingested_at`` and 00:00 UTC of ``rated_on``."""
    day_us = 86_400_000_000
    lag = F.unix_micros("ingested_at") - F.unix_date("rated_on").cast("bigint") * F.lit(day_us)
    bucket = F.lit("later")
    for name, bound in reversed(LATENESS_BUCKETS):
        bucket = F.when(lag < F.lit(bound * day_us), F.lit(name)).otherwise(bucket)
    per = events.where(F.col("rated_on").isNotNull()).groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("events"), F.max(lag).alias("_max")
    )
    return per.select("bucket", "events", F.expr("_max div 3600000000").cast("bigint").alias("max_lag_hours"))


def approx_distinct_raters(clean: DataFrame, rsd: float = 0.02, exact_below: int = 200) -> DataFrame:
    """Distinct raters per movie: a HyperLogLog++ estimate (relative standard
    deviation ``rsd``), replaced by the exact count for movies whose estimate
    is under ``exact_below``, so small counts are always exact. The exact
    pass reads only those small movies' rows."""
    est = clean.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select("movie_id")
    exact = (
        clean.select("movie_id", "user_id")
        .join(small, "movie_id", "left_semi")
        .distinct()
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, "movie_id", "left").select(
        "movie_id", F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias("raters")
    )


PERCENTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_score_percentiles(clean: DataFrame, percentiles: list[float] = PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Percentiles of users' mean ratings by Spark's quantile sketch; the
    rank error is at most ``1/accuracy`` of the number of users."""
    means = clean.groupBy("user_id").agg((F.sum("rating") / F.count(F.lit(1))).alias("mean"))
    qs = means.agg(F.percentile_approx("mean", percentiles, accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    return qs.select(F.posexplode("q").alias("k", "value")).select(
        F.element_at(ps, F.col("k") + 1).alias("percentile"), "value"
    )


def title_word_ratings(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """How much and how well the movies with each title word are rated.

    ``totals`` comes from :func:`per_movie_totals`, ``catalog`` has clean titles.
    Words are runs of letters, marks and digits in lower case; ``difference``
    compares a word's mean with that of all ratings.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))
    titles = catalog.select("movie_id", F.explode(words).alias("word"))
    per = titles.join(totals, "movie_id", "left").groupBy("word").agg(
        F.count(F.lit(1)).alias("movies"), F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"), F.sum("total").alias("total")
    )
    everything = totals.agg((F.sum("total") / F.sum("n")).alias("overall"))
    mean = _mean("total", "ratings")
    # One row is joined to all.
    return per.crossJoin(F.broadcast(everything)).select(
        "word", "movies", "ratings", mean.alias("mean_rating"), (mean - F.col("overall")).alias("difference")
    )
