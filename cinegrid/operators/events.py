"""Rating events: de-duplication, quarantine and current ratings.

The event feed ``ratings`` delivers some events more than once (a redelivered
event repeats the whole row under the same ``event_id``), carries nulls and
out-of-range values, and re-rates earlier (user, movie) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["event_id", "user_id", "movie_id", "rating", "rated_on", "ingested_at", "source"]

# Checks in the order they are applied; an event gets the first that fails.
REJECT_REASONS = ["null_user", "null_rating", "rating_out_of_range", "null_date", "unknown_movie"]


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``. Copies are identical, so any copy will do;
    the aggregate is partial per task before the shuffle."""
    return events.dropDuplicates(["event_id"]).select(*EVENT_COLUMNS)


def with_status(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``status``: the first failing check, or ``'clean'``.

    The catalog side is one row per movie; the planner broadcasts it only
    when its measured size is under the broadcast threshold.
    """
    catalog = movies.select(F.col("movie_id").alias("_known")).distinct()
    joined = events.join(catalog, events["movie_id"] == catalog["_known"], "left")
    status = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~F.col("rating").between(1, 5), F.lit("rating_out_of_range"))
        .when(F.col("rated_on").isNull(), F.lit("null_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_movie"))
        .otherwise(F.lit("clean"))
    )
    return joined.select(*[events[c] for c in events.columns], status.alias("status"))


def passing_events(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Events that pass every check of :func:`with_status`, repeats included."""
    whole = events.where("user_id is not null and rating between 1 and 5 and rated_on is not null")
    return whole.join(movies.select("movie_id"), "movie_id", "left_semi").select(*EVENT_COLUMNS)


def clean_events(events: DataFrame, movies: DataFrame) -> DataFrame:
    """De-duplicated events that pass every check. Copies of an event are
    identical, so the checks come first and reach the table scan."""
    return dedup_events(passing_events(events, movies))


# The winning event of a (user, movie) pair: latest rated_on, then latest
# ingested_at, then greatest event_id.
def _winner_order() -> F.Column:
    return F.struct("rated_on", "ingested_at", "event_id")


def current_ratings(clean: DataFrame) -> DataFrame:
    """One row per (user, movie): the winning event's rating, rated_on and
    event_id, its ingested_at, and ``versions`` = clean events for the pair."""
    win = F.max_by(F.struct("rating", "rated_on", "event_id", "ingested_at"), _winner_order())
    return clean.groupBy("user_id", "movie_id").agg(win.alias("_w"), F.count(F.lit(1)).alias("versions")).select(
        "user_id",
        "movie_id",
        F.col("_w.rating").alias("rating"),
        F.col("_w.rated_on").alias("rated_on"),
        F.col("_w.event_id").alias("event_id"),
        F.col("_w.ingested_at").alias("ingested_at"),
        "versions",
    )


def merge_current(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two current-rating tables over disjoint event sets: the later
    winner wins and versions add up. Associative and commutative, so batches
    merge in any grouping and order."""
    both = previous.unionByName(delta)
    win = F.max_by(F.struct("rating", "rated_on", "event_id", "ingested_at"), _winner_order())
    return both.groupBy("user_id", "movie_id").agg(win.alias("_w"), F.sum("versions").alias("versions")).select(
        "user_id",
        "movie_id",
        F.col("_w.rating").alias("rating"),
        F.col("_w.rated_on").alias("rated_on"),
        F.col("_w.event_id").alias("event_id"),
        F.col("_w.ingested_at").alias("ingested_at"),
        F.col("versions").cast("bigint").alias("versions"),
    )


CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_on", "event_id", "versions"]
