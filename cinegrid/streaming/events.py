"""Streaming jobs over the rating event feed.

The feed is read with a fixed schema from a folder of Parquet files as they
arrive; the movie catalog is a fixed table joined to every micro-batch.
Each job keeps a checkpoint (offsets, and state for the stateful ones), so a
stopped job restarts where it left off. Redelivered events count once: either
in Spark's de-duplication state or by an anti-join against the ids already
merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.operators import events as ev
from cinegrid.operators.rating_log import truncated_score
from cinegrid.plans.ratings import CurrentRatingsTable
from cinegrid.session import new_run_dir, read_table
from cinegrid.streaming.tables import committed_batches, latest_per_key, read_batches, table_files, write_batch

EVENT_SCHEMA = (
    "event_id bigint, user_id int, movie_id int, rating int, rated_on date, ingested_at timestamp, source string"
)


def event_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating events from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.format("parquet").schema(EVENT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def clean_stream(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Events passing every quarantine check (copies not yet removed)."""
    return ev.with_status(events, movies).where(F.col("status") == "clean").select(*ev.EVENT_COLUMNS)


def run_until_caught_up(writer, checkpoint: str, available_now: bool = True):
    """Start a query and, with ``available_now``, wait until it has processed
    everything present when it started. Returns the query."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ---------------------------------------------------------------- user scores


def _user_totals(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Running ``(user_id, ratings, total)`` over distinct clean events. The
    de-duplication state keeps every event id seen, on disk in sessions of
    :func:`cinegrid.session.build_session`."""
    unique = clean_stream(events, movies).dropDuplicates(["event_id"])
    return unique.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total"))


def _score(ratings: str = "ratings", total: str = "total"):
    return truncated_score(F.col(total), F.col(ratings))


def run_streaming_user_scores(spark: SparkSession, events: DataFrame, movies: DataFrame, results_path: str, checkpoint: str, available_now: bool = True):
    """Keep ``(user_id, ratings, score)`` current. Each batch appends the
    changed users to a batch-keyed changelog; :func:`read_user_scores`
    takes each user's latest row."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("user_id", "ratings", "total"), results_path, batch_id)

    writer = _user_totals(events, movies).writeStream.outputMode("update").foreachBatch(sink)
    return run_until_caught_up(writer, checkpoint, available_now)


def read_user_scores(spark: SparkSession, results_path: str) -> DataFrame:
    changes = read_batches(spark, results_path, schema="user_id int, ratings bigint, total bigint, batch_id int")
    latest = latest_per_key(changes, ["user_id"], ["ratings", "total"])
    return latest.select("user_id", "ratings", _score().alias("score"))


# ---------------------------------------------------------------- histogram


#: Users are kept in this many groups, each one row of streaming state. A
#: checkpoint is bound to the number.
USER_GROUPS = 1024


def _score_moves(key, batches, state):
    """Fold a group's new events into its users' running ``(ratings, total)``
    kept in streaming state, and emit the old and new score of each user who has
    events (the old one null for a new user). Scores are ``(total / ratings) * 10``
    truncated, in double precision, as in the batch job."""
    import numpy as np
    import pandas as pd

    users, ratings, total = (np.frombuffer(column, np.int64) for column in (state.get if state.exists else (b"", b"", b"")))
    before = pd.DataFrame({"ratings": ratings, "total": total}, index=users)
    added = [events.groupby("user_id")["rating"].agg(ratings="size", total="sum") for events in batches]
    after = pd.concat([before, *added]).groupby(level=0).sum()
    state.update(tuple(column.to_numpy(np.int64).tobytes() for column in (after.index, after["ratings"], after["total"])))
    moved = pd.concat(added).index.unique()
    old, new = ((totals["total"] / totals["ratings"] * 10) // 1 for totals in (before.reindex(moved), after.loc[moved]))
    yield pd.DataFrame({"old_score": old.astype("Int32"), "new_score": new.astype("Int32")})


def run_streaming_rating_histogram(spark: SparkSession, events: DataFrame, movies: DataFrame, state_path: str, checkpoint: str, available_now: bool = True):
    """Keep the users-per-score histogram current.

    Each user's running ``(ratings, total)`` lives in Spark's keyed streaming
    state (``applyInPandasWithState``), where a row holds a group of users: calling
    Python once a user would take most of the time. It emits, per micro-batch, only
    the users whose events arrived, with their old and new score. The sink
    moves each such user out of the old bucket and into the new one and
    saves the (small) histogram as the batch's version, so a batch's work is
    proportional to its own events, never to the stream's history.
    """
    hist_path = f"{state_path}/histogram"
    unique = clean_stream(events, movies).dropDuplicates(["event_id"]).select("user_id", "rating")
    grouped = unique.withColumn("users", F.pmod(F.hash("user_id"), F.lit(USER_GROUPS)))
    moves = grouped.groupBy("users").applyInPandasWithState(
        _score_moves,
        outputStructType="old_score int, new_score int",
        stateStructType="users binary, ratings binary, total binary",
        outputMode="update",
        timeoutConf="NoTimeout",
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Both buckets come from one pass: reading the batch twice would compute it twice.
        buckets = F.create_map(F.lit(1), "new_score", F.lit(-1), "old_score")
        delta = batch.select(F.explode(buckets).alias("d", "score")).where(F.col("score").isNotNull()).select("score", "d")
        older = [b for b in committed_batches(spark, hist_path) if b < batch_id]
        if older:
            last = spark.read.parquet(f"{hist_path}/batch_id={older[-1]}").select("score", F.col("users").alias("d"))
            delta = delta.unionByName(last)
        hist = delta.groupBy("score").agg(F.sum("d").cast("bigint").alias("users")).where(F.col("users") > 0)
        write_batch(hist, hist_path, batch_id)

    writer = moves.writeStream.outputMode("update").foreachBatch(sink)
    return run_until_caught_up(writer, checkpoint, available_now)


def read_histogram(spark: SparkSession, state_path: str) -> DataFrame:
    hist_path = f"{state_path}/histogram"
    batches = committed_batches(spark, hist_path)
    if not batches:
        return spark.createDataFrame([], "rating double, users bigint")
    hist = spark.read.parquet(f"{hist_path}/batch_id={batches[-1]}")
    return hist.select((F.col("score") / F.lit(10)).alias("rating"), "users")


# ---------------------------------------------------------------- current ratings


def run_streaming_current_ratings(spark: SparkSession, events: DataFrame, movies: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Upsert every batch of clean events into a persistent current-rating
    table; merging drops events already merged, so replays change nothing."""
    table = CurrentRatingsTable(spark, table_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    writer = clean_stream(events, movies).writeStream.foreachBatch(sink)
    return run_until_caught_up(writer, checkpoint, available_now)


# ---------------------------------------------------------------- daily counts


DAY_US = 86_400_000_000


def run_streaming_daily_movie_ratings(
    spark: SparkSession,
    events: DataFrame,
    movies: DataFrame,
    state_path: str,
    checkpoint: str,
    lateness_days: int = 3,
    disorder_hours: int = 24,
    available_now: bool = True,
):
    """Count on-time ratings per (movie, rated_on day); set late ones aside.

    An event is on time when ``ingested_at`` is before 00:00 UTC of
    ``rated_on + lateness_days``. The stream's frontier is the largest
    ``ingested_at`` seen; events may arrive out of ``ingested_at`` order by
    up to ``disorder_hours``, so a day closes once the frontier less that
    allowance has passed its deadline. Per batch: late events are counted per
    day into ``late/``; on-time counts are added to the open days; a closed day
    is appended to ``final/``. An on-time event that arrives after its day has
    closed is appended there too, as a further count, so that the sums do not
    depend on the order of arrival. Each event id
    counts once (de-duplication state), and every batch's output is keyed by
    its batch id, so a replayed batch after a restart overwrites itself.
    """
    open_path, final_path, late_path = f"{state_path}/open", f"{state_path}/final", f"{state_path}/late"
    progress_path = f"{state_path}/progress"
    deadline_us = (F.unix_date("rated_on").cast("bigint") + F.lit(lateness_days)) * F.lit(DAY_US)
    allowance_us = disorder_hours * 3_600_000_000
    unique = clean_stream(events, movies).dropDuplicates(["event_id"])

    def closed_by(frontier_us: int | None):
        if frontier_us is None:
            return F.lit(False)
        return F.lit(frontier_us - allowance_us).cast("bigint") >= deadline_us

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = [b for b in committed_batches(spark, progress_path) if b < batch_id]
        previous = spark.read.parquet(f"{progress_path}/batch_id={earlier[-1]}").first()["frontier_us"] if earlier else None
        on_time = F.unix_micros("ingested_at") < deadline_us
        tagged = batch.withColumn("_on_time", on_time).persist()
        late = tagged.where(~F.col("_on_time")).groupBy("rated_on").agg(F.count(F.lit(1)).alias("late_events"))
        write_batch(late, late_path, batch_id)
        frontier = tagged.agg(F.unix_micros(F.max("ingested_at")).alias("frontier_us")).first()["frontier_us"]
        frontier = max(x for x in (frontier, previous, -(2**62)) if x is not None)
        write_batch(spark.createDataFrame([(frontier,)], "frontier_us bigint"), progress_path, batch_id)
        counts = tagged.where("_on_time").groupBy("movie_id", "rated_on").agg(
            F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total")
        )
        older = [b for b in committed_batches(spark, open_path) if b < batch_id]
        if older:
            counts = counts.unionByName(spark.read.parquet(f"{open_path}/batch_id={older[-1]}").drop("batch_id"))
        merged = counts.groupBy("movie_id", "rated_on").agg(
            F.sum("ratings").cast("bigint").alias("ratings"), F.sum("total").cast("bigint").alias("total")
        )
        closed = closed_by(frontier)
        write_batch(merged.where(closed), final_path, batch_id)
        write_batch(merged.where(~closed), open_path, batch_id)
        tagged.unpersist()

    writer = unique.writeStream.foreachBatch(sink)
    return run_until_caught_up(writer, checkpoint, available_now)


def read_daily_movie_ratings(spark: SparkSession, state_path: str) -> DataFrame:
    """Final days plus the days still open at the end of the stream, summed per
    movie and day."""
    schema = "movie_id int, rated_on date, ratings bigint, total bigint, batch_id int"
    final = read_batches(spark, f"{state_path}/final", schema=schema).select("movie_id", "rated_on", "ratings", "total")
    opened = [b for b in committed_batches(spark, f"{state_path}/open")]
    rows = final
    if opened:
        rows = rows.unionByName(
            spark.read.parquet(f"{state_path}/open/batch_id={opened[-1]}").select("movie_id", "rated_on", "ratings", "total")
        )
    rows = rows.groupBy("movie_id", "rated_on").agg(F.sum("ratings").alias("ratings"), F.sum("total").alias("total"))
    return rows.select("movie_id", "rated_on", "ratings", (F.col("total") / F.col("ratings")).alias("mean_rating"))


def read_late_events(spark: SparkSession, state_path: str) -> DataFrame:
    late = read_batches(spark, f"{state_path}/late", schema="rated_on date, late_events bigint, batch_id int")
    return late.groupBy("rated_on").agg(F.sum("late_events").alias("late_events"))


# ---------------------------------------------------------------- queries


def _feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return event_stream(spark, *table_files(spark, tables_dir, "ratings")), read_table(spark, tables_dir, "movies")


def streaming_user_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_user_scores")
    events, movies = _feed(spark, tables_dir)
    run_streaming_user_scores(spark, events, movies, f"{run}/scores", f"{run}/checkpoint")
    return read_user_scores(spark, f"{run}/scores")


def streaming_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_rating_histogram")
    events, movies = _feed(spark, tables_dir)
    run_streaming_rating_histogram(spark, events, movies, f"{run}/state", f"{run}/checkpoint")
    return read_histogram(spark, f"{run}/state")


def streaming_current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_current_ratings")
    events, movies = _feed(spark, tables_dir)
    run_streaming_current_ratings(spark, events, movies, f"{run}/current", f"{run}/checkpoint")
    return CurrentRatingsTable(spark, f"{run}/current").read()


def streaming_daily_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_daily_movie_ratings")
    events, movies = _feed(spark, tables_dir)
    run_streaming_daily_movie_ratings(spark, events, movies, f"{run}/state", f"{run}/checkpoint")
    return read_daily_movie_ratings(spark, f"{run}/state")
