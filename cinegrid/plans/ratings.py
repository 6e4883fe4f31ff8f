"""Jobs over the rating event feed and the movie catalog, and the queries
over the ``ratings`` and ``movies`` tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.operators import analytics as an
from cinegrid.operators import catalog as cat
from cinegrid.operators import events as ev
from cinegrid.operators import genres as gen
from cinegrid.operators import history
from cinegrid.operators import prediction as pr
from cinegrid.operators import rating_log as rl
from cinegrid.operators import recommend as rec
from cinegrid.operators import segments as seg
from cinegrid.operators import similarity as sim
from cinegrid.operators.sampling import stratified_sample
from cinegrid.operators.skew import dealt, grouping_tasks
from cinegrid.session import new_run_dir, read_table, work_root
from cinegrid.sources.storage import complete_partitions, stored

MERGED_EVENTS_SCHEMA = (
    "event_id bigint, user_id int, movie_id int, rating int, rated_on date, ingested_at timestamp, source string, bucket int"
)
CURRENT_SCHEMA = (
    "user_id int, movie_id int, rating int, rated_on date, event_id bigint, ingested_at timestamp, versions bigint"
)
HISTORY_SCHEMA = "user_id int, movie_id int, rated_on date, rating int, event_id bigint, ingested_at timestamp"


# ---------------------------------------------------------------- jobs


def run_ratings_quarantine(events: DataFrame, movies: DataFrame, out_dir: str) -> None:
    """Write de-duplicated events once, split into two tables by outcome:
    ``<out_dir>/outcome=clean`` (clean events) and
    ``<out_dir>/outcome=rejected`` (events with the reason they failed)."""
    checked = ev.with_status(ev.dedup_events(events), movies)
    outcome = F.when(F.col("status") == "clean", "clean").otherwise("rejected")
    checked.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)


def _by_bucket(rows: DataFrame) -> DataFrame:
    """Rows grouped by ``bucket`` for writing. Small buckets share a task and
    large ones are split over several, so tasks and files keep a moderate size."""
    return rows.hint("rebalance", "bucket")


class BucketedTable:
    """A persistent table split into ``buckets`` by a hash of ``user_id``; a
    merge reads and rewrites only the buckets its rows touch. Layout under
    ``path``:

    * ``current/version=<id>/bucket=<b>``: a bucket as rewritten by batch
      ``id``;
    * ``manifest/version=<id>``: for every bucket, the version that holds it
      after batch ``id`` (one small row per bucket).

    Batch ids must increase; a batch run again replaces its earlier attempt.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")

    def _manifest(self, before: int | None = None) -> dict[int, int]:
        versions = sorted(int(v) for v in complete_partitions(self.spark, f"{self.path}/manifest", "version"))
        versions = [v for v in versions if before is None or v < before]
        if not versions:
            return {}
        rows = self.spark.read.parquet(f"{self.path}/manifest/version={versions[-1]}").collect()
        return {r["bucket"]: r["source"] for r in rows}

    def _buckets_of(self, df: DataFrame) -> list[int]:
        # At most ``buckets`` small rows reach the driver.
        return [r["bucket"] for r in df.select("bucket").distinct().collect()]

    def _rewrite(self, delta: DataFrame, touched: list[int], batch_id: int, fold: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Fold ``delta`` into the rows of the ``touched`` buckets and record them as the batch's version."""
        manifest = self._manifest(before=batch_id)
        previous = [f"{self.path}/current/version={manifest[b]}/bucket={b}" for b in touched if b in manifest]
        if previous:
            delta = fold(self.spark.read.schema(self.schema).parquet(*previous), delta)
        _by_bucket(delta.withColumn("bucket", self._bucket())).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self.path}/current/version={batch_id}"
        )
        manifest.update({b: batch_id for b in touched})
        rows = sorted(manifest.items())
        self.spark.createDataFrame(rows, "bucket int, source int").write.mode("overwrite").parquet(
            f"{self.path}/manifest/version={batch_id}"
        )

    def _rows(self) -> DataFrame:
        manifest = self._manifest()
        if not manifest:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/current/version={v}/bucket={b}" for b, v in sorted(manifest.items())]
        return self.spark.read.schema(self.schema).parquet(*paths)


class CurrentRatingsTable(BucketedTable):
    """A persistent table of one current rating per (user, movie).

    Beside the buckets, ``events/batch=<id>/bucket=<b>`` holds the clean events
    each batch merged. All copies of an event are the same row, hence in one
    bucket. Merging a batch:

    1. drops events already merged by an earlier batch (anti-join on
       ``event_id`` against the touched buckets' ids), so a replayed batch
       or repeated events change nothing;
    2. saves the new events under the batch's own folder (a replay
       overwrites it with the same rows);
    3. folds the new events into the touched buckets' previous rows.

    Folding is associative and commutative, so batches of any size and order
    give the same table as one pass.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        super().__init__(spark, path, CURRENT_SCHEMA, buckets)

    def _merged_ids(self, batch_id: int, clean_batch: DataFrame) -> DataFrame | None:
        """Ids merged by earlier batches in the buckets ``clean_batch``
        touches (copies of an event share its user, so the raw batch names
        the same buckets as the de-duplicated one)."""
        batches = [int(b) for b in complete_partitions(self.spark, f"{self.path}/events", "batch")]
        paths = [f"{self.path}/events/batch={b}" for b in batches if b != batch_id]
        if not paths:
            return None
        touched = self._buckets_of(clean_batch.select(self._bucket().alias("bucket")))
        reader = self.spark.read.schema(MERGED_EVENTS_SCHEMA + ", batch int").option("basePath", f"{self.path}/events")
        return reader.parquet(*paths).where(F.col("bucket").isin(touched)).select("event_id")

    def merge(self, clean_batch: DataFrame, batch_id: int) -> None:
        new = ev.dedup_events(clean_batch).withColumn("bucket", self._bucket())
        merged = self._merged_ids(batch_id, clean_batch)
        if merged is not None:
            new = new.join(merged, "event_id", "left_anti")
        batch_path = f"{self.path}/events/batch={batch_id}"
        _by_bucket(new).write.mode("overwrite").partitionBy("bucket").parquet(batch_path)
        new = self.spark.read.schema(MERGED_EVENTS_SCHEMA).parquet(batch_path)
        touched = self._buckets_of(new)
        if touched:
            self._rewrite(ev.current_ratings(new.drop("bucket")), touched, batch_id, ev.merge_current)

    def read(self) -> DataFrame:
        return self._rows().select(*ev.CURRENT_COLUMNS)


class RatingHistoryTable(BucketedTable):
    """A persistent table of every rating a user ever gave a movie, one per day.

    The latest event of a day stands, which is the same however often and in
    whatever order events are merged. So no list of merged events is kept: a
    batch reads the buckets it touches and nothing else of the past.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        super().__init__(spark, path, HISTORY_SCHEMA, buckets)

    def merge(self, clean_batch: DataFrame, batch_id: int) -> None:
        batch_path = f"{self.path}/batches/batch={batch_id}"
        history.daily_ratings(clean_batch).withColumn("bucket", self._bucket()).write.mode("overwrite").parquet(batch_path)
        new = self.spark.read.schema(f"{self.schema}, bucket int").parquet(batch_path)
        touched = self._buckets_of(new)
        if touched:
            self._rewrite(new.drop("bucket"), touched, batch_id, lambda old, new: history.daily_ratings(old.unionByName(new)))

    def read(self) -> DataFrame:
        """The ratings with the day from which each was replaced."""
        return history.with_replacement(self._rows())


def run_ratings_with_titles(current: DataFrame, movies: DataFrame, path: str) -> None:
    """Current ratings joined with the clean catalog, partitioned by year of
    ``rated_on``; a rerun overwrites the whole table."""
    wide = current.join(cat.clean_catalog(movies), "movie_id").select(
        "user_id", "movie_id", "rating", "rated_on", "title", "release_year", "genres",
        F.year("rated_on").alias("rated_year"),
    )
    wide.write.mode("overwrite").partitionBy("rated_year").parquet(path)


def run_recommendation_quality(spark: SparkSession, current: DataFrame, path: str, k: int = 10) -> DataFrame:
    """Judge recommendations by each user's latest rating, which the model never sees.

    Writes one row per held-out rating to ``<path>/ratings`` and the number of
    users, the hit rate and that of a plain popularity list to ``<path>/summary``.
    """
    train, test = pr.holdout_split(current)
    train = stored(spark, train.select("user_id", "movie_id", "rating"), f"{path}/train")
    test = stored(spark, test.select("user_id", "movie_id"), f"{path}/test")
    if train.isEmpty():
        recommended = popular = spark.createDataFrame([], "user_id int, rank int, movie_id int, score double")
    else:
        recommended = rec.recommend_unseen(rec.fit_als(train), train, k, test)
        popular = rec.popular_unseen(train, test, k)
    judged = stored(spark, rec.recommendation_hits(test, recommended, popular), f"{path}/ratings")
    rates = [F.avg(F.col(hit).cast("int")).alias(rate) for hit, rate in (("hit", "hit_rate"), ("popular_hit", "popular_hit_rate"))]
    judged.agg(F.count("*").alias("users"), *rates).write.mode("errorifexists").parquet(f"{path}/summary")
    return judged


def run_audience_segments(spark: SparkSession, profile: DataFrame, path: str) -> DataFrame:
    """Group users by genre taste. Writes each user's segment to ``<path>/users``,
    and each segment's number of users and mean preference per genre to
    ``<path>/segments``."""
    profile = stored(spark, profile, f"{path}/profile")
    genres = seg.genre_names(profile)
    tastes = stored(spark, seg.user_tastes(profile, genres), f"{path}/tastes")
    grouped = stored(spark, seg.nearest_centre(tastes, seg.taste_centres(tastes)), f"{path}/grouped")
    segments = stored(spark, seg.describe_segments(grouped), f"{path}/means")
    named = F.arrays_zip(F.array(*map(F.lit, genres)).alias("genre"), F.col("mean_taste").alias("preference"))
    segments.select("segment", "users", F.inline(named)).toDF("segment", "users", "genre", "mean_preference").write.mode("errorifexists").parquet(f"{path}/segments")
    return stored(spark, seg.user_segments(grouped, segments), f"{path}/users")


# ---------------------------------------------------------------- queries


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def _tasks(spark: SparkSession, tables_dir: str) -> int | None:
    return grouping_tasks(_events(spark, tables_dir))


def _events_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events with the copies of each in one task, ready to be de-duplicated."""
    return dealt(_events(spark, tables_dir), _tasks(spark, tables_dir), "event_id")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.clean_events(_events_by_id(spark, tables_dir), _movies(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.current_ratings(_clean(spark, tables_dir))


def ratings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.dedup_events(_events_by_id(spark, tables_dir))


def ratings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "ratings_quarantine")
    run_ratings_quarantine(_events_by_id(spark, tables_dir), _movies(spark, tables_dir), f"{run}/events")
    return spark.read.parquet(f"{run}/events").select("event_id", "status")


def current_ratings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "current_ratings_upsert")
    table = CurrentRatingsTable(spark, f"{run}/current")
    table.merge(_clean(spark, tables_dir), 0)
    return table.read()


def rating_histogram_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.score_histogram(rl.user_rating_score(_clean(spark, tables_dir)))


def movie_catalog_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.clean_catalog(_movies(spark, tables_dir))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.duplicate_titles(cat.clean_catalog(_movies(spark, tables_dir)))


def ratings_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "ratings_with_titles")
    run_ratings_with_titles(_current(spark, tables_dir), _movies(spark, tables_dir), f"{run}/wide")
    return spark.read.parquet(f"{run}/wide").select(
        "user_id", "movie_id", "rating", "rated_on", "title", "release_year", "genres"
    )


def most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.most_active_users(_clean(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.movie_rating_stats(_current(spark, tables_dir), _movies(spark, tables_dir))


def top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_rated_movies(movie_rating_stats(spark, tables_dir))


def genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.genre_popularity(_current(spark, tables_dir), _movies(spark, tables_dir))


def release_year_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.release_year_distribution(_current(spark, tables_dir), _movies(spark, tables_dir))


def user_activity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.user_activity_distribution(_clean(spark, tables_dir))


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.monthly_rating_trend(_clean(spark, tables_dir), _tasks(spark, tables_dir))


def source_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.source_breakdown(_clean(spark, tables_dir))


def popular_movies_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.popular_movies_by_year(_current(spark, tables_dir), _movies(spark, tables_dir))


def user_rating_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.user_rating_span(_clean(spark, tables_dir), _tasks(spark, tables_dir))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.monthly_cohort_retention(_clean(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.late_arrival_report(ev.dedup_events(_events_by_id(spark, tables_dir)))


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Repeated events cannot change a distinct count, so they stay in.
    passing = ev.passing_events(_events(spark, tables_dir), _movies(spark, tables_dir))
    return an.approx_distinct_raters(passing.select("movie_id", "user_id"))


def approx_score_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_score_percentiles(_clean(spark, tables_dir))


def stratified_rating_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    # The sample reads its input in several passes (stratum sizes, bucket
    # counts, selection); they share one saved copy of the clean events.
    clean = _checkpointer(spark)(_clean(spark, tables_dir).select("event_id", "movie_id", "user_id", "rating"))
    return stratified_sample(clean, "movie_id", "event_id", fraction=0.01, seed=seed)


def _checkpointer(spark: SparkSession):
    work_root(spark)
    return lambda df: df.checkpoint(eager=True)


def rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out current ratings scored by a bias model fitted on the rest."""
    persist = _checkpointer(spark)
    train, test = pr.holdout_split(persist(_current(spark, tables_dir)))
    mu, users, movies = pr.fit_biases(train, persist)
    return pr.predict(test.select("user_id", "movie_id", "rating"), mu, users, movies)


def movie_pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of movie pairs with at least 50 common raters."""
    current = _current(spark, tables_dir).select("user_id", "movie_id", "rating")
    return sim.movie_pair_correlation(_checkpointer(spark)(current))


def movie_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` best unseen movies from an ALS model of current
    ratings, with the movie's clean title."""
    work_root(spark)
    current = _current(spark, tables_dir).select("user_id", "movie_id", "rating").checkpoint(eager=True)
    model = rec.fit_als(current)
    titles = cat.clean_catalog(_movies(spark, tables_dir)).select("movie_id", "title")
    return rec.recommend_unseen(model, current, k).join(titles, "movie_id", "left").select(
        "user_id", "rank", "movie_id", "title", "score"
    )


def movie_recommendations_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = stored(spark, _current(spark, tables_dir), f"{new_run_dir(spark, 'current_ratings')}/current")
    return run_recommendation_quality(spark, current, new_run_dir(spark, "movie_recommendations_quality"))


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen.user_genre_profile(_current(spark, tables_dir), _movies(spark, tables_dir))


def genre_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen.genre_demand_trend(_clean(spark, tables_dir), _movies(spark, tables_dir))


def genre_pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen.genre_pair_correlation(user_genre_profile(spark, tables_dir))


def user_rating_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.user_rating_streaks(_clean(spark, tables_dir), _tasks(spark, tables_dir))


def movie_mean_before_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The events are read for the sums and again for the join.
    clean = _clean(spark, tables_dir).select("event_id", "movie_id", "rating", "rated_on")
    return history.movie_mean_before_rating(stored(spark, clean, f"{new_run_dir(spark, 'clean_events')}/events"))


def movie_rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.movie_rating_shifts(_clean(spark, tables_dir))


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = RatingHistoryTable(spark, f"{new_run_dir(spark, 'rating_history')}/history")
    clean = _clean(spark, tables_dir)
    table.merge(clean, 0)
    return table.read()


def title_word_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    # One row per movie, read for the words and again for the mean of everything.
    totals = stored(spark, an.per_movie_totals(_current(spark, tables_dir)), f"{new_run_dir(spark, 'title_word_ratings')}/totals")
    return an.title_word_ratings(totals, cat.clean_catalog(_movies(spark, tables_dir)))


def audience_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_audience_segments(spark, user_genre_profile(spark, tables_dir), new_run_dir(spark, "audience_segments"))
