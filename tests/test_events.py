import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from cinegrid.operators import analytics as an
from cinegrid.operators import events as ev
from cinegrid.operators import history
from cinegrid.operators.sampling import stratified_sample
from cinegrid.operators.skew import grouping_tasks
from cinegrid.plans import ratings as jobs
from cinegrid.streaming import events as streams

SCHEMA = "event_id bigint, user_id int, movie_id int, rating int, rated_on date, ingested_at timestamp, source string"
D = dt.date(2020, 1, 10)
T = dt.datetime(2020, 1, 10, 12, 0, 0)


def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def movies(spark, ids=(1, 2, 3)):
    return spark.createDataFrame([(i, f"Movie {i}", 2000, ["Drama"]) for i in ids], "movie_id int, title string, release_year int, genres array<string>")


def test_quarantine_reasons_in_order(spark):
    rows = [
        (1, None, 1, None, None, T, "web"),
        (2, 5, 1, None, None, T, "web"),
        (3, 5, 1, 6, None, T, "web"),
        (4, 5, 1, 3, None, T, "web"),
        (5, 5, 9, 3, D, T, "web"),
        (6, 5, 1, 3, D, T, None),
        (6, 5, 1, 3, D, T, None),
    ]
    got = dict(ev.with_status(ev.dedup_events(events(spark, rows)), movies(spark)).select("event_id", "status").collect())
    assert got == {1: "null_user", 2: "null_rating", 3: "rating_out_of_range", 4: "null_date", 5: "unknown_movie", 6: "clean"}


def test_latest_rating_wins_even_when_it_arrives_first(spark):
    rows = [
        (10, 1, 1, 2, D, T, "web"),
        (11, 1, 1, 5, D - dt.timedelta(days=30), T + dt.timedelta(days=60), "tv"),
        (12, 1, 1, 4, D, T + dt.timedelta(hours=1), "tv"),
        (12, 1, 1, 4, D, T + dt.timedelta(hours=1), "tv"),
    ]
    cur = ev.current_ratings(ev.clean_events(events(spark, rows), movies(spark))).first()
    assert (cur.rating, cur.event_id, cur.versions) == (4, 12, 3)


def random_events(seed, n=300):
    rnd = random.Random(seed)
    out = []
    for e in range(n):
        row = (e, rnd.randrange(8), rnd.randrange(1, 4), rnd.randrange(1, 6), D + dt.timedelta(days=rnd.randrange(5)), T + dt.timedelta(minutes=rnd.randrange(10000)), "web")
        out.append(row)
        if rnd.random() < 0.1:
            out.append(row)
    return out


def current_map(df):
    return {(r.user_id, r.movie_id): (r.rating, r.rated_on, r.event_id, r.versions) for r in df.collect()}


def test_merging_batches_in_any_order_equals_one_pass(spark, tmp_dir):
    rows = random_events(1)
    clean = ev.clean_events(events(spark, rows), movies(spark))
    expected = current_map(ev.current_ratings(clean))
    shuffled = rows[:]
    random.Random(2).shuffle(shuffled)
    table = jobs.CurrentRatingsTable(spark, f"{tmp_dir}/current")
    for batch_id, start in enumerate(range(0, len(shuffled), 70)):
        table.merge(events(spark, shuffled[start : start + 70]), batch_id)
    assert current_map(table.read()) == expected
    # A batch merged again, under its own id or a new one, changes nothing.
    table.merge(events(spark, shuffled[:70]), 99)
    assert current_map(table.read()) == expected


def test_merge_rewrites_only_touched_buckets_and_replays_cleanly(spark, tmp_dir):
    rows = random_events(7)
    table = jobs.CurrentRatingsTable(spark, f"{tmp_dir}/current", buckets=4)
    table.merge(events(spark, rows[:200]), 0)
    before = table._manifest()
    # a later batch from one user only touches that user's bucket
    one_user = [r for r in rows[200:] if r[1] == rows[200][1]]
    table.merge(events(spark, one_user), 1)
    after = table._manifest()
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(changed) == 1 and after[changed.pop()] == 1
    # the same batch run again after a failure, then a batch of old events
    table.merge(events(spark, one_user), 1)
    table.merge(events(spark, rows[:50]), 2)
    assert table._manifest() == after
    clean = ev.clean_events(events(spark, rows[:200] + one_user), movies(spark))
    assert current_map(table.read()) == current_map(ev.current_ratings(clean))


ARROW_SCHEMA = pa.schema(
    [
        ("event_id", pa.int64()),
        ("user_id", pa.int32()),
        ("movie_id", pa.int32()),
        ("rating", pa.int32()),
        ("rated_on", pa.date32()),
        ("ingested_at", pa.timestamp("us", tz="UTC")),
        ("source", pa.string()),
    ]
)


def write_event_files(spark, rows, folder, parts, prefix="part"):
    """Write ``rows`` as ``parts`` Parquet files directly inside ``folder``."""
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + parts - 1) // parts
    names = [f.name for f in ARROW_SCHEMA]
    for k in range(parts):
        chunk = rows[k * size : (k + 1) * size]
        cols = list(zip(*chunk)) if chunk else [[] for _ in names]
        table = pa.table({n: list(c) for n, c in zip(names, cols)}, schema=ARROW_SCHEMA)
        pq.write_table(table, os.path.join(folder, f"{prefix}{k}.parquet"))


def test_streaming_scores_survive_a_restart(spark, tmp_dir):
    rows = random_events(3)
    src = f"{tmp_dir}/src"
    write_event_files(spark, rows[:150], src, 2, "a")
    cat_df = movies(spark)

    def run():
        stream = streams.event_stream(spark, src, "*.parquet", max_files_per_trigger=1)
        streams.run_streaming_user_scores(spark, stream, cat_df, f"{tmp_dir}/scores", f"{tmp_dir}/ckpt")

    run()
    write_event_files(spark, rows[150:] + rows[:20], src, 2, "b")
    run()
    got = {r.user_id: (r.ratings, r.score) for r in streams.read_user_scores(spark, f"{tmp_dir}/scores").collect()}
    clean = ev.clean_events(events(spark, rows), cat_df)
    per = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).collect()
    assert got == {r.user_id: (r.n, int(r.s / r.n * 10)) for r in per}


def test_streaming_histogram_moves_users_between_buckets(spark, tmp_dir):
    rows = random_events(4)
    src = f"{tmp_dir}/src"
    write_event_files(spark, rows, src, 3)
    stream = streams.event_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    streams.run_streaming_rating_histogram(spark, stream, movies(spark), f"{tmp_dir}/state", f"{tmp_dir}/ckpt")
    got = sorted(streams.read_histogram(spark, f"{tmp_dir}/state").collect())
    from cinegrid.operators import rating_log as rl

    want = sorted(rl.score_histogram(rl.user_rating_score(ev.clean_events(events(spark, rows), movies(spark)))).collect())
    assert got == want


def test_streaming_histogram_resumes_from_its_state(spark, tmp_dir):
    from cinegrid.operators import rating_log as rl

    rows = random_events(6)
    src = f"{tmp_dir}/src"
    write_event_files(spark, rows[:170], src, 2, "a")

    def run():
        stream = streams.event_stream(spark, src, "*.parquet", max_files_per_trigger=1)
        streams.run_streaming_rating_histogram(spark, stream, movies(spark), f"{tmp_dir}/state", f"{tmp_dir}/ckpt")

    run()
    # the second delivery repeats thirty events already counted
    write_event_files(spark, rows[170:] + rows[:30], src, 2, "b")
    run()
    got = sorted(streams.read_histogram(spark, f"{tmp_dir}/state").collect())
    want = sorted(rl.score_histogram(rl.user_rating_score(ev.clean_events(events(spark, rows), movies(spark)))).collect())
    assert got == want


def test_daily_counts_split_late_events(spark, tmp_dir):
    rows = [
        (1, 1, 1, 4, D, dt.datetime(2020, 1, 12, 23, 59), "web"),
        (2, 2, 1, 2, D, dt.datetime(2020, 1, 13, 0, 0), "web"),
        (3, 3, 1, 5, D, dt.datetime(2020, 1, 9, 23, 0), "web"),
        (4, 1, 2, 3, D + dt.timedelta(days=9), dt.datetime(2020, 1, 20), "web"),
    ]
    src = f"{tmp_dir}/src"
    write_event_files(spark, rows, src, 2)
    stream = streams.event_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    streams.run_streaming_daily_movie_ratings(spark, stream, movies(spark), f"{tmp_dir}/state", f"{tmp_dir}/ckpt")
    got = {(r.movie_id, r.rated_on): (r.ratings, r.mean_rating) for r in streams.read_daily_movie_ratings(spark, f"{tmp_dir}/state").collect()}
    assert got == {(1, D): (2, 4.5), (2, D + dt.timedelta(days=9)): (1, 3.0)}
    assert dict(streams.read_late_events(spark, f"{tmp_dir}/state").collect()) == {D: 1}


def test_on_time_event_after_its_day_closed_still_counts(spark, tmp_dir):
    later = D + dt.timedelta(days=30)
    src = f"{tmp_dir}/src"

    def deliver(rows, name):
        write_event_files(spark, rows, src, 1, name)
        stream = streams.event_stream(spark, src, "*.parquet")
        streams.run_streaming_daily_movie_ratings(spark, stream, movies(spark), f"{tmp_dir}/state", f"{tmp_dir}/ckpt")

    deliver([(1, 1, 1, 4, D, T, "web"), (2, 1, 2, 3, later, dt.datetime(2020, 2, 9), "web")], "a")
    deliver([(3, 2, 1, 2, D, T + dt.timedelta(hours=1), "web")], "b")
    got = {(r.movie_id, r.rated_on): (r.ratings, r.mean_rating) for r in streams.read_daily_movie_ratings(spark, f"{tmp_dir}/state").collect()}
    assert got == {(1, D): (2, 3.0), (2, later): (1, 3.0)}
    assert streams.read_late_events(spark, f"{tmp_dir}/state").count() == 0


def test_streams_read_tables_stored_as_folders(spark, tmp_dir):
    rows = random_events(8)
    write_event_files(spark, rows, f"{tmp_dir}/ratings.parquet", 3, "part-")
    movies(spark).write.parquet(f"{tmp_dir}/movies.parquet")
    clean = ev.clean_events(events(spark, rows), movies(spark))
    assert clean.count() > 0
    assert current_map(streams.streaming_current_ratings(spark, tmp_dir)) == current_map(ev.current_ratings(clean))
    assert {r.user_id for r in streams.streaming_user_scores(spark, tmp_dir).collect()} == {r.user_id for r in clean.select("user_id").collect()}
    assert sum(r.users for r in streams.streaming_rating_histogram(spark, tmp_dir).collect()) == clean.select("user_id").distinct().count()
    assert streams.streaming_daily_movie_ratings(spark, tmp_dir).count() > 0


def test_stratified_sample_sizes_and_repeatability(spark):
    df = spark.createDataFrame([(i, i % 7 if i % 3 else 0) for i in range(5000)], "event_id bigint, movie_id int")
    sample = stratified_sample(df, "movie_id", "event_id", fraction=0.01, seed=5, rows_per_bucket=64)
    counts = dict(sample.groupBy("movie_id").count().collect())
    sizes = dict(df.groupBy("movie_id").count().collect())
    assert counts == {m: -(-n // 100) for m, n in sizes.items()}
    again = stratified_sample(df, "movie_id", "event_id", fraction=0.01, seed=5, rows_per_bucket=64)
    assert sorted(r.event_id for r in sample.collect()) == sorted(r.event_id for r in again.collect())
    other = stratified_sample(df, "movie_id", "event_id", fraction=0.01, seed=6, rows_per_bucket=64)
    assert sorted(r.event_id for r in sample.collect()) != sorted(r.event_id for r in other.collect())


def test_approximate_raters_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = dict(jobs.approx_distinct_raters(spark, tables).collect())
    clean = jobs._clean(spark, tables)
    exact = dict(clean.groupBy("movie_id").agg(F.countDistinct("user_id")).collect())
    errors = [abs(approx[m] - n) / n for m, n in exact.items()]
    assert set(approx) == set(exact)
    assert all(approx[m] == n for m, n in exact.items() if n < 100)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_percentiles_are_ranked_within_one_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = dict(jobs.approx_score_percentiles(spark, tables).collect())
    clean = jobs._clean(spark, tables)
    means = sorted(r.m for r in clean.groupBy("user_id").agg((F.sum("rating") / F.count(F.lit(1))).alias("m")).collect())
    n = len(means)
    for p, v in got.items():
        ranks = [i for i, m in enumerate(means) if m == v]
        assert ranks and min(abs(r + 1 - p * n) for r in ranks) <= 0.01 * n + 1


def test_prediction_beats_movie_means(spark, data_root):
    from cinegrid.operators import prediction as pr

    tables = os.path.join(data_root, "sf0.01")
    got = jobs.rating_prediction(spark, tables)
    train, test = pr.holdout_split(jobs._current(spark, tables))
    ours = pr.rmse(got, "predicted").first()[0]
    base = pr.rmse(pr.movie_mean_baseline(train, test), "baseline").first()[0]
    assert ours <= 0.95 * base
    assert got.where((F.col("predicted") < 1) | (F.col("predicted") > 5)).count() == 0


def test_lateness_buckets(spark):
    rows = [
        (1, 1, 1, 3, D, dt.datetime(2020, 1, 9, 22, 30), "web"),
        (2, 1, 1, 3, D, dt.datetime(2020, 1, 10, 23, 59), "web"),
        (3, 1, 1, 3, D, dt.datetime(2020, 1, 16, 1, 0), "web"),
        (4, 1, 1, 3, D, dt.datetime(2020, 2, 20), "web"),
    ]
    got = {r.bucket: (r.events, r.max_lag_hours) for r in an.late_arrival_report(events(spark, rows)).collect()}
    assert got == {"early": (1, -1), "same_day": (1, 23), "week": (1, 145), "later": (1, 984)}


def test_rating_history_merges_in_any_order(spark, tmp_dir):
    rows = random_events(11)
    best = {}
    for e, user, movie, rating, day, ingested, _ in rows:
        best[user, movie, day] = max(best.get((user, movie, day), (dt.datetime.min, 0, 0)), (ingested, e, rating))
    want = {(*key, rating, e, min((d for u, m, d in best if (u, m) == key[:2] and d > key[2]), default=None)) for key, (_, e, rating) in best.items()}
    random.Random(3).shuffle(rows)
    table = jobs.RatingHistoryTable(spark, f"{tmp_dir}/history", buckets=4)
    assert table.read().count() == 0
    for batch_id, start in enumerate(range(0, len(rows), 120)):
        table.merge(events(spark, rows[start : start + 120]), batch_id)
    table.merge(events(spark, rows[:50]), 9)
    assert {tuple(r) for r in table.read().collect()} == want
    day = D + dt.timedelta(days=2)
    in_force = {(r.user_id, r.movie_id, r.event_id) for r in history.ratings_on(table.read(), day).collect()}
    assert in_force == {(u, m, e) for u, m, d, _, e, until in want if d <= day and (until is None or until > day)}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_number_of_grouping_tasks_follows_the_rows(spark):
    assert grouping_tasks(spark.range(100), rows_per_task=100) is None
    assert grouping_tasks(spark.range(1000), rows_per_task=10) == 100


def test_user_spans_over_many_tasks(spark):
    data = random_events(21)
    got = an.user_rating_span(events(spark, data), tasks=37)
    want = {}
    for user in {r[1] for r in data}:
        own = [r for r in data if r[1] == user]
        days = {r[4] for r in own}
        want[user] = (min(days), max(days), len(days), len(own), len({r[2] for r in own}))
    assert {r.user_id: tuple(r)[1:] for r in got.collect()} == want
    assert got.rdd.getNumPartitions() == 37
    # Distinct counts must not multiply the events.
    assert "Expand" not in plan(got)


def test_streaks_over_many_tasks(spark):
    data = events(spark, [(k, k % 5, 1, 3, D + dt.timedelta(days=k // 5 + k // 20), T, "web") for k in range(40)])
    got = history.user_rating_streaks(data, tasks=37)
    runs = [(D, D + dt.timedelta(days=3), 4, 4), (D + dt.timedelta(days=5), D + dt.timedelta(days=8), 4, 4)]
    assert sorted(map(tuple, got.collect())) == [(user, *run) for user in range(5) for run in runs]
    assert got.rdd.getNumPartitions() == 37


def test_months_over_many_tasks(spark):
    data = [(*r[:4], r[4] + dt.timedelta(days=20 * (r[0] % 4)), *r[5:]) for r in random_events(22, 60)]
    got = an.monthly_rating_trend(events(spark, data), tasks=37)
    want = {}
    for month in {r[4].replace(day=1) for r in data}:
        own = [r for r in data if r[4].replace(day=1) == month]
        want[month] = (len(own), len({r[1] for r in own}), len({r[2] for r in own}), sum(r[3] for r in own) / len(own))
    assert {r.month: tuple(r)[1:] for r in got.collect()} == want
    assert ", 37), REPARTITION_BY_NUM" in plan(got) and "Expand" not in plan(got)


def test_histogram_state_holds_users_in_groups(spark, tmp_dir):
    for batch, rating in enumerate((2, 5)):
        rows = spark.range(3000).selectExpr(
            f"id + {3000 * batch} AS event_id", "cast(id AS int) AS user_id", "1 AS movie_id", f"{rating} AS rating",
            "date'2024-01-01' AS rated_on", "timestamp'2024-01-02 00:00:00' AS ingested_at", "'web' AS source",
        )
        rows.where(f"user_id < {3000 - 1000 * batch}").write.mode("append").parquet(f"{tmp_dir}/events")
        feed = streams.event_stream(spark, f"{tmp_dir}/events")
        query = streams.run_streaming_rating_histogram(spark, feed, movies(spark), f"{tmp_dir}/state", f"{tmp_dir}/checkpoint")
        used = [p for p in query.recentProgress if p["numInputRows"]][-1]["stateOperators"]
        assert min(operator["numRowsTotal"] for operator in used) <= streams.USER_GROUPS
    assert {tuple(r) for r in streams.read_histogram(spark, f"{tmp_dir}/state").collect()} == {(2.0, 1000), (3.5, 2000)}
