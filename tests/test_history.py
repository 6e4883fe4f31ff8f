"""Ratings over time, against plain versions on made-up ratings."""

import datetime
import random
from collections import defaultdict
from fractions import Fraction

from cinegrid.operators import history

SCHEMA = "event_id bigint, user_id int, movie_id int, rating int, rated_on date"
START = datetime.date(2019, 12, 1)


def events(spark, rows):
    return spark.createDataFrame([(k, *r[:3], START + datetime.timedelta(r[3])) for k, r in enumerate(rows)], SCHEMA)


def periods(days):
    """Split ``[(day, ratings), ...]`` of one movie by trying every day exactly."""
    everything = [r for _, rs in days for r in rs]
    n, mean = len(everything), Fraction(sum(everything), len(everything))
    variance = Fraction(sum(r * r for r in everything), n) - mean**2
    best = (Fraction(0), None)
    for k in range(1, len(days)):
        one = [r for _, rs in days[:k] for r in rs]
        two = [r for _, rs in days[k:] for r in rs]
        if variance and min(len(one), len(two)) >= 30:
            gap = Fraction(sum(two), len(two)) - Fraction(sum(one), len(one))
            strength = gap**2 / (variance * (Fraction(1, len(one)) + Fraction(1, len(two))))
            if strength > best[0]:
                best = (strength, k)
    if best[0] < 25:
        return [(days[0][0], days[-1][0], n, mean)]
    return periods(days[: best[1]]) + periods(days[best[1] :])


def test_shifts_match_trying_every_day(spark):
    draw = random.Random(3)
    rows = []
    for movie, levels in enumerate([(3,), (2, 4), (4, 1, 4), (3, 3.2), (5,)]):
        for day in range(120):
            level = levels[day * len(levels) // 120]
            for _ in range(draw.randrange(4)):
                rating = 5 if level == 5 else min(5, max(1, round(draw.gauss(level, 0.8))))
                rows.append((1, movie, rating, day))
    rows += [(1, 9, r, d) for d in range(2) for r in (1, 5) for _ in range(10)] + [(1, 8, 1 + 4 * (d // 2), d) for d in range(4) for _ in range(15)]
    got, days = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in history.movie_rating_shifts(events(spark, rows)).orderBy("movie_id", "first_day").collect():
        got[r.movie_id].append(r)
    for _, movie, rating, day in rows:
        days[movie][START + datetime.timedelta(day)].append(rating)
    for movie, by_day in days.items():
        want = periods(sorted(by_day.items()))
        assert [(r.first_day, r.last_day, r.ratings) for r in got[movie]] == [w[:3] for w in want]
        assert all(abs(r.mean_rating - w[3]) < 1e-9 for r, w in zip(got[movie], want, strict=True))
        assert got[movie][0].change is None
        assert all(abs(b.change - (b.mean_rating - a.mean_rating)) < 1e-9 for a, b in zip(got[movie], got[movie][1:]))
    assert [len(got[m]) for m in (0, 1, 2, 4, 8, 9)] == [1, 2, 3, 1, 2, 1]


def test_streaks_run_over_month_and_year_ends(spark):
    rows = [(1, m, 3, d) for m, d in enumerate((29, 30, 30, 31, 33))] + [(2, 1, 4, 91), (2, 1, 4, 90), (2, 1, 4, 93)]
    got = sorted(tuple(r) for r in history.user_rating_streaks(events(spark, rows)).collect())
    day = [START + datetime.timedelta(d) for d in range(100)]
    assert got == [(1, day[29], day[31], 3, 4), (1, day[33], day[33], 1, 1), (2, day[90], day[91], 2, 2), (2, day[93], day[93], 1, 1)]


def test_earlier_ratings_leave_out_the_day_itself(spark):
    rows = [(1, 7, 5, 0), (2, 7, 2, 1), (1, 7, 3, 1), (3, 7, 4, 8), (3, 8, 1, 8)]
    got = {r.event_id: (r.prior_ratings, r.prior_mean) for r in history.movie_mean_before_rating(events(spark, rows)).collect()}
    assert got == {0: (0, None), 1: (1, 5.0), 2: (1, 5.0), 3: (3, 10 / 3), 4: (0, None)}
