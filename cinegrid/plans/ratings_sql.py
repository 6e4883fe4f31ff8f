"""Reference SQL (DuckDB dialect) for the rating-event and catalog queries,
over views ``ratings`` and ``movies``; tests compare the Spark results with it."""

_CHECKED = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM ratings),
s AS (
  SELECT d.*,
    CASE WHEN user_id IS NULL THEN 'null_user'
         WHEN rating IS NULL THEN 'null_rating'
         WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
         WHEN rated_on IS NULL THEN 'null_date'
         WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
         ELSE 'clean' END AS status
  FROM d),
cl AS (SELECT * FROM s WHERE status = 'clean'),
cur AS (
  SELECT user_id, movie_id, rating, rated_on, event_id,
         count(*) OVER (PARTITION BY user_id, movie_id) AS versions
  FROM cl
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                             ORDER BY rated_on DESC, ingested_at DESC, event_id DESC) = 1)
"""

RATINGS_DEDUP_SQL = "SELECT DISTINCT ON (event_id) event_id, user_id, movie_id, rating, rated_on, ingested_at, source FROM ratings"

RATINGS_QUARANTINE_SQL = _CHECKED + "SELECT event_id, status FROM s"

CURRENT_RATINGS_UPSERT_SQL = _CHECKED + "SELECT user_id, movie_id, rating, rated_on, event_id, versions FROM cur"

RATING_HISTOGRAM_EVENTS_SQL = _CHECKED + """,
sc AS (SELECT user_id, CAST(trunc(CAST(sum(rating) AS DOUBLE) / count(*) * 10) AS INT) AS score FROM cl GROUP BY user_id)
SELECT CAST(score AS DOUBLE) / 10 AS rating, count(*) AS users FROM sc GROUP BY score
"""

_CLEAN_CATALOG = r"""
WITH cc AS (
  SELECT movie_id,
         regexp_replace(regexp_replace(nfc_normalize(title), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS title,
         release_year,
         coalesce(list_sort(list_distinct(list_filter(
           list_transform(genres, lambda g: lower(regexp_replace(g, '^\s+|\s+$', '', 'g'))),
           lambda g: g IS NOT NULL AND g <> ''))), []::VARCHAR[]) AS genres
  FROM movies)
"""

MOVIE_CATALOG_CLEAN_SQL = _CLEAN_CATALOG + "SELECT movie_id, title, release_year, genres FROM cc"

MOVIE_RATING_STATS_SQL = _CHECKED + r"""
SELECT m.movie_id, regexp_replace(m.title, '^\s+|\s+$', '', 'g') AS title, count(*) AS ratings,
       avg(c.rating) AS mean_rating, stddev_samp(c.rating) AS stddev_rating,
       count(*) FILTER (WHERE c.rating = 1) AS stars_1, count(*) FILTER (WHERE c.rating = 2) AS stars_2,
       count(*) FILTER (WHERE c.rating = 3) AS stars_3, count(*) FILTER (WHERE c.rating = 4) AS stars_4,
       count(*) FILTER (WHERE c.rating = 5) AS stars_5
FROM cur c JOIN movies m USING (movie_id)
GROUP BY m.movie_id, m.title
"""

TOP_RATED_MOVIES_SQL = (
    _CHECKED
    + r""",
st AS (
  SELECT m.movie_id, regexp_replace(m.title, '^\s+|\s+$', '', 'g') AS title, count(*) AS ratings,
         avg(c.rating) AS mean_rating
  FROM cur c JOIN movies m USING (movie_id) GROUP BY m.movie_id, m.title)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, ratings DESC, movie_id) AS INT) AS rank,
       movie_id, title, ratings, mean_rating
FROM st WHERE ratings >= 50
ORDER BY mean_rating DESC, ratings DESC, movie_id LIMIT 100
"""
)

GENRE_POPULARITY_SQL = _CHECKED + r""",
mg AS (
  SELECT DISTINCT movie_id, lower(regexp_replace(g, '^\s+|\s+$', '', 'g')) AS genre
  FROM (SELECT movie_id, unnest(genres) AS g FROM movies)
  WHERE g IS NOT NULL AND regexp_replace(g, '^\s+|\s+$', '', 'g') <> ''),
pm AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM cur GROUP BY movie_id)
SELECT genre, count(*) AS movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS ratings,
       CASE WHEN coalesce(sum(n), 0) > 0 THEN sum(total) / sum(n) END AS mean_rating
FROM mg LEFT JOIN pm USING (movie_id) GROUP BY genre
"""

RELEASE_YEAR_DISTRIBUTION_SQL = _CHECKED + """,
pm AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM cur GROUP BY movie_id)
SELECT release_year, count(*) AS movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS ratings,
       CASE WHEN coalesce(sum(n), 0) > 0 THEN sum(total) / sum(n) END AS mean_rating
FROM movies LEFT JOIN pm USING (movie_id) GROUP BY release_year
"""

POPULAR_MOVIES_BY_YEAR_SQL = _CHECKED + """,
pm AS (SELECT movie_id, count(*) AS ratings FROM cur GROUP BY movie_id),
r AS (
  SELECT m.release_year, CAST(row_number() OVER (PARTITION BY m.release_year ORDER BY pm.ratings DESC, m.movie_id) AS INT) AS rank,
         m.movie_id, pm.ratings
  FROM movies m JOIN pm USING (movie_id) WHERE m.release_year IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

MOST_ACTIVE_USERS_SQL = _CHECKED + """,
pu AS (SELECT user_id, count(*) AS events, count(DISTINCT movie_id) AS movies FROM cl GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INT) AS rank, user_id, events, movies,
       events / (SELECT count(*) FROM cl) AS share
FROM pu ORDER BY events DESC, user_id LIMIT 20
"""

USER_ACTIVITY_DISTRIBUTION_SQL = _CHECKED + """
SELECT n AS ratings_per_user, count(*) AS users FROM (SELECT user_id, count(*) AS n FROM cl GROUP BY user_id) GROUP BY n
"""

MONTHLY_RATING_TREND_SQL = _CHECKED + """
SELECT CAST(date_trunc('month', rated_on) AS DATE) AS month, count(*) AS ratings, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating
FROM cl GROUP BY 1
"""

SOURCE_BREAKDOWN_SQL = _CHECKED + r""",
dv AS (SELECT *, CASE WHEN source IS NULL OR regexp_replace(source, '^\s+|\s+$', '', 'g') = '' THEN 'unknown'
                      ELSE lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) END AS device FROM cl)
SELECT device, count(*) AS events, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating FROM dv GROUP BY device
"""

USER_RATING_SPAN_SQL = _CHECKED + """
SELECT user_id, min(rated_on) AS first_rated_on, max(rated_on) AS last_rated_on, count(DISTINCT rated_on) AS active_days,
       count(*) AS ratings, count(DISTINCT movie_id) AS movies
FROM cl GROUP BY user_id
"""

MONTHLY_COHORT_RETENTION_SQL = _CHECKED + """,
act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_on) AS DATE) AS month FROM cl),
co AS (SELECT user_id, min(month) AS cohort FROM act GROUP BY user_id)
SELECT cohort, CAST((year(month) * 12 + month(month)) - (year(cohort) * 12 + month(cohort)) AS INT) AS month_offset,
       count(*) AS users
FROM act JOIN co USING (user_id) GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM ratings),
l AS (SELECT epoch_us(ingested_at) - CAST(date_diff('day', DATE '1970-01-01', rated_on) AS BIGINT) * 86400000000 AS lag
      FROM d WHERE rated_on IS NOT NULL),
b AS (SELECT lag, CASE WHEN lag < 0 THEN 'early' WHEN lag < 86400000000 THEN 'same_day'
                       WHEN lag < 7 * 86400000000 THEN 'week' WHEN lag < 30 * 86400000000 THEN 'month'
                       ELSE 'later' END AS bucket FROM l)
SELECT bucket, count(*) AS events, CAST(trunc(max(lag) / 3600000000) AS BIGINT) AS max_lag_hours FROM b GROUP BY bucket
"""


STREAMING_USER_SCORES_SQL = _CHECKED + """
SELECT user_id, count(*) AS ratings, CAST(trunc(CAST(sum(rating) AS DOUBLE) / count(*) * 10) AS INT) AS score
FROM cl GROUP BY user_id
"""

# On time: ingested before 00:00 UTC of the third day after rated_on.
STREAMING_DAILY_MOVIE_RATINGS_SQL = _CHECKED + """
SELECT movie_id, rated_on, count(*) AS ratings, avg(rating) AS mean_rating FROM cl
WHERE epoch_us(ingested_at) < (CAST(date_diff('day', DATE '1970-01-01', rated_on) AS BIGINT) + 3) * 86400000000
GROUP BY movie_id, rated_on
"""

MOVIE_PAIR_CORRELATION_SQL = _CHECKED + """,
pairs AS (
  SELECT x.movie_id AS movie_a, y.movie_id AS movie_b, count(*) AS n,
         sum(x.rating) AS sa, sum(y.rating) AS sb,
         sum(x.rating * x.rating) AS saa, sum(y.rating * y.rating) AS sbb, sum(x.rating * y.rating) AS sab
  FROM cur x JOIN cur y ON x.user_id = y.user_id AND x.movie_id < y.movie_id
  GROUP BY 1, 2)
SELECT movie_a, movie_b, n AS common_users,
       CASE WHEN n * saa - sa * sa > 0 AND n * sbb - sb * sb > 0
            THEN (n * sab - sa * sb) / (sqrt(n * saa - sa * sa) * sqrt(n * sbb - sb * sb)) END AS correlation
FROM pairs WHERE n >= 50
"""

RATINGS_WITH_TITLES_SQL = (
    _CHECKED
    + ","
    + _CLEAN_CATALOG.strip().removeprefix("WITH")
    + """
SELECT c.user_id, c.movie_id, c.rating, c.rated_on, cc.title, cc.release_year, cc.genres
FROM cur c JOIN cc USING (movie_id)
"""
)

_GENRES = _CHECKED + r""",
g AS (
  SELECT DISTINCT movie_id, lower(regexp_replace(u.genre, '^\s+|\s+$', '', 'g')) AS genre
  FROM movies, unnest(genres) u(genre) WHERE regexp_replace(u.genre, '^\s+|\s+$', '', 'g') <> ''),
prof AS (
  SELECT cur.user_id, genre, count(*) AS ratings, avg(rating) AS mean_rating, avg(rating) - any_value(overall) AS preference
  FROM cur JOIN g USING (movie_id) JOIN (SELECT user_id, avg(rating) AS overall FROM cur GROUP BY user_id) USING (user_id)
  GROUP BY cur.user_id, genre)
"""

USER_GENRE_PROFILE_SQL = _GENRES + "SELECT * FROM prof"

GENRE_PAIR_CORRELATION_SQL = _GENRES + """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS common_users,
       CASE WHEN min(a.mean_rating) < max(a.mean_rating) AND min(b.mean_rating) < max(b.mean_rating)
            THEN corr(a.mean_rating, b.mean_rating) END AS correlation
FROM prof a JOIN prof b ON a.user_id = b.user_id AND a.genre < b.genre GROUP BY a.genre, b.genre
"""

GENRE_DEMAND_TREND_SQL = _GENRES + """,
y AS (SELECT year(rated_on) AS year, count(*) AS everything FROM cl GROUP BY 1),
t AS (
  SELECT genre, CAST(year(rated_on) AS INT) AS year, count(*) AS ratings, avg(rating) AS mean_rating,
         count(*) / any_value(everything) AS share
  FROM cl JOIN g USING (movie_id) JOIN y ON y.year = year(rated_on) GROUP BY genre, year(rated_on))
SELECT t.*, t.share - before.share AS share_change FROM t LEFT JOIN t before ON before.genre = t.genre AND before.year = t.year - 1
"""

USER_RATING_STREAKS_SQL = _CHECKED + """,
days AS (SELECT user_id, rated_on, count(*) AS n FROM cl GROUP BY user_id, rated_on),
runs AS (SELECT *, rated_on - CAST(row_number() OVER (PARTITION BY user_id ORDER BY rated_on) AS INT) AS run FROM days)
SELECT user_id, min(rated_on) AS first_day, max(rated_on) AS last_day, count(*) AS days, CAST(sum(n) AS BIGINT) AS ratings
FROM runs GROUP BY user_id, run
"""

MOVIE_MEAN_BEFORE_RATING_SQL = _CHECKED + """
SELECT event_id, movie_id, rated_on, count(*) OVER earlier AS prior_ratings, avg(rating) OVER earlier AS prior_mean
FROM cl WINDOW earlier AS (PARTITION BY movie_id ORDER BY rated_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

RATING_HISTORY_SQL = _CHECKED + """,
days AS (SELECT * FROM cl QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rated_on ORDER BY ingested_at DESC, event_id DESC) = 1)
SELECT user_id, movie_id, rated_on, rating, event_id,
       lead(rated_on) OVER (PARTITION BY user_id, movie_id ORDER BY rated_on) AS replaced_on
FROM days
"""

TITLE_WORD_RATINGS_SQL = (
    _CHECKED
    + ","
    + _CLEAN_CATALOG.strip().removeprefix("WITH")
    + r""",
w AS (SELECT DISTINCT movie_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+')) AS word FROM cc)
SELECT word, count(DISTINCT w.movie_id) AS movies, count(rating) AS ratings, avg(rating) AS mean_rating,
       avg(rating) - (SELECT avg(rating) FROM cur) AS difference
FROM w LEFT JOIN cur USING (movie_id) GROUP BY word
"""
)
