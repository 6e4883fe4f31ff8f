"""Reference SQL (DuckDB dialect) for the rating-log queries.

Each constant states independently what the matching query returns, over
views named after the tables; tests compare the Spark result with it.
"""

# Lines cleaned of surrounding white space, and the data lines whose first
# two fields are whole numbers in INT range.
_VALID_RATING_LINES = r"""
WITH c AS (
  SELECT line_id, log_file, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS clean FROM rating_log),
d AS (
  SELECT line_id, string_split(clean, ',') AS fs FROM c
  WHERE clean <> '' AND NOT ends_with(clean, ':')),
t AS (
  SELECT line_id,
         regexp_replace(fs[1], '^\s+|\s+$', '', 'g') AS u,
         regexp_replace(fs[2], '^\s+|\s+$', '', 'g') AS r
  FROM d WHERE len(fs) >= 2),
v AS (
  SELECT line_id, TRY_CAST(u AS INT) AS user_id, TRY_CAST(r AS INT) AS rating FROM t
  WHERE regexp_full_match(u, '[+-]?[0-9]+') AND regexp_full_match(r, '[+-]?[0-9]+')
    AND TRY_CAST(u AS INT) IS NOT NULL AND TRY_CAST(r AS INT) IS NOT NULL)
"""

RATINGS_SCAN_SQL = _VALID_RATING_LINES + "SELECT line_id, user_id, rating FROM v"

USER_RATING_SCORE_SQL = _VALID_RATING_LINES + """
SELECT user_id, CAST(trunc(CAST(sum(rating) AS DOUBLE) / count(*) * 10) AS INT) AS score
FROM v GROUP BY user_id
"""

RATING_HISTOGRAM_SQL = _VALID_RATING_LINES + """,
s AS (SELECT user_id, CAST(trunc(CAST(sum(rating) AS DOUBLE) / count(*) * 10) AS INT) AS score
      FROM v GROUP BY user_id)
SELECT CAST(score AS DOUBLE) / 10 AS rating, count(*) AS users FROM s GROUP BY score
"""

RATING_LINES_FILTER_SQL = r"""
SELECT line_id, log_file, line FROM rating_log
WHERE NOT ends_with(regexp_replace(line, '\s+$', ''), ':')
"""

TSV_SINK_SQL = RATING_HISTOGRAM_SQL.replace(
    "SELECT CAST(score AS DOUBLE) / 10 AS rating, count(*) AS users FROM s GROUP BY score",
    "SELECT concat(CAST(CAST(score AS DOUBLE) / 10 AS VARCHAR), chr(9), CAST(count(*) AS VARCHAR)) AS line "
    "FROM s GROUP BY score",
)

# Strict parse: header = whole number + ':'; data = exactly three fields with
# whole-number user and rating and a real M/D/YYYY date.
_CLASSIFIED_LOG_LINES = r"""
WITH c AS (
  SELECT line_id, log_file, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS clean FROM rating_log),
p AS (
  SELECT *, string_split(clean, ',') AS fs FROM c),
q AS (
  SELECT *,
    regexp_full_match(clean, '[+-]?[0-9]+:') AS is_header,
    CASE WHEN regexp_full_match(clean, '[+-]?[0-9]+:') THEN TRY_CAST(rtrim(clean, ':') AS INT) END AS header_movie,
    regexp_replace(fs[1], '^\s+|\s+$', '', 'g') AS u,
    regexp_replace(fs[2], '^\s+|\s+$', '', 'g') AS r,
    regexp_replace(fs[3], '^\s+|\s+$', '', 'g') AS d
  FROM p),
k AS (
  SELECT *,
    CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS INT) END AS user_id,
    CASE WHEN regexp_full_match(r, '[+-]?[0-9]+') THEN TRY_CAST(r AS INT) END AS rating,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS rated_on
  FROM q),
cl AS (
  SELECT *,
    CASE WHEN clean = '' THEN 'blank'
         WHEN is_header THEN 'header'
         WHEN len(fs) = 3 AND user_id IS NOT NULL AND rating IS NOT NULL AND rated_on IS NOT NULL
              AND rating BETWEEN 1 AND 5 THEN 'data'
         WHEN len(fs) = 3 AND user_id IS NOT NULL AND rating IS NOT NULL AND rated_on IS NOT NULL THEN 'out_of_range'
         ELSE 'malformed' END AS kind
  FROM k)
"""

RATING_LOG_VALIDATION_REPORT_SQL = _CLASSIFIED_LOG_LINES + """
SELECT log_file, kind, count(*) AS lines FROM cl GROUP BY log_file, kind
"""

RATING_LOG_INGEST_SQL = _CLASSIFIED_LOG_LINES + """,
s AS (
  SELECT *, max(CASE WHEN is_header THEN line_id END)
              OVER (PARTITION BY log_file ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hdr
  FROM cl),
m AS (
  SELECT s.*, h.header_movie AS movie_id FROM s LEFT JOIN cl h ON h.line_id = s.hdr)
SELECT line_id, log_file, movie_id, user_id, rating, rated_on FROM m
WHERE kind IN ('data', 'out_of_range') AND movie_id IS NOT NULL
"""

RATING_LOG_DUPLICATE_LINES_SQL = f"""
WITH copies AS (
  SELECT log_file, movie_id, user_id, rating, rated_on, count(*) AS n FROM ({RATING_LOG_INGEST_SQL}) GROUP BY ALL)
SELECT log_file, movie_id, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n - 1) AS BIGINT) AS repeated_lines,
       count(DISTINCT CASE WHEN n > 1 THEN user_id END) AS users
FROM copies GROUP BY log_file, movie_id
"""
