"""Reference SQL (DuckDB dialect) for the matrix queries, over a view
``matrix_lines``; tests compare the Spark results with it."""

# Valid entries: exactly three comma-separated fields, whole-number i and j
# from 0 to 2^31 - 1 and a finite decimal v.
_ENTRIES = r"""
WITH c AS (
  SELECT line_id, matrix, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS clean FROM matrix_lines),
f AS (
  SELECT *, string_split(clean, ',') AS fs FROM c),
t AS (
  SELECT *,
    regexp_replace(fs[1], '^\s+|\s+$', '', 'g') AS ti,
    regexp_replace(fs[2], '^\s+|\s+$', '', 'g') AS tj,
    regexp_replace(fs[3], '^\s+|\s+$', '', 'g') AS tv
  FROM f),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(ti, '[+-]?[0-9]+') THEN TRY_CAST(ti AS INT) END AS pi,
    CASE WHEN regexp_full_match(tj, '[+-]?[0-9]+') THEN TRY_CAST(tj AS INT) END AS pj,
    CASE WHEN regexp_full_match(tv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(tv AS DOUBLE)) THEN TRY_CAST(tv AS DOUBLE) END AS pv
  FROM t),
k AS (
  SELECT *,
    CASE WHEN clean = '' THEN 'blank'
         WHEN len(fs) = 3 AND pi >= 0 AND pj >= 0 AND pv IS NOT NULL THEN 'valid'
         WHEN len(fs) = 3 AND pv IS NOT NULL AND regexp_full_match(ti, '[+-]?[0-9]+') AND regexp_full_match(tj, '[+-]?[0-9]+')
              AND (regexp_full_match(ti, '-0*[1-9][0-9]*') OR regexp_full_match(tj, '-0*[1-9][0-9]*')) THEN 'negative_index'
         ELSE 'malformed' END AS kind
  FROM p),
e AS (
  SELECT line_id, matrix, pi AS i, pj AS j, pv AS v FROM k WHERE kind = 'valid'),
w AS (
  SELECT matrix, i, j, arg_max(v, line_id) AS v FROM e GROUP BY matrix, i, j)
"""

MATRIX_SCAN_SQL = _ENTRIES + "SELECT line_id, matrix, i, j, v FROM e"

MATRIX_LAST_WRITE_WINS_SQL = _ENTRIES + "SELECT matrix, i, j, v FROM w"

MATRIX_BLOCK_COORDS_SQL = _ENTRIES + """
SELECT line_id, matrix, CAST(i // 100 AS INT) AS bi, CAST(j // 100 AS INT) AS bj,
       CAST(i % 100 AS INT) AS li, CAST(j % 100 AS INT) AS lj, v FROM e
"""

_SUM = """,
a AS (SELECT i, j, v FROM w WHERE matrix = 'M'),
b AS (SELECT i, j, v FROM w WHERE matrix = 'N'),
s AS (SELECT i, j, coalesce(a.v, 0) + coalesce(b.v, 0) + 0.0 AS v FROM a FULL JOIN b USING (i, j))
"""

MATRIX_ADD_OUTER_SQL = _ENTRIES + _SUM + "SELECT i, j, v FROM s"

MATRIX_ADD_SPARSE_SQL = _ENTRIES + _SUM + "SELECT i, j, v FROM s WHERE v <> 0"

MATRIX_ADD_INNER_SQL = _ENTRIES + _SUM + """,
shared AS (SELECT i // 100 AS bi, j // 100 AS bj FROM a INTERSECT SELECT i // 100, j // 100 FROM b)
SELECT i, j, v FROM s JOIN shared ON i // 100 = bi AND j // 100 = bj
"""

MATRIX_BLOCK_STATS_SQL = _ENTRIES + """
SELECT matrix, CAST(i // 100 AS INT) AS bi, CAST(j // 100 AS INT) AS bj, count(*) AS entries,
       count(*) FILTER (WHERE v <> 0) AS nonzeros, sum(v) AS total, max(abs(v)) AS max_abs
FROM w GROUP BY matrix, i // 100, j // 100
"""

MATRIX_DIMENSIONS_SQL = _ENTRIES + """,
d AS (
  SELECT matrix, CAST(max(i) AS BIGINT) + 1 AS n_rows, CAST(max(j) AS BIGINT) + 1 AS n_cols,
         count(*) AS cells, count(DISTINCT (i // 100, j // 100)) AS blocks
  FROM w GROUP BY matrix)
SELECT matrix, n_rows, n_cols, cells, blocks,
       (SELECT count(DISTINCT (n_rows, n_cols)) FROM d) = 1 AS same_shape
FROM d
"""

MATRIX_MULTIPLY_SQL = _ENTRIES + """
SELECT m.i, n.j, sum(m.v * n.v) + 0.0 AS v, count(*) AS terms
FROM w m JOIN w n ON m.matrix = 'M' AND n.matrix = 'N' AND m.j = n.i
GROUP BY m.i, n.j
"""

MATRIX_VALIDATION_REPORT_SQL = _ENTRIES + """,
latest AS (SELECT matrix, i, j, max(line_id) AS last_id FROM e GROUP BY matrix, i, j),
kinds AS (
  SELECT e.matrix, CASE WHEN e.line_id = l.last_id THEN 'current' ELSE 'superseded' END AS kind
  FROM e JOIN latest l USING (matrix, i, j)
  UNION ALL
  SELECT matrix, kind FROM k WHERE kind <> 'valid')
SELECT matrix, kind, count(*) AS lines FROM kinds GROUP BY matrix, kind
"""

# Non-zero elements of the outer block sum are exactly the non-zero cells of
# the sparse sum.
BLOCK_ADD_OUTER_NONZERO_SQL = MATRIX_ADD_SPARSE_SQL


def _dense_blocks(cells: str) -> str:
    """SQL of dense 100x100 blocks ``(matrix, bi, bj, data)`` built from a
    relation ``cells(matrix, i, j, v)`` of distinct cells: every block with a
    cell, 10000 values in row-major order, zeros elsewhere, -0.0 as +0.0."""
    return f"""
cl AS (
  SELECT matrix, CAST(i // 100 AS INT) AS bi, CAST(j // 100 AS INT) AS bj,
         CAST((i % 100) * 100 + j % 100 AS INT) AS k, v FROM {cells}),
bk AS (SELECT DISTINCT matrix, bi, bj FROM cl),
grid AS (SELECT bk.matrix, bk.bi, bk.bj, CAST(g.range AS INT) AS k FROM bk, range(10000) g),
dense AS (
  SELECT grid.matrix, grid.bi, grid.bj, list(coalesce(cl.v, 0.0) + 0.0 ORDER BY grid.k) AS data
  FROM grid LEFT JOIN cl USING (matrix, bi, bj, k)
  GROUP BY grid.matrix, grid.bi, grid.bj)
"""


MATRIX_TO_BLOCKS_SQL = _ENTRIES + "," + _dense_blocks("w") + "SELECT matrix, bi, bj, data FROM dense"

BLOCK_MATRIX_STORE_SQL = MATRIX_TO_BLOCKS_SQL

# Element-wise block sums equal the dense blocks of the summed cells, over
# the blocks of either operand (outer) or of both (inner).
_SUMMED_CELLS = """,
sc AS (SELECT 'S' AS matrix, i, j, sum(v) AS v FROM w GROUP BY i, j),
both_blocks AS (
  SELECT i // 100 AS bi, j // 100 AS bj FROM w WHERE matrix = 'M'
  INTERSECT SELECT i // 100, j // 100 FROM w WHERE matrix = 'N'),
shared AS (SELECT sc.* FROM sc SEMI JOIN both_blocks ON sc.i // 100 = both_blocks.bi AND sc.j // 100 = both_blocks.bj),
"""

BLOCK_ADD_OUTER_SQL = _ENTRIES + _SUMMED_CELLS + _dense_blocks("sc").lstrip() + "SELECT bi, bj, data FROM dense"

BLOCK_ADD_INNER_SQL = _ENTRIES + _SUMMED_CELLS + _dense_blocks("shared").lstrip() + "SELECT bi, bj, data FROM dense"
