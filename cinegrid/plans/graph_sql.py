"""Reference SQL (DuckDB dialect) for the graph queries, over a view
``graph_lines``; tests compare the Spark results with it."""

# Lines trimmed of white space and one trailing comma, classified, and the
# valid ones split into id and neighbours.
_PARSED = r"""
WITH c AS (
  SELECT line_id, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM graph_lines),
b AS (
  SELECT *, ends_with(t, ',') AS trailing_comma,
         CASE WHEN ends_with(t, ',') THEN left(t, length(t) - 1) ELSE t END AS body FROM c),
f AS (
  SELECT *, list_transform(string_split(body, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fs FROM b),
p AS (
  SELECT *, list_transform(fs, lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS ids
  FROM f),
k AS (
  SELECT *,
    CASE WHEN body = '' THEN 'blank'
         WHEN list_bool_and(list_transform(ids, lambda x: x IS NOT NULL)) IS NOT TRUE THEN 'malformed'
         WHEN len(ids) = 1 THEN 'lone'
         ELSE 'adjacency' END AS kind
  FROM p),
adjv AS (SELECT line_id, ids[1] AS id, ids[2:] AS adj FROM k WHERE kind IN ('lone', 'adjacency')),
declared AS (SELECT DISTINCT id FROM adjv),
edges AS (SELECT DISTINCT src, dst FROM (SELECT id AS src, unnest(adj) AS dst FROM adjv)),
verts AS (SELECT id FROM declared UNION SELECT dst FROM edges)
"""


def _rounds(k: int) -> str:
    """CTEs ``l0 .. lk``: labels after each synchronous round, dangling kept."""
    parts = [", l0 AS (SELECT id, id AS label FROM declared)"]
    for r in range(1, k + 1):
        parts.append(
            f", l{r} AS (SELECT id, min(label) AS label FROM ("
            f"SELECT id, label FROM l{r - 1} UNION ALL "
            f"SELECT e.dst, l.label FROM l{r - 1} l JOIN edges e ON e.src = l.id) GROUP BY id)"
        )
    return "\n".join(parts) + "\n"


ADJACENCY_SCAN_SQL = _PARSED + "SELECT line_id, id, adj FROM adjv"

GRAPH_INIT_LABELS_SQL = _PARSED + """
SELECT id, id AS label, list_sort(list_distinct(flatten(list(adj)))) AS adj FROM adjv GROUP BY id
"""

_INIT = """,
st AS (SELECT id, id AS label, list_sort(list_distinct(flatten(list(adj)))) AS adj FROM adjv GROUP BY id),
cand AS (SELECT DISTINCT id, label FROM (
  SELECT id, label FROM st UNION ALL SELECT unnest(adj) AS id, label FROM st)),
ml AS (SELECT id, min(label) AS label FROM cand GROUP BY id)
"""

GRAPH_LABEL_CANDIDATES_SQL = _PARSED + _INIT + "SELECT id, label FROM cand"

GRAPH_MIN_LABEL_SQL = _PARSED + _INIT + "SELECT id, label FROM ml"

GRAPH_STEP_KEEP_DANGLING_SQL = _PARSED + _INIT + """
SELECT ml.id, ml.label, coalesce(st.adj, []::BIGINT[]) AS adj FROM ml LEFT JOIN st USING (id)
"""

GRAPH_STEP_DROP_DANGLING_SQL = _PARSED + _INIT + """
SELECT ml.id, ml.label, st.adj FROM ml JOIN st USING (id)
"""

GRAPH_LABEL_PROPAGATION_SQL = _PARSED + _rounds(5) + "SELECT id, label FROM l5"

GRAPH_GROUP_SIZES_SQL = _PARSED + _rounds(5) + "SELECT label, count(*) AS size FROM l5 GROUP BY label"

COMPONENT_SIZES_KEEP_DANGLING_SQL = GRAPH_GROUP_SIZES_SQL

COMPONENT_SIZES_DROP_DANGLING_SQL = _PARSED + _rounds(5) + """
SELECT label, count(*) AS size FROM l5 WHERE id IN (SELECT id FROM declared) GROUP BY label
"""

TUPLE_SINK_SQL = _PARSED + _rounds(5) + """
SELECT '(' || CAST(label AS VARCHAR) || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM l5 WHERE id IN (SELECT id FROM declared) GROUP BY label
"""

GRAPH_SNAPSHOT_STORE_SQL = _PARSED + _rounds(5) + "\n".join(
    ["SELECT 0 AS round, id, label FROM l0"] + [f"UNION ALL SELECT {r}, id, label FROM l{r}" for r in range(1, 6)]
)

LABEL_PROPAGATION_RESUME_SQL = GRAPH_LABEL_PROPAGATION_SQL

# Semi-naive minimum-label recursion to the fixpoint; each row remembers the
# round of its last change.
DIRECTED_LABEL_FIXPOINT_SQL = _PARSED + """,
fx AS (
  WITH RECURSIVE cc(id, label, rnd) USING KEY (id) AS (
    SELECT id, id, 0 FROM declared
    UNION
    SELECT e.dst, min(cc.label), max(cc.rnd) + 1
    FROM cc JOIN edges e ON e.src = cc.id
    LEFT JOIN recurring.cc AS old ON old.id = e.dst
    GROUP BY e.dst
    HAVING min(old.label) IS NULL OR min(cc.label) < min(old.label))
  SELECT * FROM cc)
SELECT id, label, CAST((SELECT max(rnd) FROM fx) AS INT) AS rounds FROM fx
"""

WEAKLY_CONNECTED_COMPONENTS_SQL = _PARSED + """,
sym AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
wc AS (
  WITH RECURSIVE cc(id, label) USING KEY (id) AS (
    SELECT id, id FROM verts
    UNION
    SELECT e.b, min(cc.label)
    FROM cc JOIN sym e ON e.a = cc.id
    LEFT JOIN recurring.cc AS old ON old.id = e.b
    GROUP BY e.b
    HAVING min(cc.label) < min(old.label))
  SELECT * FROM cc)
"""

CONNECTED_COMPONENT_SIZES_SQL = WEAKLY_CONNECTED_COMPONENTS_SQL + "SELECT label, count(*) AS size FROM wc GROUP BY label"

WEAKLY_CONNECTED_COMPONENTS_SQL = WEAKLY_CONNECTED_COMPONENTS_SQL + "SELECT id, label FROM wc"

GRAPH_DEGREE_STATS_SQL = _PARSED + """
SELECT v.id,
  (SELECT count(*) FROM adjv a WHERE a.id = v.id) AS lines,
  (SELECT count(*) FROM edges e WHERE e.src = v.id) AS out_degree,
  (SELECT count(*) FROM edges e WHERE e.dst = v.id) AS in_degree
FROM verts v
"""

DANGLING_VERTICES_SQL = _PARSED + """
SELECT dst AS id, count(*) AS referrers FROM edges WHERE dst NOT IN (SELECT id FROM declared) GROUP BY dst
"""

GRAPH_EDGE_LIST_SQL = _PARSED + """,
lst AS (SELECT src, dst, count(*) AS listed FROM (SELECT id AS src, unnest(adj) AS dst FROM adjv) GROUP BY src, dst)
SELECT l.src, l.dst, l.listed, EXISTS (SELECT 1 FROM edges e WHERE e.src = l.dst AND e.dst = l.src) AS reciprocal
FROM lst l
"""

GRAPH_SYMMETRIZE_SQL = _PARSED + """,
sym AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst)
SELECT v.id, coalesce((SELECT list_sort(list(b)) FROM sym WHERE sym.a = v.id), []::BIGINT[]) AS adj FROM verts v
"""

GRAPH_VALIDATION_REPORT_SQL = _PARSED + """,
fst AS (SELECT id, min(line_id) AS first_id FROM adjv GROUP BY id),
m AS (
  SELECT k.kind, k.trailing_comma,
         (k.kind IN ('lone', 'adjacency') AND k.line_id > f.first_id) AS rep
  FROM k LEFT JOIN fst f ON f.id = k.ids[1] AND k.kind IN ('lone', 'adjacency'))
SELECT kind, count(*) AS lines, count(*) FILTER (WHERE rep) AS repeat_lines,
       count(*) FILTER (WHERE trailing_comma) AS trailing_comma
FROM m GROUP BY kind
"""
