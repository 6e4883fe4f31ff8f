"""Query results as plain sorted rows, from Spark and from SQL in DuckDB."""

import datetime
import math

import duckdb

TABLES = ["ratings", "rating_log", "movies", "matrix_lines", "graph_lines"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(df_or_list):
    data = df_or_list.collect() if hasattr(df_or_list, "collect") else df_or_list
    out = [tuple(norm(x) for x in r) for r in data]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return rows(con.execute(sql).fetchall())
