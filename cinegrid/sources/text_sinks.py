"""Text writers for results, and readers for what they wrote.

Writers keep Spark's error-if-exists save mode: writing into an existing
folder fails instead of mixing two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, order_by: list[str | Column] | None = None, line_col: str = "line") -> None:
    """Write one text line per row. With ``order_by`` the part files hold the
    lines in ascending key order (part-00000 first)."""
    df = lines
    if order_by:
        df = df.orderBy(*order_by)
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def key_value_line(key: str | Column, value: str | Column) -> Column:
    """``key<TAB>value``. Doubles print in shortest form with at least one
    fractional digit (``5.0``, ``1.6``), integers in plain decimal."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(k.cast("string"), F.lit("\t"), v.cast("string"))


def write_key_value_tsv(table: DataFrame, key: str, value: str, path: str, sort: bool = True) -> None:
    """Write ``key<TAB>value`` lines with no header and no quoting."""
    lines = table.select(F.col(key), key_value_line(key, value).alias("line"))
    write_lines(lines, path, order_by=[key] if sort else None)


def tuple_line(label: str | Column, size: str | Column) -> Column:
    """``(label,size)`` in plain decimal without spaces."""
    lab = F.col(label) if isinstance(label, str) else label
    siz = F.col(size) if isinstance(size, str) else size
    return F.concat(F.lit("("), lab.cast("string"), F.lit(","), siz.cast("string"), F.lit(")"))


def write_tuples(table: DataFrame, label: str, size: str, path: str) -> None:
    """Write ``(label,size)`` lines ascending by label."""
    write_lines(table.select(F.col(label), tuple_line(label, size).alias("line")), path, order_by=[label])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines back as a single ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_key_value_tsv(spark: SparkSession, path: str, key: str, value: str, key_type: str = "int", value_type: str = "int") -> DataFrame:
    """Read ``key<TAB>value`` lines with a fixed schema.

    Every line must be two tab-separated whole numbers; any other line makes
    the job fail, so a damaged file never turns into silently missing rows.
    """
    raw = spark.read.schema("value string").text(path)
    ok = F.col("value").rlike(r"^[+-]?[0-9]+\t[+-]?[0-9]+$")
    parts = F.split(F.col("value"), "\t")
    checked = F.when(ok, F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit("malformed key<TAB>value line: "), F.col("value")))
    )
    return raw.select(checked.alias("value")).select(
        F.get(parts, 0).cast(key_type).alias(key),
        F.get(parts, 1).cast(value_type).alias(value),
    )
