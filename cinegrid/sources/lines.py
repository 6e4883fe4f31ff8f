"""Distributed readers for raw text lines.

Two shapes of input carry the same information:

* plain text files, as the batch jobs receive them: read with
  ``spark.read.text`` and tagged with their file and position;
* tables of lines (``line_id``, ``line`` and an optional file column), where
  ``line_id`` already increases with line order.

Both readers return ``line_id`` (unique BIGINT) and ``line``; the text reader
also returns ``log_file`` and an ``line_order`` struct that sorts the lines of a
file in their order, across splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str | list[str], line_sep: str | None = None) -> DataFrame:
    """Read text files into ``(log_file, line_id, line_order, line)`` rows.

    ``line_order`` is ``struct(file_block_start, line_id)``: splits of one file
    sort by their byte offset and lines within a split by the increasing id,
    so ordering by ``(log_file, line_order)`` reproduces file order.
    """
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.load(path)
    line_id = F.monotonically_increasing_id()
    return (
        df.select(
            F.col("_metadata.file_path").alias("log_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            line_id.alias("line_id"),
            F.col("value").alias("line"),
        )
        .withColumn("line_order", F.struct(F.col("_block"), F.col("line_id")))
        .drop("_block")
    )
