"""Order-dependent operators over very long ordered groups.

A rating log carries each line's movie only in the nearest preceding header
line of the same file. A window over a whole file would put that file in one
task, and one file can hold a large share of all lines. Instead the lines are
cut into buckets of bounded size (``line_id div 2^20`` for tables, where ids
are unique, or the file split for text), the last marker of each bucket is
found by a partial aggregate, a small window over the bucket summary carries
the marker into later buckets, and a window bounded by one bucket fills the
rows inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket when buckets come from unique, increasing ids.
ID_BUCKET_BITS = 20


def id_bucket(id_col: str | Column, bits: int = ID_BUCKET_BITS) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.shiftright(c, bits)


def fill_forward(
    df: DataFrame,
    group_col: str,
    order_col: str,
    bucket_col: str,
    marker_col: str,
    out_col: str,
) -> DataFrame:
    """Give every row the value of ``marker_col`` from the nearest row at or
    before it (by ``order_col``) in the same ``group_col`` whose marker is not
    null. Rows with no such row get null.

    ``bucket_col`` must be non-decreasing in ``order_col`` within a group and
    bound the number of rows per (group, bucket).
    """
    summary = (
        df.groupBy(group_col, bucket_col)
        .agg(F.max_by(F.when(F.col(marker_col).isNotNull(), F.col(marker_col)), F.when(F.col(marker_col).isNotNull(), F.col(order_col))).alias("_last"))
    )
    carry_window = (
        Window.partitionBy(group_col).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = summary.select(
        group_col,
        bucket_col,
        F.last("_last", ignorenulls=True).over(carry_window).alias("_carry"),
    )
    inner_window = (
        Window.partitionBy(group_col, bucket_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = df.withColumn("_inner", F.last(marker_col, ignorenulls=True).over(inner_window))
    return (
        filled.join(carry, [group_col, bucket_col], "left")
        .withColumn(out_col, F.coalesce(F.col("_inner"), F.col("_carry")))
        .drop("_inner", "_carry")
    )
