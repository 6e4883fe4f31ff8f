"""Joins in which one key may hold a large share of all rows, and groups by keys
with very many values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows that one task groups. Each takes some 100 to 200 bytes of its memory.
ROWS_PER_TASK = 500_000


def grouping_tasks(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """How many tasks group ``rows`` by keys that few of them share; None if the
    rows are few and Spark may choose. ``rows`` are counted, so they should be stored."""
    tasks = math.ceil(rows.count() / rows_per_task)
    return max(tasks, rows.sparkSession.sparkContext.defaultParallelism) if tasks > 1 else None


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` over a given number of tasks, those of equal ``keys`` in one. Groups
    and windows by these keys then need no further shuffle, and what a task holds
    does not grow with the input, as it does with a fixed number of partitions."""
    return rows.repartition(tasks, *keys) if tasks else rows


def join_heavy(rows: DataFrame, heavy: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join of ``rows`` with ``heavy``, which has one row for each of a few
    heavy keys.

    Spark broadcasts ``heavy`` if its size allows. If not, the rows of one key
    are spread over as many tasks as a shuffle has, by the column ``spread_by``.
    """
    spots = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    everywhere = heavy.withColumn("_spot", F.explode(F.sequence(F.lit(0), F.lit(spots - 1))))
    placed = rows.withColumn("_spot", F.pmod(F.hash(spread_by), F.lit(spots)))
    return placed.join(everywhere, [key, "_spot"], "left").drop("_spot")
