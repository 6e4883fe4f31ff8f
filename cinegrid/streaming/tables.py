"""Batch-keyed tables written from ``foreachBatch`` sinks.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same input. Every table here writes a batch into its
own ``batch_id=<id>`` folder with overwrite, so a replay replaces its earlier
attempt instead of adding to it: the sink is idempotent and, with the
query's checkpoint, exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.session import table_path
from cinegrid.sources.storage import complete_partitions, is_folder


def table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern under which a stream finds a table: its own
    folder if it is stored as part files, else the one file among the others."""
    path = table_path(tables_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(b) for b in complete_partitions(spark, path, "batch_id"))


def read_batches(spark: SparkSession, path: str, before: int | None = None, schema: str | None = None) -> DataFrame | None:
    """Rows of every committed batch (only those below ``before`` if given)."""
    batches = [b for b in committed_batches(spark, path) if before is None or b < before]
    if not batches:
        return spark.createDataFrame([], schema) if schema else None
    reader = spark.read.option("basePath", path)
    return reader.parquet(*[f"{path}/batch_id={b}" for b in batches])


def latest_per_key(changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Merge-on-read of a changelog: the row of the highest batch per key."""
    latest = F.max_by(F.struct(*columns), F.col("batch_id"))
    return changes.groupBy(*keys).agg(latest.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])
