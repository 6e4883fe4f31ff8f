"""Intermediate tables, and file-system helpers that only list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def complete_partitions(spark: SparkSession, table_path: str, column: str) -> list[str]:
    """Values of ``column`` whose ``column=value`` folder under
    ``table_path`` holds a committed write (a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    values = []
    prefix = f"{column}="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                values.append(name[len(prefix):])
    return values


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return bool(files.exists(where))


def is_folder(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return bool(files.exists(where) and files.getFileStatus(where).isDirectory())


def stored(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and return it as read from there, which
    cuts its lineage and tells the planner its size."""
    table.write.mode("errorifexists").parquet(path)
    return spark.read.schema(table.schema).parquet(path)
