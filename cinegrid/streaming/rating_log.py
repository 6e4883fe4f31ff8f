"""Incremental ingestion of rating-log files as they arrive.

The file source records every file it has handed to a micro-batch in the
query's checkpoint, so each file is read once, also across restarts. Files
arrive whole and a section never continues into another file, so each
micro-batch attaches headers to data lines on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrid.operators import rating_log as rl
from cinegrid.session import new_run_dir
from cinegrid.streaming.events import run_until_caught_up
from cinegrid.streaming.tables import read_batches, table_files, write_batch

LINES_SCHEMA = "line_id bigint, log_file string, line string"


def log_text_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw text log files arriving in ``source_dir``, one row per line with its
    file and the start of its split; the sink numbers the lines."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(source_dir)
    return raw.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def number_lines(batch: DataFrame, batch_id: int) -> DataFrame:
    """Give the text lines of a micro-batch their ``line_id`` and
    ``line_order``, as the batch reader does.

    The lines of each split are counted first, and each split's numbers start
    where those of the one before it end. So a batch may have any number of
    splits; the id holds the batch (20 bits) and the line within the batch (43),
    is unique over all batches and the same on a replay.
    """
    place = F.monotonically_increasing_id()
    lines = batch.withColumn("_split", F.shiftright(place, 33)).withColumn("_line", place.bitwiseAND(2**33 - 1))
    before = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each task of the scan.
    starts = lines.groupBy("_split").agg(F.count(F.lit(1)).alias("_lines"))
    starts = starts.select("_split", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_start"))
    within = F.col("_start") + F.col("_line")
    line_id = F.when((within < 2**43) & F.lit(batch_id < 2**20), F.lit(batch_id * 2**43).cast("bigint") + within)
    numbered = lines.join(F.broadcast(starts), "_split").withColumn(
        "line_id", F.coalesce(line_id, F.raise_error(F.lit("too many lines or batches to number")).cast("bigint"))
    )
    return numbered.select("log_file", "line_id", F.struct(F.col("block").alias("_block"), "line_id").alias("line_order"), "line")


def log_table_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Tables of log lines ``(line_id, log_file, line)`` arriving as Parquet files."""
    reader = spark.readStream.format("parquet").schema(LINES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def run_incremental_ingest(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Append each batch's typed ratings (partitioned by year of rated_on)
    and its quarantined lines, under the batch's own folder. ``lines`` comes
    from :func:`log_text_stream` or :func:`log_table_stream`."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        if "line_id" in batch.columns:
            ingested = rl.ingest_rating_log(batch).persist()
        else:
            ingested = rl.ingest_rating_log(number_lines(batch, batch_id), "line_order").persist()
        typed = rl.ingested_ratings(ingested).withColumn("rated_year", F.year("rated_on"))
        write_batch(typed, table_path, batch_id, partition_by=["rated_year"])
        write_batch(rl.ingest_quarantine(ingested), quarantine_path, batch_id)
        ingested.unpersist()

    return run_until_caught_up(lines.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "line_id bigint, log_file string, movie_id int, user_id int, rating int, rated_on date, batch_id int"
    return read_batches(spark, table_path, schema=schema).select(
        "line_id", "log_file", "movie_id", "user_id", "rating", "rated_on"
    )


def rating_log_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "rating_log_incremental_ingest")
    lines = log_table_stream(spark, *table_files(spark, tables_dir, "rating_log"))
    run_incremental_ingest(spark, lines, f"{run}/ratings", f"{run}/quarantine", f"{run}/checkpoint")
    return read_ingested(spark, f"{run}/ratings")
