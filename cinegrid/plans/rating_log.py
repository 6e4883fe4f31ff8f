"""Rating-log jobs: the histogram pipeline, its restart, ingestion and sinks.

Each job takes its input and output locations as arguments. The functions
named after a query take ``(spark, tables_dir)``, read the ``rating_log``
table from that folder and put their outputs in a fresh folder under the
shared work root.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.operators import rating_log as rl
from cinegrid.session import new_run_dir, table_path
from cinegrid.sources.lines import read_text_lines
from cinegrid.sources.text_sinks import (
    read_key_value_tsv,
    read_lines,
    write_key_value_tsv,
)


LOG_SCHEMA = "line_id bigint, log_file string, line string"


# ---------------------------------------------------------------- jobs


def run_rating_histogram(
    spark: SparkSession,
    lines: DataFrame,
    scores_path: str,
    histogram_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Rating log lines -> per-user scores file -> histogram file.

    Writes the invalid lines to ``quarantine_path`` (Parquet), the scores as
    headerless ``user<TAB>score`` text to ``scores_path`` and the histogram
    as ``rating<TAB>users`` text, ascending by rating, to ``histogram_path``.
    The histogram is computed from the saved scores, so a stop after the
    first write resumes with :func:`run_histogram_from_scores`. Returns the
    histogram read back from the saved scores. Every output path must not
    exist yet.
    """
    classified = rl.classify_rating_lines(lines)
    # The log is read and parsed once: both writes use a compact persisted
    # copy that keeps the text only of the rejected lines. A lost executor's
    # share is recomputed from the log.
    bad = ~F.col("reason").isin("blank", "header") & F.col("reason").isNotNull()
    compact = classified.select(
        "line_id", "log_file", F.when(bad, F.col("line")).alias("line"), "user_id", "rating", "reason"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rl.quarantined_lines(compact).write.mode("errorifexists").parquet(quarantine_path)
        scores = rl.user_rating_score(rl.valid_ratings(compact))
        write_key_value_tsv(scores, "user_id", "score", scores_path, sort=False)
    finally:
        compact.unpersist()
    return run_histogram_from_scores(spark, scores_path, histogram_path)


def run_histogram_from_scores(spark: SparkSession, scores_path: str, histogram_path: str | None = None) -> DataFrame:
    """Histogram from saved ``user<TAB>score`` files, without the log.

    A line that is not two tab-separated integers makes the job fail.
    """
    scores = read_key_value_tsv(spark, scores_path, "user_id", "score")
    histogram = rl.score_histogram(scores)
    if histogram_path is not None:
        write_key_value_tsv(histogram, "rating", "users", histogram_path)
    return histogram


def rating_histogram_job(spark: SparkSession, input_path: str, intermediate_path: str, output_path: str) -> DataFrame:
    """Command-line shape of the histogram pipeline over text log files.

    Invalid lines go to ``<output_path>-quarantine``.
    """
    lines = read_text_lines(spark, input_path)
    return run_rating_histogram(spark, lines, intermediate_path, output_path, output_path.rstrip("/") + "-quarantine")


def run_rating_log_ingest(lines: DataFrame, table_path: str, quarantine_path: str, order_col: str = "line_id") -> None:
    """Write the typed ratings table partitioned by year of ``rated_on``.

    The table and its quarantine are replaced whole on a rerun, so running
    the same input twice never duplicates rows. The log is parsed once for both.
    """
    ingested = rl.ingest_rating_log(lines, order_col).persist(StorageLevel.MEMORY_AND_DISK)
    (
        rl.ingested_ratings(ingested)
        .withColumn("rated_year", F.year("rated_on"))
        .write.mode("overwrite")
        .partitionBy("rated_year")
        .parquet(table_path)
    )
    rl.ingest_quarantine(ingested).write.mode("overwrite").parquet(quarantine_path)
    ingested.unpersist()


def read_ingested_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(
        "line_id", "log_file", "movie_id", "user_id", "rating", "rated_on"
    )


# ---------------------------------------------------------------- queries


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(tables_dir, "rating_log"))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "rating_histogram")
    return run_rating_histogram(
        spark, _log(spark, tables_dir), f"{run}/scores", f"{run}/histogram", f"{run}/quarantine"
    )


def run_ratings_scan(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """``(line_id, user_id, rating)`` of the valid data lines; invalid ones are
    written to ``quarantine_path`` with a reason."""
    classified = rl.classify_rating_lines(lines)
    rl.quarantined_lines(classified).write.mode("errorifexists").parquet(quarantine_path)
    return rl.valid_ratings(classified)


def ratings_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_ratings_scan(_log(spark, tables_dir), f"{new_run_dir(spark, 'ratings_scan')}/quarantine")


def rating_lines_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.rating_lines_filter(_log(spark, tables_dir))


def user_rating_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.user_rating_score(rl.ratings_scan(_log(spark, tables_dir)))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.score_histogram(rl.user_rating_score(rl.ratings_scan(_log(spark, tables_dir))))


def rating_histogram_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the scores, then rebuild the histogram from the saved files alone."""
    run = new_run_dir(spark, "rating_histogram_resume")
    scores = rl.user_rating_score(rl.ratings_scan(_log(spark, tables_dir)))
    write_key_value_tsv(scores, "user_id", "score", f"{run}/scores", sort=False)
    return run_histogram_from_scores(spark, f"{run}/scores", f"{run}/histogram")


def user_scores_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user scores written as text and loaded back with a fixed schema."""
    run = new_run_dir(spark, "user_scores_scan")
    scores = rl.user_rating_score(rl.ratings_scan(_log(spark, tables_dir)))
    write_key_value_tsv(scores, "user_id", "score", f"{run}/scores", sort=False)
    return read_key_value_tsv(spark, f"{run}/scores", "user_id", "score")


def tsv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "tsv_sink")
    histogram = rl.score_histogram(rl.user_rating_score(rl.ratings_scan(_log(spark, tables_dir))))
    write_key_value_tsv(histogram, "rating", "users", f"{run}/histogram")
    return read_lines(spark, f"{run}/histogram")


def sorted_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    histogram = rl.score_histogram(rl.user_rating_score(rl.ratings_scan(_log(spark, tables_dir))))
    return histogram.orderBy("rating")


def rating_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "rating_log_ingest")
    run_rating_log_ingest(_log(spark, tables_dir), f"{run}/ratings", f"{run}/quarantine")
    return read_ingested_ratings(spark, f"{run}/ratings")


def rating_log_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.duplicate_lines(rating_log_ingest(spark, tables_dir))


def rating_log_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.rating_log_validation_report(_log(spark, tables_dir))
