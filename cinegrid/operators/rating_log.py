"""Operators over the raw sectioned rating log.

A log file is a sequence of sections: a header line ``MOVIE_ID:`` followed by
data lines ``USER_ID,RATING,M/D/YYYY``. Lines may end in a carriage return and
carry padding; blank lines, repeated lines and malformed lines occur.

Input rows are ``(line_id, log_file, line)``; ``line_id`` increases with line
order inside a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrid.functions.text import (
    parse_int,
    parse_mdy_date,
    parsed_once,
    split_fields,
    strip_space,
    strip_trailing_space,
    trimmed_field,
)
from cinegrid.operators.sequences import fill_forward, id_bucket

# A section header: a whole number followed by a colon.
HEADER_PATTERN = r"^[+-]?[0-9]+:$"


def rating_lines_filter(lines: DataFrame) -> DataFrame:
    """Drop header lines, passing every other line through exactly as stored.

    A line is a header when, without its trailing white space (a carriage
    return included), it ends in ``:``.
    """
    is_header = strip_trailing_space("line").endswith(":")
    return lines.where(~is_header).select("line_id", "log_file", "line")


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each line the way the histogram job reads it.

    Adds ``user_id``, ``rating`` (INT) and ``reason``: null for a valid data
    line, ``'blank'`` or ``'header'`` for skipped lines, otherwise why the line
    is invalid. A data line is valid when its first two comma-separated
    fields, trimmed, are whole numbers in INT range; later fields are ignored.
    """
    # Stacked projections: every field is parsed once, later steps read
    # the parsed columns.
    fields = lines.select("*", strip_space("line").alias("_clean")).select("*", split_fields("_clean").alias("_fields"))
    parsed = fields.select(
        "*",
        parse_int(trimmed_field(F.col("_fields"), 0)).alias("_user"),
        parse_int(trimmed_field(F.col("_fields"), 1)).alias("_rating"),
    )
    reason = (
        F.when(F.col("_clean") == "", F.lit("blank"))
        .when(F.col("_clean").endswith(":"), F.lit("header"))
        .when(F.size("_fields") < 2, F.lit("missing_field"))
        .when(F.col("_user").isNull(), F.lit("bad_user"))
        .when(F.col("_rating").isNull(), F.lit("bad_rating"))
    )
    with_reason = parsed.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return parsed_once(
        with_reason.select(
            "line_id",
            "log_file",
            "line",
            F.when(ok, F.col("_user")).alias("user_id"),
            F.when(ok, F.col("_rating")).alias("rating"),
            "reason",
        )
    )


def valid_ratings(classified: DataFrame) -> DataFrame:
    """``(line_id, user_id, rating)`` of the valid data lines."""
    return classified.where(F.col("reason").isNull()).select("line_id", "user_id", "rating")


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines with their reason; blank and header lines are not errors."""
    return classified.where(~F.col("reason").isin("blank", "header")).select("line_id", "log_file", "line", "reason")


def ratings_scan(lines: DataFrame) -> DataFrame:
    """Typed ``(line_id, user_id, rating)`` rows, one per valid data line."""
    return valid_ratings(classify_rating_lines(lines))


def truncated_score(total: Column, count: Column) -> Column:
    """``total / count * 10`` in double precision, truncated toward zero and
    held within the range of INT, so that one absurd rating cannot stop a job."""
    score = (total / count) * F.lit(10)
    return F.least(F.greatest(score, F.lit(-(2.0**31))), F.lit(2.0**31 - 1)).cast("int")


def user_rating_score(ratings: DataFrame) -> DataFrame:
    """Each user's mean rating times ten, truncated toward zero, as INT.

    Evaluated as ``(sum / count) * 10`` in double precision; every rating
    counts, repeats and out-of-range values included. The aggregate is
    partial per task, so a very active user costs one row per task.
    """
    agg = ratings.groupBy("user_id").agg(
        F.sum("rating").alias("_sum"), F.count("rating").alias("_n")
    )
    return agg.select("user_id", truncated_score(F.col("_sum"), F.col("_n")).alias("score"))


def score_histogram(scores: DataFrame) -> DataFrame:
    """Users per score, the score reported divided by ten as DOUBLE."""
    return scores.groupBy("score").agg(F.count(F.lit(1)).alias("users")).select(
        (F.col("score") / F.lit(10)).alias("rating"), "users"
    )


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Strict, section-aware parse used for ingestion and the validation report.

    Adds ``section``, ``user_id``, ``rating``, ``rated_on`` and ``kind``:
    ``blank``, ``header``, ``data``, ``out_of_range`` or ``malformed``. A data
    line has exactly three fields: whole-number user, whole-number rating and a
    real M/D/YYYY date. ``section`` is set on header lines and holds the INT
    ``movie_id``, null if the header's number is no INT.
    """
    fields = lines.select("*", strip_space("line").alias("_clean")).select("*", split_fields("_clean").alias("_fields"))
    clean = F.col("_clean")
    parsed = fields.select(
        "*",
        F.when(clean.rlike(HEADER_PATTERN), F.struct(F.regexp_replace(clean, ":$", "").try_cast("int").alias("movie_id"))).alias("_header"),
        parse_int(trimmed_field(F.col("_fields"), 0)).alias("_user"),
        parse_int(trimmed_field(F.col("_fields"), 1)).alias("_rating"),
        parse_mdy_date(trimmed_field(F.col("_fields"), 2)).alias("_rated_on"),
    )
    user, rating, rated_on = F.col("_user"), F.col("_rating"), F.col("_rated_on")
    well_formed = (F.size("_fields") == 3) & user.isNotNull() & rating.isNotNull() & rated_on.isNotNull()
    kind = (
        F.when(clean == "", F.lit("blank"))
        .when(F.col("_header").isNotNull(), F.lit("header"))
        .when(well_formed & rating.between(1, 5), F.lit("data"))
        .when(well_formed, F.lit("out_of_range"))
        .otherwise(F.lit("malformed"))
    )
    with_kind = parsed.select("*", kind.alias("kind"))
    data = F.col("kind").isin("data", "out_of_range")
    return parsed_once(
        with_kind.select(
            *lines.columns,
            F.col("_header").alias("section"),
            F.when(data, user).alias("user_id"),
            F.when(data, rating).alias("rating"),
            F.when(data, rated_on).alias("rated_on"),
            "kind",
        )
    )


def attach_sections(classified: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Give each line the ``section`` of the nearest preceding header in its
    file, and that section's ``movie_id``.

    Lines are bucketed by ``line_id`` (unique, so each bucket holds a bounded
    number of rows); see :func:`cinegrid.operators.sequences.fill_forward`.
    When ``order_col`` is the text reader's ``line_order`` struct, the file
    split is the bucket.
    """
    if order_col == "line_id":
        bucket = id_bucket("line_id")
    else:
        bucket = F.col(order_col).getField("_block")
    marked = classified.withColumn("_bucket", bucket).withColumnRenamed("section", "_marker")
    filled = fill_forward(marked, "log_file", order_col, "_bucket", "_marker", "section").drop("_bucket", "_marker")
    return filled.withColumn("movie_id", F.col("section.movie_id"))


def ingest_rating_log(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """All lines with their section's ``movie_id`` and a ``reason``.

    ``reason`` is null for a row of the typed table, ``'skip'`` for blank and
    header lines, and names the fault otherwise: ``malformed``, ``no_section``
    for a data line before any header, or ``movie_out_of_range`` for one below a
    header whose number is no INT.
    """
    sectioned = attach_sections(classify_log_lines(lines), order_col)
    is_data = F.col("kind").isin("data", "out_of_range")
    reason = (
        F.when(F.col("kind").isin("blank", "header"), F.lit("skip"))
        .when(~is_data, F.lit("malformed"))
        .when(F.col("section").isNull(), F.lit("no_section"))
        .when(F.col("movie_id").isNull(), F.lit("movie_out_of_range"))
    )
    return sectioned.withColumn("reason", reason)


def ingested_ratings(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col("reason").isNull()).select(
        "line_id", "log_file", "movie_id", "user_id", "rating", "rated_on"
    )


def ingest_quarantine(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col("reason") != "skip").select("line_id", "log_file", "line", "reason")


def rating_log_validation_report(lines: DataFrame) -> DataFrame:
    """Lines per file and kind (blank, header, data, out_of_range, malformed)."""
    return classify_log_lines(lines).groupBy("log_file", "kind").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_lines(ratings: DataFrame) -> DataFrame:
    """Per file and movie of :func:`ingested_ratings`: valid lines, lines that
    repeat another's user, rating and day, and users with such lines."""
    copies = ratings.groupBy("log_file", "movie_id", "user_id", "rating", "rated_on").agg(F.count("*").alias("n"))
    return copies.groupBy("log_file", "movie_id").agg(
        F.sum("n").alias("lines"),
        F.sum(F.col("n") - 1).alias("repeated_lines"),
        F.count_distinct(F.when(F.col("n") > 1, F.col("user_id"))).alias("users"),
    )
