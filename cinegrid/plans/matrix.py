"""Matrix-addition jobs and the queries over the ``matrix_lines`` table.

``run_matrix_add_outer`` is the full three-stage job: parse and resolve each
operand, save each operand's dense blocks, add the saved blocks and write the
result grids. ``run_matrix_add_inner`` adds only over blocks both operands
touch, summing sparse cells first and building dense blocks once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.operators import matrix as mx
from cinegrid.session import new_run_dir, read_table, work_root
from cinegrid.sources.lines import read_text_lines
from cinegrid.sources.storage import stored
from cinegrid.sources.text_sinks import write_lines

# Rows per Parquet row group for dense blocks: the vectorized reader never
# spans row groups, so this bounds a read batch to a few megabytes however
# large the reader's row batch size is.
BLOCK_ROW_GROUP_BYTES = 8 * 1024 * 1024


def _parse_operands(
    spark: SparkSession, m_lines: DataFrame, n_lines: DataFrame, quarantine_path: str, order_col: str
) -> tuple[DataFrame, DataFrame]:
    """Parse both operands once: write their rejected lines to
    ``quarantine_path`` and return each operand's resolved cells, saved in
    the session's checkpoint folder so later steps never re-read the lines."""
    work_root(spark)
    classified = mx.classify_matrix_lines(m_lines.withColumn("matrix", F.lit("M"))).unionByName(
        mx.classify_matrix_lines(n_lines.withColumn("matrix", F.lit("N")))
    )
    bad = F.col("reason").isNotNull() & (F.col("reason") != "blank")
    # Text is kept only for rejected lines; a lost executor's share is
    # recomputed from the lines.
    compact = classified.select(
        order_col, "matrix", F.when(bad, F.col("line")).alias("line"), "i", "j", "v", "reason",
        *([] if order_col == "line_id" else ["line_id"]),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        mx.matrix_quarantine(compact).write.mode("errorifexists").parquet(quarantine_path)
        valid = compact.where(F.col("reason").isNull())
        cells = mx.last_write_wins(valid, order_col).checkpoint(eager=True)
    finally:
        compact.unpersist()
    return cells.where(F.col("matrix") == "M").drop("matrix"), cells.where(F.col("matrix") == "N").drop("matrix")


def save_blocks(blocks: DataFrame, path: str) -> None:
    """Save dense blocks as a Parquet table; fails when ``path`` exists."""
    blocks.write.mode("errorifexists").option("parquet.block.size", BLOCK_ROW_GROUP_BYTES).parquet(path)


def load_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


#: A dense block is some 60,000 characters of text, nearly all of them zeros.
COMPRESSION = "gzip"
#: Compressed files are read whole by one task each.
RECORDS_PER_FILE = 10_000


def _write_in_order(grids: DataFrame, path: str, layout: str, compression: str) -> None:
    make = mx.tsv_block_record if layout == "tsv" else mx.tuple_block_record
    records = grids.select(make(F.col("bi"), F.col("bj"), F.col("grid")).alias("record"))
    # The text writer ends every record with a line feed; the record already
    # ends with one, so drop it from the value.
    value = F.expr("substring(record, 1, length(record) - 1)")
    writer = records.select(value.alias("value")).write.mode("errorifexists").option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(path, compression=compression)


def write_block_records(blocks: DataFrame, path: str, layout: str = "tsv", cols: int = mx.BLOCK_COLS, compression: str = "none") -> None:
    """Write one text record per stored block, ascending by ``(bi, bj)``; ``cols``
    is the block width. If the cells are at hand, :func:`write_cell_records` sorts
    those instead."""
    in_order = blocks.select("bi", "bj", "data").orderBy("bi", "bj")
    _write_in_order(in_order.select("bi", "bj", mx.grid_text(F.col("data"), cols).alias("grid")), path, layout, compression)


def write_cell_records(cells: DataFrame, path: str, layout: str = "tsv", compression: str = "none") -> None:
    """Write the blocks of distinct cells ``(i, j, v)`` as text records in order.

    The sparse cells are sorted, and each block is built and printed once.
    ``compression`` is one of Spark's for text files.
    """
    _write_in_order(mx.to_grids(cells), path, layout, compression)


def read_block_records(spark: SparkSession, path: str, layout: str = "tsv") -> DataFrame:
    """Read block records back, one row per block with its full text."""
    if layout == "tsv":
        sep, pattern = "\n\n", r"^([0-9]+)\t([0-9]+)\t"
    else:
        sep, pattern = ")\n", r"^\(\(([0-9]+),([0-9]+)\),"
    raw = spark.read.option("lineSep", sep).text(path).where(F.col("value") != "")
    record = F.concat(F.col("value"), F.lit(sep))
    return raw.select(
        F.regexp_extract("value", pattern, 1).cast("int").alias("bi"),
        F.regexp_extract("value", pattern, 2).cast("int").alias("bj"),
        record.alias("record"),
    )


def run_matrix_add_outer(
    spark: SparkSession,
    m_lines: DataFrame,
    n_lines: DataFrame,
    m_blocks_path: str,
    n_blocks_path: str,
    output_path: str,
    quarantine_path: str,
    order_col: str = "line_id",
) -> DataFrame:
    """M + N over every block either operand touches.

    Writes rejected lines to ``quarantine_path``, each operand's dense blocks
    to its blocks path, and the summed blocks as tab-separated grids to
    ``output_path``, in text files compressed by gzip. Returns the sparse sum:
    one ``(i, j, v)`` row per cell held by M or N.
    """
    m, n = _parse_operands(spark, m_lines, n_lines, quarantine_path, order_col)
    save_blocks(mx.to_blocks(m, keys=()), m_blocks_path)
    save_blocks(mx.to_blocks(n, keys=()), n_blocks_path)
    # Cells are added before they become dense: only sparse rows are joined up.
    summed = stored(spark, mx.sparse_sum(m, n), new_run_dir(spark, "matrix_sum"))
    write_cell_records(summed, output_path, "tsv", COMPRESSION)
    return summed


def run_matrix_add_inner(
    spark: SparkSession,
    m_lines: DataFrame,
    n_lines: DataFrame,
    output_path: str,
    quarantine_path: str,
    order_col: str = "line_id",
) -> DataFrame:
    """M + N over the blocks both operands touch, written as tuple-style
    grids in text files compressed by gzip.

    Returns the sparse sum over the kept blocks.
    """
    m, n = _parse_operands(spark, m_lines, n_lines, quarantine_path, order_col)
    kept = stored(spark, mx.sparse_sum_shared_blocks(m, n), new_run_dir(spark, "matrix_sum"))
    write_cell_records(kept, output_path, "tuple", COMPRESSION)
    return kept


def run_matrix_multiply(
    spark: SparkSession, m_lines: DataFrame, n_lines: DataFrame, output_path: str, quarantine_path: str, order_col: str = "line_id"
) -> DataFrame:
    """M times N as coordinate lines ``I,J,V``, in order of their cells.

    Only cells with a common inner index are written; all others are zero.
    Returns the product as :func:`~cinegrid.operators.matrix.sparse_product` does.
    """
    m, n = _parse_operands(spark, m_lines, n_lines, quarantine_path, order_col)
    product = mx.sparse_product(m, n).checkpoint(eager=True)
    write_lines(product.select("i", "j", F.concat_ws(",", "i", "j", "v").alias("line")), output_path, order_by=["i", "j"])
    return product


def matrix_add_outer_job(spark: SparkSession, m_path: str, n_path: str, m_blocks_path: str, n_blocks_path: str, output_path: str) -> DataFrame:
    """Command-line shape over text files; rejects go to ``<output_path>-quarantine``."""
    return run_matrix_add_outer(
        spark,
        read_text_lines(spark, m_path),
        read_text_lines(spark, n_path),
        m_blocks_path,
        n_blocks_path,
        output_path,
        output_path.rstrip("/") + "-quarantine",
        order_col="line_order",
    )


def matrix_add_inner_job(spark: SparkSession, m_path: str, n_path: str, output_path: str) -> DataFrame:
    return run_matrix_add_inner(
        spark,
        read_text_lines(spark, m_path),
        read_text_lines(spark, n_path),
        output_path,
        output_path.rstrip("/") + "-quarantine",
        order_col="line_order",
    )


def matrix_multiply_job(spark: SparkSession, m_path: str, n_path: str, output_path: str) -> DataFrame:
    return run_matrix_multiply(
        spark,
        read_text_lines(spark, m_path),
        read_text_lines(spark, n_path),
        output_path,
        output_path.rstrip("/") + "-quarantine",
        order_col="line_order",
    )


# ---------------------------------------------------------------- queries


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matrix_lines").select("line_id", "matrix", "line")


def _operand(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _lines(spark, tables_dir).where(F.col("matrix") == name).select("line_id", "line")


def _lww(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.last_write_wins(mx.matrix_scan(_lines(spark, tables_dir)))


def _operands(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    cells = stored(spark, _lww(spark, tables_dir), new_run_dir(spark, "cells"))
    return cells.where("matrix = 'M'"), cells.where("matrix = 'N'")


def _operand_blocks(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    m, n = (mx.to_blocks(cells, keys=()) for cells in _operands(spark, tables_dir))
    return m, n


def matrix_add_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "matrix_add_outer")
    return run_matrix_add_outer(
        spark,
        _operand(spark, tables_dir, "M"),
        _operand(spark, tables_dir, "N"),
        f"{run}/m_blocks",
        f"{run}/n_blocks",
        f"{run}/sum",
        f"{run}/quarantine",
    )


def matrix_add_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "matrix_add_inner")
    return run_matrix_add_inner(
        spark, _operand(spark, tables_dir, "M"), _operand(spark, tables_dir, "N"), f"{run}/sum", f"{run}/quarantine"
    )


def matrix_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "matrix_multiply")
    m, n = (_operand(spark, tables_dir, name) for name in ("M", "N"))
    return run_matrix_multiply(spark, m, n, f"{run}/product", f"{run}/quarantine")


def run_matrix_scan(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """``(line_id, matrix, i, j, v)`` of the valid lines; rejected ones are
    written to ``quarantine_path`` with a reason."""
    classified = mx.classify_matrix_lines(lines)
    mx.matrix_quarantine(classified).write.mode("errorifexists").parquet(quarantine_path)
    return mx.valid_entries(classified)


def matrix_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_matrix_scan(_lines(spark, tables_dir), f"{new_run_dir(spark, 'matrix_scan')}/quarantine")


def matrix_last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lww(spark, tables_dir)


def matrix_block_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.block_coords(mx.matrix_scan(_lines(spark, tables_dir))).select(
        "line_id", "matrix", "bi", "bj", "li", "lj", "v"
    )


def matrix_to_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.to_blocks(_lww(spark, tables_dir))


def block_add_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, n = _operand_blocks(spark, tables_dir)
    return mx.block_add(m, n, "inner")


def block_add_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, n = _operand_blocks(spark, tables_dir)
    return mx.block_add(m, n, "outer")


def block_text_sink_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "block_text_sink_tsv")
    summed = mx.sparse_sum(*_operands(spark, tables_dir))
    write_cell_records(stored(spark, summed, f"{run}/cells"), f"{run}/blocks", "tsv", COMPRESSION)
    return read_block_records(spark, f"{run}/blocks", "tsv")


def block_text_sink_tuple(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "block_text_sink_tuple")
    summed = mx.sparse_sum_shared_blocks(*_operands(spark, tables_dir))
    write_cell_records(stored(spark, summed, f"{run}/cells"), f"{run}/blocks", "tuple", COMPRESSION)
    return read_block_records(spark, f"{run}/blocks", "tuple")


def block_matrix_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "block_matrix_store")
    save_blocks(mx.to_blocks(_lww(spark, tables_dir)), f"{run}/blocks")
    return load_blocks(spark, f"{run}/blocks").select("matrix", "bi", "bj", "data")


def matrix_add_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = _lww(spark, tables_dir)
    s = mx.sparse_sum(cells.where(F.col("matrix") == "M"), cells.where(F.col("matrix") == "N"))
    return s.where(F.col("v") != 0)


def matrix_block_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.block_stats(_lww(spark, tables_dir))


def matrix_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.dimensions(_lww(spark, tables_dir))


def matrix_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.validation_report(_lines(spark, tables_dir))
