"""Sparse matrices from coordinate lines, dense blocks and block addition.

A matrix arrives as unordered ``I,J,V`` lines (zero-based row, column and a
value) with no declared shape. Work stays sparse - one row per cell - until a
result must be dense; dense 100x100 blocks are built last, one bounded
group of cells per block.

Blocks are ``(bi, bj, data)`` with ``data`` a row-major ARRAY<DOUBLE> of
``rows * cols`` values: element ``li * cols + lj`` holds cell
``(bi * rows + li, bj * cols + lj)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinegrid.functions.numbers import round_half_up
from cinegrid.functions.text import parse_finite_double, parse_int, parsed_once, split_fields, strip_space, trimmed_field
from cinegrid.operators.skew import join_heavy

# The first two fields of a line when both are whole numbers and one of them is
# below 0, whatever their length.
NEGATIVE_INDEX = r"^(-0*[1-9][0-9]*\s*,\s*[+-]?[0-9]+|[+-]?[0-9]+\s*,\s*-0*[1-9][0-9]*)\s*,"

BLOCK_ROWS = 100
BLOCK_COLS = 100

# Dense blocks that a task builds at a time.
BLOCKS_AT_ONCE = 256


# ---------------------------------------------------------------- parsing


def classify_matrix_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(line_id, matrix, line)`` rows.

    Adds ``i``, ``j`` (INT), ``v`` (DOUBLE) and ``reason``: null for a valid
    entry, else ``blank``, ``negative_index`` or ``malformed``. A valid line
    has exactly three comma-separated fields: whole numbers ``i`` and ``j``
    from 0 to 2147483647 and a finite decimal ``v`` (exponent allowed).
    """
    # Each step is its own projection, so every field is parsed once and the
    # later steps only read the parsed columns.
    fields = lines.select("*", strip_space("line").alias("_clean")).select("*", split_fields("_clean").alias("_fields"))
    parsed = fields.select(
        "*",
        parse_int(trimmed_field(F.col("_fields"), 0)).alias("_i"),
        parse_int(trimmed_field(F.col("_fields"), 1)).alias("_j"),
        parse_finite_double(trimmed_field(F.col("_fields"), 2)).alias("_v"),
    )
    numeric = (F.size("_fields") == 3) & F.col("_i").isNotNull() & F.col("_j").isNotNull() & F.col("_v").isNotNull()
    reason = (
        F.when(F.col("_clean") == "", F.lit("blank"))
        .when(numeric & (F.col("_i") >= 0) & (F.col("_j") >= 0), F.lit(None))
        .when((F.size("_fields") == 3) & F.col("_v").isNotNull() & F.col("_clean").rlike(NEGATIVE_INDEX), F.lit("negative_index"))
        .otherwise(F.lit("malformed"))
    )
    with_reason = parsed.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return parsed_once(
        with_reason.select(
            *lines.columns,
            F.when(ok, F.col("_i")).alias("i"),
            F.when(ok, F.col("_j")).alias("j"),
            F.when(ok, F.col("_v")).alias("v"),
            "reason",
        )
    )


def matrix_scan(lines: DataFrame) -> DataFrame:
    """``(line_id, matrix, i, j, v)``, one row per valid line; repeats kept."""
    return valid_entries(classify_matrix_lines(lines))


def valid_entries(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select("line_id", "matrix", "i", "j", "v")


def matrix_quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason (blank lines are skipped, not rejected)."""
    return classified.where(F.col("reason").isNotNull() & (F.col("reason") != "blank")).select(
        "line_id", "matrix", "line", "reason"
    )


def last_write_wins(entries: DataFrame, order_col: str = "line_id", keys: tuple[str, ...] = ("matrix",)) -> DataFrame:
    """One row per (matrix, i, j): the value of the latest line, never a sum.

    ``max_by`` is a partial aggregate, so a cell repeated many times costs
    one buffer per task before the shuffle.
    """
    return entries.groupBy(*keys, "i", "j").agg(F.max_by("v", order_col).alias("v"))


def block_coords(entries: DataFrame, rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    """Add the block ``(bi, bj)`` and the offset ``(li, lj)`` inside it."""
    return entries.select(
        "*",
        F.expr(f"i div {rows}").cast("int").alias("bi"),
        F.expr(f"j div {cols}").cast("int").alias("bj"),
        (F.col("i") % rows).cast("int").alias("li"),
        (F.col("j") % cols).cast("int").alias("lj"),
    )


# ---------------------------------------------------------------- dense blocks


def _whole_blocks(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key`` in batches that end with a block: one that goes on
    in the next batch is carried over."""
    carry = None
    for batch in batches:
        pdf = batch.to_pandas()
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = (pdf[key] == pdf[key].iloc[-1]).all(axis=1).to_numpy()
        carry = pdf[last]
        if not last.all():
            yield pdf[~last].reset_index(drop=True)
    if carry is not None:
        yield carry.reset_index(drop=True)


def _block_bounds(pdf: pd.DataFrame, key: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """First row of each block and the row after its last."""
    starts = np.flatnonzero((pdf[key] != pdf[key].shift()).any(axis=1).to_numpy())
    return starts, np.append(starts[1:], len(pdf))


def _dense_rows(pdf: pd.DataFrame, key: list[str], rows: int, cols: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Keys and elements of the dense blocks of cells sorted by ``key``,
    ``BLOCKS_AT_ONCE`` at a time and one block a row."""
    starts, ends = _block_bounds(pdf, key)
    offset = (pdf["li"].to_numpy() * cols + pdf["lj"].to_numpy()).astype(np.int64)
    values = pdf["v"].to_numpy(dtype=np.float64)
    for first in range(0, len(starts), BLOCKS_AT_ONCE):
        s, e = starts[first : first + BLOCKS_AT_ONCE], ends[first : first + BLOCKS_AT_ONCE]
        data = np.zeros((len(s), rows * cols))
        block = np.repeat(np.arange(len(s)), e - s)
        span = np.arange(s[0], e[-1])
        data[block, offset[span]] = values[span]
        yield pdf[key].iloc[s], data + 0.0


def _batch(keys: pd.DataFrame, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(pa.array(keys[k]) for k in keys), column], [*keys, name])


def _arrays(blocks: Sequence[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, blocks)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(blocks)))


def to_blocks(cells: DataFrame, keys: tuple[str, ...] = ("matrix",), rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    """Gather distinct cells ``(*keys, i, j, v)`` into zero-filled dense blocks.

    Cells are clustered by block and sorted inside each partition, then
    scattered into zero arrays with numpy, many blocks per Arrow batch; a
    block that continues into the next batch is carried over, so memory
    stays at one batch plus one block (at most ``rows * cols`` cells)
    whatever the data size. A stored -0.0 becomes +0.0.
    """
    return _gather(cells, keys, rows, cols, False, "data array<double>", _arrays)


def to_grids(cells: DataFrame, rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    """The blocks of distinct cells ``(i, j, v)`` as ``(bi, bj, grid)`` in order of
    their keys, with ``grid`` the block's text. The sparse cells are sorted, never
    dense blocks, and each block is printed where it is built, so a task holds few
    of them at a time."""
    return _gather(cells, (), rows, cols, True, "grid string", lambda blocks: pa.array(_grids(blocks, cols), pa.string()))


def _gather(
    cells: DataFrame, keys: tuple[str, ...], rows: int, cols: int, in_order: bool, column: str, finish: Callable[[np.ndarray], pa.Array]
) -> DataFrame:
    key = [*keys, "bi", "bj"]
    c = block_coords(cells, rows, cols).select(*key, "li", "lj", "v")
    key_types = ", ".join(f"{k} {c.schema[k].dataType.simpleString()}" for k in key)

    def scatter(batches):
        for pdf in _whole_blocks(batches, key):
            for blocks, data in _dense_rows(pdf, key, rows, cols):
                yield _batch(blocks, column.split()[0], finish(data))

    return _clustered(c, key, in_order).mapInArrow(scatter, f"{key_types}, {column}")


def _clustered(rows: DataFrame, key: list[str], in_order: bool = False) -> DataFrame:
    """Rows of one block side by side in one partition."""
    # A dense block is far larger than its cells, so Spark must not merge tasks by
    # the size of the cells: the number of tasks is given.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deal = rows.repartitionByRange if in_order else rows.repartition
    return deal(tasks, *key).sortWithinPartitions(*key)


def _elements(blocks: DataFrame, of_m: bool) -> DataFrame:
    """The non-zero elements of each block, and its last one, which tells its length."""
    each = blocks.select("bi", "bj", F.size("data").alias("size"), F.posexplode("data").alias("k", "v"))
    return each.where("v != 0 or k = size - 1").select("bi", "bj", F.lit(of_m).alias("of_m"), "k", "v")


def block_add(m_blocks: DataFrame, n_blocks: DataFrame, how: str = "outer") -> DataFrame:
    """Element-wise sum of two block matrices ``(bi, bj, data)``.

    ``how='outer'`` keeps a block present in either operand (a missing block
    reads as zeros, so a one-sided block comes out unchanged);
    ``how='inner'`` keeps blocks present in both.

    Blocks meet as their non-zero elements: dense blocks are neither shuffled nor
    sorted nor broadcast, and are mostly zeros.
    """
    if how not in ("outer", "inner"):
        raise ValueError("how must be 'outer' or 'inner'")
    key = ["bi", "bj"]
    elements = _elements(m_blocks, True).union(_elements(n_blocks, False))

    def add(batches):
        for pdf in _whole_blocks(batches, key):
            of_m, k, v = (pdf[name].to_numpy() for name in ("of_m", "k", "v"))
            bounds = list(zip(*_block_bounds(pdf, key), strict=True))
            if how == "inner":
                bounds = [(s, e) for s, e in bounds if of_m[s:e].any() and not of_m[s:e].all()]
            for first in range(0, len(bounds), BLOCKS_AT_ONCE):
                some = bounds[first : first + BLOCKS_AT_ONCE]
                # An element comes at most once from each operand.
                sums = [np.bincount(k[s:e], weights=v[s:e]) + 0.0 for s, e in some]
                yield _batch(pdf[key].iloc[[s for s, _ in some]], "data", _arrays(sums))

    return _clustered(elements, key).mapInArrow(add, "bi int, bj int, data array<double>")


# ---------------------------------------------------------------- sparse sums


def sparse_sum(m_cells: DataFrame, n_cells: DataFrame) -> DataFrame:
    """``(i, j, v)`` for every cell held by M or N: v = M's value or 0 plus
    N's value or 0, exact zero as +0.0. Both inputs hold distinct cells."""
    both = m_cells.select("i", "j", "v").unionByName(n_cells.select("i", "j", "v"))
    return both.groupBy("i", "j").agg((F.sum("v") + F.lit(0.0)).alias("v"))


def block_keys(cells: DataFrame, rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    return cells.select(
        F.expr(f"i div {rows}").cast("int").alias("bi"), F.expr(f"j div {cols}").cast("int").alias("bj")
    ).distinct()


def sparse_sum_shared_blocks(m_cells: DataFrame, n_cells: DataFrame, rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    """The sparse sum restricted to blocks both operands touch.

    Matching is by block, never by cell: a one-sided cell inside a shared
    block is kept. The block-key sets hold one row per touched block.
    """
    shared = block_keys(m_cells, rows, cols).intersect(block_keys(n_cells, rows, cols))
    s = sparse_sum(m_cells, n_cells)
    keyed = s.select(
        "*", F.expr(f"i div {rows}").cast("int").alias("bi"), F.expr(f"j div {cols}").cast("int").alias("bj")
    )
    return keyed.join(shared, ["bi", "bj"], "left_semi").select("i", "j", "v")


# ---------------------------------------------------------------- products


def sparse_product(m_cells: DataFrame, n_cells: DataFrame, cells_per_part: int = 2000) -> DataFrame:
    """``(i, j, v, terms)`` of M times N for every cell with a common inner index.

    ``v`` is the sum of ``M(i, k) * N(k, j)`` and ``terms`` the number of such
    ``k``; explicit zeros count. An exact zero is +0.0. Both inputs hold distinct
    cells; their shapes need not match.

    Column ``k`` of M meets row ``k`` of N in a join whose products are summed
    before they are shuffled. A column or row of more than ``cells_per_part``
    cells is cut into parts, and each pair of parts is a join key of its own. So
    a dense inner index is spread over tasks, and a cell is copied only once for
    each part on the other side.
    """
    m = m_cells.select(F.col("j").alias("k"), "i", F.col("v").alias("a"))
    n = n_cells.select(F.col("i").alias("k"), "j", F.col("v").alias("b"))
    one, none = F.lit(1), F.lit(0)
    cells = m.select("k", one.alias("m"), none.alias("n")).union(n.select("k", none, one)).groupBy("k").agg(F.sum("m").alias("m"), F.sum("n").alias("n"))
    parts = [F.greatest(F.ceil(F.col(side) / cells_per_part), one).cast("int").alias(f"{side}_parts") for side in ("m", "n")]
    heavy = cells.where(F.greatest("m", "n") > cells_per_part).where("m > 0 and n > 0").select("k", *parts)

    def dealt(side: DataFrame, outer: str, own: str, other: str) -> DataFrame:
        placed = join_heavy(side, heavy, "k", outer)
        own_part = F.pmod(F.xxhash64(outer), F.coalesce(f"{own}_parts", one)).alias(f"{own}_part")
        copies = F.explode(F.sequence(none.cast("long"), F.coalesce(f"{other}_parts", one).cast("long") - 1)).alias(f"{other}_part")
        return placed.select(*side.columns, own_part, copies)

    pairs = dealt(m, "i", "m", "n").join(dealt(n, "j", "n", "m"), ["k", "m_part", "n_part"])
    return pairs.groupBy("i", "j").agg((F.sum(F.col("a") * F.col("b")) + F.lit(0.0)).alias("v"), F.count("*").alias("terms"))


# ---------------------------------------------------------------- reports


def block_stats(cells: DataFrame, rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    """Per touched block of each matrix: entries, non-zeros, sum and max |v|."""
    c = block_coords(cells, rows, cols)
    return c.groupBy("matrix", "bi", "bj").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("v") != 0, True)).alias("nonzeros"),
        F.sum("v").alias("total"),
        F.max(F.abs("v")).alias("max_abs"),
    )


def dimensions(cells: DataFrame, rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    """Inferred shape and fill of each matrix, and whether all shapes agree."""
    per = cells.groupBy("matrix").agg(
        (F.max("i").cast("bigint") + 1).alias("n_rows"),
        (F.max("j").cast("bigint") + 1).alias("n_cols"),
        F.count(F.lit(1)).alias("cells"),
    )
    blocks = block_keys_by_matrix(cells, rows, cols).groupBy("matrix").agg(F.count(F.lit(1)).alias("blocks"))
    # One row per matrix, so the window over all rows is tiny.
    everything = Window.partitionBy()
    shapes = F.size(F.collect_set(F.struct("n_rows", "n_cols")).over(everything))
    return per.join(blocks, "matrix").select(
        "matrix", "n_rows", "n_cols", "cells", "blocks", (shapes == 1).alias("same_shape")
    )


def block_keys_by_matrix(cells: DataFrame, rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    return cells.select(
        "matrix", F.expr(f"i div {rows}").cast("int").alias("bi"), F.expr(f"j div {cols}").cast("int").alias("bj")
    ).distinct()


def validation_report(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Lines per matrix and kind: blank, negative_index, malformed,
    superseded (a later valid line gives the same cell) or current."""
    classified = classify_matrix_lines(lines)
    valid = classified.where(F.col("reason").isNull())
    by_line = valid.groupBy("matrix", "i", "j", order_col).agg(F.count(F.lit(1)).alias("n"))
    cells = by_line.groupBy("matrix", "i", "j").agg(F.max_by("n", order_col).alias("current"), F.sum("n").alias("all"))
    kinds = F.create_map(F.lit("current"), F.col("current"), F.lit("superseded"), F.col("all") - F.col("current"))
    kinds_valid = cells.select("matrix", F.explode(kinds).alias("kind", "lines")).where("lines > 0")
    kinds_bad = classified.where(F.col("reason").isNotNull()).select("matrix", F.col("reason").alias("kind"), F.lit(1).cast("bigint").alias("lines"))
    return kinds_valid.unionByName(kinds_bad).groupBy("matrix", "kind").agg(F.sum("lines").alias("lines"))


# ---------------------------------------------------------------- text layout


def _grids(blocks: Iterable[np.ndarray], cols: int) -> list[str]:
    """The grid of each block: lines of ``cols`` cells ``<TAB>%.3f``, each
    followed by a line feed. An all-zero line, the bulk of a sparse block, is
    one shared constant."""
    zero_line = "\t0.000" * cols + "\n"
    line = "\t%.3f" * cols + "\n"
    out = []
    for values in blocks:
        grid_rows = round_half_up(np.asarray(values, dtype=np.float64)).reshape(-1, cols)
        filled = np.asarray(values).reshape(-1, cols).any(axis=1)
        out.append("".join(line % tuple(row) if some else zero_line for row, some in zip(grid_rows, filled, strict=True)))
    return out


def grid_text(data: Column, cols: int = BLOCK_COLS) -> Column:
    """The grids of dense blocks that are at hand; :func:`to_grids` prints cells."""

    @F.pandas_udf("string")
    def grid(data: pd.Series) -> pd.Series:
        return pd.Series(_grids(data, cols), dtype=object)

    return grid(data)


def tsv_block_record(bi: Column, bj: Column, grid: Column) -> Column:
    """``bi<TAB>bj<TAB>``, the grid, then an empty line."""
    return F.concat(bi.cast("string"), F.lit("\t"), bj.cast("string"), F.lit("\t\n"), grid, F.lit("\n"))


def tuple_block_record(bi: Column, bj: Column, grid: Column) -> Column:
    """``((bi,bj),``, the grid, then ``)``."""
    return F.concat(F.lit("(("), bi.cast("string"), F.lit(","), bj.cast("string"), F.lit("),\n"), grid, F.lit(")\n"))


def nonzero_cells(blocks: DataFrame, rows: int = BLOCK_ROWS, cols: int = BLOCK_COLS) -> DataFrame:
    """``(i, j, v)`` for the non-zero elements of ``(bi, bj, data)`` blocks."""
    e = blocks.select("bi", "bj", F.posexplode("data").alias("k", "v")).where(F.col("v") != 0)
    return e.select(
        (F.col("bi") * rows + F.expr(f"k div {cols}")).cast("int").alias("i"),
        (F.col("bj") * cols + F.col("k") % cols).cast("int").alias("j"),
        "v",
    )
