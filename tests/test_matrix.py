import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinegrid.operators import matrix as mx
from cinegrid.plans import matrix as jobs

# The small sample operands: 4 x 3 matrices, rows i = 0..3, columns j = 0..2.
M = [[87.892, 95.891, 62.272], [55.774, 12.850, 17.923], [40.835, 25.771, 40.581], [25.805, 28.638, 88.290]]
N = [[35.742, 71.047, 4.006], [46.662, 81.552, 43.122], [95.006, 55.559, 8.298], [6.816, 33.330, 46.305]]
SAVED_TUPLE_OUTPUT_MD5 = "09978b5c3e5778835c8c2cd2b7149519"


def text_lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_id bigint, line string")


def grid_lines(grid):
    return [f"{i},{j},{v}" for i, row in enumerate(grid) for j, v in enumerate(row)]


def sparse(df):
    return {(r.i, r.j): r.v for r in df.collect()}


def test_tsv_layout_of_one_block(spark, tmp_dir):
    blocks = mx.to_blocks(spark.createDataFrame([(0, 1, 12.5), (1, 0, -3.0)], "i int, j int, v double"), keys=(), rows=2, cols=2)
    jobs.write_block_records(blocks, f"{tmp_dir}/out", "tsv", cols=2)
    back = jobs.read_block_records(spark, f"{tmp_dir}/out", "tsv").collect()
    assert [(r.bi, r.bj, r.record) for r in back] == [(0, 0, "0\t0\t\n\t0.000\t12.500\n\t-3.000\t0.000\n\n")]


def test_sorted_cells_and_sorted_blocks_give_the_same_text(spark, tmp_dir):
    cells = [(i * 37 % 900, i * 101 % 700, i / 8) for i in range(400)]
    cells = spark.createDataFrame(cells, "i int, j int, v double").repartition(7)
    jobs.write_cell_records(cells, f"{tmp_dir}/cells")
    jobs.write_block_records(mx.to_blocks(cells, keys=()), f"{tmp_dir}/blocks")
    texts = []
    for name in ("cells", "blocks"):
        parts = sorted(p for p in os.listdir(f"{tmp_dir}/{name}") if p.startswith("part-"))
        texts.append("".join(open(f"{tmp_dir}/{name}/{p}").read() for p in parts))
    assert texts[0] == texts[1] and texts[0].startswith("0\t0\t\n")


def test_outer_keeps_one_sided_blocks_inner_drops_them(spark):
    m = mx.last_write_wins(mx.matrix_scan(text_lines(spark, ["0,0,1", "100,0,5"]).withColumn("matrix", F.lit("M"))))
    n = mx.last_write_wins(mx.matrix_scan(text_lines(spark, ["0,1,2"]).withColumn("matrix", F.lit("N"))))
    assert sparse(mx.sparse_sum(m, n)) == {(0, 0): 1.0, (0, 1): 2.0, (100, 0): 5.0}
    assert sparse(mx.sparse_sum_shared_blocks(m, n)) == {(0, 0): 1.0, (0, 1): 2.0}


def test_cancelled_cells_keep_their_block(spark):
    m = spark.createDataFrame([(0, 0, 1.0)], "i int, j int, v double")
    n = spark.createDataFrame([(0, 0, -1.0)], "i int, j int, v double")
    blocks = mx.block_add(mx.to_blocks(m, keys=()), mx.to_blocks(n, keys=()), "outer").collect()
    assert len(blocks) == 1 and set(blocks[0].data) == {0.0}


def test_edge_blocks_and_empty_operand(spark):
    m = spark.createDataFrame([(99, 99, 1.0), (100, 100, 2.0)], "i int, j int, v double")
    n = spark.createDataFrame([], "i int, j int, v double")
    assert sorted((r.bi, r.bj) for r in mx.block_add(mx.to_blocks(m, keys=()), mx.to_blocks(n, keys=()), "outer").collect()) == [(0, 0), (1, 1)]
    assert mx.block_add(mx.to_blocks(m, keys=()), mx.to_blocks(n, keys=()), "inner").count() == 0


def test_latest_line_wins_and_is_never_summed(spark):
    lines = text_lines(spark, ["0,0,7", "0,0,2"]).withColumn("matrix", F.lit("M"))
    assert sparse(mx.last_write_wins(mx.matrix_scan(lines))) == {(0, 0): 2.0}


def test_negative_and_malformed_lines_are_rejected(spark):
    texts = ["1,-1,3", "1,2", "1,2,n/a", "1 2 3", " 4 , 5 , 1.25e2 ", "", "6,7,-0.0", "1,2,1e400"]
    classified = mx.classify_matrix_lines(text_lines(spark, texts).withColumn("matrix", F.lit("M")))
    got = {r.line_id: (r.reason, r.v) for r in classified.collect()}
    assert got[1][0] == "negative_index"
    assert [got[i][0] for i in (2, 3, 4, 8)] == ["malformed"] * 4
    assert got[5] == (None, 125.0) and got[6][0] == "blank" and got[7][0] is None


def test_sign_of_an_index_counts_before_its_range(spark):
    texts = ["-3000000000,1,5", "1,-99999999999999999999,5", "3000000000,1,5", "3000000000,-1,5", "-0,1,5", "-1,2,x"]
    classified = mx.classify_matrix_lines(text_lines(spark, texts).withColumn("matrix", F.lit("M")))
    got = {r.line_id: r.reason for r in classified.collect()}
    assert got == {1: "negative_index", 2: "negative_index", 3: "malformed", 4: "negative_index", 5: None, 6: "malformed"}


def test_row_major_offsets_with_a_non_square_block(spark):
    block = mx.to_blocks(spark.createDataFrame([(1, 0, 9.0)], "i int, j int, v double"), keys=(), rows=2, cols=3).first()
    assert block.data == [0.0, 0.0, 0.0, 9.0, 0.0, 0.0]


def test_cells_of_one_block_from_many_partitions_give_one_block(spark):
    cells = spark.createDataFrame([(i, j, 1.0) for i in range(10) for j in range(10)], "i int, j int, v double").repartition(7)
    assert mx.to_blocks(cells, keys=()).count() == 1


def test_negative_zero_prints_as_zero(spark, tmp_dir):
    m = spark.createDataFrame([(0, 0, -0.0)], "i int, j int, v double")
    n = spark.createDataFrame([(0, 0, -0.0)], "i int, j int, v double")
    assert str(mx.sparse_sum(m, n).first().v) == "0.0"
    blocks = mx.block_add(mx.to_blocks(m, keys=()), mx.to_blocks(n, keys=()), "outer")
    jobs.write_block_records(blocks, f"{tmp_dir}/out", "tsv")
    record = jobs.read_block_records(spark, f"{tmp_dir}/out", "tsv").first().record
    assert "-0.000" not in record and record.count("\t0.000") == 10000


def test_dense_and_sparse_paths_agree(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    outer = sparse(jobs.matrix_add_outer(spark, tables))
    dense = sparse(mx.nonzero_cells(jobs.block_add_outer(spark, tables)))
    assert dense == {k: v for k, v in outer.items() if v != 0}


def test_addition_commutes(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    cells = jobs.matrix_last_write_wins(spark, tables)
    m, n = cells.where("matrix = 'M'"), cells.where("matrix = 'N'")
    assert sparse(mx.sparse_sum(m, n)) == sparse(mx.sparse_sum(n, m))


def test_inner_rows_are_outer_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    inner, outer = sparse(jobs.matrix_add_inner(spark, tables)), sparse(jobs.matrix_add_outer(spark, tables))
    assert all(outer[k] == v for k, v in inner.items())


def test_saved_blocks_reload_for_a_later_addition(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.001")
    blocks = mx.to_blocks(jobs.matrix_last_write_wins(spark, tables))
    jobs.save_blocks(blocks, f"{tmp_dir}/blocks")
    saved = jobs.load_blocks(spark, f"{tmp_dir}/blocks")
    later = mx.block_add(saved.where("matrix = 'M'").drop("matrix"), saved.where("matrix = 'N'").drop("matrix"), "outer")
    assert sparse(mx.nonzero_cells(later)) == sparse(mx.nonzero_cells(jobs.block_add_outer(spark, tables)))
    with pytest.raises(Exception):
        jobs.save_blocks(blocks, f"{tmp_dir}/blocks")


def test_rounding_for_text_takes_ties_away_from_zero():
    import random
    from decimal import ROUND_HALF_UP, Decimal

    import numpy as np

    from cinegrid.functions.numbers import round_half_up

    rnd = random.Random(5)
    values = [0.0, -0.0, 0.0005, -0.0005, 1.0005, 2.675, 125.0, -3.14159, 1e-9, 123456.789]
    values += [round(rnd.uniform(-1000, 1000), rnd.choice([0, 1, 2, 3, 4])) for _ in range(300)]
    for value, near in zip(values, round_half_up(np.array(values)), strict=True):
        want = Decimal(repr(value or 0.0)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        assert "%.3f" % near == f"{want:f}", value


def test_block_text_holds_very_large_values(spark, tmp_dir):
    blocks = spark.createDataFrame([(0, 0, [1e25, -2.5, 0.0, 1e300])], "bi int, bj int, data array<double>")
    jobs.write_block_records(blocks, f"{tmp_dir}/large", "tsv", cols=2)
    record = jobs.read_block_records(spark, f"{tmp_dir}/large").first()["record"]
    cells = record.split("\n")[1].split("\t")[1:] + record.split("\n")[2].split("\t")[1:]
    assert [float(c) for c in cells] == [1e25, -2.5, 0.0, 1e300]


def test_blocks_split_across_arrow_batches_match_brute_force(spark):
    import random

    rnd = random.Random(9)
    cells = {(rnd.randrange(12), rnd.randrange(12)): float(rnd.randrange(-5, 6)) for _ in range(120)}
    cells[(0, 0)] = -0.0
    df = spark.createDataFrame([(i, j, v) for (i, j), v in cells.items()], "i int, j int, v double")
    want = {}
    for (i, j), v in cells.items():
        want.setdefault((i // 3, j // 4), [0.0] * 12)[(i % 3) * 4 + j % 4] = v + 0.0
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = {(r.bi, r.bj): list(r.data) for r in mx.to_blocks(df, keys=(), rows=3, cols=4).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == want
    assert all(str(x) != "-0.0" for data in got.values() for x in data)


def test_text_file_jobs_resolve_repeats_by_line_order(spark, tmp_dir):
    m_path, n_path = os.path.join(tmp_dir, "M.txt"), os.path.join(tmp_dir, "N.txt")
    with open(m_path, "w") as f:
        f.write("0,0,1.5\n0,0,2.5\n150,3,4\n\n7,x,1\n-1,2,3\n")
    with open(n_path, "w") as f:
        f.write("0,1,1\n0,0,0.5\n250,250,0\n")
    out = jobs.matrix_add_outer_job(spark, m_path, n_path, f"{tmp_dir}/mb", f"{tmp_dir}/nb", f"{tmp_dir}/sum")
    got = {(r.i, r.j): r.v for r in out.collect()}
    assert got == {(0, 0): 3.0, (0, 1): 1.0, (150, 3): 4.0, (250, 250): 0.0}
    rejected = {r.reason for r in spark.read.parquet(f"{tmp_dir}/sum-quarantine").collect()}
    assert rejected == {"malformed", "negative_index"}
    blocks = sorted(r.value.split("\t")[:2] for r in spark.read.text(f"{tmp_dir}/sum").collect() if r.value[:1].isdigit() and "\t" in r.value[:8] and r.value.count("\t") == 2)
    assert blocks == [["0", "0"], ["1", "0"], ["2", "2"]]
    inner = jobs.matrix_add_inner_job(spark, m_path, n_path, f"{tmp_dir}/inner")
    assert {(r.i, r.j): r.v for r in inner.collect()} == {(0, 0): 3.0, (0, 1): 1.0}


@pytest.mark.parametrize("cells_per_part", [3, 2000])
def test_product_with_a_dense_inner_index_matches_numpy(spark, cells_per_part):
    draw = np.random.default_rng(4)
    m, n = (draw.integers(-3, 4, shape) * (draw.random(shape) < 0.2) for shape in ((30, 12), (9, 25)))
    m[:, 5], n[5, :], m[:, 11] = 1, 2, 3
    cells = [spark.createDataFrame([(int(i), int(j), float(x[i, j])) for i, j in zip(*x.nonzero())], "i int, j int, v double") for x in (m, n)]
    got = {(r.i, r.j): (r.v, r.terms) for r in mx.sparse_product(*cells, cells_per_part).collect()}
    product, terms = m[:, :9] @ n, (m[:, :9] != 0).astype(int) @ (n != 0)
    assert got == {(i, j): (product[i, j], terms[i, j]) for i, j in zip(*terms.nonzero())}


def test_a_dense_inner_index_is_spread_over_join_keys(spark):
    m = spark.range(5000).selectExpr("cast(id as int) i", "7 j", "1.0D v")
    n = spark.range(5000).selectExpr("7 i", "cast(id as int) j", "1.0D v")
    plan = mx.sparse_product(m, n, 500)._jdf.queryExecution().optimizedPlan().toString()
    assert "m_part" in plan and "n_part" in plan
    assert mx.sparse_product(m, n.where("j < 40"), 500).agg(F.count("*"), F.max("terms")).first() == (200_000, 1)


def test_product_of_text_files_is_written_as_coordinates(spark, tmp_dir):
    for name, lines in (("M", ["0,1,2", "0,2,9", "0,2,3", "x"]), ("N", ["1,5,4", "2,5,-1", "3,3,3"])):
        with open(f"{tmp_dir}/{name}.txt", "w") as out:
            out.write("\n".join(lines))
    got = jobs.matrix_multiply_job(spark, f"{tmp_dir}/M.txt", f"{tmp_dir}/N.txt", f"{tmp_dir}/out")
    assert [tuple(r) for r in got.collect()] == [(0, 5, 5.0, 2)]
    assert [r.value for r in spark.read.text(f"{tmp_dir}/out").collect()] == ["0,5,5.0"]


def test_blocks_are_added_without_copying_them_to_every_task(spark):
    cells = spark.range(40).selectExpr("cast(id * 100 as int) i", "0 j", "cast(id as double) v")
    m, n = mx.to_blocks(cells, keys=()), mx.to_blocks(cells.where("i >= 1000"), keys=())
    for how, blocks in (("inner", 30), ("outer", 40)):
        added = mx.block_add(m, n, how)
        assert "Broadcast" not in added._jdf.queryExecution().executedPlan().toString()
        got = {r.bi: r.data for r in added.collect()}
        assert len(got) == blocks and all(len(data) == 10000 for data in got.values())
        assert all(got[b][0] == (b if b < 10 else 2 * b) and not any(got[b][1:]) for b in got)


def test_grids_are_printed_where_blocks_are_built(spark):
    cells = spark.createDataFrame([(0, 1, 12.5), (3, 0, -0.0)], "i int, j int, v double")
    grids = mx.to_grids(cells, rows=2, cols=2)
    assert [tuple(r) for r in grids.collect()] == [(0, 0, "\t0.000\t12.500\n\t0.000\t0.000\n"), (1, 0, "\t0.000\t0.000\n\t0.000\t0.000\n")]
    # Dense blocks never travel in the large batches of a column function.
    assert "ArrowEvalPython" not in grids._jdf.queryExecution().executedPlan().toString()


def folder_bytes(path):
    return sum(os.path.getsize(f"{path}/{name}") for name in os.listdir(path))


def test_text_of_blocks_is_compressed(spark, tmp_dir):
    cells = spark.createDataFrame([(100 * k, 7, k / 4) for k in range(40)], "i int, j int, v double")
    jobs.write_cell_records(cells, f"{tmp_dir}/plain", "tsv")
    jobs.write_cell_records(cells, f"{tmp_dir}/small", "tsv", jobs.COMPRESSION)
    assert 20 * folder_bytes(f"{tmp_dir}/small") < folder_bytes(f"{tmp_dir}/plain")
    plain, small = (sorted(map(tuple, jobs.read_block_records(spark, f"{tmp_dir}/{name}").collect())) for name in ("plain", "small"))
    assert len(plain) == 40 and plain == small


def test_sum_is_written_compressed(spark, tmp_dir):
    m, n = (spark.createDataFrame([(k, f"{100 * k},{j},1.5") for k in range(40)], "line_id long, line string") for j in (3, 5))
    jobs.run_matrix_add_outer(spark, m, n, *(f"{tmp_dir}/{name}" for name in ("m", "n", "sum", "rejected")))
    records = jobs.read_block_records(spark, f"{tmp_dir}/sum").collect()
    assert [(r.bi, r.bj) for r in sorted(records)] == [(k, 0) for k in range(40)]
    assert 20 * folder_bytes(f"{tmp_dir}/sum") < sum(len(r.record) for r in records)
