import os

import pytest
from pyspark.sql import functions as F

from cinegrid.operators import rating_log as rl
from cinegrid.plans import rating_log as jobs
from cinegrid.sources.lines import read_text_lines
from cinegrid.sources.text_sinks import read_key_value_tsv, write_key_value_tsv
from cinegrid.streaming import rating_log as stream_jobs

# The small sample log: three movies, CRLF line ends, every date 8/5/2022.
SAMPLE = {
    32: [(15, 4), (12, 3), (10, 1)],
    45: [(10, 2), (11, 4), (15, 4), (13, 5), (12, 2)],
    57: [(12, 3), (15, 4), (10, 2), (13, 2), (11, 1), (14, 2), (16, 2)],
}


def sample_text():
    out = []
    for movie, pairs in SAMPLE.items():
        out.append(f"{movie}:")
        out.extend(f"{u},{r},8/5/2022" for u, r in pairs)
    return "".join(line + "\r\n" for line in out)


def lines_df(spark, texts, log_file="f.txt"):
    return spark.createDataFrame(
        [(i + 1, log_file, t) for i, t in enumerate(texts)], "line_id bigint, log_file string, line string"
    )


def test_sample_log_gives_the_saved_histogram_text(spark, tmp_dir):
    path = os.path.join(tmp_dir, "log.csv")
    with open(path, "w", newline="") as f:
        f.write(sample_text())
    jobs.rating_histogram_job(spark, path, f"{tmp_dir}/scores", f"{tmp_dir}/hist")
    text = "".join(open(os.path.join(f"{tmp_dir}/hist", p)).read() for p in sorted(os.listdir(f"{tmp_dir}/hist")) if p.startswith("part-"))
    assert text == "1.6\t1\n2.0\t2\n2.5\t1\n2.6\t1\n3.5\t1\n4.0\t1\n"
    scores = dict(read_key_value_tsv(spark, f"{tmp_dir}/scores", "user_id", "score").collect())
    assert scores == {10: 16, 11: 25, 12: 26, 13: 35, 14: 20, 15: 40, 16: 20}


def test_scores_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, -1), (2, -2), (2, -2), (3, 5), (3, 5), (3, 4)], "user_id int, rating int")
    assert dict(rl.user_rating_score(df).collect()) == {1: 16, 2: -16, 3: 46}


def test_histogram_example_from_the_description(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (1, 3), (2, 2), (2, 2), (3, 2), (3, 2)], "user_id int, rating int")
    assert sorted(rl.score_histogram(rl.user_rating_score(df)).collect()) == [(2.0, 2), (3.6, 1)]


def test_headers_only_give_an_empty_histogram(spark):
    lines = lines_df(spark, ["1:", "2:\r", ""])
    assert rl.score_histogram(rl.user_rating_score(rl.ratings_scan(lines))).count() == 0


def test_padding_crlf_and_malformed_lines(spark):
    texts = ["7:\r", " 12 , 4 ,1/2/2020\r", "7,x,1/1/2020", "7", "7,,1/1/2020", "7;4;1/1/2020", "7,4.5,1/1/2020", "", "\r", "3,6,1/1/2020 "]
    classified = rl.classify_rating_lines(lines_df(spark, texts))
    got = {r.line_id: (r.user_id, r.rating, r.reason) for r in classified.collect()}
    assert got[2] == (12, 4, None)
    assert got[10] == (3, 6, None)
    assert [got[i][2] for i in (3, 4, 5, 6, 7)] == ["bad_rating", "missing_field", "bad_rating", "missing_field", "bad_rating"]
    assert got[1][2] == "header" and got[8][2] == "blank" and got[9][2] == "blank"
    assert rl.quarantined_lines(classified).count() == 5


def test_filter_keeps_lines_exactly(spark):
    texts = ["5:\r", "1,2,3/3/2020\r", "", "junk  ", "6:  "]
    kept = rl.rating_lines_filter(lines_df(spark, texts)).orderBy("line_id").collect()
    assert [r.line for r in kept] == ["1,2,3/3/2020\r", "", "junk  "]


def test_ingest_attaches_sections_per_file_and_checks_dates(spark):
    rows = [
        (1, "a", "10:"), (2, "a", "1,5,2/29/2020"), (3, "a", "2,4,2/30/2020"), (4, "b", "3,4,1/1/2021"),
        (5, "b", "20:\r"), (6, "b", "4,0,01/02/2021\r"), (7, "a", "5,3,12/31/2019"), (8, "a", "6,3,1/1/2020,x"),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, log_file string, line string")
    ingested = rl.ingest_rating_log(lines)
    typed = {r.line_id: (r.movie_id, r.user_id, r.rating, str(r.rated_on)) for r in rl.ingested_ratings(ingested).collect()}
    assert typed == {2: (10, 1, 5, "2020-02-29"), 6: (20, 4, 0, "2021-01-02"), 7: (10, 5, 3, "2019-12-31")}
    reasons = {r.line_id: r.reason for r in rl.ingest_quarantine(ingested).collect()}
    assert reasons == {3: "malformed", 4: "no_section", 8: "malformed"}


def test_a_header_beyond_the_id_range_ends_the_section_above(spark):
    lines = lines_df(spark, ["10:", "1,5,1/1/2020", "3000000000:", "2,4,1/1/2020", "11:", "3,3,1/1/2020"])
    ingested = rl.ingest_rating_log(lines)
    assert {r.user_id: r.movie_id for r in rl.ingested_ratings(ingested).collect()} == {1: 10, 3: 11}
    assert {r.line_id: r.reason for r in rl.ingest_quarantine(ingested).collect()} == {4: "movie_out_of_range"}
    assert {r.kind: r.lines for r in rl.rating_log_validation_report(lines).collect()} == {"header": 3, "data": 3}


def test_sections_carry_across_id_buckets(spark):
    # Line ids far apart fall into different buckets of the section fill.
    rows = [(1, "a", "9:"), (5 << 20, "a", "1,3,1/1/2020"), (9 << 20, "a", "8:"), ((9 << 20) + 1, "a", "2,3,1/1/2020")]
    lines = spark.createDataFrame(rows, "line_id bigint, log_file string, line string")
    got = {r.user_id: r.movie_id for r in rl.ingested_ratings(rl.ingest_rating_log(lines)).collect()}
    assert got == {1: 9, 2: 8}


def test_text_reader_orders_sections_within_files(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "one.txt"), "w") as f:
        f.write("3:\n1,2,1/1/2020\n4:\n2,5,1/1/2020\n")
    with open(os.path.join(tmp_dir, "two.txt"), "w") as f:
        f.write("7:\r\n3,1,1/1/2020\r\n")
    lines = read_text_lines(spark, tmp_dir)
    got = {r.user_id: r.movie_id for r in rl.ingested_ratings(rl.ingest_rating_log(lines, "line_order")).collect()}
    assert got == {1: 3, 2: 4, 3: 7}


def test_text_logs_stream_in_batches_and_across_a_restart(spark, tmp_dir):
    src = os.path.join(tmp_dir, "logs")
    os.mkdir(src)

    def deliver(**files):
        for name, text in files.items():
            with open(os.path.join(src, f"{name}.txt"), "w") as f:
                f.write(text)
        lines = stream_jobs.log_text_stream(spark, src, max_files_per_trigger=1)
        stream_jobs.run_incremental_ingest(spark, lines, f"{tmp_dir}/ratings", f"{tmp_dir}/bad", f"{tmp_dir}/ckpt")

    deliver(one="3:\n1,2,1/1/2020\n4:\n2,5,1/1/2020\n", two="7:\r\n3,1,1/1/2020\r\n")
    deliver(three="8:\n4,1,1/1/2020\nnonsense\n")
    got = stream_jobs.read_ingested(spark, f"{tmp_dir}/ratings").collect()
    assert {r.user_id: r.movie_id for r in got} == {1: 3, 2: 4, 3: 7, 4: 8}
    assert len({r.line_id for r in got}) == len(got) == 4


def test_lines_are_numbered_over_any_number_of_splits(spark):
    lines = spark.range(0, 120, 1, 40).where("id not between 10 and 19")
    batch = lines.selectExpr("'a' as log_file", "0L as block", "cast(id as string) as line")
    got = stream_jobs.number_lines(batch, 3).select("line_id", F.col("line").cast("int").alias("line")).orderBy("line_id").collect()
    assert [r.line_id - 3 * 2**43 for r in got] == list(range(110))
    assert [r.line for r in got] == [*range(10), *range(20, 120)]


def test_log_table_stored_as_a_folder_streams_whole(spark, tmp_dir):
    texts = ["3:", "1,2,1/1/2020", "4:", "2,5,1/1/2020"]
    lines_df(spark, texts).coalesce(1).write.parquet(f"{tmp_dir}/rating_log.parquet")
    got = stream_jobs.rating_log_incremental_ingest(spark, tmp_dir).collect()
    assert {r.user_id: r.movie_id for r in got} == {1: 3, 2: 4}


def test_an_absurd_rating_stays_in_range(spark):
    scores = rl.user_rating_score(rl.ratings_scan(lines_df(spark, ["1,2147483647,1/1/2020", "2,-2147483648,1/1/2020"])))
    assert dict(scores.collect()) == {1: 2**31 - 1, 2: -(2**31)}


def test_scan_writes_invalid_lines_aside(spark, tmp_dir):
    valid = jobs.run_ratings_scan(lines_df(spark, ["3:", "1,2,1/1/2020", "x,2,1/1/2020", ""]), f"{tmp_dir}/bad")
    assert [tuple(r) for r in valid.collect()] == [(2, 1, 2)]
    assert [(r.line_id, r.reason) for r in spark.read.parquet(f"{tmp_dir}/bad").collect()] == [(3, "bad_user")]


def test_saved_scores_with_a_bad_line_fail(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "part-0"), "w") as f:
        f.write("1\t16\n2\tx\n")
    with pytest.raises(Exception):
        jobs.run_histogram_from_scores(spark, tmp_dir).collect()


def test_writers_refuse_an_existing_folder(spark, tmp_dir):
    df = spark.createDataFrame([(1.6, 1)], "rating double, users bigint")
    write_key_value_tsv(df, "rating", "users", f"{tmp_dir}/out")
    with pytest.raises(Exception):
        write_key_value_tsv(df, "rating", "users", f"{tmp_dir}/out")


def test_rating_text_keeps_one_fraction_digit(spark, tmp_dir):
    df = spark.createDataFrame([(5.0, 3), (0.0, 1), (-1.6, 2), (10.0, 4)], "rating double, users bigint")
    write_key_value_tsv(df, "rating", "users", f"{tmp_dir}/out")
    got = [r.value for r in spark.read.text(f"{tmp_dir}/out").collect()]
    assert sorted(got) == sorted(["5.0\t3", "0.0\t1", "-1.6\t2", "10.0\t4"])


def test_sorted_output_is_numeric_order(spark, data_root):
    out = jobs.sorted_by_key(spark, os.path.join(data_root, "sf0.001")).collect()
    values = [r.rating for r in out]
    assert values == sorted(values)


def test_validation_report_counts_every_line(spark, data_root):
    tables = os.path.join(data_root, "odd")
    report = jobs.rating_log_validation_report(spark, tables)
    total = spark.read.parquet(f"{tables}/rating_log.parquet").count()
    assert report.agg(F.sum("lines")).first()[0] == total
