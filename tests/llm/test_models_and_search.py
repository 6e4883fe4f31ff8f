"""Learned models on held-out rows; packing, search, mixing and repetition
against plain computations."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinegrid.llm import exact_search, language, mixing, packing, queries, repetition
from cinegrid.llm.words import owners


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quality_on_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = queries.quality_scores(spark, tables).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] >= 0.95


def test_language_on_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, tables).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.95


def test_languages_are_learned_below_a_shared_header(spark):
    draw = random.Random(6)
    words = {lang: ["".join(draw.choice(letters) for _ in range(6)) for _ in range(80)] for lang, letters in (("aa", "abcdefgh"), ("bb", "stuvwxyz"))}
    header = "this notice stands above every text " * 200
    rows = [(k, " ".join(draw.choices(words[lang], k=3000)), lang) for k, lang in enumerate(["aa", "bb"] * 15)]
    learned = language.learn_dictionaries(spark.createDataFrame([(k, header + t, lang) for k, t, lang in rows], "doc_id long, text string, lang string"))
    found = language.identify_language(spark.createDataFrame([(k, t[:500], lang) for k, t, lang in rows], "doc_id long, text string, lang string"), learned)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {k: lang for k, _, lang in rows}


def test_the_mixture_never_moves_documents(spark, make_docs):
    taken = mixing.take_mixture(spark, make_docs(["a b c"] * 20), queries.production_mixture())
    assert "hashpartitioning" not in taken._jdf.queryExecution().executedPlan().toString()


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 60)
    draw = np.random.default_rng(2)
    vectors = draw.integers(-3, 4, (400, 6)) / 4
    vectors[50:150] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = exact_search.top_products(spark, frame, "vec_id", "embedding", F.col("vec_id") % 40 == 0, 10).collect()
    whole = np.floor(vectors * 1024)
    want = set()
    for q in range(0, 400, 40):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:10]
        want |= {(q, rank, int(k), int(scores[k])) for rank, k in enumerate(order, 1)}
    assert {tuple(r) for r in got} == want and len(got) == 100


def test_search_counts_a_repeated_id_once(spark):
    rows = [(k, [float(k), 1.0]) for k in range(30)]
    frame = spark.createDataFrame(rows + rows[:1] * 3 + rows[25:] * 2, "vec_id long, embedding array<double>")
    got = exact_search.top_products(spark, frame, "vec_id", "embedding", F.col("vec_id") == 0, 10).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, k) for k in range(1, 11)]
    assert exact_search.top_products(spark, frame.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0


def test_repetition_counts_equal_a_plain_count(spark, make_docs):
    draw = random.Random(9)
    texts = ["".join(draw.choice(["a ", "b ", "a ", "c#\n", "\n", "é\t", "\x1c"]) for _ in range(draw.randrange(50))) for _ in range(400)]
    got = {r.doc_id: r for r in repetition.repetition_rules(make_docs(texts)).collect()}
    for k, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))
        assert (got[k].n_words, got[k].word_chars, got[k].n_symbols, got[k].n_dup_lines, got[k].n_repeat_words) == want
        assert got[k].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_complete_tokenizer_is_loaded_only_for_special_tokens():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode_all(["plain words", "other  space\t", ""])
    assert "full" not in vars(encoder)
    encoder.encode_all([f"a {encoder.special[0]} b"])
    assert "full" in vars(encoder)


def test_token_ids_equal_the_plain_tokenizer():
    encoder = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(5)
    pieces = ["a", "the", " ", "\n", "'t", "é", "9", ".", "\xa0", "\x1c", "\t", "  ", "\0", "<|endoftext|>"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(9))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert ids.tolist() == encoder.full.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_window():
    draw = random.Random(3)
    for _ in range(300):
        window = draw.choice([1, 2, 5, 8, 33])
        lengths = np.array([draw.randrange(1, window + 1) for _ in range(draw.randrange(40))], int)
        rooms = []
        for length in sorted(lengths.tolist(), reverse=True):
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else window) - length)
        places, offsets, opened = packing.best_fit_decreasing(lengths, window)
        assert opened == len(rooms)
        for place in set(places.tolist()):
            end = 0
            for offset, length in sorted(zip(offsets[places == place].tolist(), lengths[places == place].tolist(), strict=True)):
                assert offset == end
                end += length
            assert end <= window


def test_longest_repeats_equal_all_comparisons():
    draw = random.Random(2)
    for _ in range(100):
        texts = [[draw.randrange(draw.choice((1, 2, 5))) for _ in range(draw.randrange(20))] for _ in range(draw.randrange(1, 5))]
        want = []
        for words in texts:
            for i in range(len(words)):
                common = [next((k for k in range(len(words)) if max(i, j) + k >= len(words) or words[i + k] != words[j + k]), 0) for j in range(len(words)) if j != i]
                want.append(max(common, default=0))
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(int)
        assert repetition.longest_repeats(np.array(sum(texts, []), int), owners(bounds)).tolist() == want


def test_mixture_spreads_shortages_and_respects_budgets(spark):
    sizes = {("a", "en", "x"): 10, ("a", "en", "y"): 400, ("a", "de", "x"): 30, ("b", "en", "z"): 1000}
    rows, k = [], 0
    for (domain, lang, source), n in sizes.items():
        for _ in range(n):
            k += 1
            rows.append((k, "w " * 9, lang, source, domain))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kind string")
    taken = mixing.mix_sources(spark, docs, mixing.Mixture(F.col("kind"), {"domain": {"b": 3}}, share=0.5))
    got = {(r.domain, r.lang, r.source): r.n for r in taken.groupBy("domain", "lang", "source").agg(F.sum("copies").alias("n")).collect()}
    assert got == {("a", "en", "x"): 10, ("a", "en", "y"): 140, ("a", "de", "x"): 30, ("b", "en", "z"): 540}


def test_production_mixture_repeats_short_branches_and_drops_nothing(spark):
    sizes = {("src0", "en"): 100, ("src0", "de"): 10, ("src1", "en"): 600, ("src1", "de"): 200}
    rows = [(source, lang) for (source, lang), n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(k, "w " * 9, lang, source) for k, (source, lang) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    taken = mixing.mix_sources(spark, docs, queries.production_mixture())
    got = {(r.source, r.lang): (r.least, r.n) for r in taken.groupBy("source", "lang").agg(F.min("copies").alias("least"), F.sum("copies").alias("n")).collect()}
    # Curated German sets the scale: 200 is a fifth of its domain, which is to be three times the crawl.
    assert got == {("src1", "de"): (1, 200), ("src1", "en"): (1, 800), ("src0", "de"): (4, 40), ("src0", "en"): (2, 293)}
