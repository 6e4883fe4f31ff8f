"""Importance resampling against a plain version."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa

from cinegrid.llm import importance

from prose import prose


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(docs, target, percent, seed):
    corpus = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    S, T = corpus.total(), wanted.total()
    rows, able = {}, []
    for doc_id, text in docs:
        words, buckets = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (S + 10000) / ((corpus[b] + 1) * (T + 10000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(buckets), weight, score, None]
        if len(words) >= 20:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        rows[doc_id][3] = rank
    return rows


TEXTS = [None, "", " \n", "--", "a", "É-É x_y Z9 don't İ é\x1cb", "x" * 200_000, prose(2, 30_000), "the " * 19, "the " * 20]


def test_draw_matches_the_plain_version(spark):
    texts = TEXTS + [prose(k, 10 + 3 * k).replace(" of", " OF,").replace("w1", "é") for k in range(60)] + [prose(3, 40)] * 5
    docs = [(7 * k % 101, text) for k, text in enumerate(texts)]
    target = [prose(k, 30) for k in range(5)] + [None, "É of"]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, weight int, task string").repartition(5)
    got = importance.resample(spark, frame, spark.createDataFrame([(t,) for t in target], "text string"), 40, 3).collect()
    assert {r.doc_id: [*r][1:] for r in got} == plain(docs, target, 40, 3)


def test_frequent_words_change_no_bucket():
    texts = pa.array(TEXTS)
    few, many = (importance.FrequentWords.of(w) for w in ([], ["the", "of", "é", "w1"]))

    def all_buckets(known):
        words, runs = importance.feature_buckets(texts, known)
        return words.tolist(), [(t.tolist(), b.tolist()) for t, b in runs]

    assert all_buckets(few) == all_buckets(many)


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "the " * 30), (4, "the " * 30), (4, "the " * 30)], "doc_id long, text string")
    none = docs.select("text").limit(0)
    assert sorted(r.rank for r in importance.resample(spark, docs, none, 100).collect()) == [1, 2, 3]
    assert importance.resample(spark, docs.limit(0), none).collect() == []
