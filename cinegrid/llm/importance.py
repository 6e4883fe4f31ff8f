"""Resampling documents by how much they resemble a target collection.

Words and pairs of neighbouring words are hashed to buckets by CRC-32. A bucket
is worth more the likelier it is in the target texts than in the corpus, a
document weighs the mean of its features, and random noise per document turns
the best weights into a draw without replacement.

A few frequent words make up most of any text. Their CRC states, and the buckets
of all pairs among them, are worked out once and broadcast, so most features are
looked up. All others are hashed directly, and both ways give the same buckets:
the frequent words decide how fast the job is, never its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrid.llm.words import bounded, owners, saved, split_words

BUCKETS = 10_000
FREQUENT_WORDS = 2048
#: Longer words are hashed directly, which bounds the broadcast.
LONGEST_FREQUENT_BYTES = 64
#: Pairs hashed at once, so that one endless text needs little memory.
PAIRS_AT_ONCE = 1 << 20
SHORTEST_DRAWN = 20

#: A-Z as a-z; digits, letters and bytes of non-ASCII characters stay; the rest parts words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case, as
    :func:`split_words` gives them; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    spaced = data[ends[0] : ends[-1]].to_pybytes().translate(WORD_BYTES) if data else b""
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(spaced)))


def _crc(parts: list[bytes] | np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of each text, or of what the ``states`` were reached by with it added."""
    crcs = map(crc32, parts) if states is None else map(crc32, parts, states.tolist())
    return np.fromiter(crcs, np.uint32, len(parts))


@dataclass
class FrequentWords:
    """CRC states of words, and the buckets of all pairs among them."""

    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> FrequentWords:
        array = pa.array(words, pa.string())
        parts = np.array([w.encode() for w in words], object)
        states = _crc(parts)
        spaced = _crc([b" "] * len(parts), states)
        pairs = _crc(np.tile(parts, len(parts)), np.repeat(spaced, len(parts))) % BUCKETS
        return cls(array, states, pairs.astype(np.uint16).reshape(len(parts), len(parts)))


def feature_buckets(texts: pa.Array, frequent: FrequentWords) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text, and the buckets of all features in
    runs of ``(text of each feature, bucket of each feature)``."""
    bounds, ids, distinct = letter_words(texts)

    def runs():
        if not len(ids):
            return
        parts = np.array([*distinct.cast(pa.binary()).to_pylist(), None], object)[:-1]
        known = pc.fill_null(pc.index_in(distinct, frequent.words), -1).to_numpy(zero_copy_only=False)
        states = np.zeros(len(parts), np.uint32)
        states[known >= 0] = frequent.states[known[known >= 0]]
        states[known < 0] = _crc(parts[known < 0])
        owner = owners(bounds)
        yield owner, (states % BUCKETS)[ids]
        spaced = _crc([b" "] * len(parts), states)
        for start in range(0, len(ids) - 1, PAIRS_AT_ONCE):
            stop = min(start + PAIRS_AT_ONCE, len(ids) - 1)
            text, left, right = owner[start:stop], ids[start:stop], ids[start + 1 : stop + 1]
            inside = text == owner[start + 1 : stop + 1]
            text, left, right = text[inside], left[inside], right[inside]
            first, second = known[left], known[right]
            looked_up = (first >= 0) & (second >= 0)
            buckets = np.empty(len(text), np.int64)
            buckets[looked_up] = frequent.pairs[first[looked_up], second[looked_up]]
            buckets[~looked_up] = _crc(parts[right[~looked_up]], spaced[left[~looked_up]]) % BUCKETS
            yield text, buckets

    return np.diff(bounds), runs()


def frequent_words(docs: DataFrame, limit: int = FREQUENT_WORDS) -> FrequentWords:
    """The most frequent words of all texts. Words seen only once in a batch of
    texts are not among them and stay out of the count."""

    def count(batches):
        for batch in batches:
            for part in bounded([batch]):
                _, ids, distinct = letter_words(part.column("text"))
                times = np.bincount(ids, minlength=len(distinct))
                short = pc.binary_length(distinct).to_numpy(zero_copy_only=False) <= LONGEST_FREQUENT_BYTES
                often = pa.array((times > 1) & short)
                yield pa.RecordBatch.from_arrays([distinct.filter(often).cast(pa.string()), pa.array(times, pa.int64()).filter(often)], ["word", "times"])

    totals = docs.select("text").mapInArrow(count, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))
    return FrequentWords.of([r["word"] for r in totals.orderBy(F.desc("times"), "word").limit(limit).collect()])


def bucket_totals(spark: SparkSession, docs: DataFrame, frequent: FrequentWords) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    shared = spark.sparkContext.broadcast(frequent)

    def count(batches):
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in bounded([batch]):
                for _, buckets in feature_buckets(part.column("text"), shared.value)[1]:
                    totals += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(totals[found])], ["bucket", "features"])

    counted = docs.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # one row a bucket
        totals[row["bucket"]] = row["features"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in target and corpus, in thousandths."""
    odds = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def weigh(spark: SparkSession, docs: DataFrame, frequent: FrequentWords, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row."""
    shared = spark.sparkContext.broadcast((frequent, gains))

    def score(batches):
        known, worth = shared.value
        for batch in batches:
            for part in bounded([batch]):
                words, runs = feature_buckets(part.column("text"), known)
                total = np.zeros(len(words), np.int64)
                for text, buckets in runs:
                    np.add.at(total, text, worth[buckets])
                features = np.maximum(2 * words - 1, 0)
                columns = [part.column("doc_id"), pa.array(words, pa.int64()), pa.array(features, pa.int64()), pa.array(total // np.maximum(features, 1), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def with_place(spark: SparkSession, rows: DataFrame, order: list[Column]) -> DataFrame:
    """Number all rows from 1 in the given order (``place``).

    Spark sorts them into tasks by range; a row's number is the count of rows in
    the tasks before its own, plus its number there.
    """
    sorted_rows = saved(spark, rows.orderBy(*order).withColumn("spot", F.monotonically_increasing_id()), "places")
    task = F.shiftright("spot", 33)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sorted_rows.groupBy(task.alias("task")).agg(F.count("*").alias("rows"))
    starts = sizes.select("task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    numbered = sorted_rows.withColumn("task", task).join(F.broadcast(starts), "task")
    return numbered.withColumn("place", F.col("start") + F.col("spot").bitwiseAND(2**33 - 1) + 1).drop("task", "start", "spot")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of 20 words or more, likelier the more
    they resemble the ``text`` of ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every
    row; ranks count the drawn documents from the highest score, ties going to
    the smaller id, and are null for the others. A null text has no words and
    weight 0, a null id draws its noise as an empty one, and repeated rows are
    drawn one by one.
    """
    frequent = frequent_words(docs)
    gains = bucket_gains(bucket_totals(spark, docs, frequent), bucket_totals(spark, target, frequent))
    scored = weigh(spark, docs, frequent, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scored = saved(spark, scored, "importance")  # a sort over tasks reads its input twice
    long_enough = F.col("n_words") >= SHORTEST_DRAWN
    placed = with_place(spark, scored, [long_enough.desc(), F.desc("score"), F.asc("doc_id")])
    drawn = placed.where(long_enough).count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
