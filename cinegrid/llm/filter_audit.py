"""How text filters interact: what each one removes in every order of use.

A document fails a set of filters. In a given order it is removed at the first
of them, so its removal step is the smallest position of a failed filter. For
all sets and orders at once this is a min-plus matrix product: sets as rows with
0 for a failed filter and infinity for a passed one, times the positions of the
filters in each order (the inverse permutations). Spark counts the documents of
each set; the product then says where each count belongs.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.words import bounded, owners, saved, split_words

#: The filters: few words, repeated words, many capitals, unusual signs, and a
#: text that a document with a smaller id holds too.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SIGNS = r"[#$%&*|]"
COPY = 1 << FILTERS.index("E")

WEIGHTS = ["documents", "good", "toxic"]
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_text_filters(texts: pa.Array) -> np.ndarray:
    """The filters A to D that each text fails, as bits; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    bounds, ids, distinct = split_words(texts)
    words = np.diff(bounds)
    different = np.unique(owners(bounds) * max(1, len(distinct)) + ids) // max(1, len(distinct))
    different = np.bincount(different, minlength=len(words))
    capitals = pc.count_substring_regex(texts, "[A-Z]").to_numpy(zero_copy_only=False).astype(np.int64)
    failed = [
        words < MIN_WORDS,
        100 * different < MIN_DISTINCT_PERCENT * words,
        100 * capitals > MAX_CAPITAL_PERCENT * pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64),
        pc.match_substring_regex(texts, SIGNS).to_numpy(zero_copy_only=False),
    ]
    return sum(fails.astype(np.int32) << bit for bit, fails in enumerate(failed))


def _judge(batches):
    for batch in batches:
        for part in bounded([batch]):
            texts = pc.fill_null(part.column("text").cast(pa.string()), "")
            digests = [hashlib.sha256(t).digest() for t in texts.cast(pa.binary()).to_pylist()]
            failed = pa.array(failed_text_filters(texts), pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("part"), pa.array(digests, pa.binary()), failed], ["doc_id", "part", "digest", "failed"])


def failure_counts(spark: SparkSession, docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents of each part by the set of filters they fail (``failed``, as
    bits), and how many of them are labelled good or toxic.

    Of the documents with one text, all but the one with the smallest id fail
    the filter for copies. So all are counted as copies first, and the first of
    each text is then moved: no group of copies is ever gathered or joined. A row
    without an id is no copy and has none.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    judged = texts.mapInArrow(_judge, "doc_id long, part string, digest binary, failed int").join(marks, "doc_id", "left")
    judged = saved(spark, judged.fillna(0, ["good", "toxic"]).withColumn("documents", F.lit(1).cast("long")), "filter-audit")
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min_by(F.struct("part", "failed", *WEIGHTS), "doc_id").alias("first"))
    first = first.select("first.*").union(judged.where("doc_id is null").select("part", "failed", *WEIGHTS))
    keys = ["part", "failed"]
    first = first.groupBy(*keys).agg(*(F.sum(w).alias(w) for w in WEIGHTS))
    everyone = judged.groupBy(*keys).agg(*(F.sum(w).alias(w) for w in WEIGHTS))
    as_copy = F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed")
    moved = everyone.select("part", as_copy, *WEIGHTS).union(first).union(first.select("part", as_copy, *(-F.col(w) for w in WEIGHTS)))
    return moved.groupBy(*keys).agg(*(F.sum(w).alias(w) for w in WEIGHTS))


def removal_steps(failed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The step, from 0, at which documents failing each set of filters are
    removed in each order; the number of filters if they fail none."""
    filters = positions.shape[1]
    sets = np.where(failed[:, None] >> np.arange(filters) & 1, 0, filters)
    return np.minimum(filters, (sets[:, None, :] + positions[None, :, :]).min(axis=2))


def audit_orders(counts: pd.DataFrame, filters: str = FILTERS) -> pd.DataFrame:
    """Every order and step of one part, from its counts by failed set."""
    failed, weights = counts["failed"].to_numpy(np.int64), counts[WEIGHTS].to_numpy(np.int64)
    orders = np.array(list(permutations(range(len(filters)))))
    positions = np.argsort(orders, axis=1)
    removed = np.zeros((len(orders), len(filters) + 1, len(WEIGHTS)), np.int64)
    np.add.at(removed, (np.arange(len(orders)), removal_steps(failed, positions)), weights[:, None, :])
    fails = np.array([weights[failed >> f & 1 == 1, 0].sum() for f in range(len(filters))])
    alone = np.array([weights[failed == 1 << f, 0].sum() for f in range(len(filters))])
    lost = removed[:, :-1]
    shapley = np.array([lost[np.arange(len(orders)), positions[:, f], 0].sum() for f in range(len(filters))])
    rows = {
        "part": counts["part"].iat[0],
        "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], len(filters)),
        "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
        "kept": (weights[:, 0].sum() - lost[:, :, 0].cumsum(axis=1)).ravel(),
        "removed": lost[:, :, 0].ravel(),
        "redundant": (fails[orders] - lost[:, :, 0]).ravel(),
        "unique_fails": alone[orders].ravel(),
        "good_lost": lost[:, :, 1].ravel(),
        "toxic_lost": lost[:, :, 2].ravel(),
        "shapley": shapley[orders].ravel(),
    }
    return pd.DataFrame(rows)


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes in every order of the five, by ``part``.

    One row per part, order and step: documents ``kept`` after it and ``removed``
    by it, ``redundant`` ones that fail its filter but were removed earlier,
    ``unique_fails`` that fail no other filter, labelled documents lost at this
    step, and ``shapley``, what its filter removes over all orders together.

    A null text is empty, and a null part is the empty one. A document without
    labels, or with null ones, is neither good nor toxic; repeated labels count
    once. Rows that repeat an id and its text are copies of one another. Without
    documents there are no rows.
    """
    counts = failure_counts(spark, docs, labels, part)
    return counts.groupBy("part").applyInPandas(lambda part_counts: audit_orders(part_counts), AUDIT_SCHEMA)
