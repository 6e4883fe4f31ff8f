"""Near-duplicate documents: many MinHash minima, banding and verification.

A document is its set of five-word shingles. Documents whose minima agree in a
whole band become candidates, a parity signature rules out those that differ too
much, and the full sets decide. Linked documents form groups; the one with the
smallest id stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.components import connected_components
from cinegrid.llm.words import bounded, list_array, mix, owners, saved, split_words, window_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILAR_PERCENT = 75
BANDS = 32
ROWS = 4
#: 64-bit words of a signature. Each shingle flips one bit, so two signatures
#: differ in no more bits than their sets differ in shingles.
PARITY_WORDS = 32

MARKS_SCHEMA = "doc_id long, n_shingles long, name_a long, name_b long, bands array<long>, parity array<long>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and how many each has.

    A text of one to four words has one shingle, its whole word sequence.
    """
    bounds, ids, distinct = split_words(texts, lower=True)
    n_words = np.diff(bounds)
    words = word_hashes(distinct)[ids] if len(ids) else np.empty(0, np.uint64)
    hashes = window_hashes(words, SHINGLE_WORDS)
    owner = owners(bounds)
    starts = np.flatnonzero(np.arange(len(hashes)) + SHINGLE_WORDS <= bounds[1:][owner[: len(hashes)]])
    hashes, text = hashes[starts], owner[starts]
    for k in np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS)):
        own = words[bounds[k] : bounds[k + 1]]
        hashes = np.append(hashes, mix(window_hashes(own, len(own)) + np.uint64(len(own))))
        text = np.append(text, k)
    apart = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(apart)
    ordered = apart[order]
    once = np.sort(order[np.append(True, ordered[1:] != ordered[:-1])[: len(order)]])
    once = once[np.argsort(text[once], kind="stable")]
    return hashes[once], np.bincount(text[once], minlength=len(n_words))


def minima(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The smallest value of each non-empty set under every hash function
    ``(a * x + b) / 2**32``, one column per set."""
    draw = np.random.default_rng(11)
    factors = draw.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
    shifts = draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    folded = hashes >> np.uint64(32)
    out = np.empty((BANDS * ROWS, len(starts)), np.uint64)
    for k in range(BANDS * ROWS):
        out[k] = np.minimum.reduceat((folded * factors[k] + shifts[k]) >> np.uint64(32), starts)
    return out


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and set, from the band's number and minima."""
    keys = np.empty((BANDS, lowest.shape[1]), np.uint64)
    for band in range(BANDS):
        key = np.full(lowest.shape[1], band + 1, np.uint64)
        for row in range(ROWS):
            key = mix(key) + lowest[band * ROWS + row]
        keys[band] = mix(key)
    return keys


def parity(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The signature of each set: for every bit, whether an odd number of its
    shingles fall on it."""
    bit = hashes % np.uint64(64 * PARITY_WORDS)
    word = np.repeat(np.arange(len(counts)) * PARITY_WORDS, counts) + (bit >> np.uint64(6)).astype(np.int64)
    out = np.zeros(len(counts) * PARITY_WORDS, np.uint64)
    np.bitwise_xor.at(out, word, np.uint64(1) << (bit & np.uint64(63)))
    return out


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, a 128-bit name of the set, band keys and signature."""
    for batch in bounded(batches):
        hashes, counts = shingle_sets(batch.column("text"))
        some = counts > 0
        names = np.zeros((2, len(counts)), np.uint64)
        keys = np.empty((BANDS, 0), np.uint64)
        if len(hashes):
            starts = (np.cumsum(counts) - counts)[some]
            names[0, some] = np.add.reduceat(mix(hashes), starts)
            names[1, some] = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts)
            keys = band_keys(minima(hashes, counts))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(counts.astype(np.int64)),
                *(pa.array(x.view(np.int64)) for x in names),
                list_array(keys.T.ravel().view(np.int64), some * BANDS, pa.int64()),
                list_array(parity(hashes, counts).view(np.int64), np.full(len(counts), PARITY_WORDS), pa.int64()),
            ],
            ["doc_id", "n_shingles", "name_a", "name_b", "bands", "parity"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        hashes, counts = shingle_sets(batch.column("text"))
        values = list_array(hashes.view(np.int64), counts, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), values], ["doc_id", "shingles"])


def confirmed(pairs: DataFrame, sets: DataFrame, min_similar_percent: int = MIN_SIMILAR_PERCENT) -> DataFrame:
    """Those of the pairs ``(u, v)`` whose full shingle sets are similar."""
    u = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("of_u"))
    v = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("of_v"))
    common = F.size(F.array_intersect("of_u", "of_v"))
    compared = pairs.join(u, "u").join(v, "v").select("u", "v", common.alias("common"), (F.size("of_u") + F.size("of_v")).alias("both"))
    return compared.where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * min_similar_percent).select("u", "v")


def near_duplicates(spark: SparkSession, docs: DataFrame, min_similar_percent: int = MIN_SIMILAR_PERCENT) -> DataFrame:
    """Group documents that share most of their shingles.

    Two documents are linked if their common shingles make up
    ``min_similar_percent`` or more of all shingles of the two. Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to) and ``kept`` (whether that is the row's own id).

    Equal sets are compared once, whatever their number. First each document is
    compared with the smallest id of its bands; then, within a band, only with
    documents that are not in its group yet and whose signature differs in few
    enough bits. Texts without a word have no
    shingles and no links. Rows with a null id are kept and group with nothing;
    repeated rows stay or go together. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    texts = docs.select("doc_id", "text")
    marks = saved(spark, texts.mapInArrow(_marks, MARKS_SCHEMA), "near-duplicates-marks")
    distinct = marks.where("n_shingles > 0 and doc_id is not null").groupBy("name_a", "name_b")
    kinds = ["n_shingles", "bands", "parity"]
    leaders = saved(spark, distinct.agg(F.min("doc_id").alias("u"), *(F.first(c).alias(c) for c in kinds)), "near-duplicates-distinct")

    members = leaders.select("u", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("u").alias("v"), F.max("u").alias("last")).where("v < last").select("band", "v")
    members = saved(spark, members.join(shared, "band"), "near-duplicates-members")
    sets = texts.join(members.select(F.col("u").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>")
    sets = saved(spark, sets, "near-duplicates-sets")

    first = members.where("u != v").groupBy("u").agg(F.min("v").alias("v"))
    first = saved(spark, confirmed(first, sets, min_similar_percent), "near-duplicates-links")
    groups = connected_components(spark, first)

    placed = members.select("band", "u").join(groups.withColumnRenamed("node", "u"), "u", "left")
    placed = placed.join(leaders.select("u", "n_shingles", "parity"), "u").withColumn("component", F.coalesce("component", "u"))
    placed = saved(spark, placed, "near-duplicates-placed")
    open_bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    placed = placed.join(open_bands, "band")
    other = placed.select("band", *(F.col(c).alias(f"other_{c}") for c in placed.columns if c != "band"))
    differing = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("other_parity")[k])) for k in range(PARITY_WORDS))
    both = F.col("n_shingles") + F.col("other_n_shingles")
    rest = placed.join(
        other,
        (placed["band"] == other["band"])
        & (F.col("u") > F.col("other_u"))
        & (F.col("component") != F.col("other_component"))
        & (differing * (100 + min_similar_percent) <= both * (100 - min_similar_percent)),
    )
    rest = confirmed(rest.select("u", F.col("other_u").alias("v")).distinct(), sets, min_similar_percent)
    groups = connected_components(spark, first.union(rest))

    named = leaders.join(groups, leaders["u"] == groups["node"], "left")
    named = named.select("name_a", "name_b", F.coalesce("component", "u").alias("component_id"))
    found = marks.where("n_shingles > 0 and doc_id is not null").join(named, ["name_a", "name_b"])
    alone = marks.where("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return found.select(columns).union(alone.select(columns)).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
