"""Removal of passages that also occur in an earlier document.

One level of recompression, first of runs of one word, then of pairs, only picks
borders in each text; they fall alike in equal passages. The words between two
borders, hashed, are an anchor, and every word window has one. Anchors that more
than one document has reveal where passages can repeat; there, and only there,
all word windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrid.llm.words import bounded, list_array, mix, owners, saved, split_words, window_hashes, word_hashes

WINDOW_WORDS = 13
#: Each further level makes longer symbols, of which fewer are certain within one window.
LEVELS = 1


@dataclass
class Symbols:
    """Consecutive symbols over a word sequence.

    A symbol is certain to appear wherever the words ``left`` to ``right``
    (exclusive) appear, whatever stands around them.
    """

    name: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def around(self, beyond: int) -> tuple[np.ndarray, np.ndarray]:
        """What the neighbours to the left and to the right depend on."""
        return np.append(-1, self.left[:-1]), np.append(self.right[1:], beyond)


def replace_runs(symbols: Symbols, beyond: int) -> Symbols:
    """Name each run of one symbol by that symbol and the run's length."""
    starts = np.flatnonzero(np.append(True, symbols.name[1:] != symbols.name[:-1]))
    ends = np.append(starts[1:], len(symbols.name))
    before, after = symbols.around(beyond)
    length = (ends - starts).astype(np.uint64)
    name = np.where(length > 1, mix(symbols.name[starts] + length), symbols.name[starts])
    return Symbols(name, before[starts], after[ends - 1])


def replace_pairs(symbols: Symbols, beyond: int, level: int) -> Symbols:
    """Name pairs whose first symbol is an opening and whose second is a
    closing one; a bit of a symbol's name says which it is on this level."""
    opens = (mix(symbols.name + np.uint64(level)) & np.uint64(1)).astype(bool)
    paired = opens[:-1] & ~opens[1:]
    first, second = np.append(paired, False), np.append(False, paired)
    before, after = symbols.around(beyond)
    name = symbols.name.copy()
    name[first] = mix(name[first] * np.uint64(3) + mix(symbols.name[second]))
    left = np.where(opens, symbols.left, np.minimum(before, symbols.left))
    right = np.where(opens, np.maximum(after, symbols.right), symbols.right)
    return Symbols(name[~second], left[~second], right[~second])


def anchors(words: np.ndarray, width: int = WINDOW_WORDS) -> np.ndarray:
    """For each window of ``width`` words, one symbol that every equal window
    has too, named by all words that the symbol depends on: the smallest such
    name within the window, or the window's own hash if there is none."""
    n = len(words)
    if n < width:
        return np.empty(0, np.uint64)
    symbols = Symbols(words, np.arange(n), np.arange(n) + 1)
    for level in range(1, LEVELS + 1):
        symbols = replace_pairs(replace_runs(symbols, n + 1), n + 1, level)
    size = symbols.right - symbols.left
    usable = (size <= width) & (symbols.left >= 0) & (symbols.right <= n)
    left, size = symbols.left[usable], size[usable]
    name = size.astype(np.uint64)
    for k in range(width):
        longer = np.flatnonzero(size > k)
        name[longer] = name[longer] * np.uint64(0x9E3779B97F4A7C15) + words[left[longer] + k]
    name = mix(name)
    none = np.uint64(2**64 - 1)
    chosen = np.full(n + 1, none, np.uint64)
    for back in range(width):
        fits = (size + back <= width) & (left >= back)
        np.minimum.at(chosen, left[fits] - back, name[fits])
    chosen = chosen[: n - width + 1]
    alone = np.flatnonzero(chosen == none)
    if len(alone):
        chosen[alone] = window_hashes(words, width)[alone]
    return chosen


def combine(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: whether its document is the smallest of the batch with that
    key, and whether another document of the batch has the key too.

    Only the smallest has to be compared with other batches, so a key that most
    documents share sends one row per batch.
    """
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.lexsort((docs, keys))
    starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    low, high = docs[order][starts], docs[order][starts + sizes - 1]
    smallest, common = np.empty(len(keys), bool), np.empty(len(keys), bool)
    smallest[order] = docs[order] == np.repeat(low, sizes)
    common[order] = np.repeat(low < high, sizes)
    return smallest, common


def _parse(width: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text: word count, a 128-bit name of all words, anchors to look for
        in other batches, and anchors known to be shared within this one."""
        for batch in bounded(batches):
            words, bounds = _hashed(batch.column("text"))
            owner, n_words = owners(bounds), np.diff(bounds)
            chosen = anchors(words, width)
            inside = np.arange(len(chosen)) + width <= bounds[1:][owner[: len(chosen)]]
            chosen, text = chosen[inside], owner[: len(chosen)][inside]
            new = np.append(True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]))[: len(chosen)]
            chosen, text = chosen[new], text[new]
            smallest, common = combine(chosen, batch.column("doc_id").to_numpy(zero_copy_only=False)[text])
            place = (np.arange(len(words)) - bounds[owner]).astype(np.uint64)
            names = [np.zeros(len(n_words), np.uint64), np.zeros(len(n_words), np.uint64)]
            for k, name in enumerate(names):
                np.add.at(name, owner, mix(words + mix(place * np.uint64(2) + np.uint64(k))))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(n_words),
                    *(pa.array(name.view(np.int64)) for name in names),
                    *(list_array(chosen[x].view(np.int64), np.bincount(text[x], minlength=len(n_words)), pa.int64()) for x in (smallest, common)),
                ],
                ["doc_id", "n_words", "name_a", "name_b", "anchors", "known"],
            )

    return parse


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a batch, and where each text's words end."""
    bounds, ids, distinct = split_words(texts)
    return (word_hashes(distinct)[ids] if len(ids) else np.empty(0, np.uint64)), bounds


def _compare(width: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text: its words, whether it is a copy, the windows with a shared
        anchor to look for in other batches (start and hash), and the starts of
        windows that a smaller document of this batch has."""
        for batch in bounded(batches):
            words, bounds = _hashed(batch.column("text"))
            owner = owners(bounds)
            shared = batch.column("shared")
            common = shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            text_of = np.repeat(np.arange(len(shared)), np.nan_to_num(shared.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
            chosen = anchors(words, width)
            inside = np.arange(len(chosen)) + width <= bounds[1:][owner[: len(chosen)]]
            of_text = lambda names, text: names ^ mix(text.astype(np.uint64) + np.uint64(1))
            starts = np.flatnonzero(inside & np.isin(of_text(chosen, owner[: len(chosen)]), of_text(common, text_of)))
            ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
            hashes, text_of = window_hashes(words, width)[starts], owner[starts]
            smallest, _ = combine(hashes, ids[text_of])
            places = (starts - bounds[text_of]).astype(np.int32)
            count = lambda rows: np.bincount(text_of[rows], minlength=batch.num_rows)
            plain = [b" ".join(t.split()).decode() for t in batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(bounds)),
                    batch.column("copy"),
                    pa.array(plain, pa.string()),
                    list_array(places[smallest], count(smallest), pa.int32()),
                    list_array(hashes[smallest].view(np.int64), count(smallest), pa.int64()),
                    list_array(places[~smallest], count(~smallest), pa.int32()),
                ],
                ["doc_id", "n_words", "copy", "words", "starts", "hashes", "known"],
            )

    return compare


def _remove(width: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "words"):
            removed, kept = [], []
            for text, *both in zip(*(batch.column(c).to_pylist() for c in ("words", "known", "repeated")), strict=True):
                starts = [start for own in both for start in own or ()]
                if starts:
                    words = text.split(" ")
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.subtract.at(change, np.array(starts) + width, 1)
                    stays = np.cumsum(change)[:-1] == 0
                    text = " ".join(w for w, stay in zip(words, stays.tolist(), strict=True) if stay)
                    removed.append(int(len(words) - stays.sum()))
                else:
                    removed.append(0)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return remove


def remove_shared_passages(spark: SparkSession, docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word inside ``width`` consecutive words that also stand in
    a document with a smaller id.

    All documents are judged as they came, not by what is left of others.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by single spaces. A null text has
    no words. Rows with a null id lose nothing and take nothing from others;
    an id stands for one document, whose repeated rows are treated alike.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select("doc_id", "text")
    parsed = texts.where("doc_id is not null and text is not null").mapInArrow(
        _parse(width), "doc_id long, n_words long, name_a long, name_b long, anchors array<long>, known array<long>"
    )
    parsed = saved(spark, parsed, "shared-passages-parsed")

    # Whole copies need no windows: all their words go.
    long_enough = parsed.where(F.col("n_words") >= width)
    first = long_enough.groupBy("name_a", "name_b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = long_enough.join(first.where("first < last"), ["name_a", "name_b"]).where("doc_id > first")

    documents = Window.partitionBy("anchor")
    anchor = parsed.select("doc_id", F.explode("anchors").alias("anchor"))
    anchor = anchor.withColumn("low", F.min("doc_id").over(documents)).withColumn("high", F.max("doc_id").over(documents))
    shared = anchor.where("low < high").select("doc_id", "anchor").union(parsed.select("doc_id", F.explode("known")))
    hits = shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    hits = hits.join(copies.select("doc_id", F.lit(True).alias("copy")).distinct(), "doc_id", "full")
    hits = hits.select("doc_id", F.when(F.col("copy").isNull(), F.col("shared")).alias("shared"), F.coalesce("copy", F.lit(False)).alias("copy"))

    compared = texts.join(hits, "doc_id", "left").mapInArrow(
        _compare(width),
        "doc_id long, n_words long, copy boolean, words string, starts array<int>, hashes array<long>, known array<int>",
    )
    compared = saved(spark, compared.withColumn("row", F.monotonically_increasing_id()), "shared-passages-compared")

    window = compared.select("row", "doc_id", F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select("row", "doc_id", "w.*")
    window = window.withColumn("low", F.min("doc_id").over(Window.partitionBy("hashes"))).where("doc_id > low")
    repeated = window.groupBy("row").agg(F.collect_list("starts").alias("repeated"))

    judged = compared.where("copy is null or not copy").select("row", "doc_id", "n_words", "words", "known", F.size("starts").alias("open"))
    rest = judged.where("open > 0").join(repeated, "row", "left")
    rest = rest.union(judged.where("open = 0").withColumn("repeated", F.lit(None).cast("array<int>")))
    rest = rest.select("doc_id", "n_words", "words", "known", "repeated").mapInArrow(
        _remove(width), "doc_id long, n_words long, n_removed long, kept_text string"
    )
    gone = compared.where("copy").select("doc_id", "n_words", F.col("n_words").alias("n_removed"), F.lit("").alias("kept_text"))
    return rest.union(gone)
