"""Helpers shared by the text operators: bounded batches, words as numbers,
spans as text, and tables saved between the passes of one job.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from cinegrid.session import new_run_dir

BATCH_BYTES = 4 << 20


def bounded(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text at
    most (one longer text stands alone), which bounds a task's memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each text: ``(bounds, ids, distinct)``.

    Text ``i`` has the words ``distinct[ids[bounds[i]:bounds[i + 1]]]``; a null
    text has none. ``lower`` maps A-Z to a-z first.
    """
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten()
    empty = pc.binary_length(texts).to_numpy(zero_copy_only=False) == 0
    if empty.any():
        words = words.filter(pa.array(np.repeat(~empty, counts)))
        counts = np.where(empty, 0, counts)
    encoded = words.dictionary_encode()
    return np.concatenate([[0], np.cumsum(counts)]), encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


def word_hashes(distinct: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each distinct word, the same in every task."""
    one = xxhash.xxh3_64_intdigest
    return np.fromiter((one(w, seed) for w in distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (a bijection), for names built from names."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[k : k + n]
    return mix(out)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column of consecutive runs of ``values``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def saved(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a table once to the session's shared work folder and read it
    back, so that later passes survive a lost executor without repeating it."""
    path = new_run_dir(spark, name)
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)
