"""Quality rule: how much of a text repeats itself.

A suffix array over the words of each text gives, between neighbouring
suffixes, the longest common prefix. Those prefixes bound every maximal
repeated passage; the union of their spans and the longest of them decide
whether the text is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cinegrid.llm.words import bounded, owners, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LONGEST_REPEAT = 50
COMPARED_AT_ONCE = 1 << 18

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, longest_repeat long, base_failed boolean, kept boolean"
)


def _heads(first: np.ndarray) -> np.ndarray:
    """For a sorted sequence with ``first`` marking new values, the index at
    which each element's value starts."""
    return np.maximum.accumulate(np.where(first, np.arange(len(first), dtype=np.int32), np.int32(0)))


def _suffix_order(key: np.ndarray) -> np.ndarray:
    """The suffix array of ``key``, whose numbers are 0 or more.

    Ranks come from prefix doubling: each step sorts only the suffixes that are
    still tied, by the rank of what follows.
    """
    n = len(key)
    order = np.argsort(key, kind="stable").astype(np.int32)
    first = np.append(True, key[order[1:]] != key[order[:-1]])
    rank = np.empty(n + 1, np.int32)
    rank[n] = -1
    rank[order] = _heads(first)
    tied = order[~(first & np.append(first[1:], True))]
    del order
    width = 1
    while len(tied):
        # Both ranks in one number, which sorts as the pair does.
        pair = rank[tied].astype(np.int64) * (n + 1) + rank[np.minimum(tied.astype(np.int64) + width, n)] + 1
        by = np.argsort(pair, kind="stable")
        tied, pair = tied[by], pair[by]
        del by
        new = np.append(True, pair[1:] != pair[:-1])
        pair //= n + 1
        new_group = np.append(True, pair[1:] != pair[:-1])
        pair += _heads(new)
        pair -= _heads(new_group)
        rank[tied] = pair
        del pair
        width *= 2
        tied = tied[~(new & np.append(new[1:], True))]
    suffixes = np.empty(n, np.int32)
    suffixes[rank[:n]] = np.arange(n, dtype=np.int32)
    return suffixes


def _common_prefixes(key: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the common prefix of the suffixes at ``a`` and at ``b``,
    compared in blocks whose size grows as fewer pairs are left."""
    n = len(key)
    padded = np.append(key, -1)
    common, left, done = np.zeros(len(a), np.int64), np.arange(len(a)), 0
    while len(left):
        size = max(1, COMPARED_AT_ONCE // len(left))
        ahead = np.arange(done, done + size)
        differ = padded[np.minimum(a[left, None] + ahead, n)] != padded[np.minimum(b[left, None] + ahead, n)]
        # Both sides read the end mark once the later one has passed the end.
        differ |= np.maximum(a[left], b[left])[:, None] + ahead >= n
        found = differ.any(axis=1)
        common[left] = done + np.where(found, differ.argmax(axis=1), size)
        left = left[~found]
        done += size
    return common


def longest_repeats(ids: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word position, the length in words of the longest passage that
    starts there and occurs again in the same text (overlaps count).

    That is the longer common prefix with the neighbours in the suffix array.
    Where the word before a suffix equals the word before its neighbour, the
    prefix is one shorter than that of the suffix one word earlier; only the others are compared.
    Memory grows with the words alone, however much they repeat.
    """
    n = len(ids)
    if n < 2:
        return np.zeros(n, np.int64)
    # Words of different texts never match, so no passage leaves its text.
    words = int(ids.max()) + 1
    kind = np.int32 if (int(owner.max()) + 1) * words < 2**31 else np.int64
    key = owner.astype(kind) * kind(words) + ids.astype(kind)
    suffixes = _suffix_order(key)
    # The suffix sorted before each one, or n for the first.
    previous = np.empty(n, np.int32)
    previous[suffixes] = np.append(np.int32(n), suffixes[:-1])
    del suffixes
    before = np.append(key[0], key[:-1])
    inherits = previous < n
    inherits[0] = False
    at = np.flatnonzero(inherits)
    inherits[at] = (previous[at] > 0) & (before[at] == before[previous[at]])
    anchors = np.flatnonzero(~inherits)
    other = previous[anchors].astype(np.int64)
    prefix = np.zeros(len(anchors), np.int64)
    paired = np.flatnonzero(other < n)
    prefix[paired] = _common_prefixes(key, anchors[paired], other[paired])
    # Each position takes what is left of the last compared prefix.
    lengths = np.repeat(prefix + anchors, np.diff(np.append(anchors, n)))
    lengths -= np.arange(n)
    repeats = lengths.copy()
    inner = np.flatnonzero(previous < n)
    repeats[previous[inner]] = np.maximum(repeats[previous[inner]], lengths[inner])
    return repeats


def repeated_words(ids: np.ndarray, bounds: np.ndarray, at_least: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words inside repeated passages of ``at_least`` words, and the
    length of its longest repeated passage (0 if shorter than that)."""
    texts = len(bounds) - 1
    owner = owners(bounds)
    repeats = longest_repeats(ids, owner)
    starts = np.flatnonzero(repeats >= at_least)
    change = np.bincount(starts, minlength=len(ids) + 1) - np.bincount(starts + repeats[starts], minlength=len(ids) + 1)
    covered = np.cumsum(change)[: len(ids)] > 0
    longest = np.zeros(texts, np.int64)
    np.maximum.at(longest, owner[starts], repeats[starts])
    return np.bincount(owner[covered], minlength=texts), longest


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line of the text."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def repetition_rules(
    docs: DataFrame,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    max_longest_repeat: int = MAX_LONGEST_REPEAT,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Judge each document by its repeated passages.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: counts of words, characters in words, symbols, duplicate
    lines and words in passages of five or more words that the text repeats;
    ``longest_repeat`` in words; ``base_failed`` for texts that are too short
    or repeat too large a share; ``kept`` if neither that nor an overlong
    repeat speaks against the text. A null or empty text has no words and
    fails. Repeated rows are judged one by one, a null id stays null.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts = pc.fill_null(batch.column("text"), "")
            bounds, ids, _ = split_words(texts)
            n_words = np.diff(bounds)
            repeated, longest = repeated_words(ids, bounds, REPEAT_WORDS)
            failed = (n_words < min_words) | (100 * repeated > max_repeated_percent * n_words)
            plain = texts.to_pylist()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "n_words": n_words,
                    "word_chars": pa.array([len(t) - sum(map(t.count, " \t\n\v\f\r")) for t in plain], pa.int64()),
                    "n_symbols": pa.array([sum(map(t.count, SYMBOLS)) for t in plain], pa.int64()),
                    "n_dup_lines": pa.array(map(duplicate_lines, plain), pa.int64()),
                    "n_repeat_words": repeated.astype(np.int64),
                    "longest_repeat": longest,
                    "base_failed": failed,
                    "kept": ~failed & (longest <= max_longest_repeat),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(judge, SCHEMA)
