"""Packing: tokenized documents cut and laid into windows of fixed length.

Overlong documents are first cut into full windows. What is left of each
document goes, longest first, into the open window with the least room that
still holds it (best fit decreasing); a segment tree over the remaining
capacities finds that window.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cinegrid.llm.words import bounded

WINDOW = 2048
END_OF_DOCUMENT = 1
PIECES_AT_ONCE = 8192
#: Text encoded at once. Its words and ids take some 20 times as much memory.
ENCODED_BYTES = 1 << 20
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space other than single spaces and line ends between words, and the zero character.
OTHER_SPACE = r"\x09\x0b-\x0d\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
UNUSUAL_SPACE = rf"[ \n{OTHER_SPACE}][ \n{OTHER_SPACE}]|[{OTHER_SPACE}\x00]|[ \n]\z"

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files:
    printable characters for themselves, the others from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Encoder:
    """Token ids of a byte-level vocabulary file as ``tokenizers`` gives them.

    No token reaches over a single space or line end, so each distinct word of
    a batch is encoded once, by a faster encoder built from the same file.
    Texts with special tokens or unusual white space are encoded by themselves.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.special = [token["content"] for token in described.get("added_tokens", [])]
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): k for token, k in described["model"]["vocab"].items() if token not in self.special}
        self.plain = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    @cached_property
    def full(self) -> tokenizers.Tokenizer:
        """The complete tokenizer, loaded when a text with special tokens comes."""
        return tokenizers.Tokenizer.from_file(self.path)

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.plain.encode_ordinary(text), np.uint32)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """``encode`` of each text."""
        column = pa.array(texts, pa.string())
        unusual = pc.match_substring_regex(column, UNUSUAL_SPACE)
        for token in self.special:
            unusual = pc.or_(unusual, pc.match_substring(column, token))
        simple = np.flatnonzero(~unusual.to_numpy(zero_copy_only=False))
        out = [self.encode(text) if alone else None for text, alone in zip(texts, unusual.to_pylist(), strict=True)]
        if not len(simple):
            return out
        # A word keeps the space or line end before it.
        marked = pc.replace_substring(pc.replace_substring(column.take(pa.array(simple)), " ", "\0 "), "\n", "\0\n")
        lists = pc.split_pattern(marked, "\0")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.cumsum(counts) - counts
        words = lists.flatten()
        later = np.ones(len(words), bool)
        later[starts] = False
        encoded = words.filter(pa.array(later)).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary())
        ids = np.array(self.plain.encode_ordinary(b"".join(distinct.to_pylist()).decode()), np.uint32)
        word_ends = np.cumsum(pc.binary_length(distinct).to_numpy(zero_copy_only=False), dtype=np.int64)
        stops = np.searchsorted(np.cumsum(self.token_bytes[ids]), word_ends) + 1
        first = [np.array(self.plain.encode_ordinary(w), np.uint32) for w in words.take(pa.array(starts)).to_pylist()]
        lengths = np.concatenate([np.diff(stops, prepend=0), list(map(len, first))]).astype(np.int64)
        table = np.concatenate([ids, *first])
        word = np.empty(len(words), np.int64)
        word[later] = encoded.indices.to_numpy(zero_copy_only=False)
        word[starts] = len(distinct) + np.arange(len(first))
        all_ids = table[ranges((np.cumsum(lengths) - lengths)[word], lengths[word])]
        bounds = np.cumsum(np.add.reduceat(lengths[word], starts))
        for k, own in zip(simple.tolist(), np.split(all_ids, bounds[:-1]), strict=True):
            out[k] = own
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return Encoder(path)


class OpenWindows:
    """Windows with room left, found by the least capacity that suffices.

    A segment tree over capacities holds, at each node, how many windows are
    open below it.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        if capacity:
            self.windows[capacity].append(window)
            self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest window for ``length`` and its room."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.open[node]:
                node += 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Place each length: its window, its offset there, and how many windows
    were opened. Equal lengths are placed in their given order."""
    places, offsets, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    tree = OpenWindows(window)
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        found = tree.take(length)
        if found is None:
            found, opened = (opened, window), opened + 1
        places[k], offsets[k] = found[0], window - found[1]
        tree.put(found[0], found[1] - length)
    return places, offsets, opened


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of ``window`` ids.

    Each document is its ids and then ``end_id``; a null or empty text is that
    id alone. Returns one row per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence, gapless
    from 0. Sequences are filled within a task from some thousands of documents
    at a time, so nothing is shuffled and each task leaves at most a few windows
    with room. Repeated rows are packed as often as they occur; columns other
    than ``doc_id`` and ``text`` are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer_path).encode_all
        next_sequence = TaskContext.get().partitionId() << 40

        def rows(pieces: list[tuple], places: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
            doc_id, start, ids, tokens = zip(*pieces, strict=True)
            return pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(doc_id, pa.int64()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(map(len, ids), pa.int64()),
                    "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    "doc_tokens": pa.array(tokens, pa.int64()),
                    "sequence_id": places + next_sequence,
                    "offset": offsets,
                }
            )

        def placed(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            if pieces:
                places, offsets, opened = best_fit_decreasing(np.array([len(p[2]) for p in pieces]), window)
                for k in range(0, len(pieces), 1024):
                    yield rows(pieces[k : k + 1024], places[k : k + 1024], offsets[k : k + 1024])
                next_sequence += opened

        rest: list[tuple] = []
        for batch in bounded(batches, limit=ENCODED_BYTES):
            full: list[tuple] = []
            encoded = encode_all([text or "" for text in batch.column("text").to_pylist()])
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids = np.append(ids, np.uint32(end_id))
                cut = len(ids) // window * window
                full += [(doc_id, k, ids[k : k + window], len(ids)) for k in range(0, cut, window)]
                if cut < len(ids):
                    rest.append((doc_id, cut, ids[cut:].copy(), len(ids)))
            if full:
                yield rows(full, np.arange(len(full)), np.zeros(len(full), np.int64))
                next_sequence += len(full)
            if len(rest) >= PIECES_AT_ONCE:
                yield from placed(rest)
                rest = []
        yield from placed(rest)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
