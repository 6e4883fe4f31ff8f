"""Personal data: fixed rules, then contexts bootstrapped from their finds.

Entities that fixed rules recognise are seeds. The words around a seed are a
lexical pattern; a pattern that mostly surrounds trusted identifiers is trusted
itself, and so are the identifiers it surrounds. A few rounds over the graph of
patterns and identifiers, with tokens that look like numbers, name the patterns
worth a second look. Then every token in the place of such a pattern counts,
ordinary words too; patterns still trusted find identifiers of any form, also
short ones and names of accounts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.words import bounded, saved

KINDS = ("email", "ip", "card", "phone")
LEARNED = "context"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
IDENTIFIER = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9_/.-]*[A-Za-z0-9])?")

MIN_DIGITS = 6
ROUNDS = 3
MIN_SUPPORT = 5
MIN_TRUST = 0.8
CONTEXT_CHARS = 80
#: Patterns are looked up by a checksum in a table of this fixed size, and exactly afterwards.
LOOKUP = 1 << 20

SPAN = "struct<kind:string,start:long,stop:long>"
SCAN_SCHEMA = (
    f"doc_id long, base array<{SPAN}>, "
    "mentions array<struct<start:long,stop:long,value:string,seed:boolean,patterns:array<string>>>"
)
Spans = list[tuple[str, int, int]]


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans around each at sign; equal to a left-to-right pattern search, but
    linear also in texts with very long words."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _is_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, stop)`` of the fixed rules, by kind, then start."""
    found = list(_emails(text))
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(_is_octet, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _context(text: str, start: int, stop: int) -> list[str]:
    """The lexical patterns around a span: two words before it, and one on
    either side. Figures in them are made alike."""
    before = re.sub("[0-9]", "0", text[max(0, start - CONTEXT_CHARS) : start].lower()).split()[-2:]
    after = re.sub("[0-9]", "0", text[stop : stop + CONTEXT_CHARS].lower()).split()[:1]
    patterns = [" ".join(before) + " _"] if len(before) == 2 else []
    return patterns + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _identifiers(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Spans of the tokens outside those ``taken``. Groups of figures and capitals with single spaces
    between them are one, from the first to the last that has a figure."""
    spans: list[tuple[int, int]] = []
    first, end = None, -1
    for m in IDENTIFIER.finditer(text):
        start, stop = m.span()
        if taken and any(start < b and a < stop for _, a, b in taken):
            end = -1
            continue
        grouped = m[0] == m[0].upper()
        if not (grouped and start == end + 1 and text[end] == " "):
            first = None
        figures = grouped and DIGIT.search(m[0])
        if figures and first is not None:
            spans[first:] = [(spans[first][0], stop)]
        else:
            spans.append((start, stop))
            if figures:
                first = len(spans) - 1
        end = stop if grouped else -1
    return spans


def _group_stop(text: str, start: int, stop: int, taken: Spans) -> int:
    """Where the identifier that starts with this token ends, by the rule of
    :func:`_identifiers`; 0 if the token itself is ``taken``."""
    end = 0
    grouped = DIGIT.search(text, start, stop) and text[start:stop] == text[start:stop].upper()
    while not any(start < b and a < stop for _, a, b in taken):
        if not end or DIGIT.search(text, start, stop):
            end = stop
        follow = IDENTIFIER.match(text, stop + 1) if grouped and text[stop : stop + 1] == " " else None
        if not follow or follow[0] != follow[0].upper():
            break
        start, stop = follow.span()
    return end


def _mention(text: str, start: int, stop: int, seed: bool) -> dict:
    return {"start": start, "stop": stop, "value": text[start:stop], "seed": seed, "patterns": _context(text, start, stop)}


def _number_mentions(text: str, base: Spans) -> list[dict]:
    """Seeds, and other tokens or groups that look like numbers of some length."""
    found = [_mention(text, start, stop, True) for _, start, stop in base]
    if DIGIT.search(text):
        spans = _identifiers(text, base)
        found += [_mention(text, a, b, False) for a, b in spans if b - a >= MIN_DIGITS and len(_digits(text[a:b])) >= MIN_DIGITS]
    return found


class Slots:
    """The places that a set of patterns points to, for a quick first look."""

    def __init__(self, patterns: DataFrame):
        word = F.explode(F.slice(F.split("pattern", " "), 1, 2))
        self.patterns = self._buckets(patterns.select("pattern"))
        self.words = self._buckets(patterns.select(word))

    @staticmethod
    def _buckets(texts: DataFrame) -> frozenset[int]:
        # At most LOOKUP numbers reach the driver, whatever the corpus.
        return frozenset(r[0] for r in texts.select(F.crc32(F.col(texts.columns[0])) % LOOKUP).distinct().collect())

    def mentions(self, text: str, base: Spans) -> list[dict]:
        """Seeds and all other whole tokens or groups in a place of these patterns."""
        spans = [(start, stop, True) for _, start, stop in base]
        known: dict[str, bool] = {}
        end = 0
        for m in IDENTIFIER.finditer(text) if self.words else ():
            start = m.start()
            # The word before a token rules out nearly all of them.
            word = text[max(0, start - CONTEXT_CHARS) : start].rsplit(None, 1)
            if start < end or not word:
                continue
            if (near := known.get(word[-1])) is None:
                near = known[word[-1]] = self._bucket(re.sub("[0-9]", "0", word[-1].lower())) in self.words
            if near:
                end = _group_stop(text, start, m.end(), base)
                if end and not (text[start - 1].isalnum() or text[end : end + 1].isalnum()):
                    spans.append((start, end, False))
        found = [_mention(text, *span) for span in spans]
        for mention in found:
            mention["patterns"] = [p for p in mention["patterns"] if self._bucket(p) in self.patterns]
        return [mention for mention in found if mention["patterns"]]

    @staticmethod
    def _bucket(text: str) -> int:
        return zlib.crc32(text.encode()) % LOOKUP


def trusted_values(mentions: DataFrame, rounds: int = ROUNDS, min_support: float = MIN_SUPPORT, min_trust: float = MIN_TRUST) -> DataFrame:
    """Patterns and identifiers that support each other.

    ``mentions`` has ``value``, ``seed`` and ``pattern``. A pattern's trust is
    the mean trust of the distinct values it surrounds, and 0 until those add
    up to ``min_support``; a value's trust is that of its best pattern, and 1
    for a seed. Returns the patterns with a trust of ``min_trust`` or more.
    """
    edges = mentions.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    trust = edges.withColumn("trust", F.col("seed").cast("double"))
    for step in range(rounds):
        patterns = trust.groupBy("pattern").agg(F.avg("trust").alias("mean"), F.sum("trust").alias("support"))
        patterns = patterns.where((F.col("support") >= min_support) & (F.col("mean") >= min_trust))
        if step < rounds - 1:
            best = edges.join(patterns, "pattern").groupBy("value").agg(F.max("mean").alias("best"))
            level = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
            trust = edges.join(best, "value", "left").select("pattern", "value", "seed", level.alias("trust"))
    return patterns.select("pattern")


def _scan(docs: DataFrame, mentions_of: Callable[[str, Spans], list[dict]]) -> DataFrame:
    """The fixed rules' finds in every text, and the mentions that ``mentions_of`` picks."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = {"start": pa.int64(), "stop": pa.int64()}
        mention = pa.struct({**span, "value": pa.string(), "seed": pa.bool_(), "patterns": pa.list_(pa.string())})
        for batch in bounded(batches):
            found, mentions = [], []
            for text in batch.column("text").to_pylist():
                own = base_entities(text or "")
                found.append([{"kind": k, "start": a, "stop": b} for k, a, b in own])
                mentions.append(mentions_of(text or "", own))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(found, pa.list_(pa.struct({"kind": pa.string(), **span}))),
                    pa.array(mentions, pa.list_(mention)),
                ],
                ["doc_id", "base", "mentions"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, SCAN_SCHEMA)


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Find personal identifiers in every whole text.

    Returns ``doc_id``, ``found`` (spans of the fixed rules by kind, then
    start) and ``learned`` (spans found through trusted contexts, by start);
    offsets are code points, ends exclusive. One row per input row; a null text
    has no spans. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    numbers = _scan(docs, _number_mentions).select(F.inline("mentions")).select(F.explode("patterns").alias("pattern"), "value", "seed")
    edges = numbers.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    promising = saved(spark, trusted_values(saved(spark, edges, "number-contexts")), "promising-contexts")
    rows = _scan(docs, Slots(promising).mentions).withColumn("row", F.monotonically_increasing_id())
    rows = saved(spark, rows, "personal-data")
    mentions = rows.select("row", F.inline("mentions")).withColumn("pattern", F.explode("patterns"))
    mentions = mentions.join(promising, "pattern", "left_semi")
    trusted = trusted_values(mentions.select("pattern", "value", "seed"))
    span = F.struct(F.lit(LEARNED).alias("kind"), "start", "stop")
    learned = mentions.where(~F.col("seed")).join(trusted, "pattern").groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("learned"))
    return rows.join(learned, "row", "left").select(
        "doc_id", F.col("base").alias("found"), F.coalesce("learned", F.expr(f"cast(array() as array<{SPAN}>)")).alias("learned")
    )
