"""Secret scan: fixed rules, then formats learned from what the rules caught.

Credentials that fixed patterns find are labelled examples. Per kind, the prefix
tree of all of them, counted by Spark, is folded into a probabilistic automaton by
merging states with statistically compatible futures. Every other token that is long enough and made
of the characters of a format is then scored by its likelihood under that
automaton, and under a model of the corpus's ordinary words: random letters are
as likely a key as any word is, but an unlikely word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.words import bounded, saved

KINDS = ("assign", "access", "hex")
LEARNED = "learned"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]+")
PLAIN = re.compile(r"[A-Za-z0-9]+")

MIN_EXAMPLES = 20
#: Prefixes that a smaller share of the examples has are one state, ``REST``.
RARE_PREFIX = 1e-3
REST = 1
COMPATIBLE = 0.05
QUANTILE = 0.02
SCORE_STEP = 1e-3
UNSEEN = math.log(1e-4)
LONGEST_EXAMPLE = 256
WORD = "word"
#: How much likelier than a word a token must be as a credential, as these are rare.
RARITY = math.log(1e4)

SPAN = "struct<kind:string,start:long,stop:long>"
SCAN_SCHEMA = "kind string, value string, texts long"
SCHEMA = f"doc_id long, found array<{SPAN}>, learned array<{SPAN}>"


def base_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, stop, credential)`` of the fixed patterns, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def ordinary_words(text: str, taken: list[tuple[int, int]]) -> list[str]:
    """The tokens that no fixed pattern covers."""
    return TOKEN.findall(redact(text, taken, " "))


def one_case(value: str) -> str:
    """Fold letters that are all capitals: tools print one key in either case."""
    return value.lower() if value == value.upper() else value


@dataclass
class Automaton:
    """States of a probabilistic automaton: visits, endings, and per symbol
    the next state and the number of times it was taken. It starts in state 0."""

    visits: list[int] = field(default_factory=list)
    endings: list[int] = field(default_factory=list)
    after: list[dict[str, int]] = field(default_factory=list)
    taken: list[dict[str, int]] = field(default_factory=list)
    threshold: float = 0.0
    tokens: re.Pattern = TOKEN

    def count(self, followers: dict[int, dict[str, int]]) -> None:
        """Set all counts: per state, how often each symbol, or "" for the end,
        comes next. Symbols without a next state lead to ``REST``."""
        for state in range(len(self.after)):
            self.taken[state] = dict(followers.get(state, {}))
            self.visits[state] = sum(self.taken[state].values())
            self.endings[state] = self.taken[state].pop("", 0)
            for symbol in self.taken[state]:
                self.after[state].setdefault(symbol, REST)

    def steps(self, value: str) -> Iterator[tuple[int, str]]:
        """Each state on the way through ``value`` and what comes next there."""
        state = 0
        for symbol in value:
            yield state, symbol
            state = self.after[state].get(symbol, REST)
        yield state, ""

    def compatible(self, a: int, b: int) -> bool:
        """Whether two states, and all states reached alike from them, end and
        continue at rates that sampling alone can explain (Hoeffding's bound)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            m, n = self.visits[a], self.visits[b]
            bound = math.sqrt(0.5 * math.log(2 / COMPATIBLE)) * (1 / math.sqrt(m) + 1 / math.sqrt(n))
            if abs(self.endings[a] / m - self.endings[b] / n) > bound:
                return False
            for symbol in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a].get(symbol, 0) / m - self.taken[b].get(symbol, 0) / n) > bound:
                    return False
                following = (self.after[a].get(symbol, REST), self.after[b].get(symbol, REST))
                if REST not in following:
                    pairs.append(following)
        return True

    def fold(self, a: int, b: int) -> None:
        """Add the subtree at ``b`` to state ``a`` and what follows it."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.endings[a] += self.endings[b]
            for symbol, child in self.after[b].items():
                self.taken[a][symbol] = self.taken[a].get(symbol, 0) + self.taken[b][symbol]
                if self.after[a].get(symbol, REST) == REST:
                    self.after[a][symbol] = child
                elif child != REST:
                    pairs.append((self.after[a][symbol], child))

    def merge_states(self) -> None:
        """Settle states from the root outwards: each new state joins the
        first settled one that is compatible, or is settled itself."""
        settled, seen = [0], {0, REST}
        k = 0
        while k < len(settled):
            state = settled[k]
            for symbol in sorted(self.after[state], key=lambda s: (-self.taken[state][s], s)):
                child = self.after[state][symbol]
                if child in seen:
                    continue
                match = next((s for s in settled if self.compatible(s, child)), None)
                if match is None:
                    settled.append(child)
                    seen.add(child)
                else:
                    self.after[state][symbol] = match
                    self.fold(match, child)
            if all(child in seen for child in self.after[state].values()):
                k += 1

    def score(self, value: str) -> float:
        """Mean log-likelihood per symbol, the end included."""
        state, total = 0, 0.0
        for symbol in value:
            if symbol in self.taken[state]:
                total += math.log(self.taken[state][symbol] / self.visits[state])
                state = self.after[state][symbol]
            else:
                total += UNSEEN
        return (total + math.log((self.endings[state] + 0.01) / (self.visits[state] + 0.01))) / (len(value) + 1)


def infer_automaton(prefixes: dict[str, dict[str, int]]) -> Automaton:
    """The states and transitions of one format, from how often each symbol, or ""
    for the end, follows each prefix."""
    numbers = {prefix: k + (k >= REST) for k, prefix in enumerate(sorted(prefixes))}
    size = len(prefixes) + 1
    automaton = Automaton([0] * size, [0] * size, [{} for _ in range(size)], [{} for _ in range(size)])
    for prefix, state in numbers.items():
        automaton.after[state] = {symbol: numbers.get(prefix + symbol, REST) for symbol in prefixes[prefix] if symbol}
    automaton.count({state: prefixes[prefix] for prefix, state in numbers.items()})
    automaton.merge_states()
    return automaton


def token_pattern(automaton: Automaton, shortest: int) -> re.Pattern:
    """Tokens of letters, figures and the examples' other characters, with at
    least the length of the ``shortest`` example."""
    marks = re.escape("".join(sorted({symbol for taken in automaton.taken for symbol in taken if not PLAIN.match(symbol)})))
    # A full stop at the end is the sentence's.
    return re.compile(f"[A-Za-z0-9{marks}]{{{max(1, shortest)},}}(?<!\\.)")


class WordModel:
    """Likelihood of ordinary words, from each character's last two. It is learned
    from how often each character follows none, one or two others."""

    def __init__(self, followers: Iterable[tuple[str, str, int]]):
        self.after: dict[str, dict[str, int]] = defaultdict(dict)
        for context, symbol, times in followers:
            self.after[context][symbol] = times
        self.totals = {context: sum(seen.values()) for context, seen in self.after.items()}

    def score(self, value: str) -> float:
        """Mean log-likelihood per symbol, the end included."""
        padded, total = f"  {value} ", 0.0
        for k in range(2, len(padded)):
            chance = 1 / 96
            for back in range(3):
                context = padded[k - back : k]
                if context in self.totals:
                    seen = self.after[context]
                    chance = (seen.get(padded[k], 0) + len(seen) * chance) / (self.totals[context] + len(seen))
            total += math.log(chance)
        return total / (len(value) + 1)


def secret_finder(formats: list[Automaton], words: WordModel) -> Callable[[str, list[tuple[int, int]]], list[tuple[int, int]]]:
    """A function of a text and the spans already found in it that gives the
    further spans which some learned format finds likely."""

    def is_likely(number: int, value: str) -> bool:
        value = one_case(value)
        score = formats[number].score(value)
        return score >= formats[number].threshold and (score - words.score(value)) * (len(value) + 1) >= RARITY

    # Words repeat, so most verdicts are known; overlong tokens would fill the memory.
    known = lru_cache(1 << 16)(is_likely)

    def parts(number: int, token: re.Match) -> list[tuple[int, int]]:
        """The token if it is likely, or else what is likely of it without the
        marks around it or between its parts."""
        judge = known if len(token[0]) <= LONGEST_EXAMPLE else is_likely
        if judge(number, token[0]):
            return [token.span()]
        inner = [m.span() for m in PLAIN.finditer(token[0])]
        if not inner or inner == [(0, len(token[0]))]:
            return []
        tokens = formats[number].tokens
        for spans in ([(inner[0][0], inner[-1][1])], inner):
            likely = [(a, b) for a, b in spans if tokens.fullmatch(token[0], a, b) and judge(number, token[0][a:b])]
            if likely:
                return [(token.start() + a, token.start() + b) for a, b in likely]
        return []

    def find(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
        found = {span for number, learned in enumerate(formats) for token in learned.tokens.finditer(text) for span in parts(number, token)}
        joined: list[tuple[int, int]] = []
        for start, stop in sorted(found):
            if any(start < b and a < stop for a, b in taken):
                continue
            if joined and start < joined[-1][1]:
                joined[-1] = (joined[-1][0], max(stop, joined[-1][1]))
            else:
                joined.append((start, stop))
        return joined

    return find


def in_one_case(value: str) -> Column:
    """:func:`one_case` of a column."""
    return F.when(F.col(value) == F.upper(value), F.lower(value)).otherwise(F.col(value))


def character_followers(words: DataFrame) -> DataFrame:
    """``(context, symbol, times)`` over the distinct words in ``value``: how often
    a character follows the none, one or two before it. Two spaces start a word
    and one ends it. The result is bounded by the alphabet of tokens."""
    padded = words.select(F.concat(F.lit("  "), in_one_case("value"), F.lit(" ")).alias("padded")).distinct()
    places = padded.select("padded", F.explode(F.sequence(F.lit(3), F.length("padded"))).alias("k"))
    triples = places.groupBy(F.expr("substring(padded, k - 2, 3)").alias("triple")).agg(F.count("*").alias("times"))
    split = triples.select("times", F.expr("substring(triple, 3, 1)").alias("symbol"), F.explode(F.expr("array('', substring(triple, 2, 1), substring(triple, 1, 2))")).alias("context"))
    return split.groupBy("context", "symbol").agg(F.sum("times").alias("times"))


def common_prefixes(examples: DataFrame) -> DataFrame:
    """``(kind, prefix, followers, shortest)`` of each prefix that at least
    ``RARE_PREFIX`` of its kind's examples have: how often each symbol, or "" for
    the end, follows it, and the length of the kind's shortest example, without
    full stops at its end. Kinds with too few examples are left out."""
    kinds = examples.groupBy("kind").agg(F.count("*").alias("examples"), F.expr("min(length(trim(TRAILING '.' FROM value)))").alias("shortest"))
    places = examples.select("kind", "value", F.explode(F.sequence(F.lit(0), F.length("value"))).alias("k"))
    prefix, symbol = F.expr("substring(value, 1, k)").alias("prefix"), F.expr("substring(value, k + 1, 1)").alias("symbol")
    steps = places.groupBy("kind", prefix, symbol).agg(F.count("*").alias("times"))
    followers = F.map_from_entries(F.collect_list(F.struct("symbol", "times"))).alias("followers")
    counted = steps.groupBy("kind", "prefix").agg(F.sum("times").alias("visits"), followers)
    common = counted.join(F.broadcast(kinds.where(F.col("examples") >= MIN_EXAMPLES)), "kind").where(F.col("visits") >= RARE_PREFIX * F.col("examples"))
    return common.select("kind", "prefix", "followers", "shortest")


def count_steps(examples: DataFrame, formats: dict[str, Automaton]) -> DataFrame:
    """``(kind, state, symbol, times)``: the ways of all examples through their formats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "value"):
            found: Counter = Counter()
            for kind, value in zip(*(batch.column(name).to_pylist() for name in ("kind", "value"))):
                if kind in formats:
                    found.update((kind, state, symbol) for state, symbol in formats[kind].steps(value))
            rows = [{"kind": kind, "state": state, "symbol": symbol, "times": times} for (kind, state, symbol), times in found.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"kind": pa.string(), "state": pa.int64(), "symbol": pa.string(), "times": pa.int64()}))

    steps = examples.select("kind", "value").mapInArrow(count, "kind string, state long, symbol string, times long")
    return steps.groupBy("kind", "state", "symbol").agg(F.sum("times").alias("times"))


def count_scores(examples: DataFrame, formats: dict[str, Automaton]) -> DataFrame:
    """``(kind, step, least, times)``: how many examples score within each
    ``SCORE_STEP``, and the least of these scores."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "value"):
            rows = zip(*(batch.column(name).to_pylist() for name in ("kind", "value")))
            scores = [{"kind": kind, "score": formats[kind].score(value)} for kind, value in rows if kind in formats]
            yield pa.RecordBatch.from_pylist(scores, pa.schema({"kind": pa.string(), "score": pa.float64()}))

    scores = examples.select("kind", "value").mapInArrow(score, "kind string, score double")
    step = F.floor(F.col("score") / SCORE_STEP).alias("step")
    return scores.groupBy("kind", step).agg(F.min("score").alias("least"), F.count("*").alias("times"))


def low_score(counted: list[tuple[int, float, int]]) -> float:
    """The score below which ``QUANTILE`` of the examples lie, from
    ``(step, least, times)``; see :func:`count_scores`."""
    below = int(QUANTILE * sum(times for _, _, times in counted))
    for _, least, times in sorted(counted):
        if below < times:
            return least
        below -= times
    raise ValueError("no examples")


def learn_formats(spark: SparkSession, docs: DataFrame) -> tuple[list[Automaton], WordModel]:
    """One automaton per kind with enough distinct examples that are not
    overlong, and a model of all ordinary words, which are those that several texts
    have: an unmarked credential must not pass for one.

    Every example counts: in the prefixes that shape an automaton, in its
    likelihoods, and in its threshold, which admits all but the least likely
    ``QUANTILE`` of them. Only totals are collected, whose number is bounded.
    """
    seen = saved(spark, docs.select("text").mapInArrow(_scan, SCAN_SCHEMA), "secret-scan").where(F.length("value") <= LONGEST_EXAMPLE)
    is_word = F.col("kind") == WORD
    words = seen.where(is_word).groupBy("value").agg(F.sum("texts").alias("texts")).where("texts > 1")
    model = WordModel(map(tuple, character_followers(words).collect()))

    examples = saved(spark, seen.where(~is_word).select("kind", in_one_case("value").alias("value")).distinct(), "secret-examples")
    prefixes, shortest = defaultdict(dict), {}
    for row in common_prefixes(examples).collect():
        prefixes[row.kind][row.prefix] = row.followers
        shortest[row.kind] = row.shortest
    formats = {kind: infer_automaton(prefixes[kind]) for kind in KINDS if kind in prefixes}
    if not formats:
        return [], model

    followers = defaultdict(lambda: defaultdict(dict))
    for kind, state, symbol, times in count_steps(examples, formats).collect():
        followers[kind][state][symbol] = times
    for kind, learned in formats.items():
        learned.count(followers[kind])
        learned.tokens = token_pattern(learned, shortest[kind])
    scores = defaultdict(list)
    for kind, step, least, times in count_scores(examples, formats).collect():
        scores[kind].append((step, least, times))
    for kind, learned in formats.items():
        learned.threshold = low_score(scores[kind])
    return list(formats.values()), model


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct labelled credentials and other tokens of each batch, and how
    many of its texts have them."""
    for batch in bounded(batches):
        found: Counter = Counter()
        for text in batch.column("text").to_pylist():
            base = base_secrets(text or "")
            words = ordinary_words(text or "", [(start, stop) for _, start, stop, _ in base])
            found.update({(kind, value) for kind, _, _, value in base} | {(WORD, word) for word in words})
        kinds, values = [kind for kind, _ in found], [value for _, value in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(values, pa.string()), pa.array(found.values(), pa.int64())], ["kind", "value", "texts"]
        )


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Find credentials in every whole text.

    Returns ``doc_id``, ``found`` (spans of the fixed patterns by start, then
    kind) and ``learned`` (further spans whose format is as likely as that of
    the labelled credentials); offsets are code points, ends exclusive. One row
    per input row; a null text has no spans. With too few examples nothing is
    learned. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    learned_formats = learn_formats(spark, docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        further = secret_finder(*learned_formats)
        spans = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "stop": pa.int64()}))
        for batch in bounded(batches):
            found, learned = [], []
            for text in batch.column("text").to_pylist():
                base = base_secrets(text or "")
                found.append([{"kind": k, "start": a, "stop": b} for k, a, b, _ in base])
                learned.append([{"kind": LEARNED, "start": a, "stop": b} for a, b in further(text or "", [s[1:3] for s in base])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(found, spans), pa.array(learned, spans)], ["doc_id", "found", "learned"]
            )

    return docs.select("doc_id", "text").mapInArrow(judge, SCHEMA)


def redact(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """Replace the spans, joined where they overlap, by ``mark``."""
    parts, done = [], 0
    for start, stop in sorted(spans):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, stop)
    return "".join(parts) + text[done:]


def redact_secrets(spark: SparkSession, docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every credential in ``text`` replaced by
    ``mark``, and ``n_chars``, if there, set to the new length where it changed."""
    learned_formats = learn_formats(spark, docs)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        further = secret_finder(*learned_formats)
        for batch in bounded(batches):
            texts = batch.column("text").to_pylist()
            changed = {}
            for k, text in enumerate(texts):
                spans = [(start, stop) for _, start, stop, _ in base_secrets(text or "")]
                spans += further(text or "", spans)
                if spans:
                    changed[k] = texts[k] = redact(text, spans, mark)
            names = batch.schema.names
            batch = batch.set_column(names.index("text"), "text", pa.array(texts, batch.column("text").type))
            if "n_chars" in names and changed:
                sizes = batch.column("n_chars").to_pylist()
                for k, text in changed.items():
                    sizes[k] = len(text)
                batch = batch.set_column(names.index("n_chars"), "n_chars", pa.array(sizes, batch.column("n_chars").type))
            yield batch

    return docs.mapInArrow(clean, docs.schema)
