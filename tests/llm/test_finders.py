"""Fixed patterns against plain searches, and what is learned from them.
All credentials and personal data here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from cinegrid.llm import personal_data, secret_scan

from prose import prose


def test_personal_data_rules_match_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    draw = random.Random(4)
    pieces = ["1", "25", "255", "300", ".", ".", "@", "a", "_", " ", "-", "b.c", "@x.y"]
    for _ in range(20_000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(1, 14)))
        got = personal_data.base_entities(text)
        assert [s[1:] for s in got if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in got if s[0] == "ip"] == [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_check_digits():
    assert personal_data.passes_luhn("4539578763621486") and not personal_data.passes_luhn("4539578763621487")


def test_contexts_find_identifiers_without_a_rule(spark, make_docs):
    texts = [f"{prose(k, 9)} member number 10.0.{k}.7 {prose(k, 3)}" for k in range(12)]
    texts += [f"{prose(50, 9)} member number 77-1234567 today", f"{prose(51, 9)} released 77-7654321 today"]
    got = {r.doc_id: r.learned for r in personal_data.find_personal_data(spark, make_docs(texts)).collect()}
    start = texts[12].index("77-")
    assert [(s.start, s.stop) for s in got[13]] == [(start, start + 10)]
    assert got[14] == []


def test_contexts_find_identifiers_in_groups(spark, make_docs):
    own = ["020 7946 0958", "GB00 TEST 1234 5698 7654 32"]
    texts = [f"{prose(k, 9)} member number 10.0.{k}.7 {prose(k, 3)}" for k in range(12)]
    texts += [f"{prose(50, 9)} member number {value} I think" for value in own]
    got = {r.doc_id: r.learned for r in personal_data.find_personal_data(spark, make_docs(texts)).collect()}
    assert [[texts[k][s.start : s.stop] for s in got[k + 1]] for k in (12, 13)] == [[value] for value in own]


def test_contexts_find_short_and_lettered_identifiers_but_no_common_words(spark, make_docs):
    texts = [f"{prose(k, 9)} member name 10.0.{k}.7 {prose(k, 3)}" for k in range(12)]
    texts += [f"{prose(50, 9)} member name {value} today" for value in ("kqz", "A17")]
    # Here the seeds are a minority among ordinary words.
    words = ["noon", "home", "once", "sea", "work", "last", "night", "dawn"]
    texts += [f"{prose(k, 9)} reach us at 10.1.{k}.7 {prose(k, 3)}" for k in range(6)] + [f"{prose(70, 9)} reach us at {w} {prose(k, 3)}" for k, w in enumerate(words)]
    got = {r.doc_id: r.learned for r in personal_data.find_personal_data(spark, make_docs(texts)).collect()}
    assert [[texts[k][s.start : s.stop] for s in got[k + 1]] for k in (12, 13)] == [["kqz"], ["A17"]]
    assert all(got[k + 1] == [] for k in range(14, len(texts)))


def test_learned_formats_find_unmarked_credentials(spark, make_docs):
    draw = random.Random(3)
    key = lambda: "sk_" + "".join(draw.choice("0123456789ABCDEFGHJKMNPQRSTVWXYZ") for _ in range(24))
    texts = [f'{prose(k, 9)} token = "{key()}" {prose(k, 3)}' for k in range(300)]
    texts += [f"see {key()} here", "see the-best-films-of-2024-reviewed here", "see 4539578763621486 here"]
    got = {r.doc_id: r for r in secret_scan.find_secrets(spark, make_docs(texts)).collect()}
    assert all(len(got[k].found) == 1 for k in range(1, 301))
    assert [(s.start, s.stop) for s in got[301].learned] == [(4, 31)]
    assert got[302].learned == got[303].learned == []
    clean = secret_scan.redact_secrets(spark, make_docs(texts)).where(F.col("doc_id") == 301).first()
    assert (clean.text, clean.n_chars) == ("see [secret] here", 17)


def test_short_lettered_and_dotted_credentials_are_found_but_words_are_not(spark, make_docs):
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    saying = "people remember wonderful evenings because everyone together listened carefully without interrupting another speaker"
    for key in (lambda: letters(9), lambda: f"{letters(5)}.{letters(7)}.{letters(6)}"):
        texts = [f"{saying} password: {key()} {saying}" for _ in range(300)]
        own = [key() for _ in range(40)]
        texts += [f"see {k}. Everyone remembered another evening" for k in own]
        got = {r.doc_id: [(s.start, s.stop) for s in r.learned] for r in secret_scan.find_secrets(spark, make_docs(texts)).collect()}
        assert all(got[k] == [] for k in range(1, 301))
        assert all(got[301 + k] in ([], [(4, 4 + len(own[k]))]) for k in range(40))
        # The least likely keys are given up, more of them where the texts have few words to learn from.
        assert sum(got[301 + k] != [] for k in range(40)) >= 30


def test_overlong_examples_teach_no_format(spark, make_docs):
    draw = random.Random(6)
    texts = ["dump " + "".join(draw.choice("0123456789abcdef") for _ in range(300)) for _ in range(40)]
    got = secret_scan.find_secrets(spark, make_docs(texts)).collect()
    assert [(len(r.found), r.learned) for r in got] == [(1, [])] * 40


def test_keyword_letters_are_ascii_only():
    assert secret_scan.base_secrets("PassWord: abcdef")[0][:3] == ("assign", 0, 16)
    assert secret_scan.base_secrets("paſsword: abcdef") == []


def test_ordinary_words_are_learned_from_whole_texts(spark, make_docs):
    words = [f"{a}{b}{c}" for a in "bcdfghklmn" for b in "aeiou" for c in "prstvwxyz"]
    texts = [" ".join(words), " ".join(reversed(words)), "only here"]
    _, model = secret_scan.learn_formats(spark, make_docs(texts))
    assert model.totals[""] == 4 * len(words)
    assert model.after["ba"] == dict.fromkeys("prstvwxyz", 1)


def test_formats_are_learned_from_all_credentials(spark, make_docs):
    draw = random.Random(5)
    texts = [f"token = {'q' if k % 2 else 'z'}{''.join(draw.choice('0123456789') for _ in range(11))}" for k in range(3000)]
    (learned,), _ = secret_scan.learn_formats(spark, make_docs(texts))
    assert learned.visits[0] >= 3000 and sum(learned.endings) == 3000
    assert learned.taken[0]["q"] == learned.taken[0]["z"] == 1500
    scores = sorted(learned.score(text.removeprefix("token = ")) for text in texts)
    assert scores[60] - secret_scan.SCORE_STEP <= learned.threshold <= scores[60]
