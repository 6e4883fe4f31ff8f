"""The filter audit against applying the filters one by one."""

import random
import re
from collections import Counter
from itertools import permutations

from cinegrid.llm.filter_audit import audit_filters

from prose import prose

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def one_by_one(docs, good, toxic):
    """All counts from following every document through every order."""
    first = {}
    for k, text, _ in docs:
        first[text or ""] = min(k, first.get(text or "", k))
    fails = {}
    for k, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            first[text] < k,
        ]
        fails[k] = {f for f, failed in zip("ABCDE", tests, strict=True) if failed}
    out = {}
    for part in {lang or "" for *_, lang in docs}:
        members = [k for k, _, lang in docs if (lang or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = set(members)
            for step, f in enumerate(order, 1):
                gone = {k for k in left if f in fails[k]}
                left -= gone
                shapley[f] += len(gone)
                failing = [k for k in members if f in fails[k]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(fails[k] == {f} for k in failing), len(gone & good), len(gone & toxic)
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def odd_texts():
    draw = random.Random(3)
    texts = [None, "", " \n", "a", "É" * 10 + "A", "x" * 200_000, prose(1, 30_000), "A B " * 300]
    for k in range(60):
        text = " ".join(f"w{j}" for j in range(draw.choice((60, 99, 100, 130)))) + f" n{k % 20}"
        text = text.upper() if draw.random() < 0.3 else text
        texts.append(text + " #" if draw.random() < 0.3 else text)
    return texts + texts[5:30]


def test_every_order_matches_following_each_document(spark):
    docs = [(3 * k % 101, text, [None, "", "en", "de"][k % 4]) for k, text in enumerate(odd_texts())]
    labels = [(k, [0, 1, None][k % 3], [None, 0, 1, 1][k % 4]) for k, *_ in docs if k % 5] + [(999, 1, 1)]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, lang string, good int, failed int")
    got = audit_filters(spark, table, spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int")).collect()
    want = one_by_one(docs, {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t == 1})
    assert len(got) == len(want) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in got} == want


def test_rows_without_ids_and_without_documents(spark):
    docs = spark.createDataFrame([(None, "same", "en"), (None, "same", "en"), (2, "same", "en"), (2, "same", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = [r for r in audit_filters(spark, docs, labels).collect() if r.filter_order[0] == "E" and r.step == 1]
    assert {(r.removed, r.kept) for r in first} == {(1, 3)}
    assert audit_filters(spark, docs.limit(0), labels).collect() == []
