"""Near duplicates and shared passages against brute force."""

import random
from collections import defaultdict

from cinegrid.llm.components import connected_components
from cinegrid.llm.near_duplicates import near_duplicates
from cinegrid.llm.shared_passages import remove_shared_passages

from prose import prose


def variants(seed):
    """Texts with exact copies, edited copies of one base, and a common passage."""
    draw = random.Random(seed)
    base, passage = prose(seed, 120).split(), prose(seed + 1, 30)
    texts = [prose(100 + k, 60) + (f" {passage} " if k % 2 else " ") + prose(200 + k, 20) for k in range(16)]
    for edits in [0, 0, 1, 2, 3, 4, 5, 6, 8, 10, 12] * 3:
        words = list(base)
        for _ in range(edits):
            words[draw.randrange(len(words))] = f"e{draw.randrange(10**6)}"
        texts.append(" ".join(words).upper() if edits == 1 else " ".join(words))
    draw.shuffle(texts)
    return [*texts, "one two", "One  TWO", "", "and and and and and and and and", "and " * 40]


def shingles(text):
    words = text.lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_all_pairs(spark, make_docs):
    texts = variants(1)
    sets = {k: shingles(t) for k, t in enumerate(texts, 1)}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(spark, make_docs(texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_passages_match_all_windows(spark, make_docs):
    texts = variants(2)
    first = {}
    for k, text in enumerate(texts, 1):
        words = text.split()
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), k)
    for r in remove_shared_passages(spark, make_docs(texts)).collect():
        words = texts[r.doc_id - 1].split()
        gone = {i + j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < r.doc_id for j in range(13)}
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert r.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(10, 40)] + [(7, 7), (None, 3)]
    got = connected_components(spark, spark.createDataFrame(links, "u long, v long")).collect()
    found = defaultdict(set)
    for r in got:
        found[r.component].add(r.node)
    assert found == {100: set(range(100, 161)), 5: {5, *range(10, 40)}}
