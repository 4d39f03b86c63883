from collections import Counter

import numpy as np
import pytest

from citylens.llm import near_documents
from citylens.llm.near_documents import near_duplicates, signatures, without_near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return (a & b).total() / max(1, (a | b).total())


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    for size, changed in ((40, 5), (400, 20), (5000, 90), (5000, 900)):
        a = rng.integers(0, 50 if size == 40 else 10_000, size).astype(np.uint64)
        b = a.copy()
        b[rng.choice(size, changed, replace=False)] = 99_999
        s = signatures(np.concatenate([a, b]), np.array([size, size]))
        want = similarity(*(" ".join(map(str, x)) for x in (a, b)))
        assert abs((s[0] == s[1]).mean() - want) < 0.15


@pytest.mark.parametrize("part", [3, 2048])
def test_classes_of_copies(spark, monkeypatch, part):
    monkeypatch.setattr(near_documents, "ROWS_PER_PART", part)
    rng = np.random.default_rng(4)
    texts, group = [], []
    for g in range(40):
        base = rng.integers(0, 5000, rng.choice([60, 300])).astype(str)
        for copy in range(60 if g == 0 else g % 4):
            words = base.copy()
            if copy % 3:
                words[rng.integers(len(words))] = "changed"
            texts.append(" ".join(words).upper() if copy % 5 else "\n".join(words))
            group.append(g)
    passage = " ".join(rng.integers(0, 5000, 60).astype(str))
    for g in range(100, 130):  # a shared passage alone makes no class
        texts.append(passage + " " + " ".join(rng.integers(0, 5000, 60).astype(str)))
        group.append(g)
    for g, t in enumerate([None, "", " \n", "a b", "A  B", "a c", "w " * 30_000], 200):
        texts.append(t)
        group.append({201: 200, 202: 200, 204: 203}.get(g, g))
    df = spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    got = {r.doc_id: (r.class_id, r.kept) for r in near_duplicates(df.repartition(3)).collect()}
    first = {}
    for i, g in enumerate(group):
        first.setdefault(g, i * 3)
    assert got == {i * 3: (first[g], first[g] == i * 3) for i, g in enumerate(group)}
    if part == 3:
        kept = without_near_duplicates(df)
        assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == set(first.values())


@pytest.mark.parametrize("changed, alike", [(43, True), (46, False), (50, False)])
def test_links_follow_the_texts_not_the_estimate(spark, changed, alike):
    rng = np.random.default_rng(7)
    texts = []
    for _ in range(40):
        base = rng.integers(0, 100_000, 400).astype(str)
        far, near = base.copy(), base.copy()
        far[-80:] = "far"  # similar to neither, but often the first of their bucket
        near[:changed] = rng.integers(0, 100_000, changed).astype(str)
        texts += [" ".join(x) for x in (far, base, near)]
    assert all((similarity(*texts[i + 1 : i + 3]) >= 0.8) == alike for i in range(0, 120, 3))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(df).collect()}
    assert got == {i: i - (alike and i % 3 == 2) for i in range(120)}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
