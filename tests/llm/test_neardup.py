"""Near-duplicate components against a search over all pairs."""

import itertools
import random

import pytest

from skyloom.llm.components import components
from skyloom.llm.neardup import NearDup, keep_first, near_duplicates


def plain(texts, size, percent=80):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def corpus():
    """Made up for the test: chains of edits, groups of copies, short, empty and null texts."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \n", "One", "one", "one two", "ONE two", "é É", "é é"]
    for group in range(12):
        base = [word() for _ in range(rng.choice([6, 30, 200]))]
        for _ in range(rng.choice([1, 4, 60])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 16))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            if rng.random() < 0.3:
                base = copy
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("size", [4, 5])
def test_components_match_a_search_over_all_pairs(spark, size):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id long, text string, node int, bucket int")
    rows = near_duplicates(docs, NearDup(shingle=size, block=16)).collect()
    assert len(rows) == len(texts)
    expected = plain(texts, size)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected
    if size == 5:
        kept = keep_first(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {i for i, (_, _, k) in expected.items() if k}


def test_no_documents_and_documents_without_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c")], schema)).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, True), (3, True), (3, True)]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}, 200: 200, 201: 200}
