"""Benchmark items in documents against a count of shared shingles over all pairs."""

import random

from skyloom.llm.contamination import Containment, contaminated, drop_contaminated


def plain(docs, items, size=5, percent=80):
    found = set()
    for j, item in items:
        words = (item or "").lower().split()
        n = min(size, len(words))
        runs = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()
        for i, text in docs if runs else ():
            own = (text or "").lower().split()
            both = len(runs & {tuple(own[k:k + n]) for k in range(len(own) - n + 1)})
            if 100 * both >= percent * len(runs):
                found.add((i, j, len(runs), both))
    return found


def test_matches_a_search_over_all_pairs(spark):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdef", k=3)) for _ in range(n))
    items = [(i, text(rng.choice([2, 4, 5, 9, 30, 200]))) for i in range(60)] + [(100, None), (101, ""), (102, " "), (7, text(8))]
    docs = [(0, None), (1, ""), (2, "one"), (3, text(3000))]
    for i in range(10, 160):
        part = rng.choice(items)[1] or ""
        words = part.upper().split()
        for _ in range(rng.choice([0, 0, 1, 3])):
            if words:
                words[rng.randrange(len(words))] = "zz"
        docs.append((i, text(rng.choice([0, 50, 500])) + "\n" + " ".join(words) + "\t" + text(20)))
    docs.append(docs[-1])
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, run string")
    b = spark.createDataFrame(items, "item_id long, text string")
    expected = plain(docs, [x for x in items if x[0] != 7])
    assert len(expected) > 50
    for params in (Containment(), Containment(per_pass=700)):
        rows = {tuple(r) for r in contaminated(d, b.where("item_id <> 7"), params).collect()}
        assert rows == expected
    clean = drop_contaminated(d, b)
    assert clean.columns == d.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {i for i, *_ in plain(docs, items)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert contaminated(docs, items).collect() == []
    assert contaminated(docs.limit(0), items.unionByName(docs.toDF("item_id", "text"))).collect() == []
