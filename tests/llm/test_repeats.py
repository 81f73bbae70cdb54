"""Removed bytes against a search of every string at every position."""

import random
from collections import Counter

import numpy as np
import pytest

from skyloom.llm.repeats import Repeats, longest_previous_factors, remove_repeats


def plain(docs, length, keep_first):
    texts = [(i, (t or "").encode()) for i, t in docs]
    times = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    seen, out = set(), []
    for i, t in sorted(texts, key=lambda x: x[0]):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            s = t[k:k + length]
            if s in seen if keep_first else times[s] > 1:
                gone[k:k + length] = b"\x01" * length
            seen.add(s)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


def corpus():
    """Made up for the test: shared passages, copies, periodic text, texts near the least length."""
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    shared = [text(n) for n in (60, 150, 199, 200, 201, 260, 900)]
    texts = [None, "", "a" * 199, "b" * 200, "c" * 5000, "cd" * 300, text(3000)]
    texts += [text(rng.randint(0, 300)) + rng.choice(shared) + text(rng.randint(0, 300)) + rng.choice(shared) for _ in range(60)]
    texts += [texts[-1], texts[-1], texts[-2] + "x", texts[6][:1500] + "!" + texts[6][1500:]]
    return list(enumerate(texts))


@pytest.mark.parametrize("params", [Repeats(), Repeats(per_task=3), Repeats(keep_first=True), Repeats(keep_first=True, per_task=3)])
def test_matches_a_search_of_every_position(spark, params):
    docs = corpus()
    table = spark.createDataFrame([(i, t, 1, "s") for i, t in docs], "doc_id long, text string, key int, segment string")
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table, params).collect()) == plain(docs, 200, params.keep_first)


@pytest.mark.parametrize("length", [33, 64, 75])
def test_factors_match_a_comparison_with_every_earlier_start(length):
    rng = random.Random(length)
    part = lambda n: bytes(rng.choices(b"ab", k=n))
    shared = part(90)
    data = part(80) + shared + b"a" * 100 + shared[:70] + part(40) + shared + b"ba" * 50
    starts = [i for i in range(len(data) - length + 1) if i % 7]
    match = lambda i, j: next((k for k in range(length) if data[i + k] != data[j + k]), length)
    longest, source = longest_previous_factors(np.frombuffer(data, np.uint8), np.array(starts), length)
    assert longest.tolist() == [max((match(i, j) for j in starts[:k]), default=0) for k, i in enumerate(starts)]
    assert all(n == 0 or j < k and match(starts[k], starts[j]) == n for k, (n, j) in enumerate(zip(longest, source)))


def test_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1, "x" * 150 + "y" * 150)] * 2, "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(table).collect()] == [300, 300]
    assert remove_repeats(table.limit(0)).collect() == []
