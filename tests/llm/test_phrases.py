"""Phrases of made-up texts against plain counting."""

import random
import re
from collections import Counter

from skyloom.llm import phrases
from skyloom.llm.phrases import Collocations, collocations, count_phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def expected(docs, rules):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, rules.longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    frequent = {k: n for k, n in counts.items() if n >= rules.least_count}
    inside = lambda a, b: any(b[i:i + len(a)] == a for i in range(len(b) - len(a) + 1))
    rows = []
    for (lang, p), a in frequent.items():
        if len(p) < 2 or any(m == lang and len(q) > len(p) and n >= a and inside(p, q) for (m, q), n in frequent.items()):
            continue
        n = totals[lang]
        score, k = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
        rows.append((lang, -score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]], n))
    rows.sort()
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in rows:
        rank[lang] += 1
        if rank[lang] <= rules.top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


def made_up(n):
    rng = random.Random(4)
    words = ["the", "The", "of", "é", "É", "new", "york", "city", "a b", "x", "in", "spite", "-", " "] + [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choice([rng.choice(words), "in spite of the", "New York\tcity ", "so on, and so on.", "x x x x x x", rng.choice(words) + rng.choice(".,;:!?\n\r\f\v")]) for _ in range(rng.randrange(40))) for _ in range(n)]
    return [(i, t, rng.choice(["en", "de", None, "und", ""]), 0, "") for i, t in enumerate(texts)] + [(-1, None, "en", 0, ""), (-2, "", None, 0, ""), (-3, " .", "fr", 0, "")]


def rows(docs, rules):
    return sorted(tuple(r) for r in collocations(count_phrases(docs, rules), rules).collect())


def test_phrases_match_plain_counting(spark):
    docs = made_up(600)
    rules = Collocations(least_count=10, top=40)
    want = expected(docs, rules)
    assert len(want) > 100 and rows(spark.createDataFrame(docs, SCHEMA), rules) == want
    assert rows(spark.createDataFrame(docs, SCHEMA).limit(0), rules) == []


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "GROUP_BYTES", 50)
    for text in [b"a b, c. " * 40, b"no end " * 40, b"x" * 60 + b"." + b"y" * 200, b"." * 101, b"short"]:
        parts = phrases._cut(text)
        assert b"".join(parts) == text and all(p[-1:] in b".,;:!?\n" for p in parts[:-1])


def test_large_counts_stay_exact(spark):
    big = 4 * 10**12 + 7
    counts = spark.createDataFrame([("en", "", 9 * big + 1), ("en", "a", 3 * big), ("en", "b", 2 * big + 1), ("en", "a b", big)], "lang string, phrase string, n long")
    assert [tuple(r) for r in collocations(counts).collect()] == [("en", 1, "a b", big, 3 * big, 2 * big + 1, 9 * big + 1, 1000 * big * (9 * big + 1) // (3 * big * (2 * big + 1)))]
