"""Quality rules against a plain count of each text, and the likelihood ratio on made-up corpora."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyloom.llm import quality

# Made up for the tests: empty, blank, repeated, symbol-heavy and non-ASCII texts.
TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h i j", "x y z w v x y z w v tail", "w " * 30,
         "same line\nsame line\n\n \nsame line\nother", "## é ü <b> | $5 ñ ñ q\x1cz", "a\r\nb\r\nb\r\nb", "é" * 5000,
         "\n".join(["all rights"] * 3 + ["x"])]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>") if text else 0, len(lines) - len(set(lines)), len(covered), failed)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "kept by name", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept string, score int")


def test_counts_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices(["a", "b", "c\n", "dé", "#"], k=rng.randint(1, 60))) for _ in range(200)]
    rows = quality.score_documents(frame(spark, texts), np.zeros(1 << quality.LEAST_BITS, np.float32)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(texts[r.doc_id]), texts[r.doc_id]
        assert r.kept == (not r.base_failed)


def test_lines_of_one_pattern_with_letters_swapped_differ(spark):
    # Made up for the test: this sequence and its mirror image agree in every polynomial hash modulo a power of two.
    ab = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    row = quality.score_documents(frame(spark, [f"{ab}\n{ab.translate({97: 98, 98: 97})}\n{ab}"]), np.zeros(1 << quality.LEAST_BITS, np.float32)).first()
    assert row.n_dup_lines == 1


def test_ratio_matches_a_plain_count(spark):
    docs = frame(spark, ["red apple pie", "green apple", None, "red red"])
    rules = quality.QualityRules(smoothing=0.5, pseudo_count=2.0)
    weights = quality.fit_ratio(docs, docs.where("doc_id = 0").select("doc_id"), rules)
    # How often each word and pair occurs in all texts and in the trusted one.
    times = {"red": (3, 1), "apple": (2, 1), "pie": (1, 1), "green": (1, 0), "red apple": (1, 1), "apple pie": (1, 1), "green apple": (1, 0), "red red": (1, 0)}
    total, good = sum(c for c, _ in times.values()), sum(g for _, g in times.values())
    expected = []
    for c, g in times.values():
        share = (c + 1) / (total + len(weights))
        expected.append(np.log((g + 0.5 * good * share + 2) / (share * 1.5 * good + 2)))
    np.testing.assert_allclose(sorted(weights[weights != 0]), sorted(expected), rtol=1e-5)


def test_buckets_grow_with_the_corpus(spark):
    docs = frame(spark, ["x" * 1_000_000]).select("text")
    more = docs.crossJoin(spark.range(100)).select("text")
    assert quality.bucket_bits(docs) == 16 and quality.bucket_bits(more) == 17
    assert quality.bucket_bits(docs.limit(0)) == 16


def test_counts_grow_no_faster_than_the_corpus(spark):
    # Made up for the test: 32 partitions of random words, each with an n-gram in most buckets.
    words = F.transform(F.sequence(F.lit(1), F.lit(5000)), lambda k: F.hex(F.xxhash64("id", k)))
    docs = spark.range(0, 1280, 1, 32).select(F.array_join(words, " ").alias("text"), F.lit(False).alias("good"))
    size = quality.text_bytes(docs)
    rows, ngrams = quality.ngram_counts(docs, size).agg(F.count("bucket"), F.sum("corpus")).first()
    assert ngrams == 1280 * (5000 + 4999)
    assert rows <= size / 128


def test_junk_goes_and_clean_text_stays(spark):
    rng = random.Random(7)
    vocabulary = ["w%d" % i for i in range(40)]
    clean = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(400)]
    junk = [" ".join(w + "%%%" for w in rng.choices(vocabulary, k=80)) for _ in range(100)]
    docs = frame(spark, clean + junk)
    labelled = docs.where("doc_id < 200").select("doc_id")
    weights = quality.fit_ratio(docs, labelled)
    assert {r.doc_id for r in quality.keep_good(docs, weights).collect()} == set(range(400))
    assert quality.keep_good(docs, weights).columns == docs.columns
    np.testing.assert_array_equal(weights, quality.fit_ratio(docs.repartition(7), labelled))


@pytest.mark.parametrize("texts", [[], TEXTS])
def test_without_labels_only_the_count_rules_decide(spark, texts):
    docs = frame(spark, texts)
    weights = quality.fit_ratio(docs, docs.where("false").select("doc_id"))
    assert not weights.any()
    rows = quality.score_documents(docs, weights).collect()
    assert len(rows) == len(texts) and all(r.kept != r.base_failed for r in rows)
