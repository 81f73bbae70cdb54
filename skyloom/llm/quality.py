"""Quality rules: count rules, and a hashed n-gram likelihood ratio between trusted text and the corpus.

Words and word pairs are hashed into buckets. Two multinomials over the buckets
are counted, one from every document and one from documents labelled good. A
document's score is the mean log ratio of the two over its n-grams, so long and
short texts compare alike; it is kept when the score reaches a fixed threshold
and the count rules hold. The same corpus and labels always give the same
verdicts.

The trusted multinomial is fitted on at most ``max_trusted`` labelled documents,
chosen by a hash of their ids; the corpus multinomial counts every document. The
number of buckets grows with the square root of the corpus, as the n-grams of a
larger one are more but not as many times more. So does the number of tasks that
count, since each of them gives a count for nearly every bucket: all counts
together then grow in proportion to the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import materialise
from .text import Joined, groups, mix, utf8, word_runs

#: The fewest and most buckets, as powers of two; the most take 64 MB of weights in each worker.
LEAST_BITS, MOST_BITS = 16, 24
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_COUNTED = "bucket long, corpus long, trusted long"
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double, base_failed boolean, kept boolean"


@dataclass(frozen=True)
class QualityRules:
    """What a text must meet to be kept; ``window`` words found twice count as repeated."""

    min_words: int = 10
    max_repeat_percent: int = 20
    window: int = 5
    min_score: float = -0.12
    #: Weight of the corpus in the trusted multinomial, as a share of its n-grams.
    smoothing: float = 0.1
    #: N-grams added to both sides of a bucket's ratio, so that rare ones say little.
    pseudo_count: float = 10.0
    max_trusted: int = 20_000
    #: Buckets for each unit of the square root of the corpus's bytes.
    buckets_per_root: float = 10.0
    #: Bytes of text that a counting task takes for each bucket, at least.
    text_per_bucket: int = 128


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bucket_bits(docs: DataFrame, rules: QualityRules = QualityRules()) -> int:
    """How many leading bits of an n-gram's hash name its bucket, for a corpus of this size."""
    return _bits(text_bytes(docs), rules)


def _bits(size: int, rules: QualityRules) -> int:
    return min(max(math.ceil(math.log2(max(rules.buckets_per_root * math.sqrt(size), 1))), LEAST_BITS), MOST_BITS)


def _buckets(joined: Joined, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the position of its text."""
    found = [word_runs(joined, n) for n in (1, 2)]
    return (np.concatenate([h for h, _ in found]) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate([t for _, t in found])


def _count_ngrams(bits: int):
    """Sums a partition's n-grams by bucket: one row per bucket it has, whatever its size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, trusted = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int64)
        for batch in batches:
            texts, good = utf8(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            for part in groups(texts):
                bucket, text_of = _buckets(Joined(texts[part]), bits)
                np.add.at(corpus, bucket, 1)
                np.add.at(trusted, bucket[good[part][text_of]], 1)
        some = np.flatnonzero(corpus)
        for at in range(0, len(some), 1 << LEAST_BITS):
            rows = some[at:at + (1 << LEAST_BITS)]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(corpus[rows]), pa.array(trusted[rows])], ["bucket", "corpus", "trusted"])

    return count


def ngram_counts(marked: DataFrame, size: int, rules: QualityRules = QualityRules()) -> DataFrame:
    """N-grams by bucket, as each task counts them, in texts of ``size`` bytes (``text``, and ``good`` if trusted)."""
    bits = _bits(size, rules)
    tasks = max(size // (rules.text_per_bucket << bits), 1)
    return marked.select("text", "good").coalesce(tasks).mapInArrow(_count_ngrams(bits), _COUNTED)


def fit_ratio(docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()) -> np.ndarray:
    """The log ratio of each bucket: its weight in trusted text against the corpus.

    ``docs`` has ``doc_id`` and ``text``, ``trusted`` the ``doc_id`` of documents
    labelled good. Without any trusted n-gram every weight is 0, so only the count
    rules decide. The result has one number per bucket, at most 2^24 of them.
    """
    size = text_bytes(docs)
    bits = _bits(size, rules)
    sample = (trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
              .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(rules.max_trusted))
    marked = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("trusted_id"), "left")
              .select("text", F.col("trusted_id").isNotNull().alias("good")))
    counts = materialise(ngram_counts(marked, size, rules).groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")), "ngram-counts")
    n_corpus, n_trusted = counts.agg(F.sum("corpus"), F.sum("trusted")).first()
    weights = np.zeros(1 << bits, np.float32)
    if n_trusted:
        extra = rules.smoothing * n_trusted
        share = (F.col("corpus") + 1) / (n_corpus + (1 << bits))
        ratio = F.log((F.col("trusted") + extra * share + rules.pseudo_count) / (share * (n_trusted + extra) + rules.pseudo_count))
        rows = counts.select(F.col("bucket").cast("int"), ratio.cast("float").alias("weight")).toArrow()
        weights[rows["bucket"].to_numpy()] = rows["weight"].to_numpy()
    return weights


def measure(texts: list[bytes], weights: np.ndarray, rules: QualityRules) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts, score and verdict of each text."""
    joined = Joined(texts)
    n = len(texts)
    starts, _ = joined.words()
    word_text = joined.text_of(starts)
    n_words = np.bincount(word_text, minlength=n)

    begins, ends = joined.lines()
    full = joined.hashes(begins, ends)
    words_before = np.concatenate([[0], np.cumsum(np.diff(joined.space.astype(np.int8), prepend=1) == -1)])
    worded = words_before[ends] > words_before[begins]
    line_text = joined.text_of(begins)[worded]
    _, first = np.unique(mix(full[worded]) + line_text.astype(np.uint64), return_index=True)
    n_dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[first], minlength=n)

    runs, run_text = word_runs(joined, rules.window)
    index = np.searchsorted(word_text, run_text) + np.arange(len(runs)) - np.searchsorted(run_text, run_text)
    whole = n_words[run_text] >= rules.window
    runs, run_text, index = runs[whole], run_text[whole], index[whole]
    _, where, times = np.unique(mix(runs) + run_text.astype(np.uint64), return_inverse=True, return_counts=True)
    again = index[times[where] > 1]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + rules.window, -1)
    n_repeat_words = np.bincount(word_text[np.cumsum(cover[:-1]) > 0], minlength=n)

    bucket, text_of = _buckets(joined, len(weights).bit_length() - 1)
    score = np.bincount(text_of, weights=weights[bucket], minlength=n) / np.maximum(np.bincount(text_of, minlength=n), 1)
    base_failed = (n_words < rules.min_words) | (100 * n_repeat_words > rules.max_repeat_percent * n_words)
    return {
        "n_words": n_words,
        "word_chars": joined.count(~joined.space & (joined.bytes & 0xC0 != 0x80)),
        "n_symbols": joined.count(_IS_SYMBOL[joined.bytes]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "score": score,
        "base_failed": base_failed,
        "kept": ~base_failed & (score >= rules.min_score),
    }


def _measured(column: pa.Array, weights: np.ndarray, rules: QualityRules) -> dict[str, np.ndarray]:
    texts = utf8(column)
    parts = [measure(texts[part], weights, rules) for part in groups(texts)] or [measure([], weights, rules)]
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def score_documents(docs: DataFrame, weights: np.ndarray, rules: QualityRules = QualityRules()) -> DataFrame:
    """A row per document: ``doc_id``, its counts, score and verdict. Null and empty texts fail the count rules."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _measured(batch.column(1), weights, rules)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_MEASURES}")


def keep_good(docs: DataFrame, weights: np.ndarray, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, in one pass without a join."""
    text_at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_measured(batch.column(text_at), weights, rules)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return score_documents(docs, fit_ratio(docs, trusted_documents(labels)))
