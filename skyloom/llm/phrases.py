"""Phrases whose words occur together far more often than by chance.

Runs of one to five words are counted by Rabin-Karp fingerprints: sums of word
hashes times rising powers, from which the fingerprint of any run follows by one
subtraction. Only fingerprints are shuffled while most runs are still rare. Runs of
three and more words count only where all their pairs are frequent. The texts
are then read once more, and the runs with a frequent fingerprint are counted by
their words, so that two runs with one fingerprint never mix. Which fingerprints are frequent
is told by a bitmap of bounded size; a rare run that it lets through costs
some work and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.staging import broadcast_if_small, materialise
from .joins import join_uneven
from .text import groups, mix, powers, utf8

#: ASCII characters that end a piece of text, which no phrase crosses, and those between words.
PIECE_ENDS, SPACES = b".,;:!?\n\x0b\x0c\r", b"\t "
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_ENDS, _BETWEEN = np.isin(np.arange(256), list(PIECE_ENDS)), np.isin(np.arange(256), list(PIECE_ENDS + SPACES))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Texts are worked on in groups of about this many bytes; longer ones are cut between pieces.
GROUP_BYTES = 2_000_000
#: Bits of the largest bitmap of frequent fingerprints, as a power of two (64 MB), and of each part of it.
MOST_BITS, PART_BITS = 29, 16


@dataclass(frozen=True)
class Collocations:
    least_count: int = 100
    longest: int = 5
    #: Phrases reported for each language.
    top: int = 2000


def _cut(text: bytes) -> list[bytes]:
    """``text`` in parts of about ``GROUP_BYTES``, each ending with a piece; a longer piece stays whole."""
    if len(text) <= GROUP_BYTES:
        return [text]
    ends = np.flatnonzero(_ENDS[np.frombuffer(text, np.uint8)]) + 1
    at = [0, *np.unique(ends[np.searchsorted(ends, np.arange(GROUP_BYTES, len(text), GROUP_BYTES), "right") - 1]).tolist(), len(text)] if len(ends) else [0, len(text)]
    return [text[a:b] for a, b in zip(at, at[1:]) if a < b]


class _Runs:
    """The words of some texts, and fingerprints of all their runs."""

    def __init__(self, texts: list[bytes], langs: np.ndarray, names: list[str]):
        data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
        inside = ~_BETWEEN[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
        self.words, self.ids = words.dictionary, words.indices.to_numpy().astype(np.int64)
        self.piece = np.cumsum(_ENDS[data])[starts]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.lang = langs[np.searchsorted(text_ends, starts, "right")]
        hashes = lambda values: pd.util.hash_array(np.array([*values, None], object)[:-1], categorize=False)
        self._lang_hash = hashes(names)[self.lang]
        self._powers = powers(_INVERSE, 1 << max(16, len(starts).bit_length()))
        rising = powers(_BASE, len(self._powers))[: len(starts)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes(self.words.to_pylist())[self.ids] * rising)])

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A fingerprint of the run of ``size`` words from each word on, and whether one piece holds it."""
        n = max(len(self.ids) - size + 1, 0)
        prints = mix((self._sums[size:size + n] - self._sums[:n]) * self._powers[:n] + self._lang_hash[:n] * np.uint64(2 * size + 1))
        return prints, self.piece[:n] == self.piece[size - 1:size - 1 + n]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Runs, list[str]]]:
    for batch in batches:
        names = batch["lang"].dictionary_encode()
        codes = names.indices.to_numpy()
        parts = [(part, code) for text, code in zip(utf8(batch["text"]), codes) for part in _cut(text)]
        for some in groups([p for p, _ in parts], GROUP_BYTES):
            yield _Runs([p for p, _ in parts[some]], np.array([c for _, c in parts[some]]), names.dictionary.to_pylist()), names.dictionary.to_pylist()


class Frequent:
    """A bitmap that has the bits of all frequent fingerprints set, and few others."""

    def __init__(self, prints: DataFrame):
        """``prints`` (``print``: long) are added up in parts by all tasks."""
        bits = self.bits = min(max((prints.count() * 16).bit_length(), PART_BITS), MOST_BITS)

        def part(key: tuple, rows: pa.Table) -> pa.Table:
            flags = np.zeros(2**PART_BITS, bool)
            flags[self.place(rows["print"].to_numpy().view(np.uint64), bits) % 2**PART_BITS] = True
            return pa.table({"part": [key[0].as_py()], "flags": [np.packbits(flags, bitorder="little").tobytes()]})

        found = prints.select("print", F.shiftrightunsigned("print", 64 - bits + PART_BITS).alias("part") if bits > PART_BITS else F.lit(0).cast("long").alias("part"))
        self.flags = np.zeros(2**bits // 8, np.uint8)
        for row in found.groupBy("part").applyInArrow(part, "part long, flags binary").toLocalIterator():
            at = row["part"] * 2**PART_BITS // 8
            self.flags[at:at + 2**PART_BITS // 8] = np.frombuffer(row["flags"], np.uint8)

    @staticmethod
    def place(prints: np.ndarray, bits: int) -> np.ndarray:
        return (prints >> np.uint64(64 - bits)).astype(np.int64)

    def has(self, prints: np.ndarray) -> np.ndarray:
        at = self.place(prints, self.bits)
        return (self.flags[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _count_prints(batches: Iterator[pa.RecordBatch], sizes: range, pairs: Frequent | None) -> Iterator[pa.RecordBatch]:
    for runs, _ in _grouped(batches):
        common = None
        if pairs:
            prints, whole = runs.of(2)
            common = whole & pairs.has(prints)
        for size in sizes:
            prints, whole = runs.of(size)
            for k in range(size - 1 if pairs else 0):
                whole &= common[k:k + len(whole)]
            found, n = np.unique(prints[whole], return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["print", "n"])


def _count_phrases(batches: Iterator[pa.RecordBatch], longest: int, frequent: Frequent) -> Iterator[pa.RecordBatch]:
    """Counts by words of the runs with a frequent fingerprint; an empty phrase counts all words."""
    for runs, names in _grouped(batches):
        def rows(phrases: pa.Array, langs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(names, pa.string()).take(pa.array(langs)), phrases, pa.array(n)], ["lang", "phrase", "n"])

        langs, n = np.unique(runs.lang, return_counts=True)
        yield rows(pa.array([""] * len(langs), pa.string()), langs, n)
        at, key = np.arange(len(runs.ids)), runs.lang.astype(np.int64)
        for size in range(1, longest + 1):
            prints, whole = runs.of(size)
            # The start of a frequent run is frequent too, so only known starts go on.
            going_on = at < len(prints)
            at, key = at[going_on], key[going_on]
            chosen = (whole & frequent.has(prints))[at]
            at = at[chosen]
            _, first, key, n = np.unique(key[chosen] * len(runs.words) + runs.ids[at + size - 1], return_index=True, return_inverse=True, return_counts=True)
            parts = [runs.words.take(pa.array(runs.ids[at[first] + k])) for k in range(size)]
            yield rows(pc.binary_join_element_wise(*parts, b" ").cast(pa.string()), runs.lang[at[first]], n)


def count_phrases(docs: DataFrame, rules: Collocations = Collocations()) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: exact counts of all runs of words that occur often enough.

    The phrase of no words counts all words of a language. A null ``lang`` is ``und``; a null text is empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def frequent(sizes: range, pairs: Frequent | None) -> DataFrame:
        counted = texts.mapInArrow(partial(_count_prints, sizes=sizes, pairs=pairs), "print long, n long")
        return materialise(counted.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= rules.least_count).select("print"), "frequent-runs")

    short = frequent(range(1, 3), None)
    long = frequent(range(3, rules.longest + 1), Frequent(short))
    counted = texts.mapInArrow(partial(_count_phrases, longest=rules.longest, frequent=Frequent(short.unionByName(long))), "lang string, phrase string, n long")
    return materialise(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= rules.least_count) | (F.col("phrase") == "")), "phrases")


def collocations(counts: DataFrame, rules: Collocations = Collocations()) -> DataFrame:
    """The best phrases of two and more words of each language, from :func:`count_phrases`.

    A phrase of ``a`` occurrences is cut in two at each place. With ``l`` and
    ``r`` occurrences of the two parts among ``n`` words, the cut scores
    1000 a n / (l r), rounded down, and the phrase gets its lowest score. A phrase that
    always stands within one longer phrase is left out. Equal scores are ranked by ``a``, then by phrase.
    """
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("words"))
    phrases = counts.where("phrase <> ''")
    # Fewer than 10,000 phrases of each length can have over a 10,000th of all words.
    least = (totals.agg(F.sum("words")).first()[0] or 0) // 10_000
    common = phrases.where(F.col("n") > least).select("lang", "phrase")

    def with_count(rows: DataFrame, part: str, name: str) -> DataFrame:
        named = lambda table: table.withColumnRenamed("phrase", part)
        return join_uneven(rows, named(phrases.withColumnRenamed("n", name)), ["lang", part], named(common))

    words = F.split("phrase", " ")
    size = F.size(words)
    cut = phrases.where(size > 1).select("lang", "phrase", F.col("n").alias("a"), size.alias("size"), words.alias("words_"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "size", "k", F.array_join(F.slice("words_", 1, F.col("k")), " ").alias("left"), F.array_join(F.slice("words_", F.col("k") + 1, F.col("size")), " ").alias("right"))
    scored = materialise(
        with_count(with_count(cut, "left", "l"), "right", "r").join(broadcast_if_small(totals), "lang")
        .withColumn("score", F.expr("(1000 * cast(a as decimal(38, 0)) * words) div (cast(l as decimal(38, 0)) * r)")), "scored-cuts")
    # Whatever stands within a longer phrase only also stands within that of one more word.
    inner = scored.where("size > 2 and k = size - 1 and l = a").select("lang", F.col("left").alias("phrase")).unionByName(scored.where("size > 2 and k = 1 and r = a").select("lang", F.col("right").alias("phrase")))
    lowest = F.min(F.struct("score", "k", "l", "r", F.col("words").alias("n"))).alias("cut")
    best = scored.groupBy("lang", "phrase", "a").agg(lowest).join(inner.distinct(), ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank).where(F.col("rank") <= rules.top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(count_phrases(spark.read.parquet(f"{folder}/documents.parquet")))
