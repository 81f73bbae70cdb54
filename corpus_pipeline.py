"""From raw documents to tokens: quality rules, near-duplicates, benchmark items, personal data, encoding.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns their tokens. ``folder``
holds the side tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyloom.llm import bpe, contamination, neardup, pseudonyms, quality
from skyloom.operators.staging import materialise


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that meet the count rules and read like the labelled good ones. Null, empty and very short texts go."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.keep_good(docs, quality.fit_ratio(docs, quality.trusted_documents(labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Rows that share an id are versions of one document and stay or go together; a text without words has no near-duplicates.
    """
    return neardup.keep_first(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. A null or empty text holds none, and a null or empty item is in no document."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; a null text stays null, and repeated rows stay equal."""
    return pseudonyms.pseudonymise(docs, pseudonyms.secret_key(spark))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, their number and the text decoded from them; a null text is empty."""
    return bpe.encode_and_decode(docs, bpe.read_ranks())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("personal data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
