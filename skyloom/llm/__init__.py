"""Operators that turn raw crawled text into training data for language models.

Each module holds one operator with its general interface and, below it, a thin
job of the form ``job(spark, folder) -> DataFrame`` that applies the operator to
a whole table and returns a row per record.
"""
