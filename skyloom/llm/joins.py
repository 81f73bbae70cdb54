"""Joins in which a few keys can hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_uneven(rows: DataFrame, table: DataFrame, on: list[str], common: DataFrame) -> DataFrame:
    """``rows`` joined to ``table``, which has each key once, without dealing rows of ``common`` keys to one task each.

    The table's rows for ``common`` keys are broadcast; the caller knows a bound
    on their number. All other keys are joined as usual.
    """
    common = F.broadcast(common)
    many = F.broadcast(table.join(common, on, "left_semi"))
    rest = rows.join(common, on, "left_anti")
    return rows.join(many, on).unionByName(rest.join(table, on))
