"""Set operations over whole rows (all columns, nested arrays included).

Each removes duplicates and compares NULLs as equal, like SQL's ``UNION``,
``INTERSECT`` and ``EXCEPT``/``MINUS`` without ``ALL``.  Columns match by
position.  Spark plans intersect and minus as a null-safe semi or anti join
followed by a distinct aggregate: one shuffle of each side on the row hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).distinct()


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def minus_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)
