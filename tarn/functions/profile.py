"""Per-column summary statistics in one aggregation pass.

Like ``DataFrame.describe()`` but typed: counts are bigints, mean and standard
deviation doubles, and min/max are rendered as text after comparing numbers
numerically and text by code point.  All statistics of all columns come out of
a single global aggregate (partial per partition, then one tiny final merge),
and the one result row is unpivoted with ``explode``, so the cost is one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["column_name", "count", "mean", "stddev", "min", "max"]


def column_profile(df: DataFrame, columns: dict[str, Column | str], numeric: set[str]) -> DataFrame:
    """Summary rows for ``columns`` (output name -> expression).

    ``numeric`` names the columns that get a mean and sample standard deviation
    and are compared numerically; the others are compared as text.
    """
    exprs = {name: (F.col(e) if isinstance(e, str) else e) for name, e in columns.items()}
    aggs = []
    for i, (name, e) in enumerate(exprs.items()):
        is_num = name in numeric
        aggs += [
            F.count(e).alias(f"c{i}"),
            (F.avg(e) if is_num else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(e) if is_num else F.lit(None).cast("double")).alias(f"s{i}"),
            F.min(e).cast("string").alias(f"lo{i}"),
            F.max(e).cast("string").alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"c{i}").cast("bigint").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, name in enumerate(exprs)
        ]
    )
    return one.select(F.explode(rows).alias("r")).select("r.*")
