"""Physical layout of tables: file listings, compaction and Z-order values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ZORDER_BITS = 16


def zorder_value(df: DataFrame, columns: list[str], bits: int = ZORDER_BITS) -> Column:
    """Bit-interleaved (Morton) value of several numeric columns.

    Each column is scaled to ``[0, 2**bits - 1]`` from its global minimum and
    maximum (one aggregate job returning two numbers per column), then the bits
    are interleaved so rows close in every column get close values.  NULLs map
    to 0.  The value has 63 bits: with more than three columns each gets fewer
    bits, and columns after the 63rd do not count.
    """
    columns = columns[:63]
    bits = min(bits, 63 // len(columns))
    stats = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
        *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)],
    ).first()
    top = (1 << bits) - 1
    scaled = []
    for i, c in enumerate(columns):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        if lo is None or hi is None or hi == lo:
            scaled.append(F.lit(0).cast("long"))
            continue
        v = (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo) * F.lit(top)
        scaled.append(F.coalesce(F.floor(v).cast("long"), F.lit(0).cast("long")))
    k = len(columns)
    z = F.lit(0).cast("long")
    for b in range(bits):
        for i, s in enumerate(scaled):
            bit = F.shiftright(s, b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * k + i))
    return z


def file_ranges(df: DataFrame, column: str) -> DataFrame:
    """Per data file, the smallest and largest value of ``column`` and its rows."""
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.min(column).alias("min_value"), F.max(column).alias("max_value"), F.count(F.lit(1)).alias("rows")
    )


def files_overlap(ranges: DataFrame) -> bool:
    """Whether any two files' ``[min, max]`` ranges overlap when ordered by min.

    Decided with a window over the per-file summary (one row per file).
    """
    from pyspark.sql import Window

    w = Window.orderBy("min_value", "max_value")
    nxt = ranges.filter(F.col("min_value").isNotNull()).withColumn("next_min", F.lead("min_value").over(w))
    return nxt.filter(F.col("max_value") > F.col("next_min")).limit(1).count() > 0


def layout_summary(spark: SparkSession, detail: dict) -> DataFrame:
    """One-row DataFrame of a table's file count, bytes and rows."""
    return spark.createDataFrame(
        [(detail["num_files"], detail["size_in_bytes"], detail["num_rows"])],
        "num_files bigint, size_in_bytes bigint, num_rows bigint",
    )
