"""Join of time intervals that overlap, over bins that fit their lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(spans: DataFrame) -> DataFrame:
    """All pairs of ``(id, low, high)`` rows that overlap, each once, with the part they share.

    Bounds are whole numbers; ``high`` itself is not part of a span, and spans
    without a positive length overlap nothing.  Of an overlapping pair, one
    span holds the start of the other.  A span lies in the one or two bins of
    about its own length that it touches, and each start looks into one bin of
    every length that occurs.  So long spans are not copied into many bins,
    and a start meets few spans that don't hold it.
    """
    spans = spans.where(F.col("high") > F.col("low"))
    size = F.ceil(F.log2(F.col("high") - F.col("low")) / 2).cast("int")
    sizes = [row[0] for row in spans.select(size).distinct().collect()]  # at most 33

    def bin_of(place, size):
        return F.floor(place / F.pow(F.lit(4.0), size))

    held = spans.select(F.col("id").alias("a"), F.col("low").alias("a_low"), F.col("high").alias("a_high"), size.alias("size"))
    bins = F.sequence(bin_of(F.col("a_low"), F.col("size")), bin_of(F.col("a_high") - 1, F.col("size")))
    held = held.withColumn("bin", F.explode(bins))
    starts = spans.select(F.col("id").alias("b"), F.col("low").alias("b_low"), F.col("high").alias("b_high"))
    starts = starts.withColumn("size", F.explode(F.lit(sizes).cast("array<int>"))).withColumn("bin", bin_of(F.col("b_low"), F.col("size")))
    earlier = (F.col("a_low") < F.col("b_low")) | ((F.col("a_low") == F.col("b_low")) & (F.col("a") < F.col("b")))
    pairs = held.join(starts, ["size", "bin"]).where(earlier & (F.col("b_low") < F.col("a_high")))
    return pairs.select(
        F.least("a", "b").alias("first_id"), F.greatest("a", "b").alias("second_id"), F.col("b_low").alias("low"), F.least("a_high", "b_high").alias("high")
    )
