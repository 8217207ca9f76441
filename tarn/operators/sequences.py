"""Frequent purchase sequences, grown from ordered baskets."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.session import saved

#: Seconds of a stretch of time that can hold all frequent items of a very active buyer.
STRETCH = 600


def frequent_sequences(lines: DataFrame, share: float = 0.1) -> DataFrame:
    """Sequences of two or more items that at least ``share`` of all buyers bought one after another.

    ``lines`` holds ``(buyer, time, item)`` without nulls; time is in seconds.
    Items of the same time don't follow each other.  Returns ``(items,
    buyers)``.  Only frequent items can be part of a frequent sequence, so the
    others are dropped first.  No frequent sequence is longer than ``depth``,
    the number of baskets that enough buyers have.  A buyer who bought every
    frequent item within each of ``depth`` stretches has all such sequences,
    so baskets after these change nothing and are left out.
    """
    buyers = lines.select("buyer").distinct().count()
    least = max(-(-buyers * round(share * 1_000_000) // 1_000_000), 1)
    items = saved(lines.groupBy("item", "buyer").agg(F.lit(1)).groupBy("item").count().where(F.col("count") >= least).select("item"), "sequence_items")
    baskets = lines.join(items, "item").groupBy("buyer", "time").agg(F.sort_array(F.collect_set("item")).alias("items"))
    baskets = saved(baskets.withColumn("stretch", F.floor(F.col("time") / STRETCH)), "sequence_baskets")

    by_count = baskets.groupBy("buyer").count().groupBy("count").agg(F.count("*").alias("buyers"))
    enough = by_count.withColumn("buyers", F.sum("buyers").over(Window.orderBy(F.desc("count")))).where(F.col("buyers") >= least)
    depth = enough.agg(F.max("count")).first()[0] or 0
    full = baskets.select("buyer", "stretch", F.explode("items").alias("item")).groupBy("buyer", "stretch").agg(F.count_distinct("item").alias("items"))
    full = full.where(F.col("items") == items.count())
    place = F.row_number().over(Window.partitionBy("buyer").orderBy("stretch"))
    last = full.withColumn("place", place).where(F.col("place") == depth).select("buyer", F.col("stretch").alias("last"))
    baskets = baskets.join(last, "buyer", "left").where("last is null or stretch <= last")

    ordered = F.sort_array(F.collect_list(F.struct("time", "items")))["items"]
    histories = saved(baskets.groupBy("buyer").agg(ordered.alias("sequence")), "sequence_histories")
    support = min((least - 0.5) / max(histories.count(), 1), 1.0)  # of the buyers of frequent items; half a buyer less, to round up to ``least``
    found = PrefixSpan(minSupport=support, maxPatternLength=max(depth, 1), sequenceCol="sequence").findFrequentSequentialPatterns(histories)
    single = (F.size("sequence") > 1) & (F.size(F.flatten("sequence")) == F.size("sequence"))
    return found.where(single).select(F.flatten("sequence").alias("items"), F.col("freq").alias("buyers"))
