"""Distinct users over any range of days, from one small stored sketch per day.

HyperLogLog sketches of single days merge into the sketch of a range, so the
events are read once, and a new day adds one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Logarithm of a sketch's size: 2**15 registers take 16 kB or less a day and err by 0.6% on average.
SKETCH_SIZE = 15


def daily_sketches(events: DataFrame) -> DataFrame:
    """One sketch ``(day, users)`` for every UTC day of rows ``(user_id, ts)``; rows with a null don't count."""
    known = events.where("user_id is not null and ts is not null")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    return known.groupBy(day.alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def users_by_range(sketches: DataFrame) -> DataFrame:
    """Estimated users of every range between two stored days, both included.

    Each range adds its last day's sketch to that of the range before, so a
    range costs one merge however long it is.
    """
    starts = F.broadcast(sketches.select(F.col("day").alias("from_day")))  # one date for each day
    upto = Window.partitionBy("from_day").orderBy("day")
    users = F.hll_sketch_estimate(F.hll_union_agg("users").over(upto)).cast("double")
    return sketches.join(starts, F.col("from_day") <= F.col("day")).select("from_day", F.col("day").alias("to_day"), users.alias("users"))
