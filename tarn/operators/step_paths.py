"""Paths of steps in the events of each user, found piece by piece.

A path is a row of steps that must happen in order, with other events between
them; its last step and certain breakers start a new stretch.  Each user's
events are cut into pieces by time.  A piece is summed up by what it adds to a
path that enters it after no step, after the first, and so on.  Such summaries
combine in any grouping, so the events of a very active user are spread over
many tasks, and only one short row per piece is brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def completed_paths(
    events: DataFrame, steps: Sequence[str], breakers: Sequence[str] = (), piece_seconds: int = 3600
) -> DataFrame:
    """Rows ``(user_id, step_times)`` for every event of the last step that completes a path.

    ``events`` holds ``(user_id, ts, event_type)`` without nulls; a user's
    events are ordered by time and then by type.  ``step_times`` are the
    earliest times of the steps since the last breaker or last step before.
    Repeated events change nothing.
    """
    *before_last, last = steps
    ends = F.col("event_type").isin(last, *breakers)
    events = events.where(F.col("event_type").isin(*steps, *breakers))
    events = events.withColumn("piece", F.floor(F.unix_seconds("ts") / piece_seconds))

    # number the stretches: those that end in earlier pieces, and in this one
    order = Window.partitionBy("user_id", "piece").orderBy("ts", "event_type")
    event = F.struct("ts", "event_type")
    events = events.withColumn("repeated", F.lag(event).over(order).eqNullSafe(event)).where("not repeated")
    events = events.withColumn("stretch", F.count_if(ends).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    stretch = Window.partitionBy("user_id", "piece", "stretch").orderBy("ts", "event_type").rowsBetween(Window.unboundedPreceding, -1)
    gains = []  # gains[i]: times of the steps that this piece adds to a path with i steps
    for i in range(len(before_last)):
        reached = F.lit(True)
        times = []
        for j in range(i, len(before_last)):
            name = f"step_{i}_{j}"
            events = events.withColumn(name, F.when((F.col("event_type") == before_last[j]) & reached, F.col("ts")))
            reached = F.min(name).over(stretch).isNotNull()
            times.append(F.min(name))
        gains.append(F.array_compact(F.array(*times)))
    end = F.min(F.when(ends, F.struct("ts", "event_type"))).alias("end")
    pieces = events.groupBy("user_id", "piece", "stretch").agg(F.array(*gains).alias("gains"), end)

    earlier = Window.partitionBy("user_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    ended = pieces.groupBy("user_id", "piece").agg(F.count("end").alias("ended"))
    ended = ended.select("user_id", "piece", F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("ended"))
    pieces = pieces.join(ended, ["user_id", "piece"]).withColumn("stretch", F.col("stretch") + F.col("ended"))
    whole = pieces.groupBy("user_id", "stretch").agg(
        F.array_sort(F.collect_list(F.struct("piece", "gains"))).alias("pieces"), F.max("end").alias("end")
    )
    whole = whole.where(F.col("end.event_type") == last)
    none = F.array().cast("array<timestamp>")
    # a path that has all its steps gains nothing more
    add = lambda path, piece: F.concat(path, F.coalesce(F.get(piece["gains"], F.size(path)), none))
    path = F.aggregate("pieces", none, add).alias("path")
    return whole.select("user_id", path, F.col("end.ts").alias("end")).where(F.size("path") == len(before_last)).select(
        "user_id", F.concat("path", F.array("end")).alias("step_times")
    )
