"""Reports on how long cloud operations take and which run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.columns import SECONDS_PER_DAY
from tarn.operators.intervals import overlapping_pairs
from tarn.operators.phases import series_phases
from tarn.session import read_table


def operation_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of operations that ran at the same time, and when."""
    log = read_table(spark, sf_dir, "activity_log").dropna(subset=["event_time", "duration_ms"])
    start = F.unix_micros("event_time")
    pairs = overlapping_pairs(log.select(F.col("log_id").alias("id"), start.alias("low"), (start + F.col("duration_ms") * 1000).alias("high")))
    return pairs.select(
        F.col("first_id").alias("first_log_id"), F.col("second_id").alias("second_log_id"),
        F.timestamp_micros("low").alias("overlap_start"), F.timestamp_micros("high").alias("overlap_end"),
    )


OPERATION_OVERLAPS_SQL = """
WITH runs AS (
  SELECT log_id, event_time AS a, event_time + to_milliseconds(duration_ms) AS b FROM activity_log WHERE event_time IS NOT NULL AND duration_ms > 0
)
SELECT x.log_id AS first_log_id, y.log_id AS second_log_id, greatest(x.a, y.a) AS overlap_start, least(x.b, y.b) AS overlap_end
FROM runs x JOIN runs y ON x.log_id < y.log_id AND x.a < y.b AND y.a < x.b
"""


def operation_time_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Phases in which each operation usually took equally long, from its daily mean durations."""
    log = read_table(spark, sf_dir, "activity_log").dropna(subset=["event_time", "duration_ms"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / SECONDS_PER_DAY).cast("int")).alias("day")
    daily = log.groupBy(F.col("operation_name").alias("name"), day).agg(F.avg(F.log(F.greatest("duration_ms", F.lit(1)))).alias("value"))
    phases = series_phases(daily)
    return phases.select(F.col("name").alias("operation_name"), "phase", "first_day", "last_day", "days", F.exp("mean").alias("typical_ms"))
