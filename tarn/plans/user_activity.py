"""Reports on the event table: how users come to buy, and how many were active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.columns import utc_instant
from tarn.operators.daily_users import daily_sketches, users_by_range
from tarn.operators.step_paths import completed_paths
from tarn.session import new_work_dir, read_table


def purchase_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases that a user reached by a view and then a click, without an error or another purchase on the way."""
    events = read_table(spark, sf_dir, "events").dropna(subset=["user_id", "ts", "event_type"])
    events = events.select("user_id", utc_instant(events, "ts").alias("ts"), "event_type")
    paths = completed_paths(events, ["view", "click", "purchase"], ["error"])
    times = ["view_time", "click_time", "purchase_time"]
    return paths.select("user_id", *(paths.step_times[i].alias(name) for i, name in enumerate(times)))


PURCHASE_PATHS_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, ts, event_type FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('view', 'click', 'purchase', 'error')
),
cut AS (
  SELECT *, coalesce(sum((event_type IN ('purchase', 'error'))::INT) OVER (
    PARTITION BY user_id ORDER BY ts, event_type ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stretch
  FROM e
),
bought AS (
  SELECT user_id, stretch, min(ts) FILTER (event_type = 'view') AS view_time, min(ts) FILTER (event_type = 'purchase') AS purchase_time
  FROM cut GROUP BY ALL
)
SELECT user_id, view_time, min(c.ts) AS click_time, purchase_time
FROM bought JOIN cut c USING (user_id, stretch) WHERE c.event_type = 'click' AND c.ts > view_time AND purchase_time IS NOT NULL
GROUP BY ALL
"""


def active_users_by_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated number of different users in every range of days, from stored daily summaries."""
    events = read_table(spark, sf_dir, "events")
    folder = f"{new_work_dir(spark, 'active_users')}/days"
    daily_sketches(events.select("user_id", utc_instant(events, "ts").alias("ts"))).write.parquet(folder)
    return users_by_range(spark.read.parquet(folder))
