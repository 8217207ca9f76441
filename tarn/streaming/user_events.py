"""User sessions and follow-up purchases kept current from event streams.

Both jobs keep events in the stream's state only as long as a late event could
still change their result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.columns import utc_instant
from tarn.session import new_work_dir, stream_table
from tarn.streaming.ingest import append_files_to_folder

#: Two events further apart than this belong to different sessions.
SESSION_GAP = "30 minutes"
#: How long after a view a purchase still counts as its follow-up.
FOLLOW_UP = "1 hour"
#: Late events count for 31 days; the second on top keeps events that are exactly so old.
LATENESS = "31 days 1 second"
LOCAL_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds only inside the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def update_sessions(events: DataFrame, folder: str, gap: str = SESSION_GAP, lateness: str = LATENESS) -> DataFrame:
    """Read all new events of a stream ``(user_id, ts)`` and return the sessions up to now.

    Sessions that no event within ``lateness`` can change are appended to a
    table in ``folder`` and leave the state.  The others are read from the
    state itself, so nothing is stored twice.  A later call with the same
    folder goes on where this one stopped.
    """
    spark = events.sparkSession
    found = events.where("user_id is not null and ts is not null").withWatermark("ts", lateness)
    found = found.groupBy("user_id", F.session_window("ts", gap).alias("session")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events")
    )
    found = found.select("user_id", "session_start", "session_end", "events")
    with setting(spark, LOCAL_MERGE, "true"):  # a very active user's events shrink to sessions before they are shuffled
        append_files_to_folder(found, f"{folder}/closed", f"{folder}/checkpoint")
    closed = spark.read.schema(found.schema).parquet(f"{folder}/closed")
    state = spark.read.format("statestore").load(f"{folder}/checkpoint")
    user, _, first, last, count = (F.col("value")[name] for name in state.schema["value"].dataType.names)
    return closed.union(state.select(user, first, last, count))


def user_sessions_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions of all users: runs of events at most 30 minutes apart, open ones included."""
    events = stream_table(spark, sf_dir, "events")
    events = events.select("user_id", utc_instant(events, "ts").alias("ts"))
    return update_sessions(events, new_work_dir(spark, "user_sessions"))


USER_SESSIONS_SQL = """
WITH marked AS (
  SELECT user_id, ts, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (SELECT user_id, ts, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM numbered GROUP BY user_id, session
"""


def match_follow_ups(views: DataFrame, purchases: DataFrame, within: str = FOLLOW_UP, lateness: str = LATENESS) -> DataFrame:
    """Pairs of a view and a later purchase of the same user, ``within`` a time, from two streams ``(event_id, user_id, ts)``.

    Repeated events count once.  Events meet by user and hour: a view waits
    in each hour that its follow-ups can fall into, so the events of a very
    active user are spread over many tasks.
    """
    seconds = F.expr(f"interval {within}")

    def stream(events: DataFrame, side: str) -> DataFrame:
        once = events.where("user_id is not null and ts is not null").withWatermark("ts", lateness)
        once = once.dropDuplicates(["event_id", "user_id", "ts"])
        return once.select(F.col("user_id").alias(f"{side}_user"), F.col("event_id").alias(f"{side}_id"), F.col("ts").alias(f"{side}_time"))

    def hour(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / 3600)

    waiting = stream(views, "view")
    hours = F.sequence(hour(F.col("view_time")), hour(F.col("view_time") + seconds))
    waiting = waiting.withColumn("view_hour", F.explode(hours))
    buying = stream(purchases, "purchase").withColumn("purchase_hour", hour(F.col("purchase_time")))
    follows = (F.col("purchase_time") > F.col("view_time")) & (F.col("purchase_time") <= F.col("view_time") + seconds)
    same = (F.col("view_user") == F.col("purchase_user")) & (F.col("view_hour") == F.col("purchase_hour"))
    matches = waiting.join(buying, same & follows)
    return matches.select(F.col("view_user").alias("user_id"), "view_id", "view_time", "purchase_id", "purchase_time")


def purchases_after_views_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases within an hour after a view of the same user, matched while views and purchases arrive as two streams."""

    def of_type(kind: str) -> DataFrame:
        events = stream_table(spark, sf_dir, "events")
        return events.where(F.col("event_type") == kind).select("event_id", "user_id", utc_instant(events, "ts").alias("ts"))

    matches = match_follow_ups(of_type("view"), of_type("purchase"))
    folder = new_work_dir(spark, "purchases_after_views")
    append_files_to_folder(matches, f"{folder}/matches", f"{folder}/checkpoint")
    return spark.read.schema(matches.schema).parquet(f"{folder}/matches")


PURCHASES_AFTER_VIEWS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events)
SELECT v.user_id, v.event_id AS view_id, v.ts AS view_time, p.event_id AS purchase_id, p.ts AS purchase_time
FROM e v JOIN e p ON v.user_id = p.user_id AND p.ts > v.ts AND p.ts <= v.ts + INTERVAL 1 HOUR
WHERE v.event_type = 'view' AND p.event_type = 'purchase'
"""
