"""Sessions, follow-ups, paths and daily users of the event table."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tarn.operators import daily_users, step_paths
from tarn.plans import user_activity
from tarn.session import read_table
from tarn.streaming import user_events
from tests.oracle import assert_matches

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
JOBS = [
    (user_events.user_sessions_stream, user_events.USER_SESSIONS_SQL),
    (user_events.purchases_after_views_stream, user_events.PURCHASES_AFTER_VIEWS_SQL),
    (user_activity.purchase_paths, user_activity.PURCHASE_PATHS_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_reference_sql(spark, request, job, sql, folder):
    sf_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, sf_dir), sql, sf_dir)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def files_of(spark, folder, schema, *batches):
    """A stream over a folder into which one more file lands with each ``next``."""
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(folder)
        yield spark.readStream.schema(schema).parquet(folder)


def test_late_events_join_sessions_and_closed_ones_leave_the_state(spark, tmp_dir):
    day = 24 * 60
    batches = [
        [(1, at(0)), (1, at(60)), (2, at(0)), (None, at(0)), (3, None)],
        [(1, at(30)), (1, at(91)), (2, at(31 * day))],  # joins two sessions; the next comes 31 minutes later
        [(2, at(15)), (2, at(70 * day))],  # late, yet within 31 days
        [(1, at(70 * day))],
    ]
    want = [
        {(1, 0, 0, 1), (1, 60, 60, 1), (2, 0, 0, 1)},
        {(1, 0, 60, 3), (1, 91, 91, 1), (2, 0, 0, 1), (2, 31 * day, 31 * day, 1)},
    ]
    want.append(want[1] - {(2, 0, 0, 1)} | {(2, 0, 15, 2), (2, 70 * day, 70 * day, 1)})
    want.append(want[2] | {(1, 70 * day, 70 * day, 1)})
    streams = files_of(spark, f"{tmp_dir}/in", "user_id long, ts timestamp", *batches)
    for stream, expected in zip(streams, want):
        table = user_events.update_sessions(stream, f"{tmp_dir}/sessions")
        minute = lambda c: ((F.unix_seconds(c) - int(START.timestamp())) / 60).cast("long")
        got = [tuple(r) for r in table.select("user_id", minute("session_start"), minute("session_end"), "events").collect()]
        assert len(got) == len(expected) and set(got) == expected
    state = spark.read.format("statestore").load(f"{tmp_dir}/sessions/checkpoint")
    assert state.count() == 2  # of five sessions, only those of the last day could still change


def test_follow_ups_do_not_depend_on_batches(spark, tmp_dir):
    source = random.Random(3)
    views = [(n, source.randrange(2), at(source.randrange(300))) for n in range(60)] + [(99, None, at(5)), (98, 1, None)]
    purchases = [(n, source.randrange(2), at(source.randrange(300))) for n in range(60)] + [(99, None, at(6))]
    views, purchases = views + views[:20], purchases + purchases[:20]  # repeats
    hour = dt.timedelta(hours=1)
    want = {
        (u, v, a, p, b) for v, u, a in views for p, w, b in purchases if u is not None and u == w and a and b and a < b <= a + hour
    }
    source.shuffle(views), source.shuffle(purchases)
    schema = "event_id long, user_id long, ts timestamp"
    left = files_of(spark, f"{tmp_dir}/views", schema, views[:50], views[50:])
    right = files_of(spark, f"{tmp_dir}/purchases", schema, purchases[:10], purchases[10:])
    for both in zip(left, right):  # the second run goes on from the first one's checkpoint
        matches = user_events.match_follow_ups(*both)
        user_events.append_files_to_folder(matches, f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    got = [tuple(r) for r in spark.read.schema(matches.schema).parquet(f"{tmp_dir}/out").collect()]
    plain = {(u, v, a.replace(tzinfo=None), p, b.replace(tzinfo=None)) for u, v, a, p, b in want}
    assert len(want) > 200 and len(got) == len(want) and set(got) == plain


def paths_step_by_step(events, steps, breakers):
    found, path = [], []
    for ts, kind in sorted(set(events)):
        if kind == steps[-1] or kind in breakers:
            if kind == steps[-1] and len(path) == len(steps) - 1:
                found.append([*path, ts])
            path = []
        elif len(path) < len(steps) - 1 and kind == steps[len(path)]:
            path.append(ts)
    return found


@pytest.mark.parametrize("steps", ["vcp", "vvbp", "zap", "p"])
def test_paths_equal_a_step_by_step_run(spark, steps):
    source = random.Random(steps)
    events = {u: [(at(source.randrange(600)), source.choice("vcbzapxo")) for _ in range(400)] for u in range(3)}
    want = [(u, t) for u in events for t in paths_step_by_step(events[u], steps, "x")]
    rows = [(u, ts, kind) for u in events for ts, kind in events[u]]
    df = spark.createDataFrame(rows + rows[:50], "user_id long, ts timestamp, event_type string")
    for seconds in (600, 86400):
        got = [(r.user_id, [t.replace(tzinfo=dt.timezone.utc) for t in r.step_times]) for r in step_paths.completed_paths(df, steps, "x", seconds).collect()]
        assert sorted(got) == sorted(want) and len(want) > 3


def test_users_of_any_range_within_five_per_cent(spark, data_root, tmp_dir):
    sf_dir = f"{data_root}/sf0.1"
    got = {(r.from_day, r.to_day): r.users for r in user_activity.active_users_by_range(spark, sf_dir).collect()}
    by_day = {}
    for r in read_table(spark, sf_dir, "events").where("user_id is not null and ts is not null").collect():
        by_day.setdefault(r.ts.date(), set()).add(r.user_id)
    days = sorted(by_day)
    assert set(got) == {(a, b) for a in days for b in days if a <= b}
    for a, b in got:
        exact = len(set().union(*(by_day[d] for d in days if a <= d <= b)))
        assert abs(got[a, b] - exact) <= 0.05 * exact
    many = spark.range(300_000).select(F.col("id").alias("user_id"), F.timestamp_seconds(F.col("id") % 3 * 86400).alias("ts"))
    daily_users.daily_sketches(many).write.parquet(f"{tmp_dir}/days")
    users = {(r.to_day - r.from_day).days: r.users for r in daily_users.users_by_range(spark.read.parquet(f"{tmp_dir}/days")).collect()}
    assert all(abs(n / (100_000 * (days + 1)) - 1) < 0.03 for days, n in users.items())
