"""Overlaps, phases, sequences, influence, reorder gaps and forecasts against plain versions."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarn.operators import influence, intervals, phases, sequences
from tarn.plans import operations, order_patterns
from tarn.session import read_table, saved
from tests.oracle import assert_matches

JOBS = [(operations.operation_overlaps, operations.OPERATION_OVERLAPS_SQL), (order_patterns.customer_reorder_gap, order_patterns.CUSTOMER_REORDER_GAP_SQL)]


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_reference_sql(spark, request, job, sql, folder):
    sf_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, sf_dir), sql, sf_dir)


def test_spans_of_all_lengths_overlap_once(spark):
    source = random.Random(6)
    spans = [(n, a := source.randrange(5000), a + int(2 ** source.uniform(-1, 12))) for n in range(300)]
    spans += [(900, 10, 10), (901, 10, 5), (902, 100, 200), (903, 100, 200), (904, 200, 300), (905, -50, 10**7)]
    want = {
        (a, b, max(p, r), min(q, s)) for a, p, q in spans for b, r, s in spans if a < b and p < q and r < s and max(p, r) < min(q, s)
    }
    pairs = intervals.overlapping_pairs(spark.createDataFrame(spans, "id long, low long, high long"))
    got = [tuple(r) for r in pairs.collect()]
    assert len(got) == len(want) > 1000 and set(got) == want
    assert "NestedLoop" not in pairs._jdf.queryExecution().toString()


def cost(values, cuts):
    parts = np.split(values, cuts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * 3 * values.var() * np.log(len(values))


def test_phases_cost_least():
    source = np.random.default_rng(1)
    for n in range(2, 12):
        values = source.normal(size=n) * 0.1 + (np.arange(n) > n // 2)
        splits = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)]
        assert abs(cost(values, phases.best_cuts(values)) - min(cost(values, c) for c in splits)) < 1e-9
    planted = np.concatenate([np.full(60, 5.0), np.full(40, 6.0), np.full(80, 4.5)]) + source.normal(size=180) * 0.1
    assert phases.best_cuts(planted) == [0, 60, 100]
    assert phases.best_cuts(source.normal(size=300)) == phases.best_cuts(np.full(90, np.log(7)) + source.normal(size=90) * 1e-15) == [0]
    assert phases.best_cuts(np.array([3.0])) == [0]


def test_operation_phases(spark, sf_odd):
    rows = operations.operation_time_shifts(spark, sf_odd).collect()
    log = read_table(spark, sf_odd, "activity_log").where("event_time is not null and duration_ms is not null")
    days = {r[0]: r[1] for r in log.groupBy("operation_name").agg(F.count_distinct(F.to_date("event_time"))).collect()}
    for name, count in days.items():
        own = sorted((r.phase, r.first_day, r.last_day, r.days) for r in rows if r.operation_name == name)
        assert [p for p, *_ in own] == list(range(1, len(own) + 1)) and sum(d for *_, d in own) == count
        assert all(a[2] < b[1] for a, b in itertools.pairwise(own))


def buys(baskets, books):
    """Whether the books follow each other in ``{time: set of books}``."""
    after = None
    for book in books:
        after = min((t for t in baskets if book in baskets[t] and (after is None or t > after)), default=None)
        if after is None:
            return False
    return True


@pytest.mark.parametrize("stretch", [600, 1])
def test_sequences_equal_direct_counts(spark, monkeypatch, stretch):
    monkeypatch.setattr(sequences, "STRETCH", stretch)
    source = random.Random(8)
    lines = [(c, source.randrange(1, 9), source.choice("aabbc")) for c in range(25) for _ in range(source.randrange(1, 16))]
    lines += [(99, t, x) for t in range(400) for x in "abc"] + [(98, 1, "d"), (98, 2, "a")]  # one buys everything all the time
    history = {}
    for buyer, time, item in lines:
        history.setdefault(buyer, {}).setdefault(time, set()).add(item)
    want, level = {}, [()]
    while level:
        level = [s + (x,) for s in level for x in "abcde" if sum(buys(h, s + (x,)) for h in history.values()) * 10 >= 2 * len(history)]
        want |= {s: sum(buys(h, s) for h in history.values()) for s in level if len(s) > 1}
    got = sequences.frequent_sequences(spark.createDataFrame(lines + lines[:9], "buyer long, time long, item string"), 0.2).collect()
    assert len(want) > 15 and len(got) == len(want) and {tuple(r["items"]): r.buyers for r in got} == want


def test_purchase_sequences(spark, sf_odd):
    rows = order_patterns.purchase_sequences(spark, sf_odd).collect()
    orders = read_table(spark, sf_odd, "book_orders").where("customer_id is not null and order_timestamp is not null").collect()
    history = {}
    for r in orders:
        for line in r.books or ():
            if line.book_id is not None:
                history.setdefault(r.customer_id, {}).setdefault(r.order_timestamp, set()).add(line.book_id)
    counts = {tuple(r.books): r.customers for r in rows}
    top = sorted({b for s in counts for b in s})
    pairs = {s: sum(buys(h, s) for h in history.values()) for s in itertools.product(top, top)}
    assert {s: n for s, n in counts.items() if len(s) == 2} == {s: n for s, n in pairs.items() if 10 * n >= len(history)}
    assert all(counts[s[:i] + s[i + 1 :]] >= n for s, n in counts.items() if len(s) > 2 for i in range(len(s)))


def test_influence_equals_dense_solution(spark, sf_odd):
    rows = order_patterns.book_influence(spark, sf_odd).collect()
    orders = {}
    for r in read_table(spark, sf_odd, "book_orders").where("order_id is not null").collect():
        orders.setdefault(r.order_id, set()).update(line.book_id for line in r.books or () if line.book_id is not None)
    books = sorted({b for basket in orders.values() if len(basket) > 1 for b in basket})
    place = {b: i for i, b in enumerate(books)}
    weight = np.zeros((len(books), len(books)))
    for basket in orders.values():
        for a, b in itertools.permutations(basket, 2):
            weight[place[a], place[b]] += 1
    exact = np.linalg.solve(np.eye(len(books)) - 0.85 * (weight / weight.sum(1, keepdims=True)).T, np.full(len(books), 0.15 / len(books)))
    assert len(rows) == len(books) and abs(sum(r.influence for r in rows) - 1) < 1e-9
    for r in rows:
        assert r.links == (weight[place[r.book_id]] > 0).sum() and abs(r.influence / exact[place[r.book_id]] - 1) < 0.001
    # a chain mixes slowly; no links give no rows
    chain = spark.createDataFrame([(i, i + 1, 1) for i in range(30)], "a long, b long, weight long")
    assert abs(sum(r.influence for r in influence.influence(chain).collect()) - 1) < 1e-9
    assert influence.influence(chain.where("false")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_last_period(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    rows = {r.book_id: r for r in order_patterns.book_demand_forecast(spark, sf_dir).collect()}
    orders = {(r.order_id, r.order_timestamp, r.customer_id, r.quantity, tuple(r.books or ())) for r in read_table(spark, sf_dir, "book_orders").collect()}
    newest = max(o[1] // 86400 for o in orders if o[1] is not None)
    recent, before = {}, {}
    for _, time, _, _, lines in orders:
        for line in lines if time is not None else ():
            if line.book_id is not None:
                age = (newest - time // 86400) // 28
                recent[line.book_id] = recent.get(line.book_id, 0) + (line.quantity or 0) * (age == 0)
                before[line.book_id] = before.get(line.book_id, 0) + (line.quantity or 0) * (age == 1)
    assert {b: r.copies for b, r in rows.items()} == recent
    assert all(0 <= r.forecast < float("inf") for r in rows.values())
    error = sum(abs(r.forecast - r.copies) for r in rows.values())
    assert error < sum(abs(before[b] - recent[b]) for b in recent), (error, scale)


def test_influence_of_a_pair_apart_takes_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(influence, "saved", lambda df, label: steps.append(label) or saved(df, label))
    hub = [("a", f"b{i}", 100) for i in range(20)]
    found = influence.influence(spark.createDataFrame([*hub, ("x", "y", 1)], "a string, b string, weight long")).collect()
    assert steps.count("influence") <= 30
    pair = {r.node: r.influence for r in found if r.node in "xy"}
    assert all(abs(share * len(found) - 1) < 0.001 for share in pair.values()) and len(pair) == 2
