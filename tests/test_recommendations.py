"""Movie recommendations against plain Python, and their accuracy on held-out ratings."""

from collections import defaultdict

import pytest

from tarn.operators.versioned import VersionedTable
from tarn.plans.recommendations import best_unrated, fit, latest_ratings, movie_recommendations, usable_ratings
from tarn.session import stored_table_dir

# made-up ratings: repeats, text that is no number, ties in time, a user with one rating
ROWS = [
    ("u1", "m1", " 5 ", 1), ("u1", "m1", "5", 1), ("u1", "m2", "3", 2), ("u1", "m3", "4", 2), ("u1", "m2", "1", 2), ("u2", "m1", "4", 1),
    ("u2", "m2", "2", 5), ("u2", "m4", "x", 9), ("u2", "m4", "NaN", 9), ("u3", "m5", "1", 3), ("u4", "m1", "5", None), ("u4", "m3", "2", 1),
    (None, "m1", "1", 1), ("u5", "m1", None, 1),
]


def small(spark):
    return usable_ratings(spark.createDataFrame(ROWS, "user_id string, movie_id string, rating string, rated_at long"))


def test_small_ratings(spark):
    ratings = small(spark)
    held = latest_ratings(ratings)
    assert sorted((r.user_id, r.movie_id, r.rating) for r in held.collect()) == [
        ("u1", "m2", 3.0), ("u2", "m2", 2.0), ("u3", "m5", 1.0), ("u4", "m3", 2.0)
    ]
    learned = [("u1", "m1", 5), ("u1", "m3", 4), ("u1", "m2", 1), ("u2", "m1", 4), ("u4", "m1", 5)]
    mean = sum(r for *_, r in learned) / len(learned)
    movie, user = defaultdict(float), defaultdict(float)
    for m in {m for _, m, _ in learned}:
        own = [r - mean for _, x, r in learned if x == m]
        movie[m] = sum(own) / (len(own) + 25)
    for u in {u for u, *_ in learned}:
        own = [r - mean - movie[m] for x, m, r in learned if x == u]
        user[u] = sum(own) / (len(own) + 10)
    model = fit(ratings, held)
    got = {r.user_id: r.predicted for r in model.predict(held).collect()}
    assert got == pytest.approx({u: mean + movie[m] + user[u] for u, m in [("u1", "m2"), ("u2", "m2"), ("u3", "m5"), ("u4", "m3")]})

    rated = defaultdict(set)
    for r in ratings.collect():
        rated[r.user_id].add(r.movie_id)
    order = sorted(["m1", "m2", "m3", "m5"], key=lambda m: (-movie[m], m))
    want = sorted((u, i + 1, m) for u, own in rated.items() for i, m in enumerate([m for m in order if m not in own][:2]))
    assert sorted((r.user_id, r.place, r.movie_id) for r in best_unrated(ratings, model, top=2).collect()) == want


def test_no_ratings(spark):
    none = small(spark).limit(0)
    model = fit(none, latest_ratings(none))
    assert model.predict(none).count() == best_unrated(none, model).count() == 0


def test_held_out_accuracy(spark, sf_odd):
    rows = movie_recommendations(spark, sf_odd).collect()
    mean = sum(r.rating for r in rows) / len(rows)
    assert len({r.user_id for r in rows}) == len(rows)
    assert sum((r.predicted - r.rating) ** 2 for r in rows) < sum((mean - r.rating) ** 2 for r in rows)
    best = VersionedTable(spark, stored_table_dir(spark, "movie_recommendations")).read()
    assert best.groupBy("user_id").count().where("count = 10").count() == len(rows)
