import pytest

from tarn.plans import activity as a
from tarn.plans import movies as m
from tests.oracle import assert_matches

CASES = [
    ("logs_delete_ops", a.logs_delete_ops, a.LOGS_DELETE_OPS_SQL),
    ("logs_op_avg", a.logs_op_avg, a.LOGS_OP_AVG_SQL),
    ("logs_describe", a.logs_describe, a.LOGS_DESCRIBE_SQL),
    ("logs_earliest", a.logs_earliest, a.LOGS_EARLIEST_SQL),
    ("logs_latest", a.logs_latest, a.LOGS_LATEST_SQL),
    ("movie_ratings_profile", m.movie_ratings_profile, m.MOVIE_RATINGS_PROFILE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, sf_odd, name, fn, sql):
    assert_matches(fn(spark, sf_odd), sql, sf_odd)


def test_latest_events_come_in_ascending_order(spark, sf_odd):
    got = a.logs_latest(spark, sf_odd).collect()
    assert len(got) == 2
    assert (got[0]["event_time"], got[0]["log_id"]) <= (got[1]["event_time"], got[1]["log_id"])


def test_average_rating_merges_shared_titles_and_skips_bad_ratings(spark):
    # made-up movies and ratings for this test
    titles = spark.createDataFrame([("1", "Same (2000)"), ("2", "Same (2000)"), ("3", "Other (1999)"), ("4", None)], "movie_id string, title string")
    links = spark.createDataFrame([("1",), ("2",), ("3",), ("4",)], "movie_id string")
    ratings = spark.createDataFrame(
        [("1", " 4.0 "), ("2", "2"), ("2", "N/A"), ("3", ""), ("3", None), ("4", "5.0"), ("9", "1.0"), ("1", " 4.0 ")],
        "movie_id string, rating string",
    )
    got = [tuple(r) for r in m.average_rating_by_title(titles, ratings, links).collect()]
    assert got == [("Other (1999)", None), ("Same (2000)", 10.0 / 3), (None, 5.0)]
