"""Movie ratings: average rating per title and a profile of the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.columns import rating_value
from tarn.functions.profile import column_profile
from tarn.session import read_table


def average_rating_by_title(titles: DataFrame, ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Mean rating per title over movies present in titles, ratings and links.

    Ratings are summed and counted per movie before any join (map-side
    combined, so a heavily rated movie becomes one row per partition), then
    joined to the movies that have both a title and a link row (``movie_id``
    is unique in both), and finally rolled up per title: movies sharing a title
    merge.  The result is sorted by the average, lowest first.
    """
    per_movie = ratings.select("movie_id", rating_value("rating").alias("r")).groupBy("movie_id").agg(
        F.sum("r").alias("total"), F.count("r").alias("n")
    )
    movies = titles.select("movie_id", "title").join(links.select("movie_id"), "movie_id", "inner")
    joined = per_movie.join(movies, "movie_id", "inner")
    out = joined.groupBy("title").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("avg_rating"))
    return out.orderBy(F.col("avg_rating").asc_nulls_first())


def ratings_profile(ratings: DataFrame) -> DataFrame:
    """Count, mean, spread and range of each ratings column."""
    cols = {
        "user_id": F.col("user_id"),
        "movie_id": F.col("movie_id"),
        "rating": rating_value("rating"),
        "rated_at": F.col("rated_at"),
    }
    return column_profile(ratings, cols, numeric={"rating", "rated_at"})


def movie_ratings_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summary statistics of the movie ratings table."""
    return ratings_profile(read_table(spark, sf_dir, "movie_ratings"))


MOVIE_RATINGS_PROFILE_SQL = """
SELECT 'user_id' AS column_name, count(user_id) AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
       min(user_id) AS min, max(user_id) AS max FROM movie_ratings
UNION ALL
SELECT 'movie_id', count(movie_id), NULL, NULL, min(movie_id), max(movie_id) FROM movie_ratings
UNION ALL
SELECT 'rating', count(r), avg(r), stddev_samp(r), CAST(min(r) AS VARCHAR), CAST(max(r) AS VARCHAR)
FROM (SELECT TRY_CAST(trim(rating) AS DOUBLE) AS r FROM movie_ratings)
UNION ALL
SELECT 'rated_at', count(rated_at), avg(rated_at), stddev_samp(rated_at),
       CAST(min(rated_at) AS VARCHAR), CAST(max(rated_at) AS VARCHAR) FROM movie_ratings
"""
