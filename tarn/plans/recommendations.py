"""Movie recommendations from a model of user and movie effects.

A rating is predicted as the mean of all ratings plus how far the movie and
the user usually lie from it.  Effects that rest on few ratings are drawn
towards zero, so new users and movies get sensible predictions.  The model is
tested on each user's latest rating, from which it learns nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.functions.columns import rating_value
from tarn.operators.versioned import VersionedTable
from tarn.session import new_work_dir, read_table, stored_table_dir

#: An effect is halved if it rests on so many ratings.
MOVIE_PRIOR, USER_PRIOR = 25, 10
#: Movies recommended to each user.
TOP = 10


@dataclass(frozen=True)
class RatingModel:
    """The mean rating, and the effects ``(movie_id, movie_effect)`` and ``(user_id, user_effect)``."""

    mean: float
    movies: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to rows with ``user_id`` and ``movie_id``; unknown users and movies have no effect."""
        known = pairs.join(self.movies, "movie_id", "left").join(self.users, "user_id", "left")
        return known.select(*pairs.columns, self.rating().alias("predicted"))

    def rating(self) -> Column:
        return F.lit(self.mean) + F.coalesce("movie_effect", F.lit(0.0)) + F.coalesce("user_effect", F.lit(0.0))


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct ratings of a movie by a user that are finite numbers."""
    rows = ratings.select("user_id", "movie_id", rating_value("rating").alias("rating"), "rated_at")
    return rows.where("user_id is not null and movie_id is not null").where(F.abs("rating") < float("inf")).distinct()


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating; at equal times the smallest ``movie_id`` and then the highest rating."""
    order = F.struct(F.col("rated_at").isNull(), -F.col("rated_at"), "movie_id", -F.col("rating"))
    latest = ratings.groupBy("user_id").agg(F.min_by(F.struct("movie_id", "rating", "rated_at"), order).alias("latest"))
    return latest.select("user_id", "latest.*")


def fit(ratings: DataFrame, held_out: DataFrame) -> RatingModel:
    """Learn from ``ratings`` without the rows of ``held_out``, which must be among them.

    Both should be saved tables.  Held-out rows are taken back out of the sums
    by a count of -1, so a user with very many ratings meets no join.
    """
    rows = ratings.withColumn("n", F.lit(1)).unionByName(held_out.withColumn("n", F.lit(-1)))
    total = rows.agg((F.sum(F.col("rating") * F.col("n")) / F.nullif(F.sum("n"), F.lit(0))).alias("mean")).first()
    mean = total["mean"] or 0.0

    def effect(rest: Column, prior: int) -> Column:
        count = F.sum("n")
        return F.when(count > 0, F.sum(rest * F.col("n")) / (count + prior)).otherwise(0.0)

    movies = rows.groupBy("movie_id").agg(effect(F.col("rating") - mean, MOVIE_PRIOR).alias("movie_effect"))
    users = rows.join(movies, "movie_id").groupBy("user_id")
    return RatingModel(mean, movies, users.agg(effect(F.col("rating") - mean - F.col("movie_effect"), USER_PRIOR).alias("user_effect")))


def best_unrated(ratings: DataFrame, model: RatingModel, top: int = TOP) -> DataFrame:
    """The ``top`` best-predicted movies of each user among those that the user hasn't rated.

    A user's effect moves all movies alike, so everyone shares one order of
    movies.  Whoever has rated ``n`` movies finds the answer among the first
    ``top + n``; the rows compared grow with the ratings, not with users times
    movies.
    """
    rated = ratings.select("user_id", "movie_id").distinct()
    counts = rated.groupBy("user_id").agg((F.count("*") + top).alias("reach"))
    furthest = counts.agg(F.max("reach")).first()[0] or top
    order = [F.desc("movie_effect"), "movie_id"]
    first = model.movies.orderBy(*order).limit(furthest)
    first = first.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    open_ranks = counts.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), "reach")).alias("rank"))
    unrated = open_ranks.join(first, "rank").join(rated, ["user_id", "movie_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    best = unrated.withColumn("place", place).where(F.col("place") <= top).join(model.users, "user_id")
    return best.select("user_id", "place", "movie_id", model.rating().alias("predicted"))


def movie_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's latest rating beside the model's prediction for it.

    Also replaces the stored table ``movie_recommendations``, which holds the
    ten best-predicted movies per user.
    """
    work = new_work_dir(spark, "recommendations")
    ratings = VersionedTable.create_from(usable_ratings(read_table(spark, sf_dir, "movie_ratings")), f"{work}/ratings").read()
    held_out = VersionedTable.create_from(latest_ratings(ratings), f"{work}/held_out").read()
    model = fit(ratings, held_out)
    VersionedTable.create_or_replace(best_unrated(ratings, model), stored_table_dir(spark, "movie_recommendations"))
    return model.predict(held_out.select("user_id", "movie_id", "rating"))
