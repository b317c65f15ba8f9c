"""Cohorts of users and the ratings joined to them.

Ratings join per-user tables with :func:`join_written`: Spark picks broadcast
or sort-merge from measured sizes, and adaptive execution splits the ratings
of a user who holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.skew import join_written


def _literal_like(df: DataFrame, column: str, value) -> Column:
    """``value`` cast to the column's own type, so '030' never equals 30."""
    return F.lit(value).cast(df.schema[column].dataType)


def cohort_users(profiles: DataFrame, gender: str = "F") -> DataFrame:
    """Users whose gender is exactly ``gender`` (case-sensitive, untrimmed)."""
    return profiles.filter(F.col("gender") == F.lit(gender))


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings rows that carry a rating."""
    return ratings.filter(F.col("rating").isNotNull())


def cohort_ratings(ratings: DataFrame, cohort: DataFrame) -> DataFrame:
    """Ratings by cohort members: inner join on user_id.

    A user listed several times in the cohort matches once per listing;
    ratings by users outside it never appear.
    """
    needed = ratings.select("user_id", "movie_id", "rating")
    return join_written(needed, cohort.select("user_id"), "user_id")


def high_ratings(ratings: DataFrame, movie_id, min_rating: float = 4.0) -> DataFrame:
    """Ratings of one movie at or above a threshold (null never qualifies)."""
    return ratings.filter((F.col("movie_id") == _literal_like(ratings, "movie_id", movie_id))
                          & (F.col("rating") >= F.lit(float(min_rating))))


def with_profiles(ratings: DataFrame, profiles: DataFrame, how: str = "left") -> DataFrame:
    """Ratings with the rater's profile columns; ``user_known`` flags a match.

    ``profiles`` must hold one row per user_id, so the row count of
    ``ratings`` is kept (``how='left'``) or reduced to known users
    (``how='inner'``).
    """
    prof = profiles.select("user_id", "gender", "age", F.lit(True).alias("user_known"))
    joined = join_written(ratings, prof, "user_id", how)
    return joined.withColumn("user_known", F.coalesce(F.col("user_known"), F.lit(False)))


def require_known_users(rows: DataFrame, known_flag: str = "user_known",
                        id_column: str = "user_id") -> DataFrame:
    """Fail the job on the first row whose user is unknown, naming the id.

    The check sits in a filter, so column pruning cannot drop it and any
    action over the result runs it.
    """
    message = F.concat(F.lit("unknown user id: '"), F.col(id_column).cast("string"), F.lit("'"))
    return rows.filter(F.assert_true(F.col(known_flag), message).isNull())
