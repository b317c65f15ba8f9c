"""Keeping derived tables current by merging batches into them.

A merge reads the table as the batch before left it, combines it with its own
rows, and writes the new state as a partition of its own
(:mod:`reelstats.sources.batches`). Batches are numbered from 0 on; merging the
last one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.operators.profiles import current_profiles
from reelstats.sources.batches import merge_batch, read_current

MOVIE_AGGREGATES = T.StructType([T.StructField("movie_id", T.LongType()),
                                 T.StructField("n_ratings", T.LongType()),
                                 T.StructField("sum_rating", T.DoubleType())])
CURRENT_USERS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("gender", T.StringType()),
                              T.StructField("age", T.StringType()),
                              T.StructField("updated_at", T.TimestampType())])


# ------------------------------------------------------------ movie aggregates

def movie_sums(ratings: DataFrame) -> DataFrame:
    """Per movie: count and sum of the non-null ratings."""
    return ratings.filter(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))


def write_movie_aggregates(spark: SparkSession, ratings: DataFrame, table_dir: str) -> None:
    """Create the per-movie aggregate table from a first set of ratings, batch 0."""
    merge_batch(spark, table_dir, MOVIE_AGGREGATES, 0, lambda _: movie_sums(ratings))


def merge_movie_aggregates(spark: SparkSession, table_dir: str, ratings: DataFrame, number: int) -> None:
    """Add a batch of ratings to the per-movie sums; new movies are inserted."""
    merge_batch(spark, table_dir, MOVIE_AGGREGATES, number, lambda old: (
        old.unionByName(movie_sums(ratings)).groupBy("movie_id")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("sum_rating").alias("sum_rating"))))


def read_movie_aggregates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current per-movie table with the mean; movies with no ratings are absent."""
    cur = read_current(spark, table_dir, MOVIE_AGGREGATES).filter(F.col("n_ratings") > 0)
    return cur.withColumn("avg_rating", F.col("sum_rating") / F.col("n_ratings"))


# ------------------------------------------------------------ current users

def write_current_users(spark: SparkSession, users: DataFrame, table_dir: str) -> None:
    """Create the current-users table from a first snapshot of profile rows, batch 0."""
    merge_batch(spark, table_dir, CURRENT_USERS, 0, lambda _: current_profiles(users))


def merge_user_updates(spark: SparkSession, table_dir: str, updates: DataFrame, number: int) -> None:
    """Upsert profile rows: new users inserted, a present user replaced by a newer version.

    Newer means a later updated_at, or the same updated_at and a greater
    (gender, age) with nulls lowest -- the same rule that picks a current
    profile, so exact repeats change nothing.
    """
    merge_batch(spark, table_dir, CURRENT_USERS, number, lambda old: current_profiles(
        old.unionByName(updates.select(*CURRENT_USERS.fieldNames()))))


def read_current_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir, CURRENT_USERS)
