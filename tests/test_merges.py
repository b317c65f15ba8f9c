"""Merged tables: repeated batches and equality with a one-shot computation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstats.operators.profiles import current_profiles
from reelstats.plans import merges
from reelstats.sources.tables import RATINGS, USERS
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


def test_movie_aggregates_merge_once(spark, tmp_path):
    ratings = spark.read.schema(RATINGS).parquet(f"{data_dir('odd')}/ratings.parquet")
    cut = F.col("ts").isNull() | (F.col("ts") < F.lit(dt.datetime(2021, 7, 1)))
    table = str(tmp_path / "agg")
    merges.write_movie_aggregates(spark, ratings.filter(cut), table)
    merges.merge_movie_aggregates(spark, table, ratings.filter(~cut), 1)
    merges.merge_movie_aggregates(spark, table, ratings.filter(~cut), 1)
    got = rows_of_spark(merges.read_movie_aggregates(spark, table).select("movie_id", "n_ratings"))
    want = rows_of_spark(merges.movie_sums(ratings).select("movie_id", "n_ratings"))
    assert got == want


def test_user_updates_merge_in_place(spark, tmp_path):
    users = spark.read.schema(USERS).parquet(f"{data_dir('odd')}/users.parquet")
    cut = F.col("updated_at") < F.lit(dt.datetime(2021, 1, 1))
    table = str(tmp_path / "users")
    merges.write_current_users(spark, users.filter(cut), table)
    merges.merge_user_updates(spark, table, users.filter(~cut), 1)
    once = rows_of_spark(merges.read_current_users(spark, table))
    merges.merge_user_updates(spark, table, users.filter(~cut), 1)
    assert rows_of_spark(merges.read_current_users(spark, table)) == once
    assert once == rows_of_spark(current_profiles(users))


def test_rewrites_replace_the_table(spark, tmp_path):
    from reelstats.plans import quality, trends
    from reelstats.sources.batches import read_current
    folder = data_dir("odd")
    table, months = str(tmp_path / "latest"), str(tmp_path / "months")
    ratings = spark.read.schema(RATINGS).parquet(f"{folder}/ratings.parquet")
    for _ in range(2):
        quality.write_latest_ratings(spark, ratings, table)
        trends.write_ratings_by_month(spark, ratings, months)
    assert read_current(spark, table, RATINGS).count() == quality.latest_ratings_of(ratings).count()
    assert trends.read_ratings_by_month(spark, months).count() == ratings.count()


def test_second_of_two_merges_at_once_fails(spark, tmp_path):
    ratings = spark.read.schema(RATINGS).parquet(f"{data_dir('odd')}/ratings.parquet")
    table = str(tmp_path / "agg")
    merges.write_movie_aggregates(spark, ratings, table)
    with pytest.raises(ValueError, match="last batch is 0"):  # batch 1 isn't there yet
        merges.merge_movie_aggregates(spark, table, ratings, 2)
    merges.merge_movie_aggregates(spark, table, ratings, 1)
    merges.merge_movie_aggregates(spark, table, ratings, 1)
    got = {r.movie_id: r.n_ratings for r in merges.read_movie_aggregates(spark, table).collect()}
    assert got == {r.movie_id: 2 * r.n_ratings for r in merges.movie_sums(ratings).collect()}
