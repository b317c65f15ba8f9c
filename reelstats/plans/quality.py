"""Data-quality queries: orphans, duplicates, repeats, title conflicts, current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import title_key
from reelstats.operators.cohort import rated
from reelstats.operators.skew import join_written
from reelstats.sources.tables import RATINGS, read_movies, read_ratings, read_users
from reelstats.session import fresh_dir
from reelstats.sources.batches import last_batch, read_current, write_batch


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings whose user or movie is missing from its table, with which one."""
    users = read_users(spark, folder).select("user_id").distinct().withColumn("_u", F.lit(True))
    movies = read_movies(spark, folder).select("movie_id").distinct().withColumn("_m", F.lit(True))
    by_user = join_written(read_ratings(spark, folder), users, "user_id", "left")
    flagged = (join_written(by_user, movies, "movie_id", "left")
               .select("user_id", "movie_id", "rating", "ts",
                       F.col("_u").isNull().alias("unknown_user"),
                       F.col("_m").isNull().alias("unknown_movie")))
    return flagged.filter(F.col("unknown_user") | F.col("unknown_movie"))


ORPHAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, unknown_user, unknown_movie FROM (
  SELECT r.*, r.user_id NOT IN (SELECT user_id FROM users) AS unknown_user,
         r.movie_id NOT IN (SELECT movie_id FROM movies) AS unknown_movie
  FROM ratings r)
WHERE unknown_user OR unknown_movie
"""


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies with no non-null rating, and how many distinct titles each has."""
    rated_ids = rated(read_ratings(spark, folder)).select("movie_id").distinct()
    catalogue = read_movies(spark, folder).groupBy("movie_id").agg(
        F.count_distinct("title").alias("n_titles"))
    return catalogue.join(rated_ids, "movie_id", "left_anti")


UNRATED_MOVIES_SQL = """
SELECT movie_id, count(DISTINCT title) AS n_titles FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL)
GROUP BY movie_id
"""


def duplicate_rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows that occur more than once, identical in every column."""
    ratings = read_ratings(spark, folder)
    return (ratings.groupBy(*RATINGS.fieldNames()).agg(F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") >= 2))


DUPLICATE_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, ts, count(*) AS n_copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2
"""


def conflicting_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids with two or more distinct titles, listed in byte order."""
    titles = read_movies(spark, folder).filter(F.col("title").isNotNull())
    per_id = titles.groupBy("movie_id").agg(F.array_sort(F.collect_set("title")).alias("titles"))
    return (per_id.select("movie_id", F.size("titles").cast("bigint").alias("n_titles"), "titles")
            .filter(F.col("n_titles") >= 2))


CONFLICTING_TITLES_SQL = """
SELECT movie_id, count(DISTINCT title) AS n_titles, list_sort(list(DISTINCT title)) AS titles
FROM movies WHERE title IS NOT NULL GROUP BY movie_id HAVING count(DISTINCT title) >= 2
"""


def shared_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title keys (case and spacing folded) held by two or more movie ids."""
    keyed = read_movies(spark, folder).select("movie_id", title_key(F.col("title")).alias("title_key"))
    keyed = keyed.filter(F.col("title_key").isNotNull() & (F.col("title_key") != ""))
    per_key = keyed.groupBy("title_key").agg(F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
    return (per_key.select("title_key", F.size("movie_ids").cast("bigint").alias("n_movies"), "movie_ids")
            .filter(F.col("n_movies") >= 2))


SHARED_TITLES_SQL = r"""
SELECT title_key, count(DISTINCT movie_id) AS n_movies, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM (SELECT movie_id,
             trim(regexp_replace(lower(nfc_normalize(title)), '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS title_key
      FROM movies WHERE title IS NOT NULL)
WHERE title_key <> '' GROUP BY title_key HAVING count(DISTINCT movie_id) >= 2
"""


def _latest_of_pair():
    """The row with the latest ts (null earliest), ties by highest rating (null lowest)."""
    return F.max(F.struct("ts", "rating"))


def repeat_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """(user, movie) pairs rated more than once, with first/last times and the last rating.

    A pair has few different ratings, so they are collected as a set beside the
    other figures. ``count_distinct`` would send nearly all rows a second time.
    """
    # A set would keep every NaN.
    is_nan = F.isnan("rating")
    pairs = read_ratings(spark, folder).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set(F.when(~is_nan, F.col("rating"))).alias("_values"),
        F.max(is_nan).alias("_has_nan"),
        F.min("ts").alias("first_ts"),
        _latest_of_pair().alias("_last"))
    n_values = F.size("_values") + F.col("_has_nan").cast("int")
    return (pairs.filter(F.col("n_rows") >= 2)
            .select("user_id", "movie_id", "n_rows", n_values.cast("bigint").alias("n_values"), "first_ts",
                    F.col("_last.ts").alias("last_ts"), F.col("_last.rating").alias("last_rating")))


REPEAT_RATINGS_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(ts) AS first_ts, max(ts) AS last_ts,
       (array_agg(rating ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST))[1] AS last_rating
FROM ratings GROUP BY user_id, movie_id HAVING count(*) >= 2
"""


def latest_ratings_of(ratings: DataFrame) -> DataFrame:
    """One rating per (user, movie): the latest wins; a null winner drops the pair."""
    best = ratings.groupBy("user_id", "movie_id").agg(_latest_of_pair().alias("_w"))
    return (best.select("user_id", "movie_id", F.col("_w.rating").alias("rating"), F.col("_w.ts").alias("ts"))
            .filter(F.col("rating").isNotNull()))


def write_latest_ratings(spark: SparkSession, ratings: DataFrame, table_dir: str) -> None:
    """Write the current ratings table as its next batch, which readers take in place of the one before."""
    write_batch(latest_ratings_of(ratings), table_dir, last_batch(spark, table_dir) + 1)


def latest_ratings(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The current ratings table, written to ``out_path`` and read back."""
    path = out_path or fresh_dir(spark, "latest-ratings")
    write_latest_ratings(spark, read_ratings(spark, folder), path)
    return read_current(spark, path, RATINGS)


LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
           ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) AS rn FROM ratings)
WHERE rn = 1 AND rating IS NOT NULL
"""


def rating_value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows carry each rating value (null included) and their share."""
    ratings = read_ratings(spark, folder)
    total = ratings.select(F.count(F.lit(1))).scalar()
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("rating", "n_rows", (F.col("n_rows") / total).alias("share"))


RATING_VALUE_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM ratings GROUP BY rating
"""
