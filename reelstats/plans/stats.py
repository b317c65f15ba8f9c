"""Per-movie and per-user rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.operators.cohort import rated
from reelstats.operators.profiles import user_history
from reelstats.operators.ranking import global_dense_rank, global_row_number
from reelstats.operators.running import running_totals
from reelstats.operators.skew import join_written, written
from reelstats.plans.cohort import by_mean, movie_means
from reelstats.sources.tables import read_ratings, read_users


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: rows, ratings, raters, mean, sample spread, range and first/last time."""
    return read_ratings(spark, folder).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating, stddev_samp(rating) AS stddev_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY movie_id
"""


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie and rating value: count and share of the movie's ratings."""
    counts = rated(read_ratings(spark, folder)).groupBy("movie_id", "rating").agg(
        F.count(F.lit(1)).alias("n_ratings"))
    # A movie has one histogram row per distinct value: small windows.
    share = F.col("n_ratings") / F.sum("n_ratings").over(Window.partitionBy("movie_id"))
    return counts.select("movie_id", "rating", "n_ratings", share.alias("share"))


RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS n_ratings,
       count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id, rating
"""


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user in ratings: rows, ratings, movies, mean and first/last time."""
    return read_ratings(spark, folder).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_rows, count(rating) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""


def median_rating_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of each movie's ratings.

    Computed from the per-movie histogram of values rather than by sorting
    each movie's ratings: the histogram is built with map-side combine, so a
    movie holding a third of all rows costs one row per distinct value.
    """
    hist = rated(read_ratings(spark, folder)).groupBy("movie_id", "rating").agg(
        F.count(F.lit(1)).alias("_n"))
    by_value = Window.partitionBy("movie_id").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select("movie_id", "rating", F.sum("_n").over(by_value).alias("_cum"),
                      F.sum("_n").over(Window.partitionBy("movie_id")).alias("n_ratings"))
    lo_pos = F.floor((F.col("n_ratings") + 1) / 2)
    hi_pos = F.floor(F.col("n_ratings") / 2) + 1
    picks = cum.groupBy("movie_id", "n_ratings").agg(
        F.min(F.when(F.col("_cum") >= lo_pos, F.col("rating"))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_pos, F.col("rating"))).alias("_hi"))
    return picks.select("movie_id", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"), "n_ratings")


MEDIAN_RATING_BY_MOVIE_SQL = """
SELECT movie_id, median(rating) AS median, count(*) AS n_ratings
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def movie_mean_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated movie with its mean, dense rank of the mean, and row rank."""
    means = movie_means(rated(read_ratings(spark, folder)))
    numbered = global_row_number(means, by_mean(), "row_rank")
    ranked = global_dense_rank(numbered, "avg_rating", descending=True, name="dense_rank")
    return ranked.select("movie_id", "avg_rating", "n_ratings", "dense_rank", "row_rank")


MOVIE_MEAN_RANK_SQL = """
SELECT movie_id, avg_rating, n_ratings,
       CAST(dense_rank() OVER (ORDER BY avg_rating DESC) AS INTEGER) AS dense_rank,
       CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS row_rank
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
"""


def user_rating_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: mean of (rating - the movie's mean rating), and the number of ratings."""
    ratings = rated(read_ratings(spark, folder)).select("user_id", "movie_id", "rating")
    means = movie_means(ratings).select("movie_id", F.col("avg_rating").alias("_movie_mean"))
    joined = join_written(ratings, means, "movie_id")
    dev = joined.select("user_id", (F.col("rating") - F.col("_movie_mean")).alias("_d"))
    return dev.groupBy("user_id").agg(F.avg("_d").alias("bias"), F.count(F.lit(1)).alias("n_ratings"))


USER_RATING_BIAS_SQL = """
SELECT r.user_id, avg(r.rating - m.mu) AS bias, count(*) AS n_ratings
FROM ratings r JOIN (SELECT movie_id, avg(rating) AS mu FROM ratings WHERE rating IS NOT NULL
                     GROUP BY movie_id) m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL GROUP BY r.user_id
"""


def running_movie_mean(spark: SparkSession, folder: str) -> DataFrame:
    """For every timed rating: count and mean of the movie's ratings up to that time."""
    rows = rated(read_ratings(spark, folder)).filter(F.col("ts").isNotNull())
    totals = running_totals(rows.withColumn("_one", F.lit(1)), "movie_id", "ts",
                            {"running_n": "_one", "_running_sum": "rating"})
    return totals.select("user_id", "movie_id", "ts", "rating", F.col("running_n").cast("bigint"),
                         (F.col("_running_sum") / F.col("running_n")).alias("running_avg"))


RUNNING_MOVIE_MEAN_SQL = """
SELECT user_id, movie_id, ts, rating,
       count(*) OVER w AS running_n, avg(rating) OVER w AS running_avg
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def ratings_with_user_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with the rater's profile version in force at the rating time.

    An as-of join: each version's validity interval comes from the history,
    and ratings join on user_id with the time inside the interval. A user
    has few versions, so the join emits at most a handful of candidates per
    rating; intervals of versions sharing one updated_at are empty except the
    last, so at most one matches.
    """
    history = user_history(read_users(spark, folder)).select("user_id", "gender", "age", "valid_from", "valid_to")
    ratings, versions = read_ratings(spark, folder).alias("r"), written(history, "user-history").alias("h")
    cond = ((F.col("r.user_id") == F.col("h.user_id")) & (F.col("r.ts") >= F.col("h.valid_from"))
            & (F.col("h.valid_to").isNull() | (F.col("r.ts") < F.col("h.valid_to"))))
    joined = ratings.join(versions, cond, "left")
    return joined.select("r.user_id", "r.movie_id", "r.rating", "r.ts", "h.gender", "h.age",
                         F.col("h.user_id").isNotNull().alias("matched"))


RATINGS_WITH_USER_AS_OF_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, h.gender, h.age, h.user_id IS NOT NULL AS matched
FROM ratings r LEFT JOIN (
  SELECT user_id, gender, age, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at, gender NULLS FIRST, age NULLS FIRST) AS valid_to
  FROM (SELECT DISTINCT user_id, gender, age, updated_at FROM users)) h
ON r.user_id = h.user_id AND r.ts >= h.valid_from AND (h.valid_to IS NULL OR r.ts < h.valid_to)
"""
