"""Rating activity over calendar time (UTC days and months)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.timeparts import months_between_starts, utc_day, utc_month
from reelstats.operators.cohort import cohort_users, rated
from reelstats.operators.profiles import current_profiles
from reelstats.operators.ranking import top_k_per_group
from reelstats.operators.skew import join_written
from reelstats.plans.cohort import by_mean
from reelstats.plans.sqlparts import CURRENT_PROFILES_SQL
from reelstats.session import fresh_dir
from reelstats.sources.batches import last_batch, read_current, write_batch
from reelstats.sources.tables import RATINGS, read_movies, read_ratings, read_users


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return read_ratings(spark, folder).filter(F.col("ts").isNotNull())


def cohort_top_movies_by_month(spark: SparkSession, folder: str, gender: str = "F", k: int = 10) -> DataFrame:
    """For each month, the k movies the cohort rated highest that month, with titles.

    Titles are joined after the cut: a movie without one leaves a gap in the ranks.
    """
    cohort = cohort_users(current_profiles(read_users(spark, folder)), gender).select("user_id")
    rows = rated(_timed(spark, folder)).withColumn("month", utc_month(F.col("ts"))).select("user_id", "movie_id", "month", "rating")
    means = join_written(rows, cohort, "user_id").groupBy("month", "movie_id").agg(F.avg("rating").alias("avg_rating"))
    best = top_k_per_group(means, ["month"], k, [F.desc("avg_rating"), F.asc("movie_id")])
    return best.join(read_movies(spark, folder), "movie_id").select(
        "month", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating")


COHORT_TOP_MOVIES_BY_MONTH_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, b.movie_id, m.title, avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY avg_rating DESC, movie_id) AS rank FROM (
    SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, movie_id, avg(rating) AS avg_rating
    FROM ratings r JOIN ({CURRENT_PROFILES_SQL}) u ON r.user_id = u.user_id
    WHERE u.gender = 'F' AND ts IS NOT NULL AND rating IS NOT NULL GROUP BY ALL)) b
JOIN movies m ON b.movie_id = m.movie_id WHERE rank <= 10
"""


def monthly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: rows, distinct raters and mean rating."""
    return (_timed(spark, folder).withColumn("month", utc_month(F.col("ts"))).groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                 F.avg("rating").alias("avg_rating")))


MONTHLY_RATING_TREND_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1
"""


def movie_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie and month: rows and mean rating."""
    return (_timed(spark, folder).withColumn("month", utc_month(F.col("ts"))).groupBy("movie_id", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("avg_rating")))


MOVIE_MONTHLY_COUNTS_SQL = """
SELECT movie_id, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, count(*) AS n_rows, avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def daily_active_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct raters and rows."""
    return (_timed(spark, folder).withColumn("day", utc_day(F.col("ts"))).groupBy("day")
            .agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rows")))


DAILY_ACTIVE_RATERS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT user_id) AS n_users, count(*) AS n_rows
FROM ratings WHERE ts IS NOT NULL GROUP BY 1
"""


def monthly_top_movies(spark: SparkSession, folder: str, k: int = 3, min_votes: int = 10) -> DataFrame:
    """Per month, the k best movies by mean among those with at least ``min_votes`` ratings."""
    rows = _timed(spark, folder).filter(F.col("rating").isNotNull())
    means = (rows.withColumn("month", utc_month(F.col("ts"))).groupBy("month", "movie_id")
             .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
             .filter(F.col("n_ratings") >= min_votes))
    best = top_k_per_group(means, ["month"], k, by_mean())
    return best.select("month", F.col("rank").cast("int"), "movie_id", "avg_rating", "n_ratings")


MONTHLY_TOP_MOVIES_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, movie_id, avg_rating, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY avg_rating DESC, movie_id) AS rank
  FROM (SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, movie_id,
               avg(rating) AS avg_rating, count(*) AS n_ratings
        FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2
        HAVING count(*) >= 10))
WHERE rank <= 3
"""


def rater_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users by month of first rating, and how many rate again n months later."""
    active = _timed(spark, folder).select("user_id", utc_month(F.col("ts")).alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("first_month"))
    joined = active.join(first, "user_id")
    offsets = joined.select("first_month", months_between_starts(F.col("month"), F.col("first_month"))
                            .alias("month_offset"))
    return offsets.groupBy("first_month", "month_offset").agg(F.count(F.lit(1)).alias("n_users"))


RATER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month
                FROM ratings WHERE ts IS NOT NULL),
     first AS (SELECT user_id, min(month) AS first_month FROM active GROUP BY user_id)
SELECT f.first_month,
       CAST(date_diff('month', f.first_month, a.month) AS INTEGER) AS month_offset,
       count(*) AS n_users
FROM active a JOIN first f USING (user_id) GROUP BY 1, 2
"""


def _fingerprint(df: DataFrame) -> DataFrame:
    """Order-independent multiset fingerprint: row count and two sums of row hashes."""
    cols = [F.col(c) for c in df.columns]
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
                  F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"))


BY_MONTH = T.StructType(RATINGS.fields + [T.StructField("month", T.DateType())])


def write_ratings_by_month(spark: SparkSession, ratings: DataFrame, table_dir: str) -> None:
    """Write ratings as a Parquet table partitioned by UTC month (null ts: null partition).

    Each run writes a new committed version of the table, which replaces the
    previous one for readers, so a rerun never appends twice. Months are
    dealt out by a rebalancing shuffle, which splits a large one over tasks.
    """
    by_month = ratings.withColumn("month", utc_month(F.col("ts"))).hint("rebalance", "month")
    write_batch(by_month, table_dir, last_batch(spark, table_dir) + 1, ("month",))


def read_ratings_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir, BY_MONTH)


def export_ratings_by_month(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write ratings partitioned by month, verify the copy, report rows per partition.

    The verification compares multiset fingerprints of input and written
    table -- two single-pass aggregates, no shuffle of the rows -- and fails
    the job if they differ.
    """
    path = out_path or fresh_dir(spark, "ratings-by-month")
    ratings = read_ratings(spark, folder)
    write_ratings_by_month(spark, ratings, path)
    back = read_ratings_by_month(spark, path)
    want = _fingerprint(ratings).first()
    got = _fingerprint(back.select(*RATINGS.fieldNames())).first()
    if want != got:
        raise RuntimeError(f"written ratings differ from the input: {got} != {want}")
    return back.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"))


EXPORT_RATINGS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, count(*) AS n_rows FROM ratings GROUP BY 1
"""
