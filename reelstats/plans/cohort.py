"""Which movies a cohort of users rates highest, and who rates a movie highly.

The flagship question: the k movies with the highest mean rating among
female users, with titles. The pipeline is filter -> join -> mean -> top-k
-> title join, as one lazy plan:

* the cohort comes from the current profiles (one aggregation of users);
* ratings join the cohort on user_id; Spark broadcasts the cohort when its
  measured size is small, otherwise it sort-merge joins and splits skewed
  partitions;
* the mean is a partial + final aggregate, so a movie holding a large share
  of all ratings costs no more than any other;
* top-k keeps k rows per partition and merges them; only those k rows are
  joined to titles (a bounded broadcast), so a movie without a title drops
  and one with two titles appears twice -- titles never decide the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.cohort import (cohort_ratings, cohort_users, high_ratings, rated,
                                        with_profiles)
from reelstats.operators.profiles import current_profiles
from reelstats.operators.ranking import top_k, top_k_per_group
from reelstats.operators.skew import join_written
from reelstats.plans.sqlparts import CURRENT_PROFILES_SQL
from reelstats.sources.tables import read_movies, read_ratings, read_users


def by_mean():
    """Mean descending, then movie id ascending: a total order over movies."""
    return [F.col("avg_rating").desc(), F.col("movie_id").asc()]


def movie_means(ratings: DataFrame) -> DataFrame:
    """Per movie: true mean and count of the ratings given."""
    return ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"),
                                           F.count("rating").alias("n_ratings"))


def join_titles(best: DataFrame, movies: DataFrame) -> DataFrame:
    """Titles for a bounded set of ranked movies (one row per catalogue row)."""
    return F.broadcast(best).join(movies, "movie_id")


def in_rank_order(ranked: DataFrame) -> DataFrame:
    """A small ranked result in rank order: gathered into one partition and sorted there.

    The rows are a top-k (a few per kept movie), so one partition is a
    bounded gather and avoids the sampling pass of a global sort.
    """
    return ranked.repartition(1).sortWithinPartitions("rank", "title")


def _cohort(spark: SparkSession, folder: str, gender: str) -> DataFrame:
    return cohort_users(current_profiles(read_users(spark, folder)), gender)


# ---------------------------------------------------------------- queries

def cohort_users_query(spark: SparkSession, folder: str, gender: str = "F") -> DataFrame:
    """Users whose current profile has exactly the given gender: user_id, age."""
    return _cohort(spark, folder, gender).select("user_id", "age")


COHORT_USERS_SQL = f"""
SELECT user_id, age FROM ({CURRENT_PROFILES_SQL}) WHERE gender = 'F'
"""


def cohort_ratings_query(spark: SparkSession, folder: str, gender: str = "F") -> DataFrame:
    """Every non-null rating given by a cohort member (repeats kept)."""
    return cohort_ratings(rated(read_ratings(spark, folder)), _cohort(spark, folder, gender))


COHORT_RATINGS_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating FROM ratings r
JOIN ({CURRENT_PROFILES_SQL}) u ON r.user_id = u.user_id
WHERE u.gender = 'F' AND r.rating IS NOT NULL
"""


def cohort_movie_means_query(spark: SparkSession, folder: str, gender: str = "F") -> DataFrame:
    """Per movie, the mean and count of the cohort's ratings."""
    return movie_means(cohort_ratings_query(spark, folder, gender))


COHORT_MOVIE_MEANS_SQL = f"""
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM ({COHORT_RATINGS_SQL}) GROUP BY movie_id
"""


def cohort_top_k_query(spark: SparkSession, folder: str, gender: str = "F", k: int = 10) -> DataFrame:
    """The k best movies by cohort mean, ranked 1..k, before any title lookup."""
    means = cohort_movie_means_query(spark, folder, gender)
    return top_k(means, k, by_mean()).select("movie_id", "avg_rating", F.col("rank").cast("int"))


COHORT_TOP_K_SQL = f"""
SELECT movie_id, avg_rating, CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank
FROM ({COHORT_MOVIE_MEANS_SQL}) ORDER BY avg_rating DESC, movie_id LIMIT 10
"""


def top_rated_movies(spark: SparkSession, folder: str, gender: str = "F", k: int = 10) -> DataFrame:
    """The flagship: the k movies the cohort rates highest, with titles."""
    best = top_k(cohort_movie_means_query(spark, folder, gender), k, by_mean())
    titled = join_titles(best, read_movies(spark, folder))
    return in_rank_order(titled).select("movie_id", "title", "avg_rating")


TOP_RATED_MOVIES_SQL = f"""
SELECT b.movie_id, m.title, b.avg_rating
FROM ({COHORT_TOP_K_SQL}) b JOIN movies m ON b.movie_id = m.movie_id
"""


def top_rated_movies_min_votes(spark: SparkSession, folder: str, gender: str = "F",
                               k: int = 10, min_votes: int = 20) -> DataFrame:
    """As :func:`top_rated_movies`, among movies with at least ``min_votes`` cohort ratings."""
    means = cohort_movie_means_query(spark, folder, gender).filter(F.col("n_ratings") >= min_votes)
    titled = join_titles(top_k(means, k, by_mean()), read_movies(spark, folder))
    return in_rank_order(titled).select("movie_id", "title", "avg_rating", "n_ratings")


TOP_RATED_MOVIES_MIN_VOTES_SQL = f"""
SELECT b.movie_id, m.title, b.avg_rating, b.n_ratings
FROM (SELECT * FROM ({COHORT_MOVIE_MEANS_SQL}) WHERE n_ratings >= 20
      ORDER BY avg_rating DESC, movie_id LIMIT 10) b
JOIN movies m ON b.movie_id = m.movie_id
"""


def top_rated_movies_by_cohort(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every (gender, age) group of current profiles, its k best movies."""
    profiles = current_profiles(read_users(spark, folder)).select("user_id", "gender", "age")
    ratings = rated(read_ratings(spark, folder)).select("user_id", "movie_id", "rating")
    joined = join_written(ratings, profiles, "user_id")
    means = joined.groupBy("gender", "age", "movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings"))
    best = top_k_per_group(means, ["gender", "age"], k, by_mean())
    return best.select("gender", "age", F.col("rank").cast("int"), "movie_id", "avg_rating", "n_ratings")


TOP_RATED_MOVIES_BY_COHORT_SQL = f"""
SELECT gender, age, CAST(rank AS INTEGER) AS rank, movie_id, avg_rating, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY gender, age ORDER BY avg_rating DESC, movie_id) AS rank
  FROM (SELECT u.gender, u.age, r.movie_id, avg(r.rating) AS avg_rating, count(*) AS n_ratings
        FROM ratings r JOIN ({CURRENT_PROFILES_SQL}) u ON r.user_id = u.user_id
        WHERE r.rating IS NOT NULL GROUP BY u.gender, u.age, r.movie_id))
WHERE rank <= 5
"""


def high_raters(spark: SparkSession, folder: str, movie_id=7, min_rating: float = 4.0) -> DataFrame:
    """Every rating of one movie at or above the threshold, with the rater's profile.

    The movie and rating predicates reach the ratings scan; only the
    surviving rows meet the profile lookup. Raters unknown to ``users`` drop.
    """
    hits = high_ratings(read_ratings(spark, folder), movie_id, min_rating).select("user_id", "rating")
    joined = with_profiles(hits, current_profiles(read_users(spark, folder)), how="inner")
    return joined.select("user_id", "gender", "age", "rating")


HIGH_RATERS_SQL = f"""
SELECT r.user_id, u.gender, u.age, r.rating
FROM ratings r JOIN ({CURRENT_PROFILES_SQL}) u ON r.user_id = u.user_id
WHERE r.movie_id = 7 AND r.rating >= 4
"""


def ratings_with_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with the rater's current gender and age; unknown raters flagged."""
    joined = with_profiles(read_ratings(spark, folder), current_profiles(read_users(spark, folder)))
    return joined.select("user_id", "movie_id", "rating", "ts", "gender", "age", "user_known")


RATINGS_WITH_USERS_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.ts, u.gender, u.age, u.user_id IS NOT NULL AS user_known
FROM ratings r LEFT JOIN ({CURRENT_PROFILES_SQL}) u ON r.user_id = u.user_id
"""


def gender_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie rated by both: female and male means, counts, and their gap."""
    profiles = current_profiles(read_users(spark, folder)).filter(F.col("gender").isin("F", "M"))
    ratings = rated(read_ratings(spark, folder)).select("user_id", "movie_id", "rating")
    joined = join_written(ratings, profiles.select("user_id", "gender"), "user_id")
    is_f, is_m = F.col("gender") == "F", F.col("gender") == "M"
    per_movie = joined.groupBy("movie_id").agg(
        F.avg(F.when(is_f, F.col("rating"))).alias("f_avg"),
        F.avg(F.when(is_m, F.col("rating"))).alias("m_avg"),
        F.count(F.when(is_f, F.lit(1))).alias("f_n"),
        F.count(F.when(is_m, F.lit(1))).alias("m_n"))
    return (per_movie.filter((F.col("f_n") > 0) & (F.col("m_n") > 0))
            .select("movie_id", "f_avg", "m_avg", (F.col("f_avg") - F.col("m_avg")).alias("gap"),
                    "f_n", "m_n"))


GENDER_RATING_GAP_SQL = f"""
SELECT movie_id, f_avg, m_avg, f_avg - m_avg AS gap, f_n, m_n FROM (
  SELECT r.movie_id,
         avg(CASE WHEN u.gender = 'F' THEN r.rating END) AS f_avg,
         avg(CASE WHEN u.gender = 'M' THEN r.rating END) AS m_avg,
         count(CASE WHEN u.gender = 'F' THEN 1 END) AS f_n,
         count(CASE WHEN u.gender = 'M' THEN 1 END) AS m_n
  FROM ratings r JOIN ({CURRENT_PROFILES_SQL}) u ON r.user_id = u.user_id
  WHERE r.rating IS NOT NULL GROUP BY r.movie_id)
WHERE f_n > 0 AND m_n > 0
"""


def age_group_movie_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie and current age group of its raters: mean and count."""
    profiles = current_profiles(read_users(spark, folder)).select("user_id", "age")
    ratings = rated(read_ratings(spark, folder)).select("user_id", "movie_id", "rating")
    joined = join_written(ratings, profiles, "user_id")
    return joined.groupBy("movie_id", "age").agg(F.avg("rating").alias("avg_rating"),
                                                 F.count("rating").alias("n_ratings"))


AGE_GROUP_MOVIE_MEANS_SQL = f"""
SELECT r.movie_id, u.age, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN ({CURRENT_PROFILES_SQL}) u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL GROUP BY r.movie_id, u.age
"""


def cohort_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (gender, age) group of current profiles: users, raters, ratings and mean.

    Ratings are first reduced to one row per user (count, sum, any row), so
    the join with profiles is one-to-one whatever a heavy user's share is.
    """
    profiles = current_profiles(read_users(spark, folder))
    per_user = read_ratings(spark, folder).groupBy("user_id").agg(
        F.count("rating").alias("_n"), F.sum("rating").alias("_s"))
    joined = profiles.join(per_user, "user_id", "left")
    summary = joined.groupBy("gender", "age").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count("_n").alias("n_raters"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_ratings"),
        F.sum("_s").alias("_sum"))
    return summary.select("gender", "age", "n_users", "n_raters", "n_ratings",
                          F.when(F.col("n_ratings") > 0, F.col("_sum") / F.col("n_ratings"))
                          .alias("avg_rating"))


COHORT_RATING_SUMMARY_SQL = f"""
SELECT u.gender, u.age, count(*) AS n_users, count(r.user_id) AS n_raters,
       coalesce(sum(r.n), 0) AS n_ratings,
       CASE WHEN coalesce(sum(r.n), 0) > 0 THEN sum(r.s) / sum(r.n) END AS avg_rating
FROM ({CURRENT_PROFILES_SQL}) u
LEFT JOIN (SELECT user_id, count(rating) AS n, sum(rating) AS s FROM ratings GROUP BY user_id) r
  ON u.user_id = r.user_id
GROUP BY u.gender, u.age
"""


def high_rater_counts(spark: SparkSession, folder: str, min_rating: float = 4.0) -> DataFrame:
    """Per movie: ratings at or above the threshold and the distinct users giving them."""
    hits = read_ratings(spark, folder).filter(F.col("rating") >= F.lit(float(min_rating)))
    return hits.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_high"),
                                        F.count_distinct("user_id").alias("n_high_users"))


HIGH_RATER_COUNTS_SQL = """
SELECT movie_id, count(*) AS n_high, count(DISTINCT user_id) AS n_high_users
FROM ratings WHERE rating >= 4 GROUP BY movie_id
"""
