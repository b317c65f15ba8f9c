"""Report lines of the two core questions, in their established text formats.

* Top movies: ``mean<TAB>title``, the mean printed in single precision
  (``4.3333335``), lines in movie-id order, the id itself not printed.
* High raters: ``<id><gender><age><TAB>rat~<rating>`` with no separator
  between id, gender and age and the rating without a trailing ``.0``,
  lines in byte order.

Each line is one row of a ``line`` column, ready for ``write.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans.cohort import high_raters, top_rated_movies
from reelstats.plans.jobs import rating_text


def top_movies_lines(result: DataFrame) -> DataFrame:
    """Lines for a (movie_id, title, avg_rating) result, in movie-id order."""
    line = F.concat(F.col("avg_rating").cast("float").cast("string"), F.lit("\t"),
                    F.coalesce(F.col("title"), F.lit("")))
    # A top-k result: a few rows, so one sorted partition.
    return result.repartition(1).sortWithinPartitions("movie_id", "title").select(line.alias("line"))


def high_raters_lines(result: DataFrame) -> DataFrame:
    """Lines for a (user_id, gender, age, rating) result, in byte order."""
    line = F.concat(F.col("user_id").cast("string"), F.coalesce(F.col("gender"), F.lit("")),
                    F.coalesce(F.col("age"), F.lit("")), F.lit("\trat~"), rating_text(F.col("rating")))
    return result.select(line.alias("line")).orderBy("line")


def report_top_movies(spark: SparkSession, folder: str, gender: str = "F", k: int = 10) -> DataFrame:
    """The flagship result as report lines."""
    return top_movies_lines(top_rated_movies(spark, folder, gender, k))


def report_high_raters(spark: SparkSession, folder: str, movie_id=7, min_rating: float = 4.0) -> DataFrame:
    """The high-raters result for one movie as report lines."""
    return high_raters_lines(high_raters(spark, folder, movie_id, min_rating))


REPORT_TOP_MOVIES_SQL = """
SELECT CAST(CAST(b.avg_rating AS FLOAT) AS VARCHAR) || chr(9) || coalesce(m.title, '') AS line
FROM (SELECT r.movie_id, avg(r.rating) AS avg_rating
      FROM ratings r JOIN (
        SELECT user_id, gender FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id
                   ORDER BY updated_at DESC, gender DESC NULLS LAST, age DESC NULLS LAST) AS rn FROM users)
        WHERE rn = 1) u ON r.user_id = u.user_id
      WHERE u.gender = 'F' AND r.rating IS NOT NULL
      GROUP BY r.movie_id ORDER BY avg_rating DESC, r.movie_id LIMIT 10) b
JOIN movies m ON b.movie_id = m.movie_id
"""

REPORT_HIGH_RATERS_SQL = """
SELECT CAST(r.user_id AS VARCHAR) || coalesce(u.gender, '') || coalesce(u.age, '') || chr(9) || 'rat~' ||
       regexp_replace(CAST(r.rating AS VARCHAR), '\\.0$', '') AS line
FROM ratings r JOIN (
  SELECT user_id, gender, age FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
             ORDER BY updated_at DESC, gender DESC NULLS LAST, age DESC NULLS LAST) AS rn FROM users)
  WHERE rn = 1) u ON r.user_id = u.user_id
WHERE r.movie_id = 7 AND r.rating >= 4
"""
