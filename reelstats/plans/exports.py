"""Tab-separated exports of derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.plans.cohort import cohort_movie_means_query
from reelstats.session import fresh_dir
from reelstats.sources.tsv import read_tsv, write_tsv

MEANS_TSV = T.StructType([T.StructField("movie_id", T.LongType()),
                          T.StructField("avg_rating", T.DoubleType())])


def export_cohort_means_tsv(spark: SparkSession, folder: str, out_path: str | None = None,
                            gender: str = "F") -> DataFrame:
    """Write per-movie cohort means as ``movie_id<TAB>mean`` lines, read them back.

    The mean is written as the shortest text that reads back as the same
    double. Fails if the folder already exists.
    """
    path = out_path or fresh_dir(spark, "cohort-means-tsv")
    means = cohort_movie_means_query(spark, folder, gender).select("movie_id", "avg_rating")
    write_tsv(means, path)
    return read_tsv(spark, path, MEANS_TSV)


EXPORT_COHORT_MEANS_TSV_SQL = """
SELECT r.movie_id, avg(r.rating) AS avg_rating
FROM ratings r JOIN (
  SELECT user_id, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
             ORDER BY updated_at DESC, gender DESC NULLS LAST, age DESC NULLS LAST) AS rn FROM users)
  WHERE rn = 1) u ON r.user_id = u.user_id
WHERE u.gender = 'F' AND r.rating IS NOT NULL GROUP BY r.movie_id
"""
