"""Approximate answers from mergeable sketches (bounded memory per group).

Distinct counts use Apache DataSketches HLL sketches: small groups are kept
as exact coupon lists, large ones switch to HLL registers (relative
standard error about 0.8% at the default size). Quantiles use
Greenwald-Khanna summaries. Both combine partial sketches map-side, so a
group holding a third of all rows ships one sketch per partition, never its
rows, and sketches can be stored and merged later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.timeparts import utc_day, utc_month
from reelstats.operators.cohort import rated
from reelstats.sources.tables import read_feed, read_ratings


def approx_distinct(col: str) -> F.Column:
    """Estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))

# log2 of the HLL register count: 2^14 registers, about 0.8% relative
# standard error, so a 5% bound sits at six standard errors.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 2000


def approx_distinct_raters_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: estimated number of distinct raters."""
    return read_ratings(spark, folder).groupBy("movie_id").agg(
        approx_distinct("user_id").alias("n_users_est"))


def approx_distinct_raters_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month: estimated number of distinct raters."""
    timed = read_ratings(spark, folder).filter(F.col("ts").isNotNull())
    return timed.groupBy(utc_month(F.col("ts")).alias("month")).agg(
        approx_distinct("user_id").alias("n_users_est"))


def approx_feed_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of rating: estimated distinct events and raters in the feed.

    Redelivered copies share their event_id, so they do not inflate the
    distinct-event estimate.
    """
    return read_feed(spark, folder).groupBy(utc_day(F.col("event_ts")).alias("day")).agg(
        approx_distinct("event_id").alias("n_events_est"),
        approx_distinct("user_id").alias("n_users_est"))


def approx_rating_quantiles_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: estimated quartiles of its ratings and the exact count."""
    qs = F.percentile_approx("rating", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per_movie = rated(read_ratings(spark, folder)).groupBy("movie_id").agg(
        qs.alias("_q"), F.count(F.lit(1)).alias("n_ratings"))
    return per_movie.select("movie_id", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                            F.col("_q")[2].alias("p75"), "n_ratings")


def approx_frequent_movies(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Movies drawing at least ``min_share`` of all ratings rows, with their counts.

    Per-movie counts are combined map-side; the grand total is a scalar
    subquery (one partial count per partition), so no task sees all movies.
    """
    ratings = read_ratings(spark, folder)
    total = ratings.select(F.count(F.lit(1))).scalar()
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows_est"))
    return counts.filter(F.col("n_rows_est") >= F.lit(min_share) * total)
