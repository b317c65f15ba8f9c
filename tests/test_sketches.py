"""Approximate answers stay within their stated error of the exact ones."""

import pytest
from pyspark.sql import functions as F

from reelstats.functions.timeparts import utc_day, utc_month
from reelstats.plans import sketches
from reelstats.sources.tables import read_feed, read_ratings
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_raters_by_movie(spark, folder):
    est = sketches.approx_distinct_raters_by_movie(spark, folder)
    exact = read_ratings(spark, folder).groupBy("movie_id").agg(F.count_distinct("user_id").alias("n"))
    rows = est.join(exact, "movie_id", "full").collect()
    assert all(r.n_users_est is not None and r.n is not None for r in rows)
    errs = [abs(r.n_users_est - r.n) / r.n for r in rows]
    assert max(errs) <= 0.25
    assert sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)


def test_distinct_raters_by_month(spark, folder):
    est = sketches.approx_distinct_raters_by_month(spark, folder)
    timed = read_ratings(spark, folder).filter(F.col("ts").isNotNull())
    exact = timed.groupBy(utc_month(F.col("ts")).alias("month")).agg(F.count_distinct("user_id").alias("n"))
    rows = est.join(exact, "month", "full").collect()
    assert rows and all(abs(r.n_users_est - r.n) <= 0.05 * r.n for r in rows)


def test_feed_distinct_events(spark, folder):
    est = sketches.approx_feed_distinct_events(spark, folder)
    exact = read_feed(spark, folder).groupBy(utc_day(F.col("event_ts")).alias("day")).agg(
        F.count_distinct("event_id").alias("e"), F.count_distinct("user_id").alias("u"))
    rows = est.join(exact, "day", "full").collect()
    assert rows and all(abs(r.n_events_est - r.e) <= 0.05 * r.e and abs(r.n_users_est - r.u) <= 0.05 * r.u
                        for r in rows)


def test_quartiles_within_rank_error(spark, folder):
    est = {r.movie_id: r for r in sketches.approx_rating_quantiles_by_movie(spark, folder).collect()}
    values = (read_ratings(spark, folder).filter(F.col("rating").isNotNull()).groupBy("movie_id")
              .agg(F.sort_array(F.collect_list("rating")).alias("v")).collect())
    assert len(values) == len(est)
    for row in values:
        v, n = row.v, len(row.v)
        e = est[row.movie_id]
        assert e.n_ratings == n
        for q, got in ((0.25, e.p25), (0.5, e.p50), (0.75, e.p75)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, (row.movie_id, got)
            slack = max(1.0, 0.01 * n)
            assert min(abs(r - q * n) for r in ranks) <= slack, (row.movie_id, q, got)


def test_frequent_movies(spark, folder):
    got = {r.movie_id: r.n_rows_est for r in sketches.approx_frequent_movies(spark, folder).collect()}
    counts = read_ratings(spark, folder).groupBy("movie_id").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        share = r["count"] / total
        if share >= 0.01:
            assert r.movie_id in got and abs(got[r.movie_id] - r["count"]) <= 0.001 * total
        if share < 0.009:
            assert r.movie_id not in got
