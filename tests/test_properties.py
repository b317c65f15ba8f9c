"""Results do not depend on how the input is partitioned or ordered."""

import pytest
from pyspark.sql import functions as F

from reelstats.plans import cohort, stats, trends
from reelstats.sources.tables import SCHEMAS
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def reshuffled(spark, tmp_path_factory):
    """The odd tables rewritten in a random order over many files."""
    src, dst = data_dir("odd"), str(tmp_path_factory.mktemp("reshuffled"))
    for name in ("users", "movies", "ratings"):
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{src}/{name}.parquet")
        df.orderBy(F.rand(11)).repartition(13).write.parquet(f"{dst}/{name}.parquet")
    return src, dst


@pytest.mark.parametrize("query", [cohort.top_rated_movies, cohort.cohort_movie_means_query,
                                   cohort.top_rated_movies_by_cohort, stats.median_rating_by_movie,
                                   stats.movie_mean_rank, stats.running_movie_mean, trends.rater_retention])
def test_partitioning_does_not_change_results(spark, reshuffled, query):
    src, dst = reshuffled
    assert rows_of_spark(query(spark, src)) == rows_of_spark(query(spark, dst))


def test_higher_threshold_never_adds_rows(spark):
    folder = data_dir("odd")
    counts = [cohort.high_raters(spark, folder, min_rating=t).count() for t in (3.0, 3.5, 4.0, 4.5, 5.0)]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("query,sql", [(trends.daily_active_raters, trends.DAILY_ACTIVE_RATERS_SQL),
                                       (trends.monthly_top_movies, trends.MONTHLY_TOP_MOVIES_SQL),
                                       (trends.rater_retention, trends.RATER_RETENTION_SQL)])
def test_calendar_buckets_ignore_the_session_time_zone(spark, query, sql):
    from tests.oracle import assert_same, duck
    folder = data_dir("sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(query(spark, folder), duck(folder), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
