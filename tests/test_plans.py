"""Physical plans have the shape the queries are designed for."""

import contextlib
import io

import pytest

from reelstats.plans import cohort, quality, sketches, stats, trends
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture
def folder():
    return data_dir("sf0.01")


def test_flagship_prunes_and_takes_top_k(spark, folder):
    text = plan(cohort.top_rated_movies(spark, folder))
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in text
    assert "BroadcastExchange" in text


def test_high_raters_pushes_predicates_into_the_scan(spark, folder):
    text = plan(cohort.high_raters(spark, folder))
    assert "EqualTo(movie_id,7)" in text and "GreaterThanOrEqual(rating,4.0)" in text


@pytest.mark.parametrize("query", [cohort.top_rated_movies, cohort.high_raters, cohort.ratings_with_users,
                                   stats.movie_rating_stats, stats.running_movie_mean,
                                   trends.monthly_top_movies, quality.repeat_ratings])
def test_no_python_evaluation(spark, folder, query):
    text = plan(query(spark, folder))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("query", [quality.rating_value_distribution, sketches.approx_frequent_movies])
def test_shares_use_a_scalar_total_not_a_window(spark, folder, query):
    text = plan(query(spark, folder))
    assert "Window" not in text and "Subquery" in text


def simple_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("query", [stats.median_rating_by_movie, stats.running_movie_mean,
                                   cohort.top_rated_movies_by_cohort, trends.monthly_top_movies,
                                   cohort.ratings_with_users, stats.user_rating_bias])
def test_single_partition_only_for_scalar_totals(spark, folder, query):
    """Rows gather into one task only as one partial count per partition."""
    lines = simple_plan(query(spark, folder)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[]" in lines[i + 1], "\n".join(lines[i - 1:i + 3])


def test_running_totals_split_heavy_movies(spark, folder):
    text = plan(stats.running_movie_mean(spark, folder))
    assert "hashpartitioning(_pid" in text


def test_per_group_top_k_limits_before_shuffle(spark, folder):
    text = plan(trends.monthly_top_movies(spark, folder))
    assert "WindowGroupLimit" in text
