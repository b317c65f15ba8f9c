"""Results stay exact when one user and one movie each hold a third of all ratings.

Broadcast joins are switched off and the skew thresholds set tiny, so
sort-merge joins run and adaptive execution splits the hot partitions. The
rows are made up for the test.
"""

import datetime as dt
import random

import pytest

from reelstats.operators.skew import split_heavy
from reelstats.plans import cohort, films, quality, stats, trends
from tests.helpers import write_tables
from tests.oracle import assert_same, duck

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    rnd = random.Random(17)
    t0 = dt.datetime(2020, 1, 1)
    users = [(u, rnd.choice(["F", "M", "f", None]), rnd.choice(["18", "25", None]),
              t0 + dt.timedelta(days=rnd.randint(0, 400))) for u in range(1, 300) for _ in range(rnd.randint(1, 2))]
    ratings = []
    for i in range(9000):
        kind = i % 3
        user = 1 if kind == 0 else rnd.randint(1, 320)
        movie = 7 if kind == 1 else rnd.randint(1, 120)
        rating = rnd.choice([1.0, 2.0, 3.0, 3.5, 4.0, 5.0, None])
        ts = None if rnd.random() < 0.01 else t0 + dt.timedelta(minutes=rnd.randint(0, 600000))
        ratings.append((user, movie, rating, ts))
    movies = [(m, f"Movie {m}") for m in range(1, 110)]
    return write_tables(spark, str(tmp_path_factory.mktemp("skewed")), users=users, ratings=ratings, movies=movies)


@pytest.fixture
def skew_settings(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("query,sql", [
    (cohort.top_rated_movies, cohort.TOP_RATED_MOVIES_SQL),
    (cohort.ratings_with_users, cohort.RATINGS_WITH_USERS_SQL),
    (cohort.cohort_rating_summary, cohort.COHORT_RATING_SUMMARY_SQL),
    (stats.ratings_with_user_as_of, stats.RATINGS_WITH_USER_AS_OF_SQL),
    (stats.running_movie_mean, stats.RUNNING_MOVIE_MEAN_SQL),
    (stats.median_rating_by_movie, stats.MEDIAN_RATING_BY_MOVIE_SQL),
    (stats.user_rating_bias, stats.USER_RATING_BIAS_SQL),
    (trends.rater_retention, trends.RATER_RETENTION_SQL),
    (quality.repeat_ratings, quality.REPEAT_RATINGS_SQL),
    (films.next_rated_movies, films.NEXT_RATED_MOVIES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_exact_under_heavy_keys(spark, skewed, skew_settings, query, sql):
    assert_same(query(spark, skewed), duck(skewed), sql)


def test_a_heavy_user_is_split(spark, skewed, skew_settings):
    out = cohort.ratings_with_users(spark, skewed)
    out.collect()
    assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_ratings_once(spark, skewed):
    for query in (cohort.top_rated_movies, cohort.high_raters):
        plan = query(spark, skewed)._jdf.queryExecution().optimizedPlan().toString()
        assert sum("rating#" in line for line in plan.splitlines() if "Relation [" in line) == 1


def test_rows_of_heavy_keys_are_set_apart(spark):
    rows = [(1, i) for i in range(300)] + [(None, i) for i in range(300)] + [(2 + i % 200, i) for i in range(400)]
    few, many = split_heavy(spark.createDataFrame(rows, "k long, v long"), "k")
    assert sorted(map(tuple, many.collect())) == rows[:300]
    assert sorted(map(tuple, few.collect()), key=str) == sorted(rows[300:], key=str)
    assert [part.count() for part in split_heavy(spark.createDataFrame([], "k long, v long"), "k")] == [0, 0]


@pytest.fixture
def light(spark, tmp_path):
    """Ratings of 300 users with four rows each, so that no user is heavy."""
    t0 = dt.datetime(2020, 1, 1)
    ratings = [(u, m, float(1 + (u + i) % 5), t0 + dt.timedelta(hours=i)) for u in range(300) for i, m in enumerate((7, u % 9, 7, 20))]
    return write_tables(spark, str(tmp_path), ratings=ratings)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_repeats_are_found_after_one_shuffle(spark, tmp_path):
    t0, nan = dt.datetime(2020, 1, 1), float("nan")
    values = {1: [nan, nan, 1.0], 2: [0.0, -0.0], 3: [None, None], 4: [None, 2.0, 3.0, 2.0], 5: [5.0], 6: [nan, None]}
    ratings = [(1, m, r, t0 + dt.timedelta(hours=i) if m != 2 else None) for m, rs in values.items() for i, r in enumerate(rs)]
    out = quality.repeat_ratings(spark, write_tables(spark, str(tmp_path), ratings=ratings))
    assert final_plan(out).count("Exchange hashpartitioning") == 1
    assert {r.movie_id: (r.n_rows, r.n_values, r.last_rating) for r in out.collect()} == {
        1: (3, 2, 1.0), 2: (2, 1, 0.0), 3: (2, 0, None), 4: (4, 2, 2.0), 6: (2, 1, None)}


def test_movies_of_light_users_follow_each_other_after_one_shuffle(spark, light):
    out = films.next_rated_movies(spark, light)
    plan = final_plan(out)
    assert plan.count("Exchange hashpartitioning(user_id") == 1 and "hashpartitioning(_pid" not in plan
    assert_same(out, duck(light), films.NEXT_RATED_MOVIES_SQL)
