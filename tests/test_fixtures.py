"""Small hand-built cases for the flagship and the profile lookup.

The first case is the small worked example of the flagship question:
female users 2 and 3 rate movie 30 with 4 and 2, a mean of 3. All rows are
made up to pin down duplicates, orphans, ties, cut-offs and formatting.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstats.operators.cohort import cohort_ratings, rated
from reelstats.operators.profiles import current_profiles
from reelstats.plans import cohort
from reelstats.sources.delimited import parse_rating_lines
from tests.helpers import EPOCH, write_tables


def profile(uid, gender, age, days=0):
    return (uid, gender, age, EPOCH + dt.timedelta(days=days))


def rating(uid, mid, r, minutes=0):
    return (uid, mid, r, EPOCH + dt.timedelta(minutes=minutes))


@pytest.fixture
def worked(spark, tmp_path):
    return write_tables(
        spark, str(tmp_path),
        users=[profile(1, "M", "25"), profile(2, "F", "35"), profile(3, "F", "18")],
        ratings=[rating(1, 30, 4.0), rating(1, 40, 3.0), rating(2, 20, 3.0), rating(2, 30, 4.0),
                 rating(3, 30, 2.0)],
        movies=[(20, "Twenty"), (30, "Thirty"), (40, "Forty")])


def test_worked_example(spark, worked):
    got = [tuple(r) for r in cohort.top_rated_movies(spark, worked).collect()]
    assert got == [(20, "Twenty", 3.0), (30, "Thirty", 3.0)]


def test_worked_example_high_raters(spark, worked):
    got = sorted(tuple(r) for r in cohort.high_raters(spark, worked, movie_id=30).collect())
    assert got == [(1, "M", "25", 4.0), (2, "F", "35", 4.0)]
    assert cohort.high_raters(spark, worked, movie_id=20).count() == 0


@pytest.fixture
def dirty(spark, tmp_path):
    # User 3 has two versions, user 4 a lower-case gender, user 99 is unknown,
    # movie 77 has no title and movie 100 has two title rows.
    return write_tables(
        spark, str(tmp_path),
        users=[profile(1, "M", "25"), profile(2, "F", "35"), profile(3, "F", "18"), profile(10, "F", "45"),
               profile(4, "f", "50"), profile(3, "F", "19", days=5), profile(3, "F", "19", days=5)],
        ratings=[rating(1, 30, 4.0), rating(2, 30, 4.0), rating(3, 30, 5.0), rating(10, 30, 4.0),
                 rating(4, 30, 3.0), rating(2, 9, 5.0), rating(2, 100, 5.0), rating(10, 77, 5.0),
                 rating(2, 20, 5.0), rating(3, 20, 4.0), rating(1, 40, 3.0), rating(99, 40, 5.0),
                 rating(2, 20, 4.0), rating(3, 20, None)],
        movies=[(9, "Nine"), (20, "Twenty: Part II"), (30, '"Thirty" Days'), (40, "Forty"),
                (100, "Hundred"), (100, "Hundred (alt)")])


def test_current_profile_latest_wins(spark, dirty):
    users = spark.read.parquet(f"{dirty}/users.parquet")
    cur = {r.user_id: (r.gender, r.age) for r in current_profiles(users).collect()}
    assert cur[3] == ("F", "19") and cur[4] == ("f", "50") and len(cur) == 5


def test_cohort_join_counts_each_rating_once(spark, dirty):
    ratings = rated(spark.read.parquet(f"{dirty}/ratings.parquet"))
    cohort_df = current_profiles(spark.read.parquet(f"{dirty}/users.parquet")).filter(F.col("gender") == "F")
    assert cohort_ratings(ratings, cohort_df).count() == 9


def test_cut_inside_tie_before_titles(spark, dirty):
    # Means: 9 -> 5, 77 -> 5, 100 -> 5, 30 -> 13/3, 20 -> 13/3. The top two are
    # 9 and 77; 77 has no title, so one row remains.
    got = [tuple(r) for r in cohort.top_rated_movies(spark, dirty, k=2).collect()]
    assert got == [(9, "Nine", 5.0)]
    top3 = cohort.top_rated_movies(spark, dirty, k=3).collect()
    assert [r.movie_id for r in top3] == [9, 100, 100]


def test_top_k_is_prefix_of_top_k_plus_one(spark, dirty):
    for k in range(1, 6):
        a = [tuple(r) for r in cohort.cohort_top_k_query(spark, dirty, k=k).collect()]
        b = [tuple(r) for r in cohort.cohort_top_k_query(spark, dirty, k=k + 1).collect()]
        assert sorted(a, key=lambda r: r[2]) == sorted(b, key=lambda r: r[2])[:len(a)]


def test_unknown_and_lower_case_users(spark, dirty):
    got = sorted(tuple(r) for r in cohort.high_raters(spark, dirty, movie_id=40, min_rating=3).collect())
    assert got == [(1, "M", "25", 3.0)]
    # The threshold is inclusive, compares as a number, and never admits null.
    assert cohort.high_raters(spark, dirty, movie_id=20).count() == 3


def test_cutoff_ladder(spark, tmp_path):
    # One female user rates movie m (1..12) with 1 + m / 4.
    folder = write_tables(
        spark, str(tmp_path), users=[profile(1, "F", "25")],
        ratings=[rating(1, m, 1 + m / 4) for m in range(1, 13)],
        movies=[(m, f"M{m}") for m in range(1, 13)] + [(12, "M12 again")])
    ids = lambda k: [r.movie_id for r in cohort.top_rated_movies(spark, folder, k=k).collect()]
    assert ids(10) == [12, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3]
    assert ids(5) == [12, 12, 11, 10, 9, 8]
    assert sorted(set(ids(20))) == list(range(1, 13))


def test_true_mean_across_partitions(spark, tmp_path):
    # Three 5s in one file and a 1 in another: the mean is 4, not a mean of means.
    folder = str(tmp_path)
    write_tables(spark, folder, users=[profile(u, "F", "25") for u in range(1, 5)],
                 movies=[(1, "One")])
    schema = "user_id long, movie_id long, rating double, ts timestamp"
    spark.createDataFrame([rating(1, 1, 5.0), rating(2, 1, 5.0), rating(3, 1, 5.0)], schema) \
        .coalesce(1).write.parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame([rating(4, 1, 1.0)], schema).coalesce(1).write.mode("append") \
        .parquet(f"{folder}/ratings.parquet")
    assert cohort.top_rated_movies(spark, folder).collect()[0].avg_rating == 4.0


def test_numbers_beyond_a_double_and_far_times(spark):
    lines = ["1::2::" + "9" * 400 + "::5", "1::2::4::1600000000000", "1::2::4::" + "9" * 18, "1::2::4::-5"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = parse_rating_lines(df).selectExpr("line_id", "rating", "unix_seconds(ts) s", "reason").orderBy("line_id").collect()
    assert [r.rating for r in got] == [None, 4.0, 4.0, 4.0] and got[0].reason and not got[1].reason
    assert [r.s for r in got[1:]] == [1600000000000, None, -5]
