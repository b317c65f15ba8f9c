"""Feed jobs over several micro-batches, with stops and restarts in between.

The feed rows here are made up for the test: a few events, redelivered
copies (one arriving batches later, one in the same file), late events, a
null rating, re-ratings, and a tie in arrival time between two differing
copies of one event.
"""

import datetime as dt

import pytest

from reelstats.streaming import jobs as J
from reelstats.sources.tables import RATING_FEED
from tests.oracle import assert_same, duck

T0 = dt.datetime(2021, 3, 1, 10, 0, 0)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# (event_id, user_id, movie_id, rating, event_ts, arrival_ts)
FILES = [
    [(1, 10, 7, 4.0, ts(0), ts(1)), (2, 11, 7, 5.0, ts(2), ts(3)), (3, 12, 8, None, ts(3), ts(4)),
     (2, 11, 7, 5.0, ts(2), ts(5))],
    [(4, 10, 8, 3.0, ts(5), ts(90)), (1, 10, 7, 4.0, ts(0), ts(95)), (5, 13, 7, 4.5, ts(20), ts(96)),
     (6, 10, 7, 2.0, ts(30), ts(97)), (6, 99, 9, 1.0, ts(31), ts(97))],
    [(7, 11, 7, 3.0, ts(-2000), ts(100)), (8, 10, 7, 5.0, ts(99), ts(101)), (2, 11, 7, 5.0, ts(2), ts(102))],
]
USERS = [(10, "F", "25", dt.datetime(2020, 1, 1)), (11, "M", "35", dt.datetime(2020, 1, 1)),
         (12, "F", "18", dt.datetime(2020, 1, 1)), (13, "F", "50", dt.datetime(2020, 1, 1)),
         (13, "M", "50", dt.datetime(2019, 1, 1))]


@pytest.fixture
def feed_env(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    tables = tmp_path / "tables"
    spark.createDataFrame(USERS, "user_id long, gender string, age string, updated_at timestamp") \
        .coalesce(1).write.parquet(str(tables / "users.parquet"))
    spark.createDataFrame([r for f in FILES for r in f], RATING_FEED) \
        .coalesce(1).write.parquet(str(tables / "rating_feed.parquet"))

    def land(i):
        spark.createDataFrame(FILES[i], RATING_FEED).coalesce(1) \
            .write.parquet(str(feed_dir / f"part{i}"))
    return feed_dir, tables, land


RUNS = [
    ("feed_dedupe_events", J.run_feed_events, J.read_feed_events, J.FEED_DEDUPE_EVENTS_SQL),
    ("feed_late_events", J.run_feed_late_events, J.read_late_events, J.FEED_LATE_EVENTS_SQL),
    ("feed_movie_means", J.run_feed_movie_means, J.read_feed_movie_means, J.FEED_MOVIE_MEANS_SQL),
    ("feed_daily_counts", J.run_feed_daily_counts, J.read_feed_daily_counts, J.FEED_DAILY_COUNTS_SQL),
    ("feed_hourly_movie_counts", J.run_feed_hourly_movie_counts, J.read_feed_hourly_movie_counts,
     J.FEED_HOURLY_MOVIE_COUNTS_SQL),
    ("feed_user_activity", J.run_feed_user_activity, J.read_feed_user_activity, J.FEED_USER_ACTIVITY_SQL),
    ("feed_upsert_ratings", J.run_feed_upsert_ratings, J.read_feed_upsert_ratings, J.FEED_UPSERT_RATINGS_SQL),
]


@pytest.mark.parametrize("name,run,read,sql", RUNS, ids=[r[0] for r in RUNS])
def test_incremental_runs_with_restarts(spark, feed_env, tmp_path, name, run, read, sql):
    feed_dir, tables, land = feed_env
    table, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for i in range(len(FILES)):
        land(i)
        run(spark, f"{feed_dir}/*", table, cp, max_files_per_trigger=1)
    # A run with nothing new changes nothing.
    run(spark, f"{feed_dir}/*", table, cp, max_files_per_trigger=1)
    assert_same(read(spark, table), duck(str(tables)), sql)


def test_alerts_and_cohort_ranking_incremental(spark, feed_env, tmp_path):
    feed_dir, tables, land = feed_env
    con = duck(str(tables))
    for i in range(len(FILES)):
        land(i)
        J.run_feed_high_rating_alerts(spark, f"{feed_dir}/*", str(tables), str(tmp_path / "alerts"),
                                      str(tmp_path / "cp1"), max_files_per_trigger=1)
        J.run_feed_cohort_top_movies(spark, f"{feed_dir}/*", str(tables), str(tmp_path / "rank"),
                                     str(tmp_path / "cp2"), max_files_per_trigger=1)
    assert_same(J.read_feed_high_rating_alerts(spark, str(tmp_path / "alerts")), con,
                J.FEED_HIGH_RATING_ALERTS_SQL)
    assert_same(J.read_feed_cohort_top_movies(spark, str(tmp_path / "rank")), con,
                J.FEED_COHORT_TOP_MOVIES_SQL)


def test_replayed_batch_replaces_what_it_wrote(spark, tmp_path):
    """A batch that is written again after a stop counts once."""
    from reelstats.sources.batches import read_batches, read_current, write_batch
    table = str(tmp_path / "out")
    for n, batch in ((1, 0), (2, 1), (3, 1)):
        write_batch(spark.createDataFrame([(7, n, 4.0)], J.MOVIE_SUMS), table, batch)
    assert [r.n for r in read_current(spark, table, J.MOVIE_SUMS).collect()] == [3]
    assert [r.n for r in read_current(spark, table, J.MOVIE_SUMS, before=1).collect()] == [1]
    assert read_batches(spark, table, J.MOVIE_SUMS).count() == 2


def test_profile_change_moves_the_cohort_ranking(spark, feed_env, tmp_path):
    """Between two runs user 11 changes from M to F, and all their earlier ratings count from then on."""
    feed_dir, tables, land = feed_env
    users = tmp_path / "changed"
    args = (str(tmp_path / "rank"), str(tmp_path / "cp"))
    for i, rows in enumerate([USERS, [*USERS, (11, "F", "35", dt.datetime(2022, 1, 1))]]):
        spark.createDataFrame(rows, "user_id long, gender string, age string, updated_at timestamp") \
            .write.parquet(str(users / str(i) / "users.parquet"))
        land(2 * i)
        J.run_feed_cohort_top_movies(spark, f"{feed_dir}/*", str(users / str(i)), *args)
    means = {r.movie_id: r.avg_rating for r in J.read_feed_cohort_top_movies(spark, args[0]).collect()}
    assert means == {7: (4.0 + 5.0 + 3.0 + 5.0) / 4}  # events 1, 2, 7 and 8


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_sittings_in_any_order_of_arrival(spark, tmp_path, order):
    """Made-up events: one joins two sittings, one comes exactly half an hour later, one is sent twice."""
    parts = [[(1, 5, ts(0)), (2, 5, ts(50)), (3, 6, ts(0))], [(4, 5, ts(25)), (5, 5, ts(80)), (1, 5, ts(0))],
             [(6, 5, ts(111)), (7, 6, ts(-31)), (8, 5, ts(0))]]
    table, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for arrival, i in enumerate(order):
        rows = [(e, u, 7, None, t, ts(1000 + arrival)) for e, u, t in parts[i]]
        spark.createDataFrame(rows, RATING_FEED).coalesce(1).write.parquet(str(tmp_path / f"feed/{arrival}"))
        J.run_feed_session_activity(spark, f"{tmp_path}/feed/*", table, cp)
    got = sorted(tuple(r) for r in J.read_feed_session_activity(spark, table).collect())
    assert got == [(5, ts(0), ts(80), 4800, 5), (5, ts(111), ts(111), 0, 1), (6, ts(-31), ts(-31), 0, 1),
                   (6, ts(0), ts(0), 0, 1)]


def test_watermarked_windows_close_and_drop_late(spark, feed_env, tmp_path):
    feed_dir, tables, land = feed_env
    table, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for i in range(len(FILES)):
        land(i)
        J.run_feed_windowed_counts(spark, f"{feed_dir}/*", table, cp, watermark="10 minutes",
                                   max_files_per_trigger=1)
    got = {(r.window_start, r.movie_id): r.n_events for r in J.read_feed_windowed_counts(spark, table).collect()}
    # The 10:00 hour closed once events passed 11:10; events 1, 2 and 5 are in it
    # (event 6's two copies name different movies, and either may be kept).
    assert got[(T0, 7)] in (3, 4)
    # Event 7 happened far behind the watermark and was dropped.
    assert all(k[0] != T0 - dt.timedelta(minutes=2000) for k in got)
