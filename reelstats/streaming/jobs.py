"""Incremental jobs over the rating feeds.

Each job comes in two forms:

* ``run_<job>(spark, source, table, checkpoint_dir, ...)`` consumes whatever
  feed files are new since the last run and brings ``table`` up to date;
  it goes on from ``checkpoint_dir``, so no event is lost or counted twice;
* ``read_<job>(spark, table)`` returns the current result.

Late events count where they belong, whenever they arrive. The query functions
named like the jobs run one over a folder's feed table and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.timeparts import seconds_between, utc_day, utc_hour_start
from reelstats.operators.cohort import cohort_users
from reelstats.operators.profiles import current_profiles
from reelstats.operators.ranking import top_k, top_k_per_group
from reelstats.operators.skew import join_written
from reelstats.plans.sqlparts import CURRENT_PROFILES_SQL, FEED_EVENTS_SQL
from reelstats.session import fresh_dir
from reelstats.sources.batches import BATCH, read_batches, read_current, write_batch
from reelstats.sources.tables import read_users
from reelstats.streaming.feed import event_deliveries, keep_current, new_events, open_feed, run_batches

LATE_AFTER_SECONDS = 3600
#: Sittings end where nobody rates for longer than this.
SITTING_PAUSE = "INTERVAL 30 MINUTES"
WEEK = 7


LONG, DOUBLE, TEXT, TIME, DATE = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.DateType()


def _schema(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


EVENTS = _schema(event_id=LONG, user_id=LONG, movie_id=LONG, rating=DOUBLE, event_ts=TIME, arrival_ts=TIME,
                 n_deliveries=LONG)


def feed_source(folder: str, name: str = "rating_feed") -> str:
    """The feed files of a table folder (a glob, as file streams read folders or globs)."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


# ------------------------------------------------------------ distinct events

def run_feed_events(spark: SparkSession, source: str, table: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Append each event with its earliest copy and delivery count; a redelivery appends its new count."""
    stream = event_deliveries(open_feed(spark, source, max_files_per_trigger)).drop("is_new")
    run_batches(stream, checkpoint_dir, lambda rows, batch_id: write_batch(rows, table, batch_id), "update")


def read_feed_events(spark: SparkSession, table: str) -> DataFrame:
    last = F.max_by(F.struct(*[c for c in EVENTS.names if c != "event_id"]), BATCH)
    return read_batches(spark, table, EVENTS).groupBy("event_id").agg(last.alias("e")).select("event_id", "e.*")


def feed_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as a table of distinct events, with earliest arrival and delivery count."""
    table, cp = _work(spark, "feed-events")
    run_feed_events(spark, feed_source(folder), table, cp)
    return read_feed_events(spark, table)


def _lag_seconds():
    return seconds_between(F.col("arrival_ts"), F.col("event_ts"))


LATE = _schema(event_id=LONG, user_id=LONG, movie_id=LONG, rating=DOUBLE, event_ts=TIME, arrival_ts=TIME, lag_seconds=LONG)


def run_feed_late_events(spark: SparkSession, source: str, table: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Append each distinct event that arrived more than an hour after it happened to a table of its own."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        late = new_events(batch).filter(_lag_seconds() > LATE_AFTER_SECONDS)
        write_batch(late.withColumn("lag_seconds", F.floor(_lag_seconds()).cast("long")), table, batch_id)

    run_batches(event_deliveries(open_feed(spark, source, max_files_per_trigger)), checkpoint_dir, handle, "update")


def read_late_events(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, LATE).drop(BATCH)


def feed_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of events whose earliest arrival is more than an hour late."""
    table, cp = _work(spark, "feed-late")
    run_feed_late_events(spark, feed_source(folder), table, cp)
    return read_late_events(spark, table)


def feed_arrival_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of earliest arrival: events, mean and max lag, and late events."""
    events = feed_dedupe_events(spark, folder).withColumn("_lag", _lag_seconds())
    return events.groupBy(utc_day(F.col("arrival_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("_lag").alias("avg_lag_seconds"),
        F.max("_lag").alias("max_lag_seconds"),
        F.count(F.when(F.col("_lag") > LATE_AFTER_SECONDS, F.lit(1))).alias("n_late"))


# ------------------------------------------------------------ running totals

def _add_up(rows_of, keys: list[str], latest: tuple = ()):
    """A merge of the state with ``rows_of(new events)``: rows with equal keys become one.

    Other columns are added up; those in ``latest`` keep their greatest value.
    """
    def merge(state: DataFrame, fresh: DataFrame) -> DataFrame:
        rows = state.unionByName(rows_of(fresh))
        return rows.groupBy(*keys).agg(*[(F.max if c in latest else F.sum)(c).alias(c)
                                         for c in rows.columns if c not in keys])
    return merge


def _one():
    return F.lit(1).cast("long")


MOVIE_SUMS = _schema(movie_id=LONG, n=LONG, s=DOUBLE)


def run_feed_movie_means(spark: SparkSession, source: str, table: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Keep the number and sum of each movie's ratings."""
    rated_events = lambda fresh: fresh.filter("rating IS NOT NULL").select("movie_id", _one().alias("n"),
                                                                           F.col("rating").alias("s"))
    keep_current(spark, source, table, checkpoint_dir, MOVIE_SUMS, _add_up(rated_events, ["movie_id"]),
                 max_files_per_trigger)


def read_feed_movie_means(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, MOVIE_SUMS).select("movie_id", F.col("n").alias("n_ratings"),
                                                         (F.col("s") / F.col("n")).alias("avg_rating"))


def feed_movie_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: count and mean of the distinct rated events so far."""
    table, cp = _work(spark, "feed-movie-means")
    run_feed_movie_means(spark, feed_source(folder), table, cp)
    return read_feed_movie_means(spark, table)


DAY_USERS = _schema(day=DATE, user_id=LONG, n=LONG, n_rated=LONG, s=DOUBLE)


def run_feed_daily_counts(spark: SparkSession, source: str, table: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Keep what each user rated on each day."""
    days = lambda fresh: fresh.select(
        utc_day(F.col("event_ts")).alias("day"), "user_id", _one().alias("n"),
        F.col("rating").isNotNull().cast("long").alias("n_rated"), F.col("rating").alias("s"))
    keep_current(spark, source, table, checkpoint_dir, DAY_USERS, _add_up(days, ["day", "user_id"]), max_files_per_trigger)


def read_feed_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, DAY_USERS).groupBy("day").agg(
        F.sum("n").alias("n_events"), F.count("*").alias("n_users"),
        F.when(F.sum("n_rated") > 0, F.sum("s") / F.sum("n_rated")).alias("avg_rating"))


def feed_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of rating: distinct events, raters and mean rating."""
    table, cp = _work(spark, "feed-daily")
    run_feed_daily_counts(spark, feed_source(folder), table, cp)
    return read_feed_daily_counts(spark, table)


HOURS = _schema(window_start=TIME, movie_id=LONG, n_events=LONG)


def run_feed_hourly_movie_counts(spark: SparkSession, source: str, table: str, checkpoint_dir: str,
                                 max_files_per_trigger: int | None = None) -> None:
    hours = lambda fresh: fresh.select(utc_hour_start(F.col("event_ts")).alias("window_start"), "movie_id",
                                       _one().alias("n_events"))
    keep_current(spark, source, table, checkpoint_dir, HOURS, _add_up(hours, ["window_start", "movie_id"]),
                 max_files_per_trigger)


def read_feed_hourly_movie_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, HOURS)


def feed_hourly_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of rating and movie: distinct events, late ones included."""
    table, cp = _work(spark, "feed-hourly")
    run_feed_hourly_movie_counts(spark, feed_source(folder), table, cp)
    return read_feed_hourly_movie_counts(spark, table)


USER_MOVIES = _schema(user_id=LONG, movie_id=LONG, n=LONG, last_event_ts=TIME)


def run_feed_user_activity(spark: SparkSession, source: str, table: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Keep how often and when last each user rated each movie."""
    rows = lambda fresh: fresh.select("user_id", "movie_id", _one().alias("n"), F.col("event_ts").alias("last_event_ts"))
    keep_current(spark, source, table, checkpoint_dir, USER_MOVIES,
                 _add_up(rows, ["user_id", "movie_id"], ("last_event_ts",)), max_files_per_trigger)


def read_feed_user_activity(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, USER_MOVIES).groupBy("user_id").agg(
        F.sum("n").alias("n_events"), F.count("*").alias("n_movies"), F.max("last_event_ts").alias("last_event_ts"))


def feed_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: distinct events, distinct movies and latest rating time in the feed."""
    table, cp = _work(spark, "feed-users")
    run_feed_user_activity(spark, feed_source(folder), table, cp)
    return read_feed_user_activity(spark, table)


CURRENT_RATING = _schema(user_id=LONG, movie_id=LONG, rating=DOUBLE, event_ts=TIME, event_id=LONG)


def _newest_rating(state: DataFrame, fresh: DataFrame) -> DataFrame:
    rows = state.unionByName(fresh.filter("rating IS NOT NULL").select(*CURRENT_RATING.names))
    best = rows.groupBy("user_id", "movie_id").agg(F.max(F.struct("event_ts", "event_id", "rating")).alias("w"))
    return best.select("user_id", "movie_id", "w.rating", "w.event_ts", "w.event_id")


def run_feed_upsert_ratings(spark: SparkSession, source: str, table: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Merge each batch into the current ratings: the latest event_ts wins, ties by larger event_id."""
    keep_current(spark, source, table, checkpoint_dir, CURRENT_RATING, _newest_rating, max_files_per_trigger)


def read_feed_upsert_ratings(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, CURRENT_RATING)


def feed_upsert_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The current ratings table kept from the feed."""
    table, cp = _work(spark, "feed-upsert")
    run_feed_upsert_ratings(spark, feed_source(folder), table, cp)
    return read_feed_upsert_ratings(spark, table)


# ------------------------------------------------------------ sittings

SITTINGS = _schema(user_id=LONG, session_start=TIME, session_end=TIME, n_events=LONG)


def _join_sittings(state: DataFrame, fresh: DataFrame) -> DataFrame:
    """Known sittings and new events, with those at most half an hour apart joined.

    Events of one half hour are one sitting in any case, so they are put
    together first: a user then has few rows, however much they rate.
    """
    half_hour = F.floor(F.unix_seconds("event_ts") / 1800)
    events = fresh.groupBy("user_id", half_hour.alias("half_hour")).agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"), F.count("*").alias("n_events"))
    rows = state.unionByName(events.drop("half_hour"))
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > before + F.expr(SITTING_PAUSE), F.lit(True))
    numbered = rows.withColumn("_opens", opens.cast("long")).withColumn("_number", F.sum("_opens").over(
        by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events")).drop("_number")


def run_feed_session_activity(spark: SparkSession, source: str, table: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Keep each user's sittings: a late event may extend one, open one, or join two."""
    keep_current(spark, source, table, checkpoint_dir, SITTINGS, _join_sittings, max_files_per_trigger)


def read_feed_session_activity(spark: SparkSession, table: str) -> DataFrame:
    length = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000).cast("long")
    return read_current(spark, table, SITTINGS).select("user_id", "session_start", "session_end",
                                                       length.alias("length_seconds"), "n_events")


def feed_session_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: the sittings in which they rate films in the app."""
    table, cp = _work(spark, "feed-sittings")
    run_feed_session_activity(spark, feed_source(folder, "app_feed"), table, cp)
    return read_feed_session_activity(spark, table)


# ------------------------------------------------------------ trending movies

DAY_MOVIES = _schema(day=DATE, movie_id=LONG, n=LONG)
TRENDS = _schema(day=DATE, rank=T.IntegerType(), movie_id=LONG, n_week=LONG, n_previous=LONG, growth=LONG)


def _trends(counts: DataFrame, days: DataFrame, k: int) -> DataFrame:
    """For each of ``days``: the k movies whose week up to that day has most events above the week before."""
    later = counts.select("movie_id", "n", "day", F.explode(F.sequence(F.lit(0), F.lit(2 * WEEK - 1))).alias("ago"))
    in_week = F.when(F.col("ago") < WEEK, F.col("n")).otherwise(0)
    weeks = (later.select("movie_id", in_week.alias("w"), (F.col("n") - in_week).alias("p"),
                          F.date_add("day", F.col("ago")).alias("day"))
             .join(days, "day", "left_semi").groupBy("day", "movie_id")
             .agg(F.sum("w").alias("n_week"), F.sum("p").alias("n_previous")).filter("n_week > 0")
             .withColumn("growth", F.col("n_week") - F.col("n_previous")))
    best = top_k_per_group(weeks, ["day"], k, [F.desc("growth"), F.asc("movie_id")])
    return best.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRENDS])


def run_feed_trending_movies(spark: SparkSession, source: str, table: str, checkpoint_dir: str, k: int = 10,
                             max_files_per_trigger: int | None = None) -> None:
    """Keep each day's ranking. An event changes those of its own day and of the thirteen days after it."""
    counts, rankings = f"{table}/counts", f"{table}/rankings"
    day = utc_day(F.col("event_ts")).alias("day")

    def rank(state: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        touched = fresh.select(day).distinct().select(
            F.explode(F.sequence("day", F.date_add("day", 2 * WEEK - 1))).alias("day")).distinct()
        days = state.select("day").distinct().join(touched, "day", "left_semi")  # only days that have events
        old = read_current(spark, rankings, TRENDS, before=batch_id).join(touched, "day", "left_anti")
        write_batch(old.unionByName(_trends(state, days, k)), rankings, batch_id)

    rows = lambda fresh: fresh.select(day, "movie_id", _one().alias("n"))
    keep_current(spark, source, counts, checkpoint_dir, DAY_MOVIES, _add_up(rows, ["day", "movie_id"]),
                 max_files_per_trigger, rank)


def read_feed_trending_movies(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, f"{table}/rankings", TRENDS)


def feed_trending_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For each day: the ten movies whose activity grew most from one week to the next."""
    table, cp = _work(spark, "feed-trending")
    run_feed_trending_movies(spark, feed_source(folder), table, cp)
    return read_feed_trending_movies(spark, table)


# ------------------------------------------------------------ alerts

ALERT = _schema(event_id=LONG, user_id=LONG, gender=TEXT, age=TEXT, rating=DOUBLE, event_ts=TIME)


def run_feed_high_rating_alerts(spark: SparkSession, source: str, users_folder: str, table: str,
                                checkpoint_dir: str, movie_id: int = 7, min_rating: float = 4.0,
                                max_files_per_trigger: int | None = None) -> None:
    """Append an alert per distinct event rating ``movie_id`` at least ``min_rating``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = new_events(batch).filter((F.col("movie_id") == F.lit(movie_id).cast("long"))
                                        & (F.col("rating") >= F.lit(float(min_rating))))
        profiles = current_profiles(read_users(spark, users_folder)).select("user_id", "gender", "age")
        write_batch(join_written(hits, profiles, "user_id").select(*ALERT.names), table, batch_id)

    run_batches(event_deliveries(open_feed(spark, source, max_files_per_trigger)), checkpoint_dir, handle, "update")


def read_feed_high_rating_alerts(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, ALERT).drop(BATCH)


def feed_high_rating_alerts(spark: SparkSession, folder: str, movie_id: int = 7) -> DataFrame:
    """Every distinct rating of 4 or more for one movie, with the rater's current profile."""
    table, cp = _work(spark, "feed-alerts")
    run_feed_high_rating_alerts(spark, feed_source(folder), folder, table, cp, movie_id)
    return read_feed_high_rating_alerts(spark, table)


# ------------------------------------------------------------ cohort ranking

USER_SUMS = _schema(user_id=LONG, movie_id=LONG, n=LONG, s=DOUBLE)
RANKING = _schema(movie_id=LONG, avg_rating=DOUBLE, rank=T.IntegerType())


def run_feed_cohort_top_movies(spark: SparkSession, source: str, users_folder: str, table: str,
                               checkpoint_dir: str, gender: str = "F", k: int = 10,
                               max_files_per_trigger: int | None = None) -> None:
    """Keep the cohort's top-k ranking current as events arrive.

    Totals are kept for each user and movie, and the cohort is applied when
    ranking: a user whose profile changes takes all their ratings along.
    """
    rows = lambda fresh: fresh.filter("rating IS NOT NULL").select("user_id", "movie_id", _one().alias("n"),
                                                                   F.col("rating").alias("s"))

    def rank(state: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        cohort = cohort_users(current_profiles(read_users(spark, users_folder)), gender).select("user_id")
        means = join_written(state, cohort, "user_id").groupBy("movie_id").agg(
            (F.sum("s") / F.sum("n")).alias("avg_rating"))
        best = top_k(means, k, [F.col("avg_rating").desc(), F.col("movie_id").asc()])
        write_batch(best.select("movie_id", "avg_rating", F.col("rank").cast("int")), f"{table}/ranking", batch_id)

    keep_current(spark, source, f"{table}/totals", checkpoint_dir, USER_SUMS, _add_up(rows, ["user_id", "movie_id"]),
                 max_files_per_trigger, rank)


def read_feed_cohort_top_movies(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, f"{table}/ranking", RANKING)


def feed_cohort_top_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The female top-k movies over the distinct events of the feed, kept current."""
    table, cp = _work(spark, "feed-cohort-top")
    run_feed_cohort_top_movies(spark, feed_source(folder), folder, table, cp, k=k)
    return read_feed_cohort_top_movies(spark, table)


# ------------------------------------------------------------ watermarked windows

def run_feed_windowed_counts(spark: SparkSession, source: str, table: str, checkpoint_dir: str,
                             watermark: str = "1 day", window: str = "1 hour",
                             max_files_per_trigger: int | None = None) -> None:
    """Hourly counts per movie, each emitted once when the watermark closes its hour.

    Events older than the watermark (latest event time seen minus
    ``watermark``) are dropped, and so is their dedupe state, which keeps
    state bounded by the watermark span instead of the feed's history.
    """
    feed = open_feed(spark, source, max_files_per_trigger).withWatermark("event_ts", watermark)
    counts = (feed.dropDuplicatesWithinWatermark(["event_id"])
              .groupBy(F.window("event_ts", window).alias("_w"), "movie_id")
              .agg(F.count(F.lit(1)).alias("n_events"))
              .select(F.col("_w.start").alias("window_start"), "movie_id", "n_events"))
    run_batches(counts, checkpoint_dir, lambda rows, batch_id: write_batch(rows, table, batch_id))


def read_feed_windowed_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, HOURS).drop(BATCH)


def feed_windowed_counts_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Closed hourly windows of distinct events per movie under a one-day watermark."""
    table, cp = _work(spark, "feed-windowed")
    run_feed_windowed_counts(spark, feed_source(folder), table, cp)
    return read_feed_windowed_counts(spark, table)


# ------------------------------------------------------------ reference statements

FEED_DEDUPE_EVENTS_SQL = FEED_EVENTS_SQL

FEED_LATE_EVENTS_SQL = f"""
SELECT event_id, user_id, movie_id, rating, event_ts, arrival_ts,
       CAST(floor(epoch_us(arrival_ts) / 1e6 - epoch_us(event_ts) / 1e6) AS BIGINT) AS lag_seconds
FROM ({FEED_EVENTS_SQL}) WHERE epoch_us(arrival_ts) - epoch_us(event_ts) > CAST(3600000000 AS BIGINT)
"""

FEED_ARRIVAL_LAG_STATS_SQL = f"""
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, count(*) AS n_events,
       avg((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6) AS avg_lag_seconds,
       max((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6) AS max_lag_seconds,
       count(CASE WHEN epoch_us(arrival_ts) - epoch_us(event_ts) > CAST(3600000000 AS BIGINT) THEN 1 END) AS n_late
FROM ({FEED_EVENTS_SQL}) GROUP BY 1
"""

FEED_MOVIE_MEANS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ({FEED_EVENTS_SQL}) WHERE rating IS NOT NULL GROUP BY movie_id
"""

FEED_DAILY_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating
FROM ({FEED_EVENTS_SQL}) GROUP BY 1
"""

FEED_HOURLY_MOVIE_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_ts) AS window_start, movie_id, count(*) AS n_events
FROM ({FEED_EVENTS_SQL}) GROUP BY 1, 2
"""

FEED_USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS n_events, count(DISTINCT movie_id) AS n_movies, max(event_ts) AS last_event_ts
FROM ({FEED_EVENTS_SQL}) GROUP BY user_id
"""

FEED_UPSERT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, event_ts, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_ts DESC, event_id DESC) AS rn
  FROM ({FEED_EVENTS_SQL}) WHERE rating IS NOT NULL)
WHERE rn = 1
"""

FEED_HIGH_RATING_ALERTS_SQL = f"""
SELECT e.event_id, e.user_id, u.gender, u.age, e.rating, e.event_ts
FROM ({FEED_EVENTS_SQL}) e JOIN ({CURRENT_PROFILES_SQL}) u ON e.user_id = u.user_id
WHERE e.movie_id = 7 AND e.rating >= 4
"""

FEED_COHORT_TOP_MOVIES_SQL = f"""
SELECT movie_id, avg_rating, CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank
FROM (SELECT e.movie_id, avg(e.rating) AS avg_rating
      FROM ({FEED_EVENTS_SQL}) e JOIN ({CURRENT_PROFILES_SQL}) u ON e.user_id = u.user_id
      WHERE u.gender = 'F' AND e.rating IS NOT NULL GROUP BY e.movie_id)
ORDER BY avg_rating DESC, movie_id LIMIT 10
"""

_APP_EVENTS_SQL = FEED_EVENTS_SQL.replace("rating_feed", "app_feed")

FEED_SESSION_ACTIVITY_SQL = f"""
WITH e AS (SELECT user_id, event_ts, event_id, CASE WHEN event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTES
             OR lag(event_ts) OVER w IS NULL THEN 1 ELSE 0 END AS opens
           FROM ({_APP_EVENTS_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)),
     s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS number FROM e)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       CAST(floor((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6) AS BIGINT) AS length_seconds,
       count(*) AS n_events
FROM s GROUP BY user_id, number
"""

FEED_TRENDING_MOVIES_SQL = f"""
WITH c AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, movie_id, count(*) AS n
           FROM ({FEED_EVENTS_SQL}) GROUP BY ALL),
     w AS (SELECT d.day, movie_id, CAST(sum(CASE WHEN c.day > d.day - 7 THEN n ELSE 0 END) AS BIGINT) AS n_week,
                  CAST(sum(CASE WHEN c.day > d.day - 7 THEN 0 ELSE n END) AS BIGINT) AS n_previous
           FROM (SELECT DISTINCT day FROM c) d JOIN c ON c.day BETWEEN d.day - 13 AND d.day GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, movie_id, n_week, n_previous, n_week - n_previous AS growth FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_week - n_previous DESC, movie_id) AS rank
  FROM w WHERE n_week > 0)
WHERE rank <= 10
"""
