"""Questions about films that need more than one pass: merged catalogue ids, what is rated next, trusted scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.text import title_key
from reelstats.operators.cohort import rated
from reelstats.operators.groups import smallest_linked
from reelstats.operators.ranking import range_partitions, top_k_per_group
from reelstats.operators.skew import join_written, split_heavy, written
from reelstats.sources.tables import read_movies, read_ratings


def film_of_movie(movies: DataFrame) -> DataFrame:
    """(movie_id, film_id) for each catalogue id whose film has a smaller id.

    Ids are the same film if they share a title, apart from case and spacing,
    directly or through a chain of other ids.
    """
    titles = written(movies.select("movie_id", title_key(F.col("title")).alias("key")).filter("key != ''"), "titles")
    # Each title links its ids to the smallest one: as many links as titles, whatever they share.
    first = titles.groupBy("key").agg(F.min("movie_id").alias("first"))
    links = join_written(titles, first, "key").select(F.col("movie_id").alias("a"), F.col("first").alias("b"))
    return smallest_linked(links).select(F.col("id").alias("movie_id"), F.col("smallest").alias("film_id"))


def merged_film_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per film: all its ids in the catalogue and the ratings, with the number and mean of their ratings."""
    movies = read_movies(spark, folder)
    sums = read_ratings(spark, folder).groupBy("movie_id").agg(F.count("rating").alias("n"), F.sum("rating").alias("s"))
    ids = sums.unionByName(movies.select("movie_id", F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("s")))
    film = F.coalesce("film_id", "movie_id").alias("film_id")
    films = join_written(ids, film_of_movie(movies), "movie_id", "left").groupBy(film).agg(
        F.sort_array(F.collect_set("movie_id")).alias("movie_ids"), F.sum("n").alias("n_ratings"), F.sum("s").alias("s"))
    return films.select("film_id", "movie_ids", "n_ratings",
                        F.when(F.col("n_ratings") > 0, F.col("s") / F.col("n_ratings")).alias("avg_rating"))


MERGED_FILM_RATINGS_SQL = r"""
WITH RECURSIVE titles AS (
  SELECT DISTINCT movie_id, trim(regexp_replace(lower(nfc_normalize(title)),
    '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS k
  FROM movies WHERE title IS NOT NULL),
near AS (SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM titles a JOIN titles b ON a.k = b.k AND a.k <> ''),
reach AS (
  SELECT movie_id AS a, movie_id AS b FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM ratings)
  UNION SELECT r.a, n.b FROM reach r JOIN near n ON r.b = n.a),
film AS (SELECT a AS movie_id, min(b) AS film_id FROM reach GROUP BY a)
SELECT film_id, list_sort(list(DISTINCT f.movie_id)) AS movie_ids, count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM film f LEFT JOIN ratings r ON f.movie_id = r.movie_id GROUP BY film_id
"""


def successors(rows: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """(value, next_value) for each row of ``rows`` and the one after it with the same key, in ``order``.

    The sorted rows are cut into ranges, so a key with very many rows is
    several tasks; the first row of each range (one row a partition) tells the
    range before it how it goes on.
    """
    ranged = range_partitions(rows, [key, *order])
    after = F.lead(value).over(Window.partitionBy("_pid", key).orderBy(*order))
    inside = ranged.select("_pid", key, value, after.alias("_next"))
    first = ranged.groupBy("_pid").agg(F.min(F.struct(key, *order, F.col(value).alias("_value"))).alias("_first"))
    follows = first.select((F.lead("_first").over(Window.orderBy("_pid"))).alias("_follows"), "_pid")
    joined = inside.join(F.broadcast(follows), "_pid")
    goes_on = F.when(F.col(f"_follows.{key}") == F.col(key), F.col("_follows._value"))
    return (joined.select(value, F.coalesce("_next", goes_on).alias(f"next_{value}"))
            .filter(F.col(f"next_{value}").isNotNull()))


def _first_times(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id", "movie_id").agg(F.min("ts").alias("first_ts"))


def next_rated_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every movie, the k movies that most users rate right after it.

    Ratings are dealt out by user once; each user's movies are then summed up and
    put in order where they are. Only heavy users are cut into ranges.
    """
    timed = rated(read_ratings(spark, folder)).filter("ts IS NOT NULL")
    few, many = split_heavy(timed, "user_id")
    order = ["first_ts", "movie_id"]
    after = F.lead("movie_id").over(Window.partitionBy("user_id").orderBy(*order))
    # One task now holds its rows for two steps at a time, so it gets half as many.
    partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (_first_times(few.repartition(partitions, "user_id")).select("movie_id", after.alias("next_movie_id"))
             .filter("next_movie_id IS NOT NULL")
             .unionByName(successors(_first_times(many), "user_id", order, "movie_id")))
    counts = pairs.groupBy("movie_id", "next_movie_id").agg(F.count("*").alias("n_users"))
    best = top_k_per_group(counts, ["movie_id"], k, [F.desc("n_users"), F.asc("next_movie_id")])
    return best.select("movie_id", F.col("rank").cast("int").alias("rank"), "next_movie_id", "n_users")


NEXT_RATED_MOVIES_SQL = """
SELECT movie_id, CAST(rank AS INTEGER) AS rank, next_movie_id, n_users FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, next_movie_id) AS rank FROM (
    SELECT movie_id, next_movie_id, count(*) AS n_users FROM (
      SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY first_ts, movie_id) AS next_movie_id
      FROM (SELECT user_id, movie_id, min(ts) AS first_ts FROM ratings
            WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL))
    WHERE next_movie_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

TRUST_ROUNDS = 10
#: A user's weight starts from so many ratings that each stray by one star.
TRUST_PRIOR = 5.0


def trusted_movie_scores(spark: SparkSession, folder: str, rounds: int = TRUST_ROUNDS) -> DataFrame:
    """Per movie, the mean rating in which users who often stray from the scores weigh less, beside the plain mean.

    Scores and weights follow from each other in turn, from equal weights on.
    A user's ratings of a movie are summed up once, so a round reads one row
    for each such pair.
    """
    finite = read_ratings(spark, folder).filter("rating IS NOT NULL AND NOT isnan(rating) AND abs(rating) < double('inf')")
    pairs = written(finite.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating") * F.col("rating")).alias("q")), "pairs")
    plain = written(pairs.groupBy("movie_id").agg((F.sum("s") / F.sum("n")).alias("avg_rating"),
                                                  F.sum("n").alias("n_ratings")), "plain-means")
    scores = plain.select("movie_id", F.col("avg_rating").alias("score"))
    for _ in range(rounds - 1):
        strays = F.col("q") - 2 * F.col("score") * F.col("s") + F.col("n") * F.col("score") * F.col("score")
        weights = pairs.join(scores, "movie_id").groupBy("user_id").agg(
            ((F.sum("n") + TRUST_PRIOR) / (F.greatest(F.sum(strays), F.lit(0.0)) + TRUST_PRIOR)).alias("w"))
        weighted = join_written(pairs, weights, "user_id").groupBy("movie_id").agg(
            (F.sum(F.col("w") * F.col("s")) / F.sum(F.col("w") * F.col("n"))).alias("score"))
        scores = written(weighted, "scores")
    return scores.join(plain, "movie_id").select("movie_id", "score", "avg_rating", "n_ratings")
