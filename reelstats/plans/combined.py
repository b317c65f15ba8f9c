"""Jobs over several sources at once: genres by audience from the text exports, and one table of current ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.fields import field, field_count, split_fields
from reelstats.operators.skew import join_written, written
from reelstats.session import fresh_dir
from reelstats.sources.delimited import parse_rating_lines, parse_user_lines, valid_rows
from reelstats.sources.tables import RATINGS, read_lines, read_ratings, read_table


def movie_genres(movie_lines: DataFrame) -> DataFrame:
    """(movie_id, genre): the distinct genres of each movie over all its lines, as written."""
    line = F.col("line")
    fields = movie_lines.select(split_fields(line).alias("f"), field_count(line).alias("n")).filter("n >= 3")
    return fields.select(field(F.col("f"), 1).alias("movie_id"),
                         F.explode(F.split(field(F.col("f"), 3), r"\|")).alias("genre")).filter("genre != ''").distinct()


def genre_audience(user_lines: DataFrame, rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Per genre, gender and age of the raters: ratings, users and mean; null stands for all.

    The last line of a user counts. A rating counts in every genre of its
    movie. Ratings are summed up for each user and genre first: a user has one
    gender and age, so every subtotal counts each user once by counting rows.
    """
    valid = valid_rows(parse_user_lines(user_lines), ["line_id", "user_id", "gender", "age"])
    users = (valid.groupBy("user_id").agg(F.max_by(F.struct("gender", "age"), "line_id").alias("u"))
             .select("user_id", "u.gender", "u.age"))
    ratings = valid_rows(parse_rating_lines(rating_lines), ["user_id", "movie_id", "rating"])
    per_movie = ratings.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    per_genre = (join_written(per_movie, movie_genres(movie_lines), "movie_id").groupBy("user_id", "genre")
                 .agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    rows = join_written(per_genre, users, "user_id").select("genre", "gender", "age", "n", "s")
    genre, gender, age = F.col("genre"), F.col("gender"), F.col("age")
    sets = [[genre, gender, age], [genre, gender], [genre, age], [genre]]
    return rows.groupingSets(sets, genre, gender, age).agg(
        F.sum("n").alias("n_ratings"), F.count("*").alias("n_users"), (F.sum("s") / F.sum("n")).alias("avg_rating"))


def genre_audience_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the report on genres and audiences to ``out_path``, which must not exist yet, and read it back."""
    report = genre_audience(*[read_lines(spark, folder, f"{kind}_lines") for kind in ("user", "rating", "movie")])
    path = out_path or fresh_dir(spark, "genre-audience")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


_FIELDS_SQL = r"""
  SELECT line_id, f, CASE WHEN len(list_filter(f, lambda x: x <> '')) = 0 THEN 0
         ELSE len(f) - list_position(list_reverse(list_transform(f, lambda x: x <> '')), true) + 1 END AS n
  FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '::') AS f FROM {table})
"""
_DECIMAL_SQL = r"regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"

GENRE_AUDIENCE_JOB_SQL = f"""
WITH u AS (SELECT f[1] AS user_id, arg_max(f[2], line_id) AS gender, arg_max(f[3], line_id) AS age
           FROM ({_FIELDS_SQL.format(table='user_lines')}) WHERE n >= 3 GROUP BY 1),
     r AS (SELECT f[1] AS user_id, f[2] AS movie_id, CAST(f[3] AS DOUBLE) AS rating
           FROM ({_FIELDS_SQL.format(table='rating_lines')}) WHERE n >= 3 AND {_DECIMAL_SQL}),
     g AS (SELECT DISTINCT movie_id, genre FROM (
             SELECT f[1] AS movie_id, unnest(string_split(f[3], '|')) AS genre
             FROM ({_FIELDS_SQL.format(table='movie_lines')}) WHERE n >= 3) WHERE genre <> '')
SELECT genre, gender, age, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users, avg(rating) AS avg_rating
FROM r JOIN u ON r.user_id = u.user_id JOIN g ON r.movie_id = g.movie_id
GROUP BY GROUPING SETS ((genre, gender, age), (genre, gender), (genre, age), (genre))
"""

REASON_ID = "user or movie id is not a plainly written whole number"


def _plain_id(name: str) -> F.Column:
    """The value of an id without sign, spaces or leading zeros; null if it is written otherwise or too large."""
    return F.when(F.col(name).rlike("^(0|[1-9][0-9]*)\\z"), F.col(name).try_cast("bigint"))


def current_ratings_of(sources: dict[str, DataFrame]) -> DataFrame:
    """(user_id, movie_id, rating, ts) tables by name -> the latest rating of each user and movie, with its source.

    A null time is the earliest. Ties: the highest rating, then the first
    source by name. Exact repeats change nothing.
    """
    place = {name: -i for i, name in enumerate(sorted(sources))}
    rows = reduce(DataFrame.unionByName, [
        df.filter("rating IS NOT NULL").select("user_id", "movie_id", "rating", "ts", F.lit(place[name]).alias("place"))
        for name, df in sources.items()])
    best = rows.groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "rating", "place")).alias("w"))
    names = F.create_map(*[F.lit(x) for name, i in place.items() for x in (i, name)])
    return best.select("user_id", "movie_id", "w.rating", "w.ts", names[F.col("w.place")].alias("source"))


def consolidate_ratings_job(spark: SparkSession, folder: str, out_path: str | None = None,
                            quarantine_path: str | None = None) -> DataFrame:
    """Write one current ratings table from the ratings, both feeds and the text export, and return it.

    Export lines that can't be used go to a quarantine table (line_id, line,
    reason), by default beside the ratings. It is written first, so a table of
    current ratings never stands without it.
    """
    out = out_path or fresh_dir(spark, "current-ratings")
    parsed = parse_rating_lines(read_lines(spark, folder, "rating_lines")).withColumns(
        {"user": _plain_id("user_id"), "movie": _plain_id("movie_id")})
    reason = F.coalesce("reason", F.when(F.col("user").isNull() | F.col("movie").isNull(), F.lit(REASON_ID)))
    lines = written(parsed.select("line_id", "user", "movie", "rating", "ts", reason.alias("reason"),
                                  F.when(reason.isNotNull(), F.col("line")).alias("line")), "parsed-lines")
    (lines.filter("reason IS NOT NULL").select("line_id", "line", "reason").write.mode("errorifexists")
     .parquet(quarantine_path or f"{out.rstrip('/')}-quarantine"))
    feeds = {name: read_table(spark, folder, name).select("user_id", "movie_id", "rating", F.col("event_ts").alias("ts"))
             for name in ("rating_feed", "app_feed")}
    export = lines.filter("reason IS NULL").select(F.col("user").alias("user_id"), F.col("movie").alias("movie_id"),
                                                   "rating", "ts")
    current = current_ratings_of({"ratings": read_ratings(spark, folder), "rating_lines": export, **feeds})
    current.write.mode("errorifexists").parquet(out)
    return spark.read.schema(f"{RATINGS.simpleString()[7:-1].replace(':', ' ')}, source string").parquet(out)


CONSOLIDATE_RATINGS_JOB_SQL = f"""
WITH lines AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS DOUBLE) AS rating,
         CASE WHEN n >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN to_timestamp(CAST(f[4] AS BIGINT)) END AS ts
  FROM ({_FIELDS_SQL.format(table='rating_lines')})
  WHERE n >= 3 AND {_DECIMAL_SQL} AND regexp_full_match(f[1], '0|[1-9][0-9]*') AND regexp_full_match(f[2], '0|[1-9][0-9]*')),
all_rows AS (
  SELECT user_id, movie_id, rating, CAST(ts AS TIMESTAMPTZ) AS ts, 'ratings' AS source FROM ratings
  UNION ALL SELECT user_id, movie_id, rating, CAST(event_ts AS TIMESTAMPTZ), 'rating_feed' FROM rating_feed
  UNION ALL SELECT user_id, movie_id, rating, CAST(event_ts AS TIMESTAMPTZ), 'app_feed' FROM app_feed
  UNION ALL SELECT user_id, movie_id, rating, ts, 'rating_lines' FROM lines)
SELECT user_id, movie_id, rating, ts, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC, source) AS rn
  FROM all_rows WHERE rating IS NOT NULL) WHERE rn = 1
"""
