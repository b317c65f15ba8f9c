"""File-to-file jobs over raw ``::``-delimited text exports.

* :func:`cohort_top_movies_job` -- the k movies a gender cohort rates
  highest, with titles, plus a ``mean<TAB>title`` report folder.
* :func:`high_raters_job` -- every rating of one movie at or above a
  threshold with the rater's id, gender and age, plus a report folder of
  ``<id><gender><age><TAB>rat~<rating>`` lines. An unknown rater fails the
  job before anything is written.
* :func:`cohort_top_movies_staged_job` -- the cohort job that also leaves its
  three intermediate tables as tab-separated folders and, when restarted
  with the same folders, reuses the stages that completed.

Ids stay text throughout: compared verbatim, ordered as text (``100``
before ``20``). Malformed lines are skipped. The small final results are
checkpointed into the shared folder once, so writing the report and
returning the rows do not compute them twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.fields import trim_control
from reelstats.operators.cohort import require_known_users
from reelstats.operators.ranking import top_k
from reelstats.operators.skew import join_written
from reelstats.session import ensure_checkpointing, shared_dir
from reelstats.sources import fs
from reelstats.sources.delimited import (parse_movie_lines, parse_rating_lines, parse_user_lines,
                                         read_text_lines, valid_rows, with_id_type)
from reelstats.sources.tsv import read_tsv, write_tsv

STAGE1 = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("movie_id", T.StringType()),
                       T.StructField("rating", T.DoubleType())])
STAGE2 = T.StructType([T.StructField("movie_id", T.StringType()), T.StructField("avg_rating", T.DoubleType())])



def text_by_mean():
    """Mean descending, then movie id ascending as text."""
    return [F.col("avg_rating").desc(), F.col("movie_id").asc()]


# ------------------------------------------------------------ readers

def read_user_file(spark: SparkSession, path: str, min_fields: int = 3, numbered: bool = True,
                   id_type: str = "string", on_malformed: str = "skip") -> DataFrame:
    """Valid user lines; ``numbered`` gives file-order line ids (needed for last-wins)."""
    parsed = with_id_type(parse_user_lines(read_text_lines(spark, path, numbered), min_fields),
                          ["user_id"], id_type)
    return valid_rows(parsed, ["line_id", "user_id", "gender", "age"], on_malformed)


def read_rating_file(spark: SparkSession, path: str, id_type: str = "string",
                     on_malformed: str = "skip") -> DataFrame:
    parsed = with_id_type(parse_rating_lines(read_text_lines(spark, path, numbered=False)),
                          ["user_id", "movie_id"], id_type)
    return valid_rows(parsed, ["user_id", "movie_id", "rating"], on_malformed)


def read_movie_file(spark: SparkSession, path: str, id_type: str = "string",
                    on_malformed: str = "skip") -> DataFrame:
    parsed = with_id_type(parse_movie_lines(read_text_lines(spark, path, numbered=False)), ["movie_id"], id_type)
    return valid_rows(parsed, ["movie_id", "title"], on_malformed)


# ------------------------------------------------------------ steps

def text_cohort_ratings(users: DataFrame, ratings: DataFrame, gender: str) -> DataFrame:
    """Ratings joined to every user line of the cohort (one match per line)."""
    cohort = users.filter(F.col("gender") == F.lit(gender)).select("user_id")
    needed = ratings.select("user_id", "movie_id", "rating")
    return join_written(needed, cohort, "user_id")


def text_means(cohort_ratings: DataFrame) -> DataFrame:
    return cohort_ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))


def titled(best: DataFrame, movies: DataFrame) -> DataFrame:
    """Titles for the kept movies: no title line drops a movie, two give two rows."""
    return F.broadcast(best.select("movie_id", "avg_rating")).join(movies, "movie_id") \
        .select("movie_id", "title", "avg_rating")


def write_top_report(result: DataFrame, path: str) -> None:
    """``mean<TAB>title`` lines in movie-id text order; the mean as single precision."""
    # A top-k result: a few rows, so one sorted partition (one part file).
    lines = (result.repartition(1).sortWithinPartitions("movie_id", "title")
             .select(F.concat(F.col("avg_rating").cast("float").cast("string"), F.lit("\t"),
                              F.col("title")).alias("value")))
    lines.write.mode("errorifexists").text(path)


def rating_text(rating) -> F.Column:
    """A rating as written in reports: ``4`` for 4.0, ``4.5`` for 4.5."""
    return F.regexp_replace(rating.cast("string"), r"\.0$", "")


def write_high_raters_report(result: DataFrame, path: str) -> None:
    """``<id><gender><age><TAB>rat~<rating>`` lines in byte order."""
    line = F.concat(F.col("user_id"), F.col("gender"), F.col("age"), F.lit("\trat~"),
                    rating_text(F.col("rating"))).alias("value")
    result.select(line).orderBy("value").write.mode("errorifexists").text(path)


# ------------------------------------------------------------ jobs

def cohort_top_movies_job(spark: SparkSession, users_path: str, ratings_path: str, movies_path: str,
                          out_path: str, gender: str = "F", k: int = 10, id_type: str = "string",
                          on_malformed: str = "skip") -> DataFrame:
    """The k movies the cohort rates highest, with titles; writes the report folder.

    The cut happens before titles are joined, inside ties if need be (ties
    broken by movie id: as text by default, numerically with
    ``id_type='bigint'``). Malformed lines are skipped, or fail the job with
    ``on_malformed='error'``.
    """
    ensure_checkpointing(spark)
    users = read_user_file(spark, users_path, 2, False, id_type, on_malformed)
    joined = text_cohort_ratings(users, read_rating_file(spark, ratings_path, id_type, on_malformed), gender)
    best = top_k(text_means(joined), k, text_by_mean())
    result = titled(best, read_movie_file(spark, movies_path, id_type, on_malformed)).checkpoint()
    write_top_report(result, out_path)
    return result


def current_text_users(users: DataFrame) -> DataFrame:
    """Per trimmed user key, the last line wins (highest line_id)."""
    keyed = users.withColumn("_key", trim_control(F.col("user_id")))
    last = keyed.groupBy("_key").agg(F.max(F.struct("line_id", "gender", "age")).alias("_w"))
    return last.select(F.col("_key").alias("_ukey"), "_w.gender", "_w.age")


def high_raters_job(spark: SparkSession, users_path: str, ratings_path: str, out_path: str,
                    movie_id: str = "7", min_rating: float = 4.0, on_missing: str = "aside",
                    aside_path: str | None = None) -> DataFrame:
    """Every qualifying rating of one movie with the rater's id, gender and age.

    Qualifying ratings whose (untrimmed) user id matches no user key are
    written to the table ``aside_path``, by default beside the report. With
    ``on_missing='error'`` the first one fails the job with its id, before
    anything is written; with ``'drop'`` they are left out.
    """
    if on_missing not in ("aside", "error", "drop"):
        raise ValueError(f"on_missing must be 'aside', 'error' or 'drop', not {on_missing!r}")
    ensure_checkpointing(spark)
    ratings = read_rating_file(spark, ratings_path)
    hits = ratings.filter((F.col("movie_id") == F.lit(str(movie_id)))
                          & (F.col("rating") >= F.lit(float(min_rating))))
    users = current_text_users(read_user_file(spark, users_path, min_fields=3))
    joined = hits.join(users, hits.user_id == users._ukey, "left").withColumn("_known", F.col("_ukey").isNotNull())
    checked = require_known_users(joined, "_known", "user_id") if on_missing == "error" else joined
    found = checked.select("_known", hits.user_id, "movie_id", "_ukey", "gender", "age", "rating").checkpoint()
    result = found.filter("_known").select(F.col("_ukey").alias("user_id"), "gender", "age", "rating")
    if fs.exists(spark, out_path):
        raise FileExistsError(out_path)
    if on_missing == "aside":  # first, so that no report stands without them
        found.filter("NOT _known").select("user_id", "movie_id", "rating").write.mode("errorifexists").parquet(
            aside_path or f"{out_path.rstrip('/')}-unknown-raters")
    write_high_raters_report(result, out_path)
    return result


# ------------------------------------------------------------ staged job

def _run_stage(spark: SparkSession, folder: str, write) -> str:
    """Write a stage's folder unless it is complete.

    The stage is written beside its folder and takes its name once it is
    finished, so a folder that exists is whole, and a stop leaves nothing in it.
    """
    if not fs.exists(spark, folder):
        unfinished = f"{folder.rstrip('/')}-unfinished-{uuid.uuid4().hex[:12]}"
        write(unfinished)
        fs.rename(spark, unfinished, folder)
    return folder


def cohort_top_movies_staged_job(spark: SparkSession, users_path: str, ratings_path: str,
                                 movies_path: str, stage_dirs: tuple[str, str, str], out_dir: str,
                                 gender: str = "F", k: int = 10) -> DataFrame:
    """The cohort top-k job through three tab-separated stage folders.

    Stage 1 holds ``user_id<TAB>movie_id<TAB>rating`` per cohort rating,
    stage 2 ``movie_id<TAB>mean`` per movie, stage 3 the k best. Each stage
    reads the previous one back; means are written with full precision so
    reading back gives the same doubles. The final report goes to
    ``out_dir``.
    """
    s1_dir, s2_dir, s3_dir = stage_dirs

    def stage1(path):
        users = read_user_file(spark, users_path, min_fields=2, numbered=False)
        write_tsv(text_cohort_ratings(users, read_rating_file(spark, ratings_path), gender), path)

    s1 = _run_stage(spark, s1_dir, stage1)

    def stage2(path):
        write_tsv(text_means(read_tsv(spark, s1, STAGE1)), path, order_by=["movie_id"])

    s2 = _run_stage(spark, s2_dir, stage2)

    def stage3(path):
        best = top_k(read_tsv(spark, s2, STAGE2), k, text_by_mean(), rank_col=None)
        write_tsv(best.coalesce(1).orderBy(*text_by_mean()), path)

    s3 = _run_stage(spark, s3_dir, stage3)

    result = titled(read_tsv(spark, s3, STAGE2), read_movie_file(spark, movies_path))
    _run_stage(spark, out_dir, lambda path: write_top_report(result, path))
    return result


def default_stage_dirs(spark: SparkSession, name: str = "cohort-top") -> tuple[tuple[str, str, str], str]:
    """Stage and report folders under the shared folder, for runs that name none."""
    base = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    return (f"{base}/stage1", f"{base}/stage2", f"{base}/stage3"), f"{base}/report"
