"""Loading raw ``::``-delimited exports into typed tables with a quarantine.

Each ingest is one scan, one parse and one write: every line is parsed once
into typed fields plus a rejection reason, and written to exactly one of two
partitions of the output folder -- ``table=<kind>`` holds the valid rows
(the typed table), ``table=quarantine`` the malformed lines with their
line_id, raw text and reason. Readers take a partition folder with its own
declared columns. Ids stay verbatim text: ``07`` is not ``7``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.fields import trim_control
from reelstats.session import fresh_dir
from reelstats.sources import fs
from reelstats.sources.delimited import (parse_movie_lines, parse_rating_lines, parse_user_lines,
                                         valid_rows)
from reelstats.sources.tables import read_lines

USER_ROWS = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("user_id", T.StringType()),
                          T.StructField("gender", T.StringType()), T.StructField("age", T.StringType())])
RATING_ROWS = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("user_id", T.StringType()),
                            T.StructField("movie_id", T.StringType()), T.StructField("rating", T.DoubleType()),
                            T.StructField("ts", T.TimestampType())])
MOVIE_ROWS = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("movie_id", T.StringType()),
                           T.StructField("title", T.StringType())])
QUARANTINE = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType()),
                           T.StructField("reason", T.StringType())])

PARSERS = {
    "users": (parse_user_lines, USER_ROWS),
    "ratings": (parse_rating_lines, RATING_ROWS),
    "movies": (parse_movie_lines, MOVIE_ROWS),
}


QUARANTINE_TABLE = "quarantine"


def ingest_lines(lines: DataFrame, kind: str, out_dir: str) -> None:
    """Parse ``(line_id, line)`` rows of kind users/ratings/movies into both tables.

    Valid rows keep their typed fields and drop the raw text; malformed rows
    keep the raw text and reason and leave the typed fields null. Fails if
    ``out_dir`` exists.
    """
    parse, schema = PARSERS[kind]
    parsed = parse(lines)
    ok = F.col("reason").isNull()
    typed = [F.when(ok, F.col(c)).alias(c) for c in schema.fieldNames() if c != "line_id"]
    rows = parsed.select("line_id", *typed,
                         F.when(~ok, F.col("line")).alias("line"), "reason",
                         F.when(ok, F.lit(kind)).otherwise(F.lit(QUARANTINE_TABLE)).alias("table"))
    rows.write.mode("errorifexists").partitionBy("table").parquet(out_dir)


def table_folder(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/table={name}"


def read_ingested(spark: SparkSession, kind: str, out_dir: str) -> DataFrame:
    """The typed table of an ingest (empty when no line was valid)."""
    return _read_part(spark, table_folder(out_dir, kind), PARSERS[kind][1])


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The malformed lines of an ingest: line_id, raw line, reason."""
    return _read_part(spark, table_folder(out_dir, QUARANTINE_TABLE), QUARANTINE)


def _read_part(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _ingest_query(spark: SparkSession, folder: str, table: str, kind: str, out_dir: str | None) -> DataFrame:
    out = out_dir or fresh_dir(spark, f"ingest-{kind}")
    ingest_lines(read_lines(spark, folder, table), kind, out)
    return read_ingested(spark, kind, out)


def ingest_user_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed users from the raw users lines; lines with under 3 fields are quarantined."""
    return _ingest_query(spark, folder, "user_lines", "users", out_dir)


def ingest_rating_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed ratings from the raw ratings lines; short lines or bad ratings are quarantined."""
    return _ingest_query(spark, folder, "rating_lines", "ratings", out_dir)


def ingest_movie_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed movies from the raw movies lines; lines without a title field are quarantined."""
    return _ingest_query(spark, folder, "movie_lines", "movies", out_dir)


def current_users_of_lines(lines: DataFrame) -> DataFrame:
    """One record per user key: the last line (highest line_id) wins.

    The key is the id with surrounding characters up to U+0020 removed, so
    ``12 `` and ``12`` are one user; gender and age stay as written.
    """
    users = valid_rows(parse_user_lines(lines), ["line_id", "user_id", "gender", "age"])
    keyed = users.withColumn("_key", trim_control(F.col("user_id")))
    last = keyed.groupBy("_key").agg(F.max(F.struct("line_id", "gender", "age")).alias("_w"))
    return last.select(F.col("_key").alias("user_id"), "_w.gender", "_w.age")


def current_users_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per user from the raw users lines."""
    return current_users_of_lines(read_lines(spark, folder, "user_lines"))


# Reference statements for the line parsers, over the raw-line tables.
_SPLIT_SQL = r"""
  SELECT line_id, line, f,
         CASE WHEN len(list_filter(f, lambda x: x <> '')) = 0 THEN 0
              ELSE len(f) - list_position(list_reverse(list_transform(f, lambda x: x <> '')), true) + 1 END AS n
  FROM (SELECT line_id, line, string_split(regexp_replace(line, '\r$', ''), '::') AS f FROM {table})
"""

INGEST_USER_LINES_SQL = f"""
SELECT line_id, f[1] AS user_id, f[2] AS gender, f[3] AS age
FROM ({_SPLIT_SQL.format(table='user_lines')}) WHERE n >= 3
"""

INGEST_RATING_LINES_SQL = f"""
SELECT line_id, f[1] AS user_id, f[2] AS movie_id, CAST(f[3] AS DOUBLE) AS rating,
       CASE WHEN n >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN to_timestamp(CAST(f[4] AS BIGINT)) END AS ts
FROM ({_SPLIT_SQL.format(table='rating_lines')})
WHERE n >= 3 AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
"""

INGEST_MOVIE_LINES_SQL = f"""
SELECT line_id, f[1] AS movie_id, f[2] AS title
FROM ({_SPLIT_SQL.format(table='movie_lines')}) WHERE n >= 2
"""

CURRENT_USERS_FROM_LINES_SQL = r"""
SELECT user_id, gender, age FROM (
  SELECT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id, gender, age,
         row_number() OVER (PARTITION BY regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                            ORDER BY line_id DESC) AS rn
  FROM (""" + INGEST_USER_LINES_SQL + """))
WHERE rn = 1
"""
