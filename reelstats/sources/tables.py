"""Typed tables of the rating service, read with declared schemas.

Every reader selects its declared columns only, so Parquet scans prune to
them and filters placed later by the operators reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])
MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
])
RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])
RATING_FEED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
])
LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "users": USERS,
    "movies": MOVIES,
    "ratings": RATINGS,
    "rating_feed": RATING_FEED,
    "app_feed": RATING_FEED,
    "user_lines": LINES,
    "rating_lines": LINES,
    "movie_lines": LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "users")


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_feed")


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw-line table: (line_id, line), one row per line of a text export."""
    return read_table(spark, folder, name)
