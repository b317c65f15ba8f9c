"""Joins that stay balanced when a few keys hold a large share of the rows.

A join of ratings to a per-user table puts every rating of a user into one
task; if one user holds a third of all ratings, that task does a third of the
work. Adaptive execution splits such a partition, but only where both sides of
the join come straight from a shuffle, which isn't so for an aggregate such as
current profiles. The smaller side is therefore written as a table first. That
also tells Spark its size, so a small one is broadcast, and the ratings are
read only once.

Where several steps need all rows of a key together, dealing the rows out by that
key once is enough, but a heavy key would then fill one task. ``split_heavy`` sets
the rows of such keys apart, for steps that spread them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import fresh_dir


def written(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """``df`` written to the shared folder and read back; ``file_rows`` limits the rows of a file, if these are very large."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_written(large: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """The rows of ``large.join(small, key, how)``, with ``small`` written as a table first."""
    return large.join(written(small, "join-side"), key, how)


#: A key is heavy if it holds more than this part of the rows that a partition gets on average.
HEAVY_PART = 0.1


def split_heavy(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` in two parts: those of keys with few rows, null included, and those of heavy keys.

    A partition has room for at most ``1 / HEAVY_PART`` heavy keys, so their table
    grows with the number of partitions only and is broadcast.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    most = counts.select(F.sum("n_rows") * F.lit(HEAVY_PART / partitions)).scalar()
    heavy = F.broadcast(written(counts.filter(F.col("n_rows") > most).select(key), "heavy-keys"))
    return df.join(heavy, key, "left_anti"), df.join(heavy, key, "left_semi")
