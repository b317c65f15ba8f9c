"""Tables with one Parquet partition for each batch that was brought into them.

Writing a batch again replaces its partition, by Spark's dynamic partition
overwrite. To some tables each batch adds its rows. Of others each batch holds
the whole new state, merged from the batch before, and readers take the last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.sources import fs

BATCH = "batch_id"


def write_batch(rows: DataFrame, table: str, number: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch's rows to its own partition of ``table``, in place of what a stopped try left there."""
    (rows.withColumn(BATCH, F.lit(number).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH, *partition_by).parquet(table))


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of a table with their ``batch_id``; none if it hasn't been written yet."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(full).parquet(table) if fs.exists(spark, table) else spark.createDataFrame([], full)


def last_batch(spark: SparkSession, table: str, before: int | None = None) -> int:
    """The highest batch number of a table (below ``before``), or -1."""
    names = [path.rstrip("/").rsplit("/", 1)[-1] for path in fs.subfolders(spark, table)]
    numbers = [int(name.split("=")[1]) for name in names if name.startswith(f"{BATCH}=")]
    return max([n for n in numbers if before is None or n < before], default=-1)


def read_current(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of a table's last batch, or of the last one before batch ``before``."""
    last = last_batch(spark, table, before)
    return read_batches(spark, table, schema).filter(F.col(BATCH) == last).select(*schema.names)


def merge_batch(spark: SparkSession, table: str, schema: T.StructType, number: int,
                merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``merge(state before it)`` as batch ``number`` of ``table``.

    Merging the last batch again gives the same table. A batch that doesn't
    follow the last one fails: the one between may still be being merged, and
    would be lost.
    """
    last = last_batch(spark, table)
    if number not in (last, last + 1):
        raise ValueError(f"batch {number} can't be merged into {table}: its last batch is {last}")
    write_batch(merge(read_current(spark, table, schema, before=number)), table, number)
